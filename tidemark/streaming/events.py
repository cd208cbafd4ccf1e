"""Streaming jobs that archive and enrich events. Late events are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.definitions import HOUR
from tidemark.functions.instants import period_start
from tidemark.operators.ingest import (
    accepted,
    inspect_events,
    rejected_messages,
    clear_accepted_payloads,
)
from tidemark.session import cached
from tidemark.sources.outputs import BatchLog, Split
from tidemark.sources.tables import EVENT_FIELDS_SCHEMA, MESSAGE_SCHEMA, USER_EVENTS
from tidemark.sources.topics import Topic
from tidemark.streaming.arrivals import LiveCatalogue, arrivals_in, interleave
from tidemark.streaming.runner import Stage


def open_event_archive(spark: SparkSession, path: str) -> BatchLog:
    """Open the date-partitioned archive of validated events. Any batch job can use its path as the events table."""
    schema = f"{USER_EVENTS.schema}, time_is_fallback boolean"
    return BatchLog(spark, path, schema, Split.by_date("event_date", "event_time"))


def open_reject_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, path, f"{MESSAGE_SCHEMA}, outcome string")


def build_archive_job(
    spark: SparkSession,
    events: Topic,
    archive: BatchLog,
    reject_log: BatchLog,
    state_dir: str,
) -> list[Stage]:
    """Build a job that appends accepted events to `archive` and all other messages, unchanged, to `reject_log`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            archive.append(accepted(batch_df), batch_id)
            reject_log.append(rejected_messages(batch_df), batch_id)

    return [
        Stage(
            clear_accepted_payloads(inspect_events(events.stream(spark))),
            process_batch,
            f"{state_dir}/archive",
        )
    ]


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Aggregate archived events by event-time hour."""
    return archive_df.groupBy(period_start("event_time", HOUR).alias("event_hour")).agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_if("time_is_fallback").alias("fallback_events"),
        F.sum(F.zeroifnull("dwell_time_ms")).alias("dwell_sum_ms"),
        F.min("arrival_seq").alias("first_seq"),
        F.max("arrival_seq").alias("last_seq"),
    )


def open_enriched_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(
        spark, path, f"arrival_seq bigint, {EVENT_FIELDS_SCHEMA}, category string"
    )


def build_enrichment_job(
    events: DataFrame, changelog: DataFrame, log: BatchLog, state_dir: str
) -> list[Stage]:
    """Build a job that immediately appends each event to `log`, enriched with its content's category as of arrival."""
    catalogue = LiveCatalogue(events.sparkSession, state_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with arrivals_in(batch_df, batch_id) as arrivals:
            log.append(catalogue.enrich(arrivals.events, arrivals), batch_id)

    return [
        Stage(interleave(events, changelog), process_batch, f"{state_dir}/arrivals")
    ]
