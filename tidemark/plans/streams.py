"""Queries that run a streaming job over the logs in a data directory and return its output."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.instants import utc_midnight, utc_date
from tidemark.operators.features import RECORD_COLUMNS
from tidemark.operators.health import hourly_health, format_overview
from tidemark.operators.ingest import ARRIVAL_COLUMNS, decode_metrics, inspect_features
from tidemark.plans import inputs
from tidemark.session import new_folder
from tidemark.sources.tables import (
    CONTENT_METADATA,
    EVENT_DELIVERIES,
    EVENT_MESSAGES,
    FEATURE_MESSAGES,
    FEATURE_RECORDS,
    LOOKUP_REQUESTS,
    METADATA_DELIVERIES,
    METADATA_MESSAGES,
    METRIC_MESSAGES,
    USER_EVENTS,
    InputTable,
)
from tidemark.sources.topics import FolderTopic, Start
from tidemark.streaming import events, late, upserts, viewer, windows
from tidemark.streaming.replay import replay_in_steps
from tidemark.streaming.runner import run_until_caught_up, drain


def _create_topic(spark: SparkSession, label: str) -> FolderTopic:
    return FolderTopic.create(spark, new_folder(spark, label))


def _raw_events(
    spark: SparkSession, data_dir: str, table: InputTable = EVENT_MESSAGES
) -> Iterator[FolderTopic]:
    return (
        inputs.topic(table, replay_dir)
        for replay_dir in replay_in_steps(spark, data_dir, table)
    )


def _decoded_events(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return (
        USER_EVENTS.stream_from(spark, replay_dir)
        for replay_dir in replay_in_steps(spark, data_dir, USER_EVENTS)
    )


def _published_features(
    spark: SparkSession,
    data_dir: str,
    metrics: FolderTopic | None,
    start: Start = "earliest",
    tables: tuple[InputTable, InputTable] = (EVENT_MESSAGES, METADATA_MESSAGES),
) -> DataFrame:
    """Return every record the feature job publishes, including those with empty IDs that the store would reject."""
    metadata = inputs.topic(tables[1], data_dir)
    features = _create_topic(spark, "features")
    state_dir = new_folder(spark, "state")
    for source in _raw_events(spark, data_dir, tables[0]):
        drain(
            windows.feature_job(
                spark,
                source,
                metadata,
                features,
                metrics,
                state_dir,
                events_start=start,
            )
        )
    return inspect_features(features.read(spark)).select(*RECORD_COLUMNS)


def stream_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four features that the feature job publishes from the raw event and metadata streams."""
    return _published_features(spark, data_dir, _create_topic(spark, "metrics"))


def stream_feature_job_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features published from partitioned topics whose partitions and files may be delivered late."""
    tables = EVENT_DELIVERIES, METADATA_DELIVERIES
    return _published_features(
        spark, data_dir, _create_topic(spark, "metrics"), tables=tables
    )


def stream_start_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features published by a new job that starts from the latest offset as the log's last day begins."""
    last_day = (
        EVENT_MESSAGES.read_from(spark, data_dir)
        .agg(utc_date(F.max("arrived_at")))
        .first()[0]
    )
    start_offset = last_day and inputs.topic(EVENT_MESSAGES, data_dir).last_seq(
        spark, before=utc_midnight(last_day)
    )
    return _published_features(
        spark, data_dir, None, "earliest" if start_offset is None else start_offset
    )


def live_broker_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job live and return the messages it sends to its feature and metrics topics.

    The stages run concurrently on processing-time triggers, as they do against Kafka. The logs in the data directory
    stand in for the broker, and the job is stopped once it has caught up with them.
    """
    metadata = inputs.topic(METADATA_MESSAGES, data_dir)
    state_dir = new_folder(spark, "state")
    sinks = {name: _create_topic(spark, name) for name in ("features", "metrics")}
    for source in _raw_events(spark, data_dir):
        run_until_caught_up(
            windows.feature_job(spark, source, metadata, *sinks.values(), state_dir),
            trigger_seconds=1,
        )
    features, metrics = (
        topic.read(spark).select(F.lit(name).alias("topic"), "message_key", "payload")
        for name, topic in sinks.items()
    )
    return features.unionByName(metrics)


def stream_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running late-event count and the watermark, emitted at most once every two seconds."""
    metrics = _create_topic(spark, "metrics")
    state_dir = new_folder(spark, "state")
    for source in _raw_events(spark, data_dir):
        drain(late.metrics_job(spark, source, metrics, state_dir))
    return decode_metrics(metrics.read(spark)).drop("arrived_at")


def stream_serving_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's features from its latest closed window."""
    table = windows.serving_table(spark, new_folder(spark, "serving"))
    state_dir = new_folder(spark, "state")
    for source in _decoded_events(spark, data_dir):
        drain(
            windows.serving_table_job(
                source, CONTENT_METADATA.stream_from(spark, data_dir), table, state_dir
            )
        )
    return table.read()


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's click rate and average dwell time, emitted once when the hourly window closes."""
    log = windows.user_feature_log(spark, new_folder(spark, "user-features"))
    state_dir = new_folder(spark, "state")
    for source in _decoded_events(spark, data_dir):
        drain(windows.user_features_job(source, log, state_dir))
    return log.read()


def stream_content_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding-window engagement, using a watermark that advances once per micro-batch."""
    log = windows.engagement_log(spark, new_folder(spark, "engagement"))
    state_dir = new_folder(spark, "state")
    for source in _decoded_events(spark, data_dir):
        drain(windows.engagement_job(source, log, state_dir))
    return log.read()


def stream_late_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late events, with one row for each window that closed before the event arrived."""
    log = late.quarantine_log(spark, new_folder(spark, "quarantine"))
    state_dir = new_folder(spark, "state")
    for source in _decoded_events(spark, data_dir):
        drain(late.quarantine_job(source, log, state_dir))
    return log.read()


def stream_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly user features at window close, plus an update per event within the five-minute allowed lateness."""
    log = late.revision_log(spark, new_folder(spark, "revisions"))
    state_dir = new_folder(spark, "state")
    for source in _decoded_events(spark, data_dir):
        drain(late.allowed_lateness_job(source, log, state_dir))
    return log.read()


def stream_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw event stream and return an hourly summary of the archive."""
    archive = events.open_event_archive(spark, new_folder(spark, "archive"))
    rejects = events.open_reject_log(spark, new_folder(spark, "rejects"))
    state_dir = new_folder(spark, "state")
    drain(
        events.build_archive_job(
            spark, inputs.topic(EVENT_MESSAGES, data_dir), archive, rejects, state_dir
        )
    )
    return events.summarize_archive(archive.read())


def stream_enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event enriched with its category from the live metadata changelog."""
    log = events.open_enriched_log(spark, new_folder(spark, "enriched"))
    state_dir = new_folder(spark, "state")
    for source in _decoded_events(spark, data_dir):
        drain(
            events.build_enrichment_job(
                source, CONTENT_METADATA.stream_from(spark, data_dir), log, state_dir
            )
        )
    return log.read()


def stream_running_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly category affinity, updated incrementally as events arrive."""
    table = upserts.open_affinity_table(spark, new_folder(spark, "affinity"))
    sources = USER_EVENTS.stream_from(spark, data_dir), inputs.changelog(
        spark, data_dir
    )
    drain(
        upserts.build_running_affinity_job(*sources, table, new_folder(spark, "state"))
    )
    return table.read()


def stream_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each entity and feature, upserted from the feature log."""
    table = upserts.open_store_table(spark, new_folder(spark, "store"))
    drain(
        upserts.build_store_job(
            FEATURE_RECORDS.stream_from(spark, data_dir),
            table,
            new_folder(spark, "state"),
        )
    )
    return table.read()


def stream_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly throughput, late-event count and watermark lag, aggregated from the feature and metric streams."""
    table = upserts.open_health_table(spark, new_folder(spark, "health"))
    sources = inputs.topic(FEATURE_MESSAGES, data_dir), inputs.topic(
        METRIC_MESSAGES, data_dir
    )
    drain(upserts.build_health_job(spark, *sources, table, new_folder(spark, "state")))
    return hourly_health(table.read())


def stream_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalogue, built by ingesting the raw metadata stream."""
    changelog = upserts.open_landed_changelog(spark, new_folder(spark, "changelog"))
    table = upserts.open_catalogue_table(spark, new_folder(spark, "catalogue"))
    state_dir = new_folder(spark, "state")
    drain(
        upserts.build_catalogue_job(
            spark,
            inputs.topic(METADATA_MESSAGES, data_dir),
            changelog,
            table,
            state_dir,
        )
    )
    return table.read().select(
        "content_id",
        *ARRIVAL_COLUMNS,
        "category",
        "creator_id",
        "publish_timestamp",
        "versions",
    )


def stream_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each lookup, including misses, from a store updated from the raw feature log."""
    table = upserts.open_store_table(spark, new_folder(spark, "store"), displayed=True)
    response_log = viewer.open_response_log(spark, new_folder(spark, "answers"))
    state_dir = new_folder(spark, "state")
    for replay_dir in replay_in_steps(
        spark, data_dir, FEATURE_MESSAGES, LOOKUP_REQUESTS
    ):
        sources = inputs.topic(
            FEATURE_MESSAGES, replay_dir
        ), LOOKUP_REQUESTS.stream_from(spark, replay_dir)
        drain(viewer.build_lookup_job(*sources, table, response_log, state_dir))
    return response_log.read()


def stream_health_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the health overview for each two-second refresh that received a new message."""
    table = viewer.open_refresh_table(spark, new_folder(spark, "overview"))
    state_dir = new_folder(spark, "state")
    for replay_dir in replay_in_steps(
        spark, data_dir, FEATURE_MESSAGES, METRIC_MESSAGES
    ):
        sources = inputs.topic(FEATURE_MESSAGES, replay_dir), inputs.topic(
            METRIC_MESSAGES, replay_dir
        )
        drain(viewer.build_overview_job(spark, *sources, table, state_dir))
    return format_overview(table.read())
