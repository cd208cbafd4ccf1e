"""Queries that decode, audit, encode and compact messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs import logs
from tidemark.operators import ingest
from tidemark.operators.features import RECORD_COLUMNS
from tidemark.plans import inputs
from tidemark.session import new_folder
from tidemark.sources.tables import (
    EVENT_MESSAGES,
    FEATURE_MESSAGES,
    METADATA_MESSAGES,
    METRIC_MESSAGES,
)


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid event messages and assign each an event time."""
    return ingest.decode_events(inputs.messages(spark, EVENT_MESSAGES, data_dir)).drop(
        "arrived_at"
    )


def ingest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid metadata messages."""
    return ingest.decode_metadata(
        inputs.messages(spark, METADATA_MESSAGES, data_dir)
    ).drop("arrived_at")


def ingest_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid feature messages into typed records."""
    decoded = logs.decode_feature_log(
        inputs.messages(spark, FEATURE_MESSAGES, data_dir), new_folder(spark, "records")
    )
    return decoded.select("arrival_seq", *RECORD_COLUMNS)


def ingest_metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid health metric messages and add the watermark lag."""
    return ingest.with_lag(
        ingest.decode_metrics(inputs.messages(spark, METRIC_MESSAGES, data_dir))
    ).drop("arrived_at")


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected input messages and return daily counts by outcome (accepted, or the rejection reason)."""
    inspected = {
        EVENT_MESSAGES.name: ingest.inspect_events(
            inputs.messages(spark, EVENT_MESSAGES, data_dir)
        ),
        METADATA_MESSAGES.name: ingest.inspect_metadata(
            inputs.messages(spark, METADATA_MESSAGES, data_dir)
        ),
    }
    return logs.quarantine_rejects(inspected, new_folder(spark, "rejects"))


def publish_feature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feature log as keyed JSON messages."""
    messages = logs.encode_feature_log(
        inputs.records(spark, data_dir), new_folder(spark, "messages")
    )
    return messages.select("arrival_seq", "message_key", "computed_at_text", "payload")


def topic_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the metadata and feature logs, keeping the latest message per key in each."""
    metadata, features = (
        logs.compact_log(
            inputs.messages(spark, table, data_dir), new_folder(spark, table.name)
        ).select(
            F.lit(table.name).alias("source"),
            "message_key",
            *ingest.ARRIVAL_COLUMNS,
            "payload",
        )
        for table in (METADATA_MESSAGES, FEATURE_MESSAGES)
    )
    return metadata.unionByName(features)
