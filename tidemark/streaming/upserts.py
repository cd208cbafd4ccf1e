"""Streaming jobs that upsert each micro-batch into a stored table.

These jobs never close a window, so Spark's state store would grow into a second copy of the table. The table serves as
the state instead: it records the last applied batch, and its merges are order-independent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.definitions import DEFAULT_SPEC, FeatureSpec
from tidemark.operators.catalogue import current_categories, with_current_category
from tidemark.operators.features import assign_windows, filter_valid_events
from tidemark.operators.health import (
    MESSAGE_COUNTS,
    MESSAGE_STATS_SCHEMA,
    message_stats,
)
from tidemark.operators.ingest import decode_metadata, inspect_features, inspect_metrics
from tidemark.operators.partitions import align_stream_ordering
from tidemark.operators.store import DISPLAYED, KEY, filter_valid_keys
from tidemark.sources.outputs import BatchLog, KeyedTable, MergeSpec
from tidemark.sources.tables import CONTENT_METADATA, RECORD_SCHEMA
from tidemark.sources.topics import Topic
from tidemark.streaming.runner import RETAINED_VERSIONS, Stage


def _build_upsert_stages(
    table: KeyedTable,
    stream: DataFrame,
    state_dir: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[Stage]:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_applied(batch_id):
            table.upsert(transform(batch_df), batch_id=batch_id)

    return [Stage(stream, process_batch, f"{state_dir}/upsert")]


def open_store_table(
    spark: SparkSession, path: str, displayed: bool = False
) -> KeyedTable:
    """Open the feature store. A store built from messages can set `displayed` to also hold lookup display values."""
    display_fields = "".join(f", {name} string" for name in DISPLAYED if displayed)
    schema = f"{RECORD_SCHEMA}, arrival_seq bigint, arrived_at timestamp, updates bigint{display_fields}"
    return KeyedTable(
        spark,
        path,
        schema,
        MergeSpec(KEY, "arrival_seq", summed=["updates"]),
        RETAINED_VERSIONS,
    )


def build_store_job(
    records: DataFrame, table: KeyedTable, state_dir: str
) -> list[Stage]:
    """Build a job that upserts each key's latest record and update count from a feature log into the store table."""
    return _build_upsert_stages(
        table, filter_valid_keys(records).withColumn("updates", F.lit(1)), state_dir
    )


def open_catalogue_table(spark: SparkSession, path: str) -> KeyedTable:
    merge_spec = MergeSpec(["content_id"], "arrival_seq", summed=["versions"])
    return KeyedTable(
        spark,
        path,
        f"{CONTENT_METADATA.schema}, versions bigint",
        merge_spec,
        RETAINED_VERSIONS,
    )


def open_landed_changelog(spark: SparkSession, path: str) -> BatchLog:
    """Open the log of decoded metadata. Any streaming or batch job can use its path as the changelog."""
    return BatchLog(spark, path, CONTENT_METADATA.schema)


def build_catalogue_job(
    spark: SparkSession,
    metadata: Topic,
    changelog: BatchLog,
    table: KeyedTable,
    state_dir: str,
) -> list[Stage]:
    """Build a job that appends accepted metadata to `changelog` and upserts each item's latest row into `table`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changelog.append(batch_df, batch_id)
        if not table.has_applied(batch_id):
            table.upsert(
                changelog.read(batch_id).withColumn("versions", F.lit(1)),
                batch_id=batch_id,
            )

    return [
        Stage(
            decode_metadata(metadata.stream(spark)),
            process_batch,
            f"{state_dir}/upsert",
        )
    ]


def open_affinity_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "user_id string, window_end timestamp, category string, events bigint"
    merge_spec = MergeSpec(["user_id", "window_end", "category"], summed=["events"])
    return KeyedTable(spark, path, schema, merge_spec, RETAINED_VERSIONS)


def build_running_affinity_job(
    events: DataFrame,
    stored_changelog: DataFrame,
    table: KeyedTable,
    state_dir: str,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> list[Stage]:
    """Build a job that updates the affinity table as events arrive, using a catalogue snapshot from job startup."""
    categories = current_categories(stored_changelog)
    windowed_df = assign_windows(filter_valid_events(events), spec.user)
    projected_df = windowed_df.select(
        "arrival_seq", "user_id", "content_id", "window_end", "events"
    )
    return _build_upsert_stages(
        table, projected_df, state_dir, lambda df: with_current_category(df, categories)
    )


def open_health_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of message statistics, with one row per hour. Use `health.hourly_health` to flatten it."""
    return KeyedTable(
        spark,
        path,
        MESSAGE_STATS_SCHEMA,
        MergeSpec(["arrival_hour"], summed=MESSAGE_COUNTS),
        RETAINED_VERSIONS,
    )


def build_health_job(
    spark: SparkSession,
    features: Topic,
    metrics: Topic,
    table: KeyedTable,
    state_dir: str,
) -> list[Stage]:
    """Build a job that consumes the feature and health topics together and updates the health table."""
    feature_stream, metric_stream = align_stream_ordering(
        features.stream(spark), metrics.stream(spark)
    )
    record_with_seq = F.col("last_record").withField(
        "arrival_seq", F.col("arrival_seq")
    )
    stats_df = message_stats(
        inspect_features(feature_stream), inspect_metrics(metric_stream)
    )
    return _build_upsert_stages(
        table,
        stats_df,
        state_dir,
        lambda df: df.withColumn("last_record", record_with_seq),
    )
