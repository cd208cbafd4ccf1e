"""Streaming jobs for the feature viewer: feature store lookups and the health overview.

Each job consumes two logs that must be delivered together in time order. A message's effective time is its log's clock,
the running maximum of `arrived_at` up to and including that message. Out-of-order messages are treated as arriving at
the clock time when they are delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import health, store
from tidemark.operators.ingest import accepted, inspect_features, inspect_metrics
from tidemark.operators.joins import filter_by_keys
from tidemark.operators.ordered import Ordering
from tidemark.operators.partitions import align_stream_ordering
from tidemark.session import cached, checkpoint
from tidemark.sources.outputs import BatchLog, KeyedTable, MergeSpec
from tidemark.sources.topics import Topic
from tidemark.streaming.runner import RETAINED_VERSIONS, Stage


def _add_clock_column(
    messages: DataFrame, prev_clock_us: int | None
) -> tuple[DataFrame, int | None]:
    """Return the messages with a `clock` column, along with the final clock value in epoch microseconds."""
    df = checkpoint(messages.drop("message_key", "payload"))
    prev_clock = F.timestamp_micros(F.lit(prev_clock_us).cast("bigint"))
    clock_df = Ordering.balanced(df, [], ["arrival_seq"]).through(
        df, clock=(F.max, F.greatest("arrived_at", prev_clock))
    )
    return (
        checkpoint(clock_df),
        df.agg(F.unix_micros(F.greatest(F.max("arrived_at"), prev_clock))).first()[0],
    )


def open_response_log(spark: SparkSession, path: str) -> BatchLog:
    schema = (
        "request_id bigint, name_position int, entity_id string, found boolean, feature_name string,"
        " value_double double, value_json string, computed_at string, shown string"
    )
    return BatchLog(spark, path, schema)


def build_lookup_job(
    features: Topic,
    requests: DataFrame,
    table: KeyedTable,
    response_log: BatchLog,
    state_dir: str,
) -> list[Stage]:
    """Build a job that updates the feature store and appends point-in-time lookup results to `response_log`.

    `table` must come from `open_store_table` with `displayed=True`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        with cached(batch_df):
            requests_df, features_df = (
                batch_df.filter(f"request_id IS {null_check}")
                for null_check in ("NOT NULL", "NULL")
            )
            messages, clock_us = _add_clock_column(
                inspect_features(features_df), table.note().get("clock_us")
            )
            records = accepted(messages).withColumn("updates", F.lit(1))
            unique_requests = checkpoint(
                store.deduplicate_requests(requests_df, "requested_at")
            )
        stored_features = table.merged(
            filter_by_keys(table.changes(), unique_requests, "entity_id")
        )
        response_log.append(
            store.lookup_live_features(unique_requests, stored_features, records),
            batch_id,
        )
        table.upsert(records, batch_id=batch_id, clock_us=clock_us)

    request_log = requests.withColumns(
        {"arrival_seq": F.col("request_id"), "arrived_at": F.col("requested_at")}
    )
    feature_stream, request_stream = align_stream_ordering(
        features.stream(requests.sparkSession), request_log
    )
    return [
        Stage(
            feature_stream.unionByName(request_stream, allowMissingColumns=True),
            process_batch,
            f"{state_dir}/lookups",
        )
    ]


def open_refresh_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of totals at each refresh. Use `health.format_overview` to format them for display."""
    merge_spec = MergeSpec(["refreshed_at"], newest_by="batch_id")
    return KeyedTable(
        spark,
        path,
        f"{health.REFRESH_SCHEMA}, batch_id bigint",
        merge_spec,
        RETAINED_VERSIONS,
    )


def get_latest_refresh(table: KeyedTable) -> DataFrame:
    """Return the latest row of the refresh table, if any."""
    return table.read_key(
        F.timestamp_seconds(F.lit(table.note().get("refreshed_s")).cast("bigint"))
    )


def build_overview_job(
    spark: SparkSession,
    features: Topic,
    metrics: Topic,
    table: KeyedTable,
    state_dir: str,
) -> list[Stage]:
    """Build a job that consumes the feature and health topics and upserts a row for each refresh with new data."""
    entities = KeyedTable(
        spark,
        f"{state_dir}/entities",
        "entity_id string",
        MergeSpec(["entity_id"]),
        RETAINED_VERSIONS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if entities.has_applied(batch_id):
            return
        feature_clock_us, metric_clock_us = table.note().get("clocks_us", (None, None))
        with cached(batch_df):
            features_df, feature_clock_us = _add_clock_column(
                inspect_features(batch_df.filter("is_feature")), feature_clock_us
            )
            metrics_df, metric_clock_us = _add_clock_column(
                inspect_metrics(batch_df.filter("NOT is_feature")), metric_clock_us
            )
        batch_entities = checkpoint(
            accepted(features_df)
            .groupBy("entity_id")
            .agg(F.min("clock").alias("clock"))
        )
        new_entities = batch_entities.join(
            filter_by_keys(entities.changes(), batch_entities, "entity_id"),
            "entity_id",
            "left_anti",
        )
        if not table.has_applied(batch_id):
            totals = checkpoint(
                health.refresh_totals(
                    get_latest_refresh(table), features_df, metrics_df, new_entities
                )
            )
            refreshed_s = totals.agg(F.unix_seconds(F.max("refreshed_at"))).first()[0]
            progress = {
                "batch_id": batch_id,
                "clocks_us": [feature_clock_us, metric_clock_us],
                "refreshed_s": refreshed_s,
            }
            table.upsert(totals.withColumn("batch_id", F.lit(batch_id)), **progress)
        entities.upsert(new_entities, batch_id=batch_id)

    feature_stream, metric_stream = align_stream_ordering(
        features.stream(spark), metrics.stream(spark)
    )
    combined_stream = feature_stream.withColumn("is_feature", F.lit(True)).unionByName(
        metric_stream.withColumn("is_feature", F.lit(False))
    )
    return [Stage(combined_stream, process_batch, f"{state_dir}/overview")]
