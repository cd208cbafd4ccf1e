"""Merge partitioned topics into a single arrival order and compute consumer lag per partition.

A message is identified by its `source` topic, `partition_id` and `log_offset`. Offsets only define order within a
partition, and `sent_at` is set by the producer, so it is neither unique nor monotonic.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.definitions import MINUTE
from tidemark.functions.instants import period_start
from tidemark.operators.features import sum_counters
from tidemark.operators.ordered import Ordering, latest, seq_in_batch
from tidemark.session import checkpoint

_PARTITION_KEY = ["source", "partition_id"]
_MESSAGE_KEY = [*_PARTITION_KEY, "log_offset"]


def with_merged_order(messages: DataFrame) -> DataFrame:
    """Add `arrived_at`, the running maximum of `sent_at` per partition, and `arrival_seq`, its 1-based global rank.

    Ties are broken by ascending source, partition and offset, so ranks are unique and preserve per-partition order.
    """
    offset_ordering = Ordering.balanced(messages, _PARTITION_KEY, ["log_offset"])
    timestamped = checkpoint(
        offset_ordering.through(messages, arrived_at=(F.max, F.col("sent_at")))
    )
    return Ordering.balanced(timestamped, [], ["arrived_at", *_MESSAGE_KEY]).numbered(
        timestamped, "arrival_seq"
    )


def merge_deliveries(deliveries: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Deduplicate each topic's messages and order them across all topics. Topics listed earlier win ties.

    The order is computed from the log positions alone, so payloads are shuffled only once.
    """
    by_precedence = dict(enumerate(deliveries.values()))
    ordered = checkpoint(
        with_merged_order(
            checkpoint(_deduplicate_deliveries(_positions(by_precedence)))
        )
    )
    arrival_order = ordered.select(
        "source", "delivery_seq", "arrival_seq", "arrived_at"
    )
    return {
        name: rows.join(
            arrival_order.filter(F.col("source") == source_index), "delivery_seq"
        )
        for source_index, (name, rows) in enumerate(deliveries.items())
    }


def lag_by_minute(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Count sent, delivered, redelivered and out-of-order messages, and the backlog, per partition and minute."""
    positions = _positions(deliveries)
    first_deliveries = checkpoint(_deduplicate_deliveries(positions))
    sent_minute, delivered_minute = (
        period_start(time_col, MINUTE) for time_col in ("sent_at", "delivered_at")
    )
    backlog_delta = (sent_minute < delivered_minute).cast("int")

    def select_metrics(df: DataFrame, minute: Column, **metrics: Column) -> DataFrame:
        return df.withColumns({"minute_start": minute, **metrics}).select(
            *_PARTITION_KEY, "minute_start", *metrics
        )

    delivery_ordering = Ordering.balanced(
        first_deliveries, _PARTITION_KEY, ["delivery_seq"]
    )
    metric_dfs = (
        select_metrics(
            first_deliveries, sent_minute, sent=F.lit(1), backlog=backlog_delta
        ),
        select_metrics(positions, delivered_minute, redelivered=F.lit(1)),
        select_metrics(
            delivery_ordering.before(
                first_deliveries, highest=(F.max, F.col("log_offset"))
            ),
            delivered_minute,
            delivered=F.lit(1),
            redelivered=F.lit(-1),
            overtaken=(F.col("highest") > F.col("log_offset")).cast("int"),
            backlog=-backlog_delta,
            wait_ms=F.unix_millis("delivered_at") - F.unix_millis("sent_at"),
        ),
    )
    count_cols = ["sent", "delivered", "redelivered", "overtaken"]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs)
        .fillna(0, [*count_cols, "backlog"])
        .groupBy(*_PARTITION_KEY, "minute_start")
        .agg(
            *sum_counters(count_cols),
            F.max("wait_ms").alias("max_wait_ms"),
            *sum_counters(["backlog"]),
        )
        .withColumn(
            "backlog",
            F.sum("backlog").over(
                Window.partitionBy(*_PARTITION_KEY).orderBy("minute_start")
            ),
        )
    )


def _positions(deliveries: Mapping[str | int, DataFrame]) -> DataFrame:
    columns = "partition_id", "log_offset", "delivery_seq", "delivered_at", "sent_at"
    tagged = (
        rows.select(F.lit(source).alias("source"), *columns)
        for source, rows in deliveries.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def _deduplicate_deliveries(rows: DataFrame) -> DataFrame:
    return latest(rows, _MESSAGE_KEY, by=F.bitwise_not("delivery_seq"))


def log_position(partition_id: Column, log_offset: Column, sent_at: Column) -> Column:
    """Build a live partitioned stream's `arrival_seq` placeholder, replaced per micro-batch by `assign_arrival_seq`."""
    fields = F.lit(0), partition_id, log_offset, sent_at
    return F.struct(
        *(
            value.alias(name)
            for value, name in zip(fields, [*_MESSAGE_KEY, "sent_at"], strict=True)
        )
    )


def awaits_numbers(rows: DataFrame) -> bool:
    return "arrival_seq" in rows.columns and isinstance(
        rows.schema["arrival_seq"].dataType, StructType
    )


def align_stream_ordering(*streams: DataFrame) -> list[DataFrame]:
    """Prepare streams for a union. If any lacks sequence numbers, all are sequenced together; earlier ones win ties."""
    if not any(map(awaits_numbers, streams)):
        return list(streams)
    single_partition_position = log_position(
        F.lit(0), F.col("arrival_seq"), F.col("arrived_at")
    )
    positions = (
        F.col("arrival_seq") if awaits_numbers(rows) else single_partition_position
        for rows in streams
    )
    return [
        rows.withColumn(
            "arrival_seq", position.withField("source", F.lit(source_index))
        )
        for source_index, (rows, position) in enumerate(
            zip(streams, positions, strict=True)
        )
    ]


def assign_arrival_seq(batch: DataFrame, batch_id: int) -> DataFrame:
    """Replace each `log_position` with a sequence number in merged order, following all earlier micro-batches."""
    ordered = with_merged_order(
        checkpoint(batch.select("arrival_seq.*", F.struct("*").alias("row")))
    )
    arrival_seq = seq_in_batch(batch_id, F.col("arrival_seq"))
    return ordered.select(
        F.col("row").withField("arrival_seq", arrival_seq).alias("row")
    ).select("row.*")
