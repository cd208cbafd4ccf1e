"""Approximate aggregations that use fixed-size, mergeable sketches to avoid large shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.definitions import DAY, HOUR, DEFAULT_SPEC, Windowing
from tidemark.functions.arithmetic import is_finite
from tidemark.functions.instants import period_start, add_seconds
from tidemark.operators.features import assign_windows
from tidemark.operators.ordered import Ordering
from tidemark.operators.store import current_values, filter_valid_keys
from tidemark.session import checkpoint

# 2**14 HyperLogLog registers give a standard error of about 0.8%; low cardinalities are almost exact.
DISTINCT_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# A frequent-items sketch of this size has a count error below 0.1% of the rows.
TRACKED_KEYS = 4000
# Table-wide sketches are first merged in this many groups, so no single task receives a sketch from every other task.
MERGE_GROUPS = 256

DELAY_PERCENTILES = (50, 90, 95, 99)


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings, which are valid ids.
    return F.hll_sketch_agg(F.xxhash64(column), DISTINCT_SKETCH_BITS)


def _merge_sketches(column: str) -> Column:
    # Merging zero sketches gives an empty one with Spark's default lgConfigK. Allow it; no precision is lost.
    return F.hll_union_agg(column, allowDifferentLgConfigK=True)


def active_entities(records: DataFrame) -> DataFrame:
    """Estimate the trailing 24-hour and cumulative counts of distinct updated entities per arrival hour."""
    hourly = checkpoint(
        filter_valid_keys(records)
        .groupBy(period_start("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("updates"),
            _distinct_sketch("entity_id").alias("entities"),
        )
    )
    cumulative = Ordering.calendar("arrival_hour").through(
        hourly, ever=(_merge_sketches, F.col("entities"))
    )
    is_current_hour = F.col("ahead") == 0
    return (
        cumulative.withColumn("ever", F.hll_sketch_estimate("ever"))
        .withColumn("ahead", F.explode(F.lit(list(range(0, DAY, HOUR)))))
        .groupBy(add_seconds("arrival_hour", F.col("ahead")).alias("arrival_hour"))
        .agg(
            F.max(F.when(is_current_hour, F.col("updates"))).alias("updates"),
            F.hll_sketch_estimate(_merge_sketches("entities")).alias("entities_24h"),
            F.max(F.when(is_current_hour, F.col("ever"))).alias("entities_ever"),
        )
        .filter("updates IS NOT NULL")
    )


def content_audience(
    events: DataFrame, windowing: Windowing = DEFAULT_SPEC.content
) -> DataFrame:
    """Estimate the number of distinct users per content item and window."""
    return (
        assign_windows(events, windowing)
        .groupBy("content_id", "window_end")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_estimate(_distinct_sketch("user_id")).alias("users"),
        )
    )


def arrival_delays(events: DataFrame) -> DataFrame:
    """Summarise event delays per arrival hour: exact counts and maximum, and approximate percentiles."""
    delay_ms = F.unix_millis("arrived_at") - F.unix_millis("event_time")
    hourly = events.groupBy(period_start("arrived_at", HOUR).alias("arrival_hour")).agg(
        F.count("*").alias("events"),
        F.count_if(delay_ms > 30_000).alias("over_30s"),
        F.max(delay_ms).alias("max_ms"),
        F.percentile_approx(
            delay_ms, [pct / 100 for pct in DELAY_PERCENTILES], QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    estimates = {
        f"p{pct}_ms": F.col("estimates")[index]
        for index, pct in enumerate(DELAY_PERCENTILES)
    }
    return hourly.withColumns(estimates).drop("estimates")


def served_percentiles(records: DataFrame) -> DataFrame:
    """Estimate the 1st to 99th percentiles of each numeric feature's current values in the store."""
    estimates = F.percentile_approx(
        "value_double", [pct / 100 for pct in range(1, 100)], QUANTILE_ACCURACY
    )
    return (
        current_values(
            records.select("entity_id", "feature_name", "arrival_seq", "value_double")
        )
        .filter(is_finite("value_double"))
        .groupBy("feature_name")
        .agg(F.count("*").alias("entities"), estimates.alias("estimates"))
        .select(
            "feature_name",
            "entities",
            F.posexplode("estimates").alias("index", "estimate"),
        )
        .selectExpr("feature_name", "index + 1 AS pct", "entities", "estimate")
    )


def hot_keys(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the users and items with at least `min_share` of all events, in one pass and without shuffling events.

    The threshold is lowered by 25% so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    capacity = max(TRACKED_KEYS, round(40 / min_share))
    keys = events.selectExpr(
        f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
        "stack(2, 'user', user_id, 'content', content_id) AS (key_kind, entity_id)",
    )
    return (
        keys.groupBy("key_kind", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(entity_id, {capacity})").alias("sketch"),
            F.count("*").alias("events"),
        )
        .groupBy("key_kind")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
            F.sum("events").alias("total_events"),
        )
        .selectExpr(
            "key_kind",
            f"inline(approx_top_k_estimate(sketch, {round(2 / threshold)})) AS (entity_id, estimated_events)",
            "total_events",
        )
        .filter(
            F.isnotnull("entity_id")
            & (F.col("estimated_events") >= F.col("total_events") * threshold)
        )
    )
