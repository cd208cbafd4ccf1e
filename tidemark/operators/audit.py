"""Data quality checks on the feature log: stale overwrites, redeliveries, invalid records and distribution drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.definitions import (
    AVG_DWELL_TIME,
    CLICK_RATE,
    ENGAGEMENT_RATE,
    FEATURE_NAMES,
    DEFAULT_SPEC,
    FeatureSpec,
)
from tidemark.functions import payloads
from tidemark.functions.arithmetic import is_finite
from tidemark.functions.instants import utc_date
from tidemark.operators.joins import Lookup
from tidemark.operators.ordered import Ordering, latest
from tidemark.operators.store import KEY, VALUE, has_valid_key, filter_valid_keys
from tidemark.session import checkpoint


def find_stale_records(records: DataFrame) -> DataFrame:
    """Find records that arrived after a newer window's record. `still_served` flags those the store still serves."""
    log = filter_valid_keys(records).select("arrival_seq", *KEY, "computed_at")
    history = Ordering.balanced(log, KEY, ["arrival_seq"]).before(
        log, newest_computed_at=(F.max, F.col("computed_at"))
    )
    served_seqs = (
        log.groupBy(*KEY).agg(F.max("arrival_seq").alias("last_seq")).select("last_seq")
    )
    return (
        history.filter("computed_at < newest_computed_at")
        .join(served_seqs, F.expr("arrival_seq = last_seq"), "left")
        .withColumn("still_served", F.isnotnull("last_seq"))
        .drop("last_seq")
    )


def latest_per_window(records: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate redeliveries and corrections, keeping the latest record for each entity, feature and window."""
    log = (
        filter_valid_keys(records)
        .filter("computed_at IS NOT NULL")
        .select(*KEY, *VALUE, "arrival_seq")
    )
    return latest(log, [*KEY, "computed_at"], **aggregates).drop("arrival_seq")


def delivery_history(records: DataFrame) -> DataFrame:
    """Return the latest record per window, with its delivery count and number of distinct values."""
    return latest_per_window(
        records,
        deliveries=F.count("*"),
        distinct_values=F.count_distinct(F.struct("value_double", "value_json")),
        first_seq=F.min("arrival_seq"),
        last_seq=F.max("arrival_seq"),
    )


def find_rule_violations(
    records: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Validate records against the feature definitions, returning one row per record and violated rule."""
    name = F.col("feature_name")
    value = F.col("value_double")
    counts = F.map_values(payloads.parse_entries(F.col("value_json")))
    min_count = F.array_min(
        F.transform(
            counts, lambda count: F.coalesce(payloads.integer_or_null(count), F.lit(0))
        )
    )
    is_valid_value = (
        F.when(name == CLICK_RATE, value.between(0, 1))
        .when(name == ENGAGEMENT_RATE, is_finite(value) & (value >= 0))
        .when(name == AVG_DWELL_TIME, is_finite(value))
        .otherwise(min_count > 0)
    )
    slide = F.when(name == ENGAGEMENT_RATE, spec.content.slide_seconds).otherwise(
        spec.user.slide_seconds
    )
    is_window_aligned = (
        F.unix_micros("computed_at") % (slide.cast("bigint") * 1_000_000) == 0
    )

    def check(condition: Column, rule: str) -> Column:
        return F.when(~condition.eqNullSafe(True), rule)

    fatal = F.coalesce(
        check(has_valid_key(), "missing_key"),
        check(name.isin(*FEATURE_NAMES), "unknown_feature"),
    )
    non_fatal = F.array(
        check(is_valid_value, "bad_value"),
        check(is_window_aligned, "bad_window"),
        F.when(F.expr("computed_at > arrived_at"), "early"),
    )
    checked = records.withColumn(
        "rules", F.when(fatal.isNull(), non_fatal).otherwise(F.array(fatal))
    )
    rule_results = checked.select(
        "arrival_seq", F.explode_outer("rules").alias("broken_rule"), *KEY
    )
    return rule_results.filter("broken_rule IS NOT NULL")


def daily_drift(records: DataFrame) -> DataFrame:
    """Compute the exact medians and Kolmogorov-Smirnov distance between each feature's values on consecutive days."""
    day_keys = ["feature_name", "feature_date"]
    stack_expr = "stack(2, value_date, 1, 0, value_date + 1, 0, 1) AS (feature_date, today, yesterday)"
    histogram = checkpoint(
        latest_per_window(records)
        .filter(is_finite("value_double"))
        .withColumn("value_date", utc_date("computed_at"))
        .selectExpr("feature_name", "value_double AS value", stack_expr)
        .groupBy(*day_keys, "value")
        .agg(F.sum("today").alias("today"), F.sum("yesterday").alias("yesterday"))
    )
    totals = histogram.groupBy(*day_keys).agg(
        F.sum("today").alias("value_count"), F.sum("yesterday").alias("previous_count")
    )
    comparable_days = Lookup(
        totals.filter("value_count > 0 AND previous_count > 0"), *day_keys
    )
    cumulative = Ordering.balanced(histogram, day_keys, ["value"]).through(
        histogram, today=(F.sum, F.col("today")), yesterday=(F.sum, F.col("yesterday"))
    )
    return (
        comparable_days.join(cumulative, spread_by="value")
        .groupBy(*day_keys, "value_count", "previous_count")
        .agg(
            F.expr("min(value) FILTER (WHERE 2 * today >= value_count)").alias(
                "median_value"
            ),
            F.expr("min(value) FILTER (WHERE 2 * yesterday >= previous_count)").alias(
                "previous_median"
            ),
            F.expr("max(abs(today / value_count - yesterday / previous_count))").alias(
                "distance"
            ),
        )
    )
