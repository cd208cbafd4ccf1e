"""Health metrics for the feature job, computed from the feature log and the job's own metric records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.definitions import (
    CATEGORY_AFFINITY,
    CLICK_RATE,
    DAY,
    ENGAGEMENT_RATE,
    FEATURE_NAMES,
    HOUR,
    DEFAULT_SPEC,
)
from tidemark.functions.arithmetic import floor_to_multiple
from tidemark.functions.display import age_label, format_name_list
from tidemark.functions.instants import period_start, whole_seconds_between
from tidemark.operators.features import sum_counters
from tidemark.operators.ingest import (
    ACCEPTED,
    METRIC_FIELDS,
    decode_features,
    decode_metrics,
    with_lag,
)
from tidemark.operators.ordered import Ordering, latest
from tidemark.operators.store import KEY, filter_valid_keys
from tidemark.session import checkpoint

# Maps each freshness column in the overview to the feature it tracks.
FRESHNESS_FEATURES = {
    "click_freshness": CLICK_RATE,
    "engagement_freshness": ENGAGEMENT_RATE,
    "affinity_freshness": CATEGORY_AFFINITY,
}

MESSAGE_STATS_SCHEMA = (
    "arrival_hour timestamp, feature_updates bigint, metric_records bigint, invalid_messages bigint,"
    " last_record struct<arrival_seq:bigint,late_events_dropped:bigint,lag_seconds:double>, max_lag_seconds double"
)
REFRESH_SECONDS = 2
REFRESH_SCHEMA = (
    "refreshed_at timestamp, feature_updates bigint, active_entities bigint,"
    " names struct<count:int,listed:array<string>>,"
    " last_record struct<arrival_seq:bigint,late_events_dropped:bigint,lag_seconds:double>,"
    + ",".join(f" {name} timestamp" for name in FRESHNESS_FEATURES.values())
)
MESSAGE_COUNTS = ("feature_updates", "metric_records", "invalid_messages")


def last_arrival(*logs: DataFrame) -> Column:
    """Return the latest `arrived_at` across the logs, used as a reproducible "now" for reports on stored data."""
    return F.greatest(
        F.lit(None), *(log.agg(F.max("arrived_at")).scalar() for log in logs)
    )


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return one row with the latest metric record and its watermark lag, or zeros if there are no records."""
    return with_lag(latest(metrics.select("arrival_seq", *METRIC_FIELDS), [])).drop(
        "arrival_seq"
    )


def overview(
    feature_messages: DataFrame, metric_messages: DataFrame, now: Column | None = None
) -> DataFrame:
    """Return one row with the store size, feature freshness, late event count and watermark lag.

    Ages are relative to `now`, which defaults to the latest arrival in either log.
    """
    records = decode_features(feature_messages)
    metrics = decode_metrics(metric_messages)
    now = last_arrival(feature_messages, metric_messages) if now is None else now
    key_stats = checkpoint(
        records.groupBy(*KEY).agg(
            F.count("*").alias("updates"), F.max("arrived_at").alias("last")
        )
    )
    feature_stats = key_stats.groupBy("feature_name").agg(
        F.sum("updates").alias("updates"), F.max("last").alias("last")
    )
    store_stats = feature_stats.agg(
        F.zeroifnull(F.sum("updates")).alias("feature_updates"),
        F.count("*").alias("feature_types"),
        format_name_list(F.collect_list("feature_name")).alias("feature_names"),
        *(
            F.max(F.when(F.col("feature_name") == name, F.col("last"))).alias(name)
            for name in FEATURE_NAMES
        ),
    )
    job_metrics = (
        latest_metrics(metrics)
        .select(F.struct("late_events_dropped", "lag_seconds"))
        .scalar()
    )
    return store_stats.withColumns({"now": now, "job": job_metrics}).select(
        "feature_updates",
        key_stats.agg(F.count_distinct("entity_id")).scalar().alias("active_entities"),
        "feature_types",
        "feature_names",
        *(
            age_label(whole_seconds_between(name, "now")).alias(column)
            for column, name in FRESHNESS_FEATURES.items()
        ),
        "job.*",
    )


def refresh_totals(
    previous: DataFrame,
    features: DataFrame,
    metrics: DataFrame,
    new_entities: DataFrame,
) -> DataFrame:
    """Compute running totals (`REFRESH_SCHEMA`) at the `previous` refresh, if any, and each later one with new data.

    `features` and `metrics` are inspected messages, and `new_entities` holds entities not seen before. All three need
    a `clock` column. The inputs are first aggregated to one row per refresh.
    """
    previous = checkpoint(previous)
    next_refresh = F.timestamp_micros(
        -floor_to_multiple(-F.unix_micros("clock"), REFRESH_SECONDS * 1_000_000)
    )
    refreshed_at = F.greatest(
        next_refresh, previous.agg(F.max("refreshed_at")).scalar()
    )
    features, metrics, new_entities = (
        df.withColumn("refreshed_at", refreshed_at)
        for df in (features, metrics, new_entities)
    )
    is_valid = F.col("outcome") == ACCEPTED

    feature_names = features.filter(is_valid).select("refreshed_at", "feature_name")
    cumulative_names = F.collect_list("feature_name").over(
        Window.orderBy("refreshed_at")
    )
    valid_name = F.when(is_valid, F.col("feature_name"))
    freshness_cols = {
        name: F.when(valid_name == name, F.col("arrived_at"))
        for name in FRESHNESS_FEATURES.values()
    }
    last_record = F.when(
        is_valid, F.struct("arrival_seq", "late_events_dropped", "lag_seconds")
    )
    increments = (
        previous,
        features.withColumns(freshness_cols).select(
            "refreshed_at",
            is_valid.cast("int").alias("feature_updates"),
            *freshness_cols,
        ),
        with_lag(metrics).select("refreshed_at", last_record.alias("last_record")),
        new_entities.select("refreshed_at", F.lit(1).alias("active_entities")),
        feature_names.union(previous.select("refreshed_at", F.explode("names.listed")))
        .groupBy("feature_name")
        .agg(F.min("refreshed_at").alias("refreshed_at"))
        .withColumn("listed", cumulative_names)
        .selectExpr("refreshed_at", "struct(size(listed) AS count, listed) AS names"),
    )
    agg_funcs = dict.fromkeys(["feature_updates", "active_entities"], F.sum)
    agg_funcs |= dict.fromkeys(["names", "last_record", *freshness_cols], F.max)
    grouped = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), increments)
        .fillna(0)
        .groupBy("refreshed_at")
    )
    per_refresh = checkpoint(
        grouped.agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )
    )
    running_aggs = {
        name: (agg_func, F.col(name)) for name, agg_func in agg_funcs.items()
    }
    return Ordering.calendar("refreshed_at", DAY).through(per_refresh, **running_aggs)


def format_overview(totals: DataFrame, now: Column | str = "refreshed_at") -> DataFrame:
    """Format the output of `refresh_totals` with the columns of `overview`."""
    return totals.select(
        "refreshed_at",
        "feature_updates",
        "active_entities",
        F.zeroifnull("names.count").cast("bigint").alias("feature_types"),
        format_name_list(F.col("names.listed")).alias("feature_names"),
        *(
            age_label(whole_seconds_between(name, now)).alias(column)
            for column, name in FRESHNESS_FEATURES.items()
        ),
        F.zeroifnull("last_record.late_events_dropped").alias("late_events_dropped"),
        "last_record.lag_seconds",
    )


def compute_freshness(records: DataFrame, now: Column | None = None) -> DataFrame:
    """Compute each feature's age at `now` (default: the latest arrival), overall and for its stalest entity."""
    now = last_arrival(records) if now is None else now
    per_entity = (
        filter_valid_keys(records)
        .groupBy(*KEY)
        .agg(F.max("arrived_at").alias("last"))
        .drop("entity_id")
    )
    expected_features = records.sparkSession.range(1).select(
        F.explode(F.lit(list(FEATURE_NAMES))).alias("feature_name")
    )
    age = whole_seconds_between("last_arrived_at", "now")
    return (
        per_entity.unionByName(expected_features, allowMissingColumns=True)
        .groupBy("feature_name")
        .agg(
            F.max("last").alias("last_arrived_at"),
            F.min("last").alias("stalest"),
            F.count("last").alias("entities"),
        )
        .withColumn("now", now)
        .select(
            "feature_name",
            "last_arrived_at",
            age.alias("age_seconds"),
            age_label(age).alias("age_label"),
            "entities",
            whole_seconds_between("stalest", "now").alias("stalest_age_seconds"),
        )
    )


def store_growth(records: DataFrame) -> DataFrame:
    """Compute exact cumulative store statistics per hour, counting each item in the hour it first appears."""
    hour = period_start("arrived_at", HOUR).alias("arrival_hour")
    key_updates = checkpoint(
        filter_valid_keys(records)
        .groupBy(*KEY, hour)
        .agg(F.count("*").alias("updates"))
    )
    increments = key_updates.groupBy("arrival_hour").agg(
        F.sum("updates").alias("updates"),
        F.count_distinct("entity_id").alias("updated_entities"),
    )

    distinct_keys = {
        "total_entities": ["entity_id"],
        "total_keys": KEY,
        "total_feature_types": ["feature_name"],
    }
    for total_col, columns in distinct_keys.items():
        first_seen = key_updates.groupBy(*columns).agg(
            F.min("arrival_hour").alias("arrival_hour")
        )
        increments = increments.unionByName(
            first_seen.select("arrival_hour", F.lit(1).alias(total_col)),
            allowMissingColumns=True,
        )
    hourly_counts = (
        increments.fillna(0)
        .groupBy("arrival_hour")
        .agg(
            *sum_counters(["updates", "updated_entities"]),
            F.sum("updates").alias("total_updates"),
            *sum_counters(distinct_keys),
        )
    )
    running_aggs = {
        total_col: (F.sum, F.col(total_col))
        for total_col in ("total_updates", *distinct_keys)
    }
    return Ordering.calendar("arrival_hour").through(
        checkpoint(hourly_counts), **running_aggs
    )


def _split_into_runs(metrics: DataFrame, field: str, start_condition: str) -> DataFrame:
    """Group the distinct readings of one metric into consecutive runs, ordered by wall-clock time."""
    readings = checkpoint(
        metrics.filter("wall_clock_time > 0")
        .select("wall_clock_time", field)
        .distinct()
    )
    return (
        Ordering.balanced(readings, [], readings.columns)
        .with_runs(readings, F.expr(start_condition))
        .groupBy("run_number")
        .agg(
            F.min("wall_clock_time").alias("started_ms"),
            F.max("wall_clock_time").alias("ended_ms"),
            F.max(field).alias(field),
            F.count("*").alias("records"),
            F.expr(
                "max(wall_clock_time - previous.wall_clock_time) FILTER (WHERE starts_run)"
            ).alias("gap_ms"),
        )
    )


def watermark_stalls(
    metrics: DataFrame, min_seconds: int = DEFAULT_SPEC.delay_seconds
) -> DataFrame:
    """Find periods of at least `min_seconds` in which the watermark was unchanged, so no window could close."""
    watermark_changed = "current_watermark != previous.current_watermark"
    runs = _split_into_runs(
        metrics.filter("current_watermark > 0"), "current_watermark", watermark_changed
    )
    return runs.filter(F.expr("ended_ms - started_ms") >= min_seconds * 1000).drop(
        "run_number", "gap_ms"
    )


def counter_runs(metrics: DataFrame) -> DataFrame:
    """Detect job runs from late counter resets, with the cumulative late count and the downtime before each run."""
    counter_reset = "late_events_dropped < previous.late_events_dropped"
    runs = checkpoint(
        _split_into_runs(
            metrics.filter("late_events_dropped >= 0"),
            "late_events_dropped",
            counter_reset,
        )
    )
    return (
        Ordering.balanced(runs, [], ["run_number"])
        .through(
            runs, late_total=(F.sum, F.col("late_events_dropped").cast("decimal(28,0)"))
        )
        .withColumn("late_total", F.col("late_total").try_cast("bigint"))
        .withColumnsRenamed(
            {"late_events_dropped": "late_events", "gap_ms": "downtime_ms"}
        )
        .select(
            "run_number",
            "started_ms",
            "ended_ms",
            "records",
            "late_events",
            "late_total",
            "downtime_ms",
        )
    )


def message_stats(
    inspected_features: DataFrame, inspected_metrics: DataFrame
) -> DataFrame:
    """Return each message's contribution to the hourly health stats: counts to sum and values to take the max of."""
    is_valid = F.col("outcome") == ACCEPTED
    hour = period_start("arrived_at", HOUR).alias("arrival_hour")
    common_cols = "arrival_seq", hour, (~is_valid).cast("int").alias("invalid_messages")
    features = inspected_features.select(
        *common_cols, is_valid.cast("int").alias("feature_updates")
    )
    metrics = with_lag(inspected_metrics).select(
        *common_cols,
        is_valid.cast("int").alias("metric_records"),
        F.when(
            is_valid, F.struct("arrival_seq", "late_events_dropped", "lag_seconds")
        ).alias("last_record"),
        F.col("lag_seconds").alias("max_lag_seconds"),
    )
    return features.unionByName(metrics, allowMissingColumns=True).fillna(
        0, list(MESSAGE_COUNTS)
    )


def hourly_health(hourly_stats: DataFrame) -> DataFrame:
    """Flatten aggregated message stats into throughput, late event count and lag columns."""
    return hourly_stats.selectExpr(
        "arrival_hour",
        *MESSAGE_COUNTS,
        "last_record.late_events_dropped",
        "last_record.lag_seconds AS last_lag_seconds",
        "max_lag_seconds",
    )
