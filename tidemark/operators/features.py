"""The four features, defined once for batch and streaming.

Every feature is a ratio or a map of additive counters. Each event is itself a row of counters, so the same sums
aggregate events into windows, roll hours up into days and merge an incremental load into a stored table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.definitions import (
    AVG_DWELL_TIME,
    CATEGORY_AFFINITY,
    CLICK_RATE,
    DAY,
    ENGAGEMENT_RATE,
    HOUR,
    DEFAULT_SPEC,
    FeatureSpec,
    Windowing,
)
from tidemark.functions.arithmetic import safe_divide
from tidemark.functions.instants import period_number, add_seconds, utc_date
from tidemark.functions.payloads import aggregate_counts_to_json
from tidemark.functions.windows import event_window, window_ends
from tidemark.operators.joins import Lookup
from tidemark.operators.ordered import latest

EVENT_COLUMNS = ("user_id", "content_id", "event_type", "dwell_time_ms", "event_time")
RECORD_COLUMNS = (
    "entity_id",
    "feature_name",
    "computed_at",
    "value_double",
    "value_json",
)

USER_COUNTERS = ("events", "clicks", "dwell_ms")
CONTENT_COUNTERS = ("events", "views", "likes_shares")
COUNTERS = {"user": USER_COUNTERS, "content": CONTENT_COUNTERS}

# The numerator and denominator of each numeric feature. An event without a dwell time still counts as an event.
RATES = {
    "user": {CLICK_RATE: ("clicks", "events"), AVG_DWELL_TIME: ("dwell_ms", "events")},
    "content": {ENGAGEMENT_RATE: ("likes_shares", "views")},
}


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Drop events with a null `user_id` or `event_time`. Events without content still count towards user features."""
    return events.filter("user_id IS NOT NULL AND event_time IS NOT NULL")


def content_events(events: DataFrame) -> DataFrame:
    return events.filter("content_id IS NOT NULL")


def with_counters(events: DataFrame) -> DataFrame:
    """Add each event's contribution to every counter. Event types are case-insensitive but are not trimmed."""
    counter_exprs = {
        "events": "1",
        "clicks": "if(lower(event_type) = 'click', 1, 0)",
        "views": "if(lower(event_type) = 'view', 1, 0)",
        "likes_shares": "if(lower(event_type) IN ('like', 'share'), 1, 0)",
        "dwell_ms": "coalesce(dwell_time_ms, 0)",
    }
    return events.withColumns(
        {name: F.expr(expr) for name, expr in counter_exprs.items()}
    )


def sum_counters(
    counters: Iterable[str], weight: Column | None = None, suffix: str = ""
) -> list[Column]:
    """Return a sum aggregate for each counter, optionally weighting each row by `weight`."""
    return [
        F.sum(name if weight is None else F.col(name) * weight).alias(name + suffix)
        for name in counters
    ]


def rate_columns(kind: str, suffix: str = "") -> dict[str, Column]:
    """Return the numeric feature columns for an entity kind, derived from its counters."""
    return {
        name: safe_divide(numer + suffix, denom + suffix)
        for name, (numer, denom) in RATES[kind].items()
    }


def assign_windows(events: DataFrame, windowing: Windowing) -> DataFrame:
    """Return one row of counters for each event and each window containing it, identified by `window_end`."""
    event_counters = with_counters(events.filter(F.isnotnull(windowing.entity)))
    return event_counters.withColumn("window_end", event_window(windowing)["end"])


def aggregate_windows(
    windowed: DataFrame, windowing: Windowing, *extra_keys: str
) -> DataFrame:
    """Sum the counters from `assign_windows` by entity, window and any `extra_keys`."""
    return windowed.groupBy(windowing.entity, "window_end", *extra_keys).agg(
        *sum_counters(COUNTERS[windowing.kind])
    )


def window_counters(
    events: DataFrame, windowing: Windowing, *extra_keys: str
) -> DataFrame:
    """Aggregate counters by entity and window. Sliding windows are summed from panes to avoid duplicating events."""
    pane = replace(windowing, size_seconds=windowing.slide_seconds)
    pane_counters = aggregate_windows(assign_windows(events, pane), pane, *extra_keys)
    if pane == windowing:
        return pane_counters
    ends = window_ends(add_seconds("window_end", -pane.size_seconds), windowing)
    return aggregate_windows(
        pane_counters.withColumn("window_end", F.explode(F.array(*ends))),
        windowing,
        *extra_keys,
    )


def window_features(events: DataFrame, windowing: Windowing) -> DataFrame:
    """Compute the counters and numeric features for each entity's non-empty windows."""
    start = add_seconds("window_end", -windowing.size_seconds)
    return window_counters(events, windowing).withColumns(
        {"window_start": start, **rate_columns(windowing.kind)}
    )


def _to_feature_records(
    windows: DataFrame,
    entity: str,
    numeric_cols: Mapping[str, Column],
    json_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    def build_record(name: str, numeric_value: Column, json_value: Column) -> Column:
        values = numeric_value.cast("double").alias("value_double"), json_value.cast(
            "string"
        ).alias("value_json")
        return F.struct(
            F.lit(name).alias("feature_name"),
            F.col("window_end").alias("computed_at"),
            *values,
        )

    records = [
        build_record(name, value, F.lit(None)) for name, value in numeric_cols.items()
    ]
    records += [
        build_record(name, F.lit(None), value)
        for name, value in (json_cols or {}).items()
    ]
    return windows.select(F.col(entity).alias("entity_id"), F.inline(F.array(*records)))


def feature_records(
    user_category_counters: DataFrame, content_counters: DataFrame
) -> DataFrame:
    """Build a long-format table of all four features from windowed counters per user and category, and per item.

    A record's `computed_at` is the end of its window.
    """
    users = user_category_counters.groupBy("user_id", "window_end").agg(
        aggregate_counts_to_json("category", "events").alias("affinity"),
        *sum_counters(USER_COUNTERS),
    )
    user_records = _to_feature_records(
        users, "user_id", rate_columns("user"), {CATEGORY_AFFINITY: F.col("affinity")}
    )
    return user_records.unionByName(
        _to_feature_records(content_counters, "content_id", rate_columns("content"))
    )


def feature_history(
    events: DataFrame, categorised: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute all four features for every window, including late events. `categorised` is `events` with `category`."""
    return feature_records(
        window_counters(categorised, spec.user, "category"),
        window_counters(events, spec.content),
    )


def latest_numeric_records(
    events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the numeric features for each entity's latest window.

    That window is also the last window of every event in it, so an event's earlier windows can be skipped.
    """
    records = []
    for windowing in spec.windowings:
        event_counters = with_counters(events.filter(F.isnotnull(windowing.entity)))
        windowed = event_counters.withColumn(
            "window_end", window_ends("event_time", windowing)[-1]
        )
        latest_windows = latest(
            aggregate_windows(windowed, windowing), [windowing.entity], by="window_end"
        )
        records.append(
            _to_feature_records(
                latest_windows, windowing.entity, rate_columns(windowing.kind)
            )
        )
    return DataFrame.unionByName(*records)


def daily_rollup(hourly_counters: DataFrame) -> DataFrame:
    """Roll up counters per user, hour and category into daily features, recomputing rates from the daily totals."""
    hour_start = add_seconds("window_end", -HOUR)
    hour_bit = F.call_function(
        "shiftleft",
        F.lit(1),
        F.pmod(period_number(hour_start, HOUR), F.lit(24)).cast("int"),
    )
    per_category = hourly_counters.groupBy(
        "user_id", utc_date(hour_start).alias("event_date"), "category"
    ).agg(F.bit_or(hour_bit).alias("hours"), *sum_counters(USER_COUNTERS))
    daily = per_category.groupBy("user_id", "event_date").agg(
        F.bit_count(F.bit_or("hours")).cast("bigint").alias("active_hours"),
        aggregate_counts_to_json("category", "events").alias("affinity_json"),
        *sum_counters(USER_COUNTERS),
    )
    return daily.withColumns(rate_columns("user"))


def trailing_features(hourly: DataFrame, lookback_seconds: int = DAY) -> DataFrame:
    """Compute user features over a trailing time range, as of the end of each active hour.

    The window frame runs over hourly counters, so even the most active user contributes only one row per hour.
    """
    frame = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_seconds("window_end"))
        .rangeBetween(1 - lookback_seconds, 0)
    )
    totals = {name: F.sum(name).over(frame) for name in USER_COUNTERS}
    return hourly.withColumns(
        {**totals, "active_hours": F.count("*").over(frame)}
    ).withColumns(rate_columns("user"))


def _previous_windows(events: DataFrame, windowing: Windowing) -> Lookup:
    """Build a lookup of the previous window's features, keyed by entity and `window_end`.

    Only windows that are the first window of at least one event are included.
    """
    keys = [windowing.entity, "window_end"]
    is_first = F.bool_or(
        window_ends("event_time", windowing)[0] == F.col("window_end")
    ).alias("is_first")
    windows = (
        assign_windows(events, windowing)
        .groupBy(*keys)
        .agg(is_first, *sum_counters(COUNTERS[windowing.kind]))
    )
    window_spec = Window.partitionBy(windowing.entity).orderBy("window_end")
    feature_cols = {
        f"{windowing.kind}_window_end": F.col("window_end"),
        **rate_columns(windowing.kind),
    }
    previous = windows.withColumns(
        {name: F.lag(value).over(window_spec) for name, value in feature_cols.items()}
    )
    return Lookup(previous.filter("is_first").select(*keys, *feature_cols), *keys)


def with_point_in_time_features(events: DataFrame, *windowings: Windowing) -> DataFrame:
    """Add the features and `<kind>_window_end` of the latest window that ended at or before each event.

    The first window containing an event always exists, and the required window is the one before it. This replaces a
    range join with a lag over each entity's windows and an equi-join.
    """
    joined = events
    for windowing in windowings:
        keyed = joined.withColumn("window_end", window_ends("event_time", windowing)[0])
        joined = _previous_windows(events, windowing).join(
            keyed, "left", costly=joined is not events
        )
    return joined.drop("window_end")


def duplicate_event_impact(
    events: DataFrame, windowing: Windowing = DEFAULT_SPEC.user
) -> DataFrame:
    """Compare user features before and after deduplication, for windows that contain exact duplicate events."""
    distinct_events = events.groupBy(*EVENT_COLUMNS).agg(F.count("*").alias("copies"))
    windows = (
        assign_windows(distinct_events, windowing)
        .groupBy("user_id", "window_end")
        .agg(
            *sum_counters(USER_COUNTERS, weight=F.col("copies")),
            *sum_counters(USER_COUNTERS, suffix="_once"),
        )
    )
    deduplicated_rates = {
        f"{name}_once": value for name, value in rate_columns("user", "_once").items()
    }
    return windows.filter("events_once < events").withColumns(
        {**rate_columns("user"), **deduplicated_rates}
    )
