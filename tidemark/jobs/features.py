"""Batch jobs that compute features from stored events. Each writes a table and returns it."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.definitions import DEFAULT_SPEC, FeatureSpec
from tidemark.functions.instants import is_on_utc_date, utc_midnight
from tidemark.jobs.calendar import get_arrival_dates
from tidemark.operators import features, skew
from tidemark.operators.catalogue import with_category_on_arrival
from tidemark.operators.ingest import ACCEPTED, inspect_events
from tidemark.operators.lateness import QUARANTINE_SCHEMA
from tidemark.sources.outputs import Split, VersionedTable
from tidemark.sources.tables import RECORD_SCHEMA

log = logging.getLogger(__name__)


def recompute_user_features(
    messages: DataFrame, output_path: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Recompute user features from the full raw history and overwrite `output_path`.

    Messages with an unparseable timestamp are skipped, because arrival time is not a valid proxy for event time
    during a recomputation.
    """
    feature_fields = "events bigint, click_rate double, avg_dwell_time double"
    schema = f"user_id string, window_start timestamp, window_end timestamp, {feature_fields}"
    table = VersionedTable(messages.sparkSession, output_path, schema)
    observation = Observation()
    is_usable = F.expr(f"outcome = '{ACCEPTED}' AND NOT time_is_fallback")
    count_exprs = F.count_if(is_usable).alias("usable"), F.count("*").alias("all")
    inspected = inspect_events(messages).observe(observation, *count_exprs)
    table.replace(features.window_features(inspected.filter(is_usable), spec.user))
    result = table.read()
    # Spark drops the observation when it prunes an empty branch of the plan.
    metrics = (
        {"usable": 0, "all": messages.count()} if result.isEmpty() else observation.get
    )
    log.info("read %(usable)d usable events from %(all)d messages", metrics)
    return result


def feature_history_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, path, RECORD_SCHEMA, Split.by_date("feature_date", "computed_at")
    )


def backfill(
    events: DataFrame,
    changelog: DataFrame,
    output_path: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Backfill all four features, including late events, for the full history or the inclusive range `dates`.

    Windows are partitioned by end date, so each date also needs the trailing events of the previous day. Always pass
    the full history; only the events required for the range are read. Without `dates`, the input is rejected unless
    it covers all existing partitions.
    """
    events = features.filter_valid_events(events)
    table = feature_history_table(events.sparkSession, output_path)
    days, in_range = None, F.lit(True)
    if dates:
        if not (
            days := [
                dates[0] + timedelta(days=offset)
                for offset in range((dates[1] - dates[0]).days + 1)
            ]
        ):
            raise ValueError("the last date lies before the first")
        start = utc_midnight(days[0])
        end = utc_midnight(days[-1]) + timedelta(days=1)
        lookback = timedelta(
            seconds=max(windowing.size_seconds for windowing in spec.windowings)
        )
        events = events.filter(
            (F.col("event_time") >= start - lookback) & (F.col("event_time") < end)
        )
        in_range = (F.col("computed_at") >= start) & (F.col("computed_at") < end)
    history = features.feature_history(
        events, with_category_on_arrival(events, changelog), spec
    )
    table.replace_parts(history.filter(in_range), days)
    return table.read()


def write_affinity_maps(
    events: DataFrame,
    changelog: DataFrame,
    output_path: str,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Overwrite `output_path` with one `affinity` map of category to event count per user and window."""
    categorised = with_category_on_arrival(
        features.filter_valid_events(events), changelog
    )
    counts = features.window_counters(categorised, spec.user, "category")
    affinity = F.map_from_entries(F.collect_list(F.struct("category", "events"))).alias(
        "affinity"
    )
    schema = "user_id string, window_end timestamp, affinity map<string,bigint>"
    table = VersionedTable(events.sparkSession, output_path, schema)
    table.replace(counts.groupBy("user_id", "window_end").agg(affinity))
    return table.read()


def correct_late_windows(
    events: DataFrame,
    changelog: DataFrame,
    output_path: str,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write dropped late events to `output_path/quarantine` and recomputed windows to `output_path/corrections`."""
    spark = events.sparkSession
    events = features.filter_valid_events(events)
    quarantine = VersionedTable(spark, f"{output_path}/quarantine", QUARANTINE_SCHEMA)
    quarantine.replace(skew.missed_events(events, spec))
    corrections = VersionedTable(spark, f"{output_path}/corrections", RECORD_SCHEMA)
    corrections.replace(
        skew.corrected_records(events, changelog, quarantine.read(), spec)
    )
    return corrections.read()


def user_counter_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of per-user window counters.

    It stores counters rather than rates so that late events can be merged incrementally. The `loads` metadata entry
    lists the dates already applied.
    """
    schema = (
        "user_id string, window_end timestamp, events bigint, clicks bigint, dwell_ms bigint,"
        " first_load date, last_load date, loads bigint"
    )
    return VersionedTable(
        spark, path, schema, Split.by_date("window_date", "window_end")
    )


def apply_daily_load(
    table: VersionedTable,
    events: DataFrame,
    day: date,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> None:
    """Merge the events that arrived on `day` into a `user_counter_table`. No-op if that day is already loaded."""
    loaded_dates = table.note().get("loads", [])
    if day.isoformat() in loaded_dates:
        return

    def merge_counters(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "window_end").agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            *features.sum_counters([*features.USER_COUNTERS, "loads"]),
        )

    counters = features.window_counters(
        events.filter(is_on_utc_date(F.col("arrived_at"), day)), spec.user
    )
    updates = counters.withColumns(
        {"first_load": F.lit(day), "last_load": F.lit(day), "loads": F.lit(1)}
    )
    table.merge(updates, merge_counters, loads=[*loaded_dates, day.isoformat()])


def load_user_features(
    events: DataFrame,
    output_path: str,
    through: date | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Incrementally load user features into `output_path` by arrival date, resuming after the last loaded date.

    Each date is loaded only once. If events are still arriving, pass the last complete date as `through`.
    """
    events = features.filter_valid_events(events)
    table = user_counter_table(events.sparkSession, output_path)
    for day in get_arrival_dates(
        events, after=max(table.note().get("loads", []), default=None), through=through
    ):
        apply_daily_load(table, events, day, spec)
    return table.read().withColumns(features.rate_columns("user"))
