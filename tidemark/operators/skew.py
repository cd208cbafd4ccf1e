"""Measure the skew between batch feature values, which include late events, and streamed values, which exclude them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.definitions import DEFAULT_SPEC, FeatureSpec, Windowing
from tidemark.functions.instants import utc_date
from tidemark.operators.catalogue import with_category_on_arrival
from tidemark.operators.features import (
    COUNTERS,
    aggregate_windows,
    feature_records,
    assign_windows,
    rate_columns,
    sum_counters,
)
from tidemark.operators.joins import Lookup
from tidemark.operators.lateness import (
    assign_windows_with_closings,
    quarantine_rows,
    window_closings,
)


def on_time_records(
    events: DataFrame, changelog: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the records that the streaming job would publish: closed windows only, excluding late events."""
    closings = window_closings(events, spec)

    def aggregate_on_time(
        df: DataFrame, windowing: Windowing, *extra_keys: str
    ) -> DataFrame:
        on_time = assign_windows_with_closings(df, windowing, closings).filter(
            "arrival_seq < closing_seq"
        )
        return aggregate_windows(on_time, windowing, *extra_keys)

    enriched = with_category_on_arrival(events, changelog)
    return feature_records(
        aggregate_on_time(enriched, spec.user, "category"),
        aggregate_on_time(events, spec.content),
    )


def paired_counters(
    events: DataFrame, windowing: Windowing, closings: Lookup
) -> DataFrame:
    """Sum each window's counters over all events and, with the suffix `_streamed`, over on-time events only."""
    counters = COUNTERS[windowing.kind]
    return (
        assign_windows_with_closings(events, windowing, closings)
        .groupBy(windowing.entity, "window_end")
        .agg(
            *sum_counters(counters),
            *sum_counters(
                counters, weight=F.expr("int(NOT missed)"), suffix="_streamed"
            ),
        )
    )


def paired_values(events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Compare batch and streamed numeric features per window. The streamed value is null if all events were late."""
    closings = window_closings(events, spec)

    def build_pairs(windowing: Windowing) -> DataFrame:
        streamed_rates = rate_columns(windowing.kind, "_streamed")
        feature_structs = [
            F.struct(
                F.lit(name).alias("feature_name"),
                value.alias("batch_value"),
                F.when(F.col("events_streamed") > 0, streamed_rates[name]).alias(
                    "streamed_value"
                ),
            )
            for name, value in rate_columns(windowing.kind).items()
        ]
        return paired_counters(events, windowing, closings).select(
            F.col(windowing.entity).alias("entity_id"),
            "window_end",
            F.expr("events - events_streamed").alias("missed_events"),
            F.inline(F.array(*feature_structs)),
        )

    pairs = build_pairs(spec.user).unionByName(build_pairs(spec.content))
    return pairs.withColumn("difference", F.expr("streamed_value - batch_value"))


def daily_skew(pairs: DataFrame) -> DataFrame:
    """Summarise `paired_values` by feature and day."""
    abs_diff = F.abs("difference")
    return pairs.groupBy(
        "feature_name", utc_date("window_end").alias("window_date")
    ).agg(
        F.count("*").alias("windows"),
        F.count_if(abs_diff.isNull()).alias("lost_windows"),
        F.count_if(abs_diff > 0).alias("changed_windows"),
        F.avg(abs_diff).alias("mean_abs_difference"),
        F.max(abs_diff).alias("max_abs_difference"),
    )


def missed_events(events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one quarantine row per event and window where the window closed before the event arrived."""
    closings = window_closings(events, spec)
    user_quarantine, content_quarantine = (
        quarantine_rows(
            assign_windows_with_closings(events, windowing, closings).filter("missed"),
            windowing,
        )
        for windowing in spec.windowings
    )
    return user_quarantine.unionByName(content_quarantine)


def corrected_records(
    events: DataFrame,
    changelog: DataFrame,
    quarantine: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Recompute only the windows listed in `quarantine`, using both on-time and late events."""

    def filter_affected_windows(df: DataFrame, windowing: Windowing) -> DataFrame:
        quarantined = quarantine.filter(F.col("window_kind") == windowing.kind)
        affected_windows = quarantined.select(
            F.col("entity_id").alias(windowing.entity), "window_end"
        ).distinct()
        return Lookup(affected_windows, *affected_windows.columns).join(
            assign_windows(df, windowing), "left_semi"
        )

    users = with_category_on_arrival(
        filter_affected_windows(events, spec.user), changelog, costly=True
    )
    contents = filter_affected_windows(events, spec.content)
    return feature_records(
        aggregate_windows(users, spec.user, "category"),
        aggregate_windows(contents, spec.content),
    )
