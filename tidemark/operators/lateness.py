"""Reconstruct a streaming job's watermark from stored events, and find which events were too late for which windows.

The stream has one global watermark, updated on every event. `with_max_event_time` recovers its exact value at each
event, which requires sorting the events. `window_closings` only finds the event that closed each window, which needs
just an aggregation and is enough to identify the events that missed that window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.definitions import (
    HOUR,
    METRICS_INTERVAL_MS,
    MINUTE,
    DEFAULT_SPEC,
    FeatureSpec,
    Windowing,
)
from tidemark.functions.instants import truncate_to_millis, period_start, add_seconds
from tidemark.functions.windows import is_window_closed, is_late, watermark, window_ends
from tidemark.operators.balance import single_partition_if_small
from tidemark.operators.features import assign_windows
from tidemark.operators.joins import Lookup
from tidemark.operators.ordered import Ordering
from tidemark.operators.throttle import throttle
from tidemark.session import checkpoint

CANDIDATE_DELAYS = (0, 30, 90, 300, 3600)

QUARANTINE_SCHEMA = (
    "arrival_seq bigint, window_kind string, window_end timestamp, entity_id string,"
    " event_type string, dwell_time_ms int, event_time timestamp"
)


def arrival_order(events: DataFrame) -> Ordering:
    return Ordering.balanced(events, [], ["arrival_seq"])


def with_max_event_time(
    events: DataFrame,
    initial_max_ms: int | None = None,
    ordering: Ordering | None = None,
) -> DataFrame:
    """Add `frontier_ms`, the max event time of earlier arrivals; `initial_max_ms` covers those before `events`.

    Also add `clock`, the running max of `arrived_at` truncated to milliseconds, so it never decreases.
    """
    running_aggs = {
        "frontier_ms": (F.max, F.unix_millis("event_time")),
        "clock": (F.max, F.col("arrived_at")),
    }
    annotated_events = (ordering or arrival_order(events)).before(
        events, **running_aggs
    )
    max_event_ms = F.greatest("frontier_ms", F.lit(initial_max_ms).cast("bigint"))
    return annotated_events.withColumns(
        {
            "frontier_ms": max_event_ms,
            "clock": truncate_to_millis(F.greatest("clock", "arrived_at")),
        }
    )


def _count_missed_windows(
    windowing: Windowing, max_event_ms: Column, delay_seconds: int
) -> Column:
    """Count how many of an event's windows were already closed when it arrived."""
    closed_count = sum(
        is_window_closed(end, max_event_ms, delay_seconds).cast("int")
        for end in window_ends("event_time", windowing)
    )
    return F.when(F.isnotnull(windowing.entity), closed_count).otherwise(0)


def event_watermarks(events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the watermark at each event, whether the event was late, and whether its user window had closed."""
    max_event_ms = F.col("frontier_ms")
    return with_max_event_time(events).select(
        "arrival_seq",
        F.unix_millis("event_time").alias("event_ms"),
        watermark(max_event_ms, spec.delay_seconds).alias("watermark_ms"),
        is_late("event_time", max_event_ms, spec.delay_seconds).alias("is_late"),
        (_count_missed_windows(spec.user, max_event_ms, spec.delay_seconds) > 0).alias(
            "misses_hour"
        ),
    )


def late_counts_by_minute(
    events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count late events per arrival minute, alongside the much smaller number actually dropped from a window."""
    max_event_ms = F.col("frontier_ms")
    minute_counts = (
        with_max_event_time(events)
        .groupBy(period_start("arrived_at", MINUTE).alias("arrival_minute"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_late("event_time", max_event_ms, spec.delay_seconds)).alias(
                "late_events"
            ),
            F.sum(
                _count_missed_windows(spec.user, max_event_ms, spec.delay_seconds)
            ).alias("hour_drops"),
            F.sum(
                _count_missed_windows(spec.content, max_event_ms, spec.delay_seconds)
            ).alias("sliding_drops"),
        )
    )
    return Ordering.calendar("arrival_minute").through(
        checkpoint(minute_counts), late_total=(F.sum, F.col("late_events"))
    )


def metric_records(
    annotated_events: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    interval_ms: int = METRICS_INTERVAL_MS,
    initial_late_count: int = 0,
    last_record_ms: int | None = None,
    event_count: int | None = None,
) -> DataFrame:
    """Build metric records (cumulative late count, watermark, wall clock) from the output of `with_max_event_time`.

    An event emits a record if it arrives at least `interval_ms` after the previous record, using `arrived_at` as the
    wall clock. `initial_late_count` and `last_record_ms` carry over state from earlier events.
    """
    late_flag = is_late("event_time", F.col("frontier_ms"), spec.delay_seconds).cast(
        "int"
    )
    # Only an event that advances the clock can emit a record, so keep just the first event and late count per millisecond.
    ticks = checkpoint(
        single_partition_if_small(annotated_events, event_count)
        .groupBy("clock", F.unix_millis("clock").alias("tick"))
        .agg(
            F.min("arrival_seq").alias("arrival_seq"),
            F.min_by("frontier_ms", "arrival_seq").alias("frontier_ms"),
            F.min_by(late_flag, "arrival_seq").alias("first_is_late"),
            F.sum(late_flag).alias("late"),
        )
    )
    ticks = single_partition_if_small(ticks, event_count)
    eligible_ticks = (
        ticks
        if last_record_ms is None
        else ticks.filter(F.col("tick") >= last_record_ms + interval_ms)
    )
    running_counts = Ordering.calendar("clock", HOUR).before(
        ticks, late=(F.sum, F.col("late"))
    )
    return running_counts.join(
        throttle(eligible_ticks, interval_ms), "tick", "left_semi"
    ).select(
        "arrival_seq",
        (F.zeroifnull("late") + F.col("first_is_late") + initial_late_count).alias(
            "late_events_dropped"
        ),
        watermark(F.col("frontier_ms"), spec.delay_seconds).alias("current_watermark"),
        F.col("tick").alias("wall_clock_time"),
    )


def find_fast_clocks(events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Find users whose future-dated events advanced the watermark, and count the late and dropped events that followed.

    A leader is an event that advances the max event time; its followers are all events up to the next leader.
    """
    event_ms = F.unix_millis("event_time")
    leader_candidate = F.struct(
        event_ms.alias("event_ms"),
        F.bitwise_not("arrival_seq").alias("earliest_wins"),
        F.when(event_ms > F.unix_millis("arrived_at"), F.col("user_id")).alias(
            "fast_user"
        ),
        (event_ms - F.unix_millis("arrived_at")).alias("ahead_ms"),
    )
    events_with_leader = arrival_order(events).through(
        events, leader=(F.max, leader_candidate)
    )
    max_event_ms = F.col("leader.event_ms")
    first_window_end = window_ends("event_time", spec.user)[0]
    return (
        events_with_leader.filter("leader.fast_user IS NOT NULL")
        .groupBy(F.col("leader.fast_user").alias("user_id"))
        .agg(
            F.count_if(
                F.col("leader.earliest_wins") == F.bitwise_not("arrival_seq")
            ).alias("fast_leaders"),
            F.max("leader.ahead_ms").alias("max_ahead_ms"),
            F.count_if(is_late("event_time", max_event_ms, spec.delay_seconds)).alias(
                "late_followers"
            ),
            F.count_if(
                is_window_closed(first_window_end, max_event_ms, spec.delay_seconds)
            ).alias("dropped_followers"),
        )
    )


def _find_closing_events(
    events: DataFrame, spec: FeatureSpec, delays: Sequence[int]
) -> DataFrame:
    """For each `window_end` in use and each delay, find `closer_<delay>`: the first event at least that far past it.

    Events are pre-aggregated to the earliest arrival per short event-time bucket, so the remaining work scales with
    the time range covered rather than with event volume.
    """
    step_seconds = math.gcd(*(windowing.slide_seconds for windowing in spec.windowings))
    first_arrival = F.struct(
        F.min("arrival_seq").alias("seq"),
        F.min_by("arrived_at", "arrival_seq").alias("at"),
    )
    buckets = events.groupBy(
        period_start("event_time", math.gcd(step_seconds, *delays)).alias("slot")
    ).agg(first_arrival.alias("first"))

    last_closed_ends = {
        f"closer_{delay}": period_start(add_seconds("slot", -delay), step_seconds)
        for delay in delays
    }
    assigned_ends = [
        end for windowing in spec.windowings for end in window_ends("slot", windowing)
    ]
    window_end = F.col("window_end")
    closing_aggs = [
        F.min(F.when(window_end == end, F.col("first"))).alias(name)
        for name, end in last_closed_ends.items()
    ]
    bucket_windows = buckets.withColumn(
        "window_end", F.explode(F.array(*last_closed_ends.values(), *assigned_ends))
    )

    # An event that closes a window closes all earlier ones too.
    descending_order = Ordering.calendar("window_end", backwards=True)
    direct_closings = checkpoint(
        bucket_windows.groupBy("window_end").agg(*closing_aggs)
    )
    return descending_order.through(
        direct_closings, **{name: (F.min, F.col(name)) for name in last_closed_ends}
    )


def window_closings(events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> Lookup:
    """Build a lookup from `window_end` to the closing event's `closing_seq` and `closed_at` (null for open windows)."""
    closing_col = f"closer_{spec.delay_seconds}"
    closing_exprs = (
        f"{closing_col}.seq AS closing_seq",
        f"{closing_col}.at AS closed_at",
    )
    return Lookup(
        _find_closing_events(events, spec, [spec.delay_seconds]).selectExpr(
            "window_end", *closing_exprs
        ),
        "window_end",
    )


def assign_windows_with_closings(
    events: DataFrame, windowing: Windowing, closings: Lookup
) -> DataFrame:
    """Apply `assign_windows`, join each window's closing event, and flag events that arrived after it as `missed`."""
    assigned = closings.join(assign_windows(events, windowing), "left")
    return assigned.withColumn(
        "missed", F.expr("coalesce(arrival_seq > closing_seq, false)")
    )


def quarantine_rows(missed_events: DataFrame, windowing: Windowing) -> DataFrame:
    """Build one quarantine row per event and missed window, with the fields needed to correct that window later."""
    return missed_events.select(
        "arrival_seq",
        F.lit(windowing.kind).alias("window_kind"),
        "window_end",
        F.col(windowing.entity).alias("entity_id"),
        "event_type",
        "dwell_time_ms",
        "event_time",
    )


def close_delays(events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute how long after its end each window closed, and how many of its events arrived after it closed."""
    closings = window_closings(events, spec)

    def aggregate_by_window(windowing: Windowing) -> DataFrame:
        assigned = assign_windows_with_closings(events, windowing, closings)
        return assigned.groupBy(
            F.lit(windowing.kind).alias("window_kind"), "window_end"
        ).agg(
            F.count("*").alias("events"),
            F.max("closing_seq").alias("closing_seq"),
            F.max(F.unix_millis("closed_at") - F.unix_millis("window_end")).alias(
                "delay_ms"
            ),
            F.count_if("missed").alias("missed_events"),
        )

    return aggregate_by_window(spec.user).unionByName(aggregate_by_window(spec.content))


def delay_sweep(
    events: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute the data loss for each candidate watermark delay. All candidates share one aggregation per window kind."""
    closing_seqs = (f"closer_{delay}.seq AS closing_{delay}" for delay in delays)
    closings = Lookup(
        _find_closing_events(events, spec, delays).selectExpr(
            "window_end", *closing_seqs
        ),
        "window_end",
    )
    missed_counts = [
        F.expr(f"count_if(arrival_seq > closing_{delay}) AS missed_{delay}")
        for delay in delays
    ]
    loss_stats = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.zeroifnull(F.sum("events")).alias("assignments"),
            F.zeroifnull(F.sum(f"missed_{delay}")).alias("missed_assignments"),
            F.count("*").alias("windows"),
            F.expr(f"count_if(missed_{delay} > 0)").alias("damaged_windows"),
            F.expr(f"count_if(missed_{delay} = events)").alias("lost_windows"),
        )
        for delay in delays
    ]

    def compute_losses(windowing: Windowing) -> DataFrame:
        return (
            closings.join(assign_windows(events, windowing), "left")
            .groupBy(windowing.entity, "window_end")
            .agg(F.count("*").alias("events"), *missed_counts)
            .agg(F.array(*loss_stats).alias("losses"))
            .select(F.lit(windowing.kind).alias("window_kind"), F.inline("losses"))
        )

    return compute_losses(spec.user).unionByName(compute_losses(spec.content))
