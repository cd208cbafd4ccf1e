"""Event-time windows, watermarks and late-event detection.

An event's *frontier* (`max_event_time_ms`) is the maximum event time, in epoch milliseconds, among all events that
arrived before it. The first event has no frontier and is never late.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.definitions import Windowing
from tidemark.functions.arithmetic import floor_to_multiple


def event_window(windowing: Windowing) -> Column:
    """Return a Spark time window over `event_time`. Selecting it yields one row per window containing the event."""
    return F.window(
        "event_time",
        f"{windowing.size_seconds} seconds",
        f"{windowing.slide_seconds} seconds",
    )


def window_ends(timestamp: Column | str, windowing: Windowing) -> list[Column]:
    """Return the end of each window containing `timestamp`, in ascending order."""
    slide_start = floor_to_multiple(F.unix_seconds(timestamp), windowing.slide_seconds)
    return [
        F.timestamp_seconds(slide_start + offset) for offset in windowing.end_offsets
    ]


def watermark(max_event_time_ms: Column, delay_seconds: int) -> Column:
    """Return the last epoch millisecond considered complete.

    An event exactly `delay_seconds` behind the maximum event time is still ahead of the watermark.
    """
    return max_event_time_ms - (delay_seconds * 1000 + 1)


def is_late(
    event_time: Column | str, max_event_time_ms: Column, delay_seconds: int
) -> Column:
    """Return whether an event is strictly behind the watermark. Its windows may still be open."""
    return F.coalesce(
        F.unix_millis(event_time) < watermark(max_event_time_ms, delay_seconds),
        F.lit(False),
    )


def is_window_closed(
    window_end: Column | str, max_event_time_ms: Column, delay_seconds: int
) -> Column:
    """Return whether the maximum event time is at least `delay_seconds` past the window end."""
    return F.coalesce(
        F.unix_millis(window_end) + delay_seconds * 1000 <= max_event_time_ms,
        F.lit(False),
    )
