"""Time-based train/test split that holds out the last day of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.definitions import DAY
from tidemark.functions.instants import add_seconds


def last_day_cutoff(events: DataFrame) -> Column:
    """Return the inclusive end of the training period, 24 hours before the latest event, as a constant column."""
    max_event_micros = events.agg(F.unix_micros(F.max("event_time"))).first()[0]
    return add_seconds(F.timestamp_micros(F.lit(max_event_micros).cast("bigint")), -DAY)
