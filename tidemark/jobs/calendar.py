"""Find the unprocessed dates for incremental daily jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.instants import utc_midnight, utc_date


def get_arrival_dates(
    df: DataFrame, after: str | None = None, through: date | None = None
) -> list[date]:
    """Return sorted, distinct UTC arrival dates between the ISO date `after` (exclusive) and `through` (inclusive)."""
    one_day = timedelta(days=1)
    if after:
        df = df.filter(
            F.col("arrived_at") >= utc_midnight(date.fromisoformat(after) + one_day)
        )
    if through:
        df = df.filter(F.col("arrived_at") < utc_midnight(through + one_day))
    return sorted(df.agg(F.collect_set(utc_date("arrived_at"))).first()[0])
