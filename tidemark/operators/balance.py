"""Detect data skew, so that window functions and joins can split hot keys across many tasks.

Sampling only affects how the work is partitioned, never which rows are processed.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidemark.session import shuffle_partitions

ROWS_PER_SLICE = 2_000_000
SLICES_PER_PARTITION = 4
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 16
# Splitting a table this small, such as a low-volume micro-batch, is not worth the extra Spark jobs.
SMALL_TABLE_ROWS_SETTING = "spark.tidemark.fewRows"
DEFAULT_SMALL_TABLE_ROWS = 10_000

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SplitPoints:
    """Sorted range boundaries, fewer than `MAX_SLICES`, that split a table into slices of roughly equal size.

    `per_key` counts the split points by key hash. A key with no split point is smaller than about one slice.
    """

    columns: StructType
    points: list[dict[str, Any]]
    per_key: Counter[int]

    def hot_keys(self) -> dict[int, int]:
        """Map the hash of each key larger than one slice to its approximate slice count, largest first."""
        return {
            key_hash: num_slices
            for key_hash, num_slices in self.per_key.most_common()
            if num_slices > 1
        }

    def locate(self, df: DataFrame, condition: Column | None = None) -> DataFrame:
        """Add `_slice`, the number of split points at or before each row, or null if the row fails `condition`.

        Uses a binary search with one projection per level to stay within whole-stage code generation.
        """
        slice_id = F.col("_slice")
        names = self.columns.names
        df = df.withColumn(
            "_slice", F.lit(0) if condition is None else F.when(condition, 0)
        )
        for bit in reversed(range(len(self.points).bit_length())):
            step = 1 << bit
            encoded = json.dumps(self.points[step - 1 :: 2 * step])
            pivots = F.from_json(
                F.lit(encoded), ArrayType(self.columns), _TIMESTAMP_OPTIONS
            )
            row_key = F.struct(*names)
            if len(names) == 1:
                pivots = pivots[names[0]]
                row_key = F.col(names[0])
            at_or_after_pivot = (
                F.get(pivots, F.shiftright(slice_id, bit + 1)) <= row_key
            )
            df = df.withColumn(
                "_slice", slice_id + F.when(at_or_after_pivot, step).otherwise(0)
            )
        return df


def is_small_row_count(spark: SparkSession, count: int) -> bool:
    return count <= int(
        spark.conf.get(SMALL_TABLE_ROWS_SETTING, str(DEFAULT_SMALL_TABLE_ROWS))
    )


def single_partition_if_small(df: DataFrame, count: int | None) -> DataFrame:
    """Coalesce `df` to one partition if its row count is known to be small, avoiding downstream shuffles."""
    return (
        df.coalesce(1)
        if count is not None and is_small_row_count(df.sparkSession, count)
        else df
    )


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    slices: int | None = None,
    count: int | None = None,
) -> SplitPoints:
    """Find the points that split `df`, sorted by `keys` and then `order`, into slices of roughly equal size.

    By default there are enough slices to keep every task busy. Passing a known row `count` saves one of the two scans.
    """
    projected = df.select(*keys, *order)
    row_count = projected.count() if count is None else count
    if is_small_row_count(df.sparkSession, row_count):
        return SplitPoints(projected.schema, [], Counter())
    default_slices = max(
        SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession),
        row_count // ROWS_PER_SLICE,
    )
    slices = min(slices or default_slices, MAX_SLICES)
    sample = projected.sample(
        min(1.0, slices * SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
    )

    stride = F.greatest(F.ceil(F.array_size("sample") / slices), F.lit(2))
    boundaries = sample.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("sample")
    ).select(
        F.filter("sample", lambda _, index: (index > 0) & (index % stride == 0)).alias(
            "cuts"
        )
    )
    hashes = F.transform(
        "cuts",
        lambda point: F.xxhash64(*(point[key] for key in keys)) if keys else F.lit(0),
    )
    points_json, key_hashes = boundaries.select(
        F.to_json("cuts", _TIMESTAMP_OPTIONS), hashes
    ).first()
    return SplitPoints(projected.schema, json.loads(points_json), Counter(key_hashes))


def key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate that is true when the hash of a row's key is in `hashes`."""
    literals = ", ".join(f"{value}L" for value in hashes)
    return (
        F.expr(f"xxhash64({', '.join(keys)}) IN ({literals})")
        if literals
        else F.lit(False)
    )
