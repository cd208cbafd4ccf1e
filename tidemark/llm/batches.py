"""Helpers for running NumPy code over Arrow batches inside Spark tasks, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.session import ship_library

# Intermediate arrays are tens of times larger than their input, so Spark's batches are sliced to this size.
SLICE_BYTES = 2 * 1024 * 1024

Columns = Sequence[Any]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. Each item it yields holds one array or list per column of `schema`."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_partitions`, but call `func` once per batch slice. Rows are never split across slices."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, limit)), schema
    )


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply `func` to `column` as an Arrow UDF, one slice at a time. The other columns stay in the JVM."""
    ship_library(spark)

    def process_array(array: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch[0])
                for batch in slice_batches(iter([pa.record_batch([array], ["value"])]))
            ]
        )

    return F.arrow_udf(process_array, return_type)(column)


def slice_batches(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `limit` bytes, preserving order. An oversized row gets its own slice."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > limit:
            middle = batch.num_rows // 2
            yield from slice_batches(
                iter((batch.slice(0, middle), batch.slice(middle))), limit
            )
        elif batch.num_rows:
            yield batch


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    _, offset_buffer, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and offsets. Inverse of `flatten_strings`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_indices(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each row's run of equal keys. Rows must be sorted by `keys`."""
    is_run_start = np.zeros(len(keys[0]), bool)
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
