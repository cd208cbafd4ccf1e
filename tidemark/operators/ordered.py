"""Order-dependent operators that stay parallel when one key, or the whole table, forms a single sequence."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.definitions import DAY
from tidemark.functions.instants import period_number
from tidemark.operators.balance import find_split_points, key_hash_in
from tidemark.session import checkpoint

# An aggregate function that can merge its own partial results, such as `F.max` or `F.sum`, and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]

# Arrival sequence numbers reserved per micro-batch. This leaves room for eight years of two-second batches.
SEQ_NUMBERS_PER_BATCH = 2**36


@dataclass(frozen=True)
class Ordering:
    """Rows partitioned by `keys` and sorted by `order`, with long sequences split into consecutive slices.

    A plain window function sends a whole sequence to one task. Here each slice is its own window partition, prefixed
    with a seed row holding the aggregate of all preceding slices. `is_long` marks the rows of sequences that are split,
    and `add_slice` assigns them a `_slice` that is non-decreasing within each sequence.
    """

    keys: Sequence[str]
    order: Sequence[str | Column]
    is_long: Column
    add_slice: Callable[[DataFrame], DataFrame]

    @classmethod
    def balanced(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        count: int | None = None,
    ) -> Ordering:
        """Slice by the distribution of `rows`. This scans them, so checkpoint first if they are expensive to compute."""
        split_points = find_split_points(rows, keys, order, count=count)
        is_long = (
            key_hash_in(keys, split_points.per_key)
            if keys
            else F.lit(bool(split_points.points))
        )
        return cls(keys, order, is_long, lambda df: split_points.locate(df, is_long))

    @classmethod
    def calendar(
        cls, timestamp_col: str, slice_seconds: int = 30 * DAY, backwards: bool = False
    ) -> Ordering:
        """Slice a table with one row per minute, hour or other period into fixed time ranges, without scanning it."""
        slice_id = period_number(timestamp_col, slice_seconds) * (
            -1 if backwards else 1
        )
        order = F.desc(timestamp_col) if backwards else timestamp_col
        return cls(
            [], [order], F.lit(True), lambda df: df.withColumn("_slice", slice_id)
        )

    def before(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each named running aggregate, excluding the current row; null for the first row of a sequence."""
        return self._running(rows, aggregates, last_row=-1)

    def through(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each named running aggregate, including the current row."""
        return self._running(rows, aggregates, last_row=Window.currentRow)

    def numbered(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Number the rows of each sequence from 1."""
        return self.through(rows, **{output_col: (F.sum, F.lit(1))})

    def with_previous(self, rows: DataFrame, *value_cols: str) -> DataFrame:
        """Add `previous`, a struct of the preceding row's order columns and `value_cols`."""
        return self.before(rows, previous=(F.max, F.struct(*self.order, *value_cols)))

    def with_runs(
        self, rows: DataFrame, start_condition: Column, *value_cols: str
    ) -> DataFrame:
        """Add `previous`, `starts_run` and `run_number`, given a condition that compares a row with `previous`."""
        flagged = self.with_previous(rows, *value_cols).withColumn(
            "starts_run", F.isnull("previous") | start_condition
        )
        return self.through(
            checkpoint(flagged), run_number=(F.sum, F.col("starts_run").cast("int"))
        )

    def _running(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate], last_row: int
    ) -> DataFrame:
        agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
        input_cols = {name: value for name, (_, value) in aggregates.items()}
        input_rows = rows.withColumns({"_is_row": F.lit(True), **input_cols})

        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seed_rows = (
            self.add_slice(input_rows.filter(self.is_long))
            .groupBy(*self.keys, "_slice")
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .withColumns(
                {name: expr.over(preceding_slices) for name, expr in agg_exprs.items()}
            )
            .withColumn("_is_row", F.lit(False))
        )
        running_window = (
            Window.partitionBy(*self.keys, "_slice")
            .orderBy("_is_row", *self.order)
            .rowsBetween(Window.unboundedPreceding, last_row)
        )
        return (
            self.add_slice(input_rows)
            .unionByName(seed_rows, allowMissingColumns=True)
            .withColumns(
                {name: expr.over(running_window) for name, expr in agg_exprs.items()}
            )
            .filter("_is_row")
            .drop("_slice", "_is_row")
        )


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    by: Column | str = "arrival_seq",
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate to the row with the highest `by` per key, and add any `aggregates` over all of the key's rows.

    This uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    latest_rows = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), by).alias("_row"), *agg_exprs
    )
    return latest_rows.select(*keys, "_row.*", *aggregates)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep each key's first `n` rows in `order`, ranked in `place`. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def seq_in_batch(batch_id: int, row_number: Column) -> Column:
    """Return an arrival sequence number above those of all earlier micro-batches, without any state lookup."""
    overflow_error = F.raise_error(
        F.lit("the micro-batch has more messages than can be numbered; limit its size")
    )
    return F.when(
        row_number < SEQ_NUMBERS_PER_BATCH,
        row_number + batch_id * SEQ_NUMBERS_PER_BATCH,
    ).otherwise(overflow_error)
