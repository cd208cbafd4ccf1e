"""Replay stored logs through a streaming job in arrival order, one arrival-time interval at a time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.definitions import DAY
from tidemark.functions.instants import period_number
from tidemark.operators.balance import SplitPoints
from tidemark.session import new_folder
from tidemark.sources.files import Location
from tidemark.sources.tables import InputTable

STEP_CONFIG_KEY = "spark.tidemark.replayStepSeconds"
DEFAULT_STEP_SECONDS = 7 * DAY


def replay_in_steps(
    spark: SparkSession, data_dir: str, *tables: InputTable
) -> Iterator[str]:
    """Yield a data directory once per step, adding that step's rows from all `tables`. Drain the job after each yield.

    Processing a long history in one micro-batch would keep all its windows open until the end. Limiting the files per
    batch does not work either, since they may be in any order. A step holds the rows that arrived while the log's clock
    (its running maximum timestamp) was within one epoch-aligned interval of `spark.tidemark.replayStepSeconds`. Steps
    therefore depend only on row values, not on data size or file layout.

    The logs are copied once, partitioned by step, and the copy is deleted at the end. A single step needs no copy.
    """
    step_seconds = int(spark.conf.get(STEP_CONFIG_KEY, str(DEFAULT_STEP_SECONDS)))
    logs = {
        table: table.read_from(spark, data_dir).withColumn(
            "_order", F.expr(table.order)
        )
        for table in tables
    }
    start_offsets = {
        table: _get_step_start_offsets(log, table.clock, step_seconds)
        for table, log in logs.items()
    }
    steps = sorted(set().union(*start_offsets.values()))
    if len(steps) <= 1:
        yield data_dir
        return

    staging_dir, replay_dir = (
        Location(spark, new_folder(spark, label))
        for label in ("replay-waiting", "replay-fed")
    )
    for table, log in logs.items():
        splits = SplitPoints(
            log.select("_order").schema,
            [{"_order": offset} for offset in start_offsets[table].values()],
            Counter(),
        )
        partitioned_df = (
            splits.locate(log)
            .repartitionByRange("_order")
            .drop("_order")
            .withColumnRenamed("_slice", "step")
        )
        partitioned_df.write.partitionBy("step").parquet(
            table.path_in(staging_dir.path)
        )
        Location(spark, table.path_in(replay_dir.path)).make_folder()
    partition_ids = {
        table: {step: index for index, step in enumerate(start_offsets[table], 1)}
        for table in tables
    }
    for step in steps:
        for table in (table for table in tables if step in partition_ids[table]):
            source, target = (
                f"{table.path_in(root.path)}/step={partition_ids[table][step]}"
                for root in (staging_dir, replay_dir)
            )
            Location(spark, source).publish_as(Location(spark, target))
        yield replay_dir.path
    staging_dir.remove()
    replay_dir.remove()


def _get_step_start_offsets(
    log: DataFrame, clock_col: str, step_seconds: int
) -> dict[int, int]:
    """Map each interval that the log's clock advances into to its first offset, in ascending order."""
    min_offsets = (
        log.groupBy(period_number(clock_col, step_seconds))
        .agg(F.min("_order"))
        .collect()
    )
    start_offsets: dict[int, int] = {}
    for step, offset in sorted(min_offsets, key=lambda row: row[1]):
        if not start_offsets or step > next(reversed(start_offsets)):
            start_offsets[step] = offset
    return start_offsets
