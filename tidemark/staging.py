"""Staging tables in shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import DataFrame

from tidemark.session import new_folder
from tidemark.sources.files import Location

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_step_staging_locations: ContextVar[list[Location]] = ContextVar("written_for_step")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet and return a DataFrame that reads it back.

    Upstream shuffle files are no longer needed once the write completes, so they are deleted immediately unless the
    session disables cleanup. Executors then only need enough disk for a job's largest step.
    """
    spark = df.sparkSession
    location = Location(spark, new_folder(spark, label))
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP)
        df.write.parquet(location.path, compression="zstd")
    _step_staging_locations.get([]).append(location)
    return spark.read.schema(df.schema).parquet(location.path)


def stage_step(step: Callable[[], DataFrame], label: str) -> DataFrame:
    """Stage the result of `step`, then delete any intermediate tables it staged."""
    intermediate_locations: list[Location] = []
    with ExitStack() as stack:
        stack.callback(
            _step_staging_locations.reset,
            _step_staging_locations.set(intermediate_locations),
        )
        df = step()
    result = stage(df, label)
    for location in intermediate_locations:
        location.remove()
    return result
