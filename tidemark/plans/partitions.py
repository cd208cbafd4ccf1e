"""Queries on the partitioned event and metadata topics, as delivered to the consumer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs import logs
from tidemark.operators.partitions import lag_by_minute
from tidemark.session import new_folder
from tidemark.sources.tables import EVENT_DELIVERIES, METADATA_DELIVERIES


def _deliveries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        table.name: table.read_from(spark, data_dir)
        for table in (METADATA_DELIVERIES, EVENT_DELIVERIES)
    }


def partition_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both topics and merge their messages by timestamp, preserving offset order within each partition."""
    merged = logs.merge_partitions(
        _deliveries(spark, data_dir), new_folder(spark, "merged")
    )
    return reduce(
        DataFrame.union,
        (log.select(F.lit(name).alias("source"), "*") for name, log in merged.items()),
    )


def partition_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-minute consumer lag for each partition."""
    return lag_by_minute(_deliveries(spark, data_dir))
