"""Mitigate data skew by distributing hot keys across tasks with salting or tiling."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import run_start_indices
from tidemark.operators.joins import Lookup
from tidemark.session import shuffle_partitions


def salted_join_groups(
    members: DataFrame, groups: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Left-join `members` to `groups` (one row per `join_key`), salting on a column that varies within each key.

    Each group row is replicated only for the salts present among its members, so small groups add no overhead.
    """
    salted = members.withColumn(
        "_salt",
        F.pmod(F.xxhash64(salt_col), F.lit(shuffle_partitions(members.sparkSession))),
    )
    replicated = salted.select(join_key, "_salt").distinct().join(groups, join_key)
    return salted.join(replicated, [join_key, "_salt"], "left").drop("_salt")


def partition_into_tiles(df: DataFrame, block_rows: int, salt_col: str) -> DataFrame:
    """Partition rows into tiles of bounded size so that each pair in a `bucket` can be compared exactly once.

    A bucket larger than `block_rows` is hashed into blocks of about that size, with one `tile` per block and one per
    pair of blocks. In a single-block tile, every row has `side` 0. In a two-block tile, rows have `side` -1 or 1, and
    only rows on opposite sides should be compared. Each partition is sorted by bucket, tile and side.
    """
    block_counts = df.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    with_counts = (
        Lookup(block_counts.filter("blocks > 1"), "bucket")
        .join(df, "left", salt_col)
        .fillna({"blocks": 1})
    )
    return (
        with_counts.withColumn("block", F.pmod(F.xxhash64(salt_col), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn(
            "tile",
            F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"),
        )
        .withColumn("side", F.signum(F.col("block") - F.col("other")).cast("tinyint"))
        .drop("blocks", "block", "other")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
    )


def align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition produced by `partition_into_tiles` so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = run_start_indices(
            combined["bucket"].to_numpy(), combined["tile"].to_numpy()
        )[-1]
        pending = [combined.slice(last_tile_start)]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
    yield from pending
