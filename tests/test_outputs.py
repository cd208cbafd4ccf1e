"""Tests for failed, repeated and partial writes to output tables, and for checkpoint directory configuration."""

from __future__ import annotations

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tidemark.session import shared_folder
from tidemark.sources.files import Journal
from tidemark.sources.outputs import (
    BatchLog,
    KeyedTable,
    MergeSpec,
    Split,
    VersionedTable,
    open_table,
)

SCHEMA = "id bigint, n bigint"


def make_ones_df(spark, *ids):
    return spark.range(1).select(
        F.explode(F.lit(list(ids))).alias("id"), F.lit(1).alias("n")
    )


def make_failing_df(spark):
    return spark.range(0, 4, 1, 2).selectExpr(
        "id", "if(id = 3, raise_error('made-up failure'), 9) AS n"
    )


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def split_by_tens():
    return Split("tens", F.floor(F.col("id") / 10))


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.append(make_ones_df(spark, 1), 0)
    log.append(make_ones_df(spark, 2), 0)
    with pytest.raises(Exception, match="made-up failure"):
        log.append(make_failing_df(spark), 1)
    assert_same_rows(log.read(), [(1, 1)])
    log.append(make_ones_df(spark, 3), 1)
    assert_same_rows(log.read(), [(1, 1), (3, 1)])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.replace(make_ones_df(spark, 1), step="first")
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(make_failing_df(spark), step="second")
    assert table.note() == {"step": "first"}
    assert_same_rows(open_table(spark, str(tmp_path)).read(), [(1, 1)])


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, split_by_tens())
    table.merge(make_ones_df(spark, 1, 11), add_up)
    original_files = table.read(parts=[0]).inputFiles()
    table.merge(make_ones_df(spark, 11, 21), add_up)
    assert table.read(parts=[0]).inputFiles() == original_files
    assert_same_rows(table.read(), [(1, 1), (11, 2), (21, 1)])
    assert_same_rows(table.read(version=1), [(1, 1), (11, 1)])


def test_merge_can_empty_a_partition(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, split_by_tens())
    table.replace(make_ones_df(spark, 1, 11))
    table.merge(make_ones_df(spark, 11), lambda rows: add_up(rows).filter("n < 2"))
    assert_same_rows(table.read(), [(1, 1)])


def test_merge_rejects_mismatched_partitioning(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA, split_by_tens()).replace(
        make_ones_df(spark, 1)
    )
    with pytest.raises(ValueError, match="different split"):
        VersionedTable(spark, str(tmp_path), SCHEMA, Split.by_key("id", 8)).merge(
            make_ones_df(spark, 1), add_up
        )


def test_writer_expires_only_its_own_unreferenced_files(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA, split_by_tens()).replace(
        make_ones_df(spark, 1)
    )
    table = VersionedTable(spark, str(tmp_path), SCHEMA, split_by_tens(), keep=1)
    for key in (11, 1, 1, 1):
        table.merge(make_ones_df(spark, key), add_up)
    assert table.versions() == [1, 5]
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert_same_rows(table.read(version=1), [(1, 1)])
    assert_same_rows(table.read(), [(1, 4), (11, 1)])


def test_upsert_writes_only_incoming_rows_and_compacts_small_deltas(spark, tmp_path):
    def count_stored_rows():
        return (
            spark.read.option("recursiveFileLookup", True)
            .parquet(f"{tmp_path}/data")
            .count()
        )

    table = KeyedTable(spark, str(tmp_path), SCHEMA, MergeSpec(["id"], summed=["n"]))
    table.upsert(spark.range(200_000).selectExpr("id", "1 AS n"))
    updates_df = make_ones_df(spark, *range(40))
    table.upsert(updates_df)
    assert count_stored_rows() == 200_040
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(make_failing_df(spark))
    for _ in range(8):
        table.upsert(updates_df)
    # The eighth small delta was compacted immediately, so no version references it.
    assert count_stored_rows() == 200_360 and table.changes().count() == 200_080
    assert_same_rows(
        open_table(spark, str(tmp_path)).read().groupBy("n").count(),
        [(1, 199_960), (10, 40)],
    )
    assert_same_rows(
        table.read(version=2).filter("n > 1"), [(key, 2) for key in range(40)]
    )
    assert_same_rows(table.read_key(F.lit(7).cast("bigint")), [(7, 10)])


def test_journal_entry_cannot_be_overwritten(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.add(3, {"a": 1})
    with pytest.raises(FileExistsError):
        journal.add(3, {"a": 2})
    assert (journal.last(), journal.last(before=3)) == ({"a": 1}, {})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    shared_folder(
        SimpleNamespace(
            sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
        )
    )
    spark_context.setCheckpointDir.assert_called_once_with("hdfs:///shared")
