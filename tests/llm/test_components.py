"""Tests for connected components and the helpers that mitigate key skew."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from tests.llm.samples import to_multiset, reference_connected_components
from tests.support.settings import configured
from tidemark.llm import components
from tidemark.llm.spreading import (
    partition_into_tiles,
    salted_join_groups,
    align_batches_to_tiles,
)

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_rng = random.Random(0)
GRAPHS = {
    "ordered path": list(pairwise(range(3000))),
    "shuffled path": list(pairwise(_rng.sample(range(-1500, 1500), 3000))),
    "star of the smallest": [(0, n) for n in range(1, 3000)],
    "star of the largest": [(n, 3000) for n in range(3000)],
    "sparse": [tuple(_rng.sample(range(5000), 2)) for _ in range(3000)],
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_converges_in_few_iterations_without_partition_skew(links):
    n_partitions = 32
    column_names = [
        "node",
        "parent",
        "node_home",
        "parent_home",
        "component",
        "settled",
    ]
    batch = pa.record_batch(list(zip(*links)), column_names[:2])
    state = pa.table(
        list(next(components._contract_edges(iter([batch]), n_partitions))),
        column_names[:4],
    ).to_pylist()
    for owner in ("parent", "node") * 12:
        rows_by_partition = defaultdict(list)
        for row in state:
            for partition in (
                {row["node_home"], row["parent_home"]}
                if row["node"] != row["parent"]
                else ()
            ):
                rows_by_partition[partition].append(
                    {"node": row["node"], "parent": row["parent"], "home": partition}
                )
        assert max(map(len, rows_by_partition.values())) < len(links) / 2
        batches = map(pa.RecordBatch.from_pylist, rows_by_partition.values())
        results = (
            components._update_parent_pointers(iter([batch]), n_partitions, owner)
            for batch in batches
        )
        state = [
            row
            for result in results
            for row in pa.table(list(next(result)), column_names).to_pylist()
        ]
        if all(row["settled"] for row in state):
            break
    assert all(row["settled"] for row in state)
    actual = [
        (row["node"], row["component"]) for row in state if row["component"] is not None
    ]
    assert to_multiset(actual) == to_multiset(
        reference_connected_components(links).items()
    )


def test_components_across_partitions(spark):
    edges = GRAPHS["shuffled path"][:40] + GRAPHS["sparse"][:300]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (9999, 9999), (None, 9998)], "x bigint, y bigint"
    ).coalesce(3)
    with configured(spark, NO_PARTITION_COALESCING):
        assert to_multiset(components.connected_components(edges_df)) == to_multiset(
            reference_connected_components(edges).items()
        )


def test_partition_count_scales_with_edges_beyond_shuffle_partitions(spark):
    edges = GRAPHS["sparse"][:300]
    actual = components.connected_components(
        spark.createDataFrame(edges).coalesce(2), links_per_home=30
    )
    assert to_multiset(actual) == to_multiset(
        reference_connected_components(edges).items()
    )
    assert len(actual.inputFiles()) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_salted_join_matches_each_hot_key_row_once(spark, no_broadcast):
    members = spark.range(300).selectExpr("id", "if(id < 200, 0, id) AS key")
    groups = spark.sql(
        "SELECT * FROM VALUES (0L, 'hot'), (250L, 'cold'), (999L, 'unused') AS t(key, name)"
    )
    expected = [
        (n, "hot" if n < 200 else "cold" if n == 250 else None) for n in range(300)
    ]
    assert to_multiset(
        salted_join_groups(members, groups, "key", "id").select("id", "name")
    ) == to_multiset(expected)


def test_tiles_are_bounded_and_cover_each_pair_in_bucket_once(spark, either_join):
    df = spark.range(130).selectExpr("id", "if(id < 120, 0, id div 5) AS bucket")
    tiles = defaultdict(list)
    for row in partition_into_tiles(df, 10, "id").collect():
        tiles[row.bucket, row.tile].append((row.id, row.side))
    compared_pairs = [
        (a, b)
        for tile in tiles.values()
        for (a, side_a), (b, side_b) in combinations(sorted(tile), 2)
        if side_a == -side_b
    ]
    buckets = range(120), range(120, 125), range(125, 130)
    assert to_multiset(compared_pairs) == to_multiset(
        pair for bucket in buckets for pair in combinations(bucket, 2)
    )
    assert max(map(len, tiles.values())) < 40


def test_batches_align_to_tile_boundaries():
    table = pa.table({"bucket": [1, 1, 1, 1, 1, 2, 2], "tile": [0, 1, 1, 1, 1, 1, 1]})
    assert [
        len(batch) for batch in align_batches_to_tiles(iter(table.to_batches(2)))
    ] == [1, 4, 2]
