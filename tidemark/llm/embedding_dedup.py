"""Cluster vectors by cosine similarity, verifying cross-polytope LSH candidate pairs in double precision.

Identical vectors are collapsed into one weighted vector. A pair can collide in many buckets but is counted only in the
first, which the task recomputes from the two vectors. Pairs are therefore never shuffled: the task emits one row per
vector, with a link count and a parent pointer that preserves connectivity. Skewed buckets are split into tiles.

Most probes have no collision. These are pruned using only their 8-byte keys, so vectors are shuffled only for the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    Columns,
    map_partitions,
    run_start_indices,
    slice_batches,
)
from tidemark.llm.components import UnionFind, connected_components
from tidemark.llm.cross_polytope import CrossPolytopeLSH, first_collision_bucket
from tidemark.llm.spreading import (
    partition_into_tiles,
    salted_join_groups,
    align_batches_to_tiles,
)
from tidemark.llm.staging import stage
from tidemark.operators.joins import Lookup

_PROBES_SCHEMA = "digest binary, node bigint, copies bigint, probes array<struct<bucket: bigint, is_own: boolean>>"
_MATCHES_SCHEMA = "node bigint, parent bigint, links bigint"
_PAIRS_PER_BATCH = 200_000
_VALID_EMBEDDING_PREDICATE = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)

Pairs = tuple[np.ndarray, np.ndarray]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    hasher: CrossPolytopeLSH = CrossPolytopeLSH(),
    block_rows: int = 512,
    probes_per_pass: int = 8,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row. Only `vec_id` and `embedding` are read.

    Two vectors of the same dimension are linked if their cosine similarity is at least `hasher.threshold`; there are no
    false positives. `n_links` counts a vector's direct neighbours, `component_id` is the smallest id in its connected
    component, and the vector with that id is `kept`. Vectors that are null, empty or zero, or contain a null or
    non-finite element, are never linked.

    Rows that share an id are represented by the maximum valid vector among them, and all get its result. A row with a
    null id is never linked, has a null component and is kept.

    A vector is shuffled once per colliding probe. To bound shuffle disk usage, the buckets are searched in passes,
    each averaging at most `probes_per_pass` probes per vector.
    """
    input_df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    valid_df = input_df.filter(f"vec_id IS NOT NULL AND {_VALID_EMBEDDING_PREDICATE}")
    by_id_df = valid_df.groupBy("vec_id").agg(F.max("embedding").alias("vector"))
    keyed_df = stage(
        by_id_df.withColumn(
            "digest", F.unhex(F.sha2(F.col("vector").cast("string"), 256))
        ),
        "vectors",
    )
    hasher = replace(hasher, vectors=max(hasher.vectors, keyed_df.count()))
    agg_exprs = (
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    hashed_df = map_partitions(
        keyed_df.groupBy("digest").agg(*agg_exprs),
        partial(_probe, hasher=hasher),
        _PROBES_SCHEMA,
    )
    distinct_df = stage(hashed_df, "vector-probes")
    colliding_df = keyed_df.selectExpr("vec_id AS node", "vector").join(
        _get_colliding_probes(distinct_df), "node"
    )
    candidates_df = stage(colliding_df, "searched-vectors")

    num_probes = candidates_df.agg(F.sum(F.size("probes"))).first()[0] or 1
    num_passes = math.ceil(num_probes / (hasher.vectors * probes_per_pass))

    def run_search_pass(pass_idx: int) -> DataFrame:
        probes_df = candidates_df.select("node", "copies", "vector", F.inline("probes"))
        tiles_df = partition_into_tiles(
            probes_df.filter(f"pmod(bucket, {num_passes}) = {pass_idx}"),
            block_rows,
            "node",
        )
        return stage(
            map_partitions(
                tiles_df, partial(_search_buckets, hasher=hasher), _MATCHES_SCHEMA
            ),
            "vector-links",
        )

    matches_df = reduce(DataFrame.union, map(run_search_pass, range(num_passes)))
    groups_df = (
        distinct_df.join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(matches_df.select("node", "parent")), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + zeroifnull(links) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    members_df = salted_join_groups(
        keyed_df.select("vec_id", "digest"),
        groups_df.filter("n_links > 0"),
        "digest",
        "vec_id",
    )
    return input_df.join(members_df, "vec_id", "left").selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component, vec_id) <=> vec_id AS kept",
    )


def _get_colliding_probes(distinct_df: DataFrame) -> DataFrame:
    """Return each vector's probes of buckets that are probed more than once and are some vector's home bucket."""
    probes_df = distinct_df.select("node", "copies", F.inline("probes"))
    buckets_df = probes_df.groupBy("bucket").agg(
        F.expr("count(*) > 1 AND bool_or(is_own) AS has_pair")
    )
    collision_lookup = Lookup(
        stage(buckets_df.filter("has_pair").select("bucket"), "vector-buckets"),
        "bucket",
    )
    probes_agg = F.sort_array(F.collect_list(F.struct("bucket", "is_own"))).alias(
        "probes"
    )
    return (
        collision_lookup.join(probes_df, "left_semi", spread_by="node")
        .groupBy("node", "copies")
        .agg(probes_agg)
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows and vector matrix for each dimension, scaled by powers of two to avoid overflow when squared."""
    dims = batch["vector"].value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = batch.filter(dims == dim)
        matrix = rows["vector"].flatten().to_numpy().astype(np.float64).reshape(-1, dim)
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _probe(
    batches: Iterator[pa.RecordBatch], hasher: CrossPolytopeLSH
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        for rows, matrix in _group_by_dimension(batch):
            buckets = hasher.buckets(matrix)
            is_home = np.arange(buckets.size) % buckets.shape[2] == 0
            probes = pa.StructArray.from_arrays(
                [buckets.ravel(), is_home], ["bucket", "is_own"]
            )
            offsets = np.arange(0, buckets.size + 1, buckets[0].size, dtype=np.int32)
            yield *rows.drop_columns("vector").columns, pa.ListArray.from_arrays(
                offsets, probes
            )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], hasher: CrossPolytopeLSH
) -> Iterator[Columns]:
    """Yield each matched row's union-find `parent` and weighted link count. Pairs count only in their first bucket."""
    for batch in align_batches_to_tiles(batches):
        for rows, matrix in _group_by_dimension(batch):
            node, copies, bucket = (
                rows[name].to_numpy() for name in ("node", "copies", "bucket")
            )
            union_find = UnionFind(len(node))
            link_counts = np.zeros(len(node), np.int64)
            for left, right in _batch_pairs(
                _find_verified_pairs(rows, matrix, hasher.threshold)
            ):
                a, b = np.where(node[left] < node[right], (left, right), (right, left))
                is_paired = np.bincount(np.concatenate((a, b)), minlength=len(node)) > 0
                compact_idx = np.cumsum(is_paired) - 1
                is_first_collision = (
                    first_collision_bucket(
                        hasher.buckets(matrix[is_paired]),
                        compact_idx[a],
                        compact_idx[b],
                    )
                    == bucket[a]
                )
                a = a[is_first_collision]
                b = b[is_first_collision]
                union_find.link(a, b)
                np.add.at(link_counts, a, copies[b])
                np.add.at(link_counts, b, copies[a])
            has_links = link_counts > 0
            yield node[has_links], node[union_find.root[has_links]], link_counts[
                has_links
            ]


def _find_verified_pairs(
    rows: pa.RecordBatch, matrix: np.ndarray, threshold: float
) -> Iterator[Pairs]:
    """Yield each tile's row pairs with cosine similarity >= `threshold`. At least one must be in its home bucket."""
    is_home = rows["is_own"].to_numpy(zero_copy_only=False)
    side = rows["side"].to_numpy()
    norms = np.linalg.norm(matrix, axis=1)
    starts, sizes = np.unique(
        run_start_indices(rows["bucket"].to_numpy(), rows["tile"].to_numpy()),
        return_counts=True,
    )
    has_pairs = (sizes > 1) & np.logical_or.reduceat(is_home, starts)
    for start, end in zip(starts[has_pairs], (starts + sizes)[has_pairs]):
        left, right = (
            start + np.flatnonzero(side[start:end] != excluded_side)
            for excluded_side in (1, -1)
        )
        for left_idx, right_idx in (
            (left[is_home[left]], right),
            (left[~is_home[left]], right[is_home[right]]),
        ):
            i, j = np.nonzero(
                matrix[left_idx]
                @ matrix[right_idx].T
                / np.outer(norms[left_idx], norms[right_idx])
                >= threshold
            )
            is_ordered = left_idx[i] < right_idx[j]
            yield left_idx[i][is_ordered], right_idx[j][is_ordered]


def _batch_pairs(pairs: Iterator[Pairs]) -> Iterator[np.ndarray]:
    """Buffer pairs from many small tiles, flushing once there are at least `_PAIRS_PER_BATCH`."""
    buffer: list[Pairs] = []
    num_pairs = 0
    for a, b in pairs:
        buffer.append((a, b))
        num_pairs += len(a)
        if num_pairs >= _PAIRS_PER_BATCH:
            yield np.hstack(buffer)
            buffer, num_pairs = [], 0
    if num_pairs:
        yield np.hstack(buffer)
