"""Detect near-duplicate documents with SimHash, bucketing candidates by the popcounts of fingerprint segments.

Each fingerprint is split into segments and mapped to a point whose coordinates are their popcounts. Flipping a bit
changes one coordinate by one, so the Manhattan distance between two points never exceeds the Hamming distance between
their fingerprints. Points within distance d differ on at most d axes. The axes are split into groups, with one grid
for each way to omit d groups, so any two such points share a cell in at least one grid. Within a cell, candidate pairs
are filtered by Manhattan distance and then verified by Hamming distance. There are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.batches import Columns, map_column, map_partitions, run_start_indices
from tidemark.llm.components import UnionFind, connected_components
from tidemark.llm.corpus import IDENTITY_COLUMNS, with_row_identity, select_texts
from tidemark.llm.spreading import (
    partition_into_tiles,
    salted_join_groups,
    align_batches_to_tiles,
)
from tidemark.llm.staging import stage

HASH_SEED = 42

# Comparing a point with this many others costs about as much as shuffling it to one more grid.
_POINTS_PER_CELL = 256
_SHINGLES_PER_BATCH = 32_768


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of `text`: the bits set in more than half of its word shingles' XXH64 hashes.

    Duplicate shingles are counted. Words are split on ASCII whitespace, and only A-Z are lowercased. Text with fewer
    than `shingle_words` words forms a single shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed integer) and `component_id` for each row; see `group_fingerprints`.

    Null, empty and whitespace-only texts have fingerprint 0, which is matched like any other fingerprint.
    """
    return group_fingerprints(
        _compute_fingerprints(select_texts(docs), shingle_words), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, ordering null ids last.

    If several rows share that id, one row is kept per distinct text.
    """
    keyed = with_row_identity(docs)
    ranked = keyed.selectExpr(
        "doc_rank AS doc_id", "text_hash", "coalesce(row.text, '') AS text"
    )
    components = group_fingerprints(
        _compute_fingerprints(ranked, shingle_words), max_distance
    )
    canonical_keys = components.filter("doc_id = component_id").selectExpr(
        "doc_id AS doc_rank", "text_hash"
    )
    return (
        keyed.join(canonical_keys, IDENTITY_COLUMNS, "left_semi")
        .dropDuplicates(IDENTITY_COLUMNS)
        .select("row.*")
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    segment_bits: int = 2,
    block_rows: int = 1024,
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` reachable via edges of Hamming distance at most `max_distance`.

    Each row is assigned by its own `fingerprint`, even if its id is null or duplicated. A component with only null ids
    has a null `component_id`. `segment_bits` and `block_rows` affect how the work is partitioned, not the result.
    """
    if 64 % segment_bits or not 0 <= max_distance < 64 // segment_bits:
        raise ValueError("segments must divide 64 bits and outnumber max_distance")
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    masks = F.array(
        *map(F.lit, grid_masks(distinct.count(), max_distance, segment_bits))
    ).cast("array<bigint>")
    cells = (
        distinct.select("fingerprint", _encode_grid_point(segment_bits).alias("point"))
        .select("*", F.explode(masks).alias("mask"))
        .select(
            "fingerprint", "point", F.expr("xxhash64(mask, point & mask) AS bucket")
        )
    )
    find_edges = partial(_find_edges_in_tiles, max_distance=max_distance)
    edges = map_partitions(
        partition_into_tiles(cells, block_rows, "fingerprint"),
        find_edges,
        "a bigint, b bigint",
    )

    components = connected_components(stage(edges, "fingerprint-links")).toDF(
        "fingerprint", "component"
    )
    members = components.join(distinct, "fingerprint")
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("smallest"))
    labeled = salted_join_groups(components, min_ids, "component", "fingerprint")
    lookup = distinct.join(labeled, "fingerprint", "left").withColumn(
        "component_id", F.coalesce("smallest", "first_id")
    )
    return salted_join_groups(fingerprints, lookup, "fingerprint", "doc_id").select(
        *fingerprints.columns, "component_id"
    )


def _compute_fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the `text` column with its SimHash `fingerprint`."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast("binary").to_pylist()
            ],
            pa.int64(),
        )

    fingerprint_col = map_column(df.sparkSession, F.col("text"), hash_texts, "bigint")
    return stage(
        df.withColumn("fingerprint", fingerprint_col).drop("text"), "fingerprints"
    )


def grid_masks(num_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return a bit mask of each grid's axes, using the fewest grids that keep cells small for `num_points` points."""
    num_axes = 64 // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    for num_groups in range(max_distance + 1, num_axes + 1):
        if (
            num_points
            * collision_prob ** (num_axes * (num_groups - max_distance) / num_groups)
            <= _POINTS_PER_CELL
        ):
            break
    segment_mask = (1 << segment_bits) - 1
    group_masks = [
        sum(
            segment_mask << axis * segment_bits
            for axis in range(i, num_axes, num_groups)
        )
        for i in range(num_groups)
    ]
    masks = [
        sum(subset) for subset in combinations(group_masks, num_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _encode_grid_point(segment_bits: int) -> Column:
    """Replace each segment with its popcount in unary, so the encoding's Hamming distance equals Manhattan distance."""
    segment_mask = (1 << segment_bits) - 1
    coordinates = (
        f"shiftleft(shiftleft(1L, bit_count(shiftrightunsigned(fingerprint, {shift}) & {segment_mask})) - 1, {shift})"
        for shift in range(0, 64, segment_bits)
    )
    return F.expr(" | ".join(coordinates))


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    """Yield a spanning forest of the verified pairs, so a dense cluster emits one edge per member, not per pair."""
    for batch in align_batches_to_tiles(batches):
        sides = batch["side"].to_numpy()
        points, fingerprints = (
            batch[name].to_numpy().view(np.uint64) for name in ("point", "fingerprint")
        )
        row_idx = np.arange(len(batch))
        pos_in_tile = row_idx - run_start_indices(
            batch["bucket"].to_numpy(), batch["tile"].to_numpy()
        )
        forest, active = UnionFind(len(batch)), row_idx
        for lag in range(1, pos_in_tile.max() + 1):
            active = active[pos_in_tile[active] >= lag]
            in_range = active[
                np.bitwise_count(points[active] ^ points[active - lag]) <= max_distance
            ]
            candidates = in_range[sides[in_range] == -sides[in_range - lag]]
            verified = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates - lag]
                )
                <= max_distance
            ]
            forest.link(verified, verified - lag)
        is_non_root = forest.root != row_idx
        yield fingerprints[is_non_root].view(np.int64), fingerprints[
            forest.root[is_non_root]
        ].view(np.int64)
