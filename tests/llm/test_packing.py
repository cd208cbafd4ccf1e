"""Tests that packing preserves every item, respects capacity and uses a near-minimal number of sequences."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    reference_token_ids,
)
from tidemark.llm.packing import (
    SequencePacker,
    best_fit_decreasing,
    assemble_sequences,
    tokenize_and_chunk,
)
from tidemark.llm.tokenizing import vocabulary_path


def get_sequence_lengths(rows: list, capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that its items are contiguous and fit within `capacity`."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_best_fit_selects_tightest_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 4, 5]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 5, 0])


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    path = vocabulary_path("word_bpe_49k.json")
    rows = make_edge_case_documents()
    packed = SequencePacker(512, group_size=64, fan_in=4).pack(
        tokenize_and_chunk(documents(spark, rows), path, 512, end_id=0)
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    chunks = packed.collect()
    actual = [
        (
            c.doc_id,
            c.piece,
            c.start,
            *sequences[c.sequence_id][c.offset : c.offset + c.length],
        )
        for c in chunks
    ]
    encoded = [(doc_id, reference_token_ids(path, text, 0)) for doc_id, text in rows]
    expected = [
        (i, pos // 512, pos, *ids[pos : pos + 512])
        for i, ids in encoded
        for pos in range(0, len(ids), 512)
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert sum(get_sequence_lengths(chunks, 512)) == sum(len(ids) for _, ids in encoded)


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    items = spark.range(3000).selectExpr(
        "id", "pmod(hash(id), 700) + 1 AS length", "0 AS offset", "1 AS group"
    )
    packer = SequencePacker(1000, group_size=500)
    packed = packer.pack(items).collect()
    lengths = get_sequence_lengths(packed, 1000)
    assert sorted(row.id for row in packed) == list(range(3000))
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 1000)
    assert to_multiset(packer.pack(items.repartition(5))) == to_multiset(packed)


def test_merges_underfull_bins_hierarchically(spark):
    items = spark.range(64).selectExpr("id", "10 AS length")
    assert get_sequence_lengths(
        SequencePacker(1000, group_size=8, fan_in=2).pack(items).collect(), 1000
    ) == [640]


def test_merges_small_bins_when_all_bins_are_underfull(spark):
    items = spark.range(208).selectExpr(
        "id", "CASE WHEN id < 8 THEN 45 WHEN id < 24 THEN 52 ELSE 60 END AS length"
    )
    shortest_lengths = sorted(
        get_sequence_lengths(
            SequencePacker(100, group_size=8, fan_in=8).pack(items).collect(), 100
        )
    )[:2]
    assert sum(shortest_lengths) > 100


def test_splits_oversized_pools_without_losing_items(spark):
    items = spark.range(120).selectExpr("id", "if(id % 2 = 0, 26, 51) AS length")
    packed = SequencePacker(100, group_size=4, fan_in=4).pack(items).collect()
    assert sorted(row.id for row in packed) == list(range(120))
    assert sum(sorted(get_sequence_lengths(packed, 100))[:2]) > 100


def test_unmergeable_bins_are_unchanged(spark):
    items = spark.range(40).selectExpr("id", "60 AS length")
    assert (
        get_sequence_lengths(
            SequencePacker(100, group_size=4, fan_in=2).pack(items).collect(), 100
        )
        == [60] * 40
    )


@pytest.mark.parametrize("length", ["0", "11", "int(NULL)"])
def test_rejects_invalid_item_length(spark, length):
    with pytest.raises(ValueError):
        SequencePacker(10).pack(spark.sql(f"SELECT {length} AS length"))


def test_empty_input_returns_no_rows(spark):
    assert (
        SequencePacker()
        .pack(
            tokenize_and_chunk(
                documents(spark, []), vocabulary_path("word_bpe_49k.json"), 2048, 0
            )
        )
        .isEmpty()
    )
