"""Test SimHash against a pure-Python reference implementation with brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    reference_connected_components,
)
from tidemark.llm import simhash


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_fingerprint_groups(
    rows: list[tuple[int | None, int]], max_distance: int = 3
) -> list[tuple]:
    values = {bits for _, bits in rows}
    roots = reference_connected_components(
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    min_doc_ids = {
        roots[bits]: doc_id
        for doc_id, bits in sorted(row for row in rows if row[0] is not None)[::-1]
    }
    return [(doc_id, bits, min_doc_ids.get(roots[bits])) for doc_id, bits in rows]


def test_edge_case_documents_match_reference(spark):
    rows = [
        *make_edge_case_documents(),
        (40, generate_text(9, 3000)),
        (41, generate_text(9, 3000).replace("a", "A") + " x"),
    ]
    expected = reference_fingerprint_groups(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert to_multiset(
        simhash.find_near_duplicates(documents(spark, rows))
    ) == to_multiset(expected)
    assert expected[-1][2] == 40


@pytest.mark.parametrize(
    "max_distance, segment_bits, block_rows", [(3, 2, 16), (4, 4, 1024)]
)
def test_fingerprint_groups_match_brute_force(
    spark, no_broadcast, max_distance, segment_bits, block_rows
):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for i in range(600):
        parent = fingerprints[0] if i % 3 == 0 else rng.choice(fingerprints)
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    # These have the same popcount in every segment but a Hamming distance of 64.
    fingerprints += [0x5555555555555555, 0xAAAAAAAAAAAAAAAA]
    rows = list(
        zip(rng.sample(range(9999), len(fingerprints)), map(signed, fingerprints))
    )
    fingerprints_df = spark.createDataFrame(
        rows, "doc_id bigint, fingerprint bigint"
    ).coalesce(2)
    grouped_df = simhash.group_fingerprints(
        fingerprints_df, max_distance, segment_bits, block_rows
    )
    assert to_multiset(grouped_df) == to_multiset(
        reference_fingerprint_groups(rows, max_distance)
    )


@pytest.mark.parametrize("points", [0, 10**6, 10**9, 10**11])
def test_grid_masks_tolerate_any_three_bit_flips(points):
    masks = simhash.grid_masks(points, 3, 2)
    assert len(masks) <= 84
    for flipped_bits in combinations(range(0, 64, 2), 3):
        assert any(not any(mask >> bit & 3 for bit in flipped_bits) for mask in masks)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b c d"),
        (1, "A  b c d"),
        (1, "A  b c d"),
        (2, generate_text(1, 50)),
        (5, None),
        (4, ""),
        (None, "a b c d"),
    ]
    docs_df = documents(
        spark, [*rows, (3, generate_text(2, 50)), (None, generate_text(3, 50))]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (1, "A  b c d"),
        (2, generate_text(1, 50)),
        (3, generate_text(2, 50)),
        (4, ""),
        (None, generate_text(3, 50)),
    ]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
