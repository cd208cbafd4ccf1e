"""Tests for exact deduplication, using in-memory grouping as the reference."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from tests.llm.samples import Document, to_multiset, documents, make_edge_case_documents
from tidemark.llm.exact_dedup import find_exact_duplicates


def reference_exact_dedup(rows: list[Document]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            doc_id,
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(members))
    ]


@pytest.mark.parametrize(
    "settings", [{}, {"salts": 2}, {"salts": 3, "digest_bytes": 0}], ids=str
)
def test_result_is_independent_of_salting_and_digest_collisions(spark, settings):
    skewed_rows = [
        (100 + n, "hot" + " " * (n % 7) + "text" if n % 3 == 0 else f"text {n // 2}")
        for n in range(600)
    ]
    whitespace_variants = [
        (1000, "é é"),
        (1001, "éé  "),
        (1002, "é é"),
        (None, "éé\t\t"),
    ]
    rows = (
        make_edge_case_documents()
        + skewed_rows
        + whitespace_variants
        + make_edge_case_documents()[:4]
    )
    assert to_multiset(
        find_exact_duplicates(documents(spark, rows), **settings)
    ) == to_multiset(reference_exact_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
