"""Tests for line deduplication, using a brute-force comparison with all earlier lines as the reference."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tidemark.llm.line_dedup import dedup_lines, drop_repeated_lines, within_one_edit


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(previous[j] + (x != y), previous[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_line_dedup(rows: list[tuple[int, str]], max_edits: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        n_exact_repeats = 0
        n_near_repeats = 0
        for line in text.split("\n"):
            candidates = (
                other for other in seen if abs(len(other) - len(line)) <= max_edits
            )
            if line in seen:
                n_exact_repeats += 1
            elif line.strip() and any(
                edit_distance(line, other) <= max_edits for other in candidates
            ):
                n_near_repeats += 1
            else:
                retained_lines.append(line)
            seen |= {line} if line.strip() else set()
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(text.split("\n")),
                n_exact_repeats,
                n_near_repeats,
            )
        )
    return result


def make_edited_corpus() -> list[tuple[int, str]]:
    """Generate documents by sampling lines of length 0 to 26 and applying up to two random edits to each."""
    rng, alphabet = random.Random(0), "abé🙂"
    base_lines = ["".join(rng.choices(alphabet, k=length)) for length in range(27)]

    def apply_random_edits(line: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randrange(2) :]
            )
        return line

    return [
        (doc_id, "\n".join(map(apply_random_edits, rng.choices(base_lines, k=6))))
        for doc_id in rng.sample(range(999), 60)
    ]


@given(st.text("ab", max_size=6), st.text("ab", max_size=6))
def test_within_one_edit_matches_edit_distance(a, b):
    assert within_one_edit(a, b) == (edit_distance(a, b) <= 1)


@pytest.mark.parametrize("max_edits", [0, 1])
def test_removes_only_lines_within_max_edits_of_earlier_line(
    spark, no_broadcast, max_edits
):
    rows = make_edited_corpus()
    result = dedup_lines(documents(spark, rows), max_edits)
    expected = reference_line_dedup(rows, max_edits)
    assert to_multiset(
        result.select("doc_id", "text", "n_lines", "n_exact_repeats", "n_near_repeats")
    ) == to_multiset(expected)
    assert sum(row[4] for row in expected) >= 50 * max_edits


def test_handles_edge_case_rows_as_documented(spark):
    rows = make_edge_case_documents()
    long_text = dict(rows)[20]
    duplicate_rows = [
        (30, long_text[:150_000] + "#" + long_text[150_000:]),
        (None, "one"),
        (2**40, generate_text(2, 30)),
    ]
    docs = documents(spark, rows + duplicate_rows[:2]).selectExpr("*", "-1L AS n_chars")
    result = drop_repeated_lines(docs)
    assert result.dtypes == docs.dtypes
    extra_values = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    expected = [
        (*row, *extra_values, -1) for row in rows if row not in duplicate_rows
    ] + [(i, "", *extra_values, 0) for i, _ in duplicate_rows]
    assert to_multiset(result) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_rejects_max_edits_above_one(spark):
    with pytest.raises(ValueError):
        dedup_lines(documents(spark, []), max_edits=2)
