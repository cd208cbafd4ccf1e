"""Tests for license scanning, using a brute-force phrase search and notices with known edits."""

from __future__ import annotations

import random

import pytest

from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tidemark.llm.license_scan import find_best_span, scan_licenses, tokenize_words
from tidemark.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate


def test_tokenizer_splits_and_lowercases_ascii_only():
    assert tokenize_words("MIT_License,É2 x [a]") == ["mit", "license", "É2 x", "a"]


def test_best_span_excludes_surrounding_words():
    assert find_best_span(list("abcde"), dict(enumerate("axabXcdeyy", 100)), 102) == (
        102,
        108,
        1,
    )


def test_phrase_matches_equal_brute_force_search(spark):
    rng = random.Random(0)
    vocabulary = "MIT mit License license apache General public x liceNSE\n é -".split(
        " "
    )
    rows = make_edge_case_documents() + [
        (100 + n, " ".join(rng.choices(vocabulary, k=n))) for n in range(80)
    ]
    rows += [
        (7, "general public license"),
        (7, "general public license"),
        (None, generate_text(1, 20_000) + " MIT-License"),
    ]
    phrases = [
        (template.label, tokenize_words(template.text)) for template in BASE_PHRASES
    ]

    def find_phrase_matches(words: list[str]) -> list[tuple]:
        starts = range(len(words))
        return [
            (pos, label)
            for pos in starts
            for label, phrase in phrases
            if words[pos : pos + len(phrase)] == phrase
        ]

    actual = scan_licenses(documents(spark, rows), BASE_PHRASES).collect()
    assert to_multiset(
        (row.doc_id, row.n_words, *((m.first_word, m.label) for m in row.matches))
        for row in actual
    ) == to_multiset(
        (doc_id, len(words := tokenize_words(text or "")), *find_phrase_matches(words))
        for doc_id, text in rows
    )


def test_matches_edited_notices_across_diagonals_and_ignores_fragments(spark):
    notice = tokenize_words(
        next(template.text for template in NOTICES if template.label == "bsd")
    )
    edited_notice = [*notice[:5], "new", "words", *notice[5:12], *notice[13:]]
    bodies = [
        notice,
        edited_notice,
        notice * 2,
        notice[:12],
        notice[11:] + notice[:11],
        [],
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 10)} {' '.join(body)}. {generate_text(9, 10)}",
        )
        for doc_id, body in enumerate(bodies)
    ]
    actual = scan_licenses(documents(spark, rows)).sort("doc_id").collect()
    n_words = len(notice)
    assert [
        [(m.label, m.first_word, m.end_word, m.score) for m in row.matches]
        for row in actual
    ] == [
        [("bsd", 10, 10 + n_words, 1.0)],
        [("bsd", 10, 11 + n_words, 1 - 3 / n_words)],
        [("bsd", 10, 10 + n_words, 1.0), ("bsd", 10 + n_words, 10 + 2 * n_words, 1.0)],
        [],
        [],
        [],
    ]


def test_words_between_nearby_edits_count_as_matches(spark):
    # Synthetic variant of the BSD notice, written for this test.
    text = (
        "Redistribution and usage in source or binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    )
    rows = [(1, text), (1, text), (1, f"{generate_text(1, 10)} {text}"), (None, text)]
    actual = (
        scan_licenses(documents(spark, rows))
        .selectExpr("doc_id", "inline(matches)")
        .drop("template")
    )
    expected = [(1, 0), (1, 0), (1, 10), (None, 0)]
    assert to_multiset(actual) == to_multiset(
        (doc_id, start, start + 21, "bsd", 1 - 2 / 21) for doc_id, start in expected
    )


def test_scores_match_brute_force_edit_distance(spark, either_join):
    template = next(template for template in NOTICES if template.label == "bsd")
    notice = tokenize_words(template.text)
    rng = random.Random(0)
    rows = []
    expected = []
    for doc_id in range(1500):
        # Apply synthetic edits to the notice.
        body = list(notice)
        for _ in range(doc_id % 7):
            pos = rng.randrange(len(body))
            body[pos : pos + 1] = rng.choice([[], ["other"], ["extra", body[pos]]])
        rows.append(
            (
                doc_id,
                text := f"{generate_text(doc_id, doc_id % 5)} {' '.join(body)} {generate_text(doc_id, doc_id % 3)}",
            )
        )
        column = list(range(len(notice) + 1))
        min_edits = len(notice)
        for word in tokenize_words(text):
            previous, column = column, [0]
            for pos, notice_word in enumerate(notice):
                column.append(
                    min(
                        previous[pos] + (word != notice_word),
                        previous[pos + 1] + 1,
                        column[pos] + 1,
                    )
                )
            min_edits = min(min_edits, column[-1])
        score = 1 - min_edits / len(notice)
        expected.append((doc_id, score if score >= template.min_score else None))
    actual = scan_licenses(documents(spark, rows), [template])
    assert to_multiset(
        actual.selectExpr("doc_id", "array_max(matches.score)")
    ) == to_multiset(expected)


def test_prefix_shared_by_multiple_templates_returns_one_row(spark):
    actual = scan_licenses(
        documents(spark, [(1, "Creative Commons Attribution-ShareAlike")]), NOTICES
    )
    assert to_multiset(
        actual.selectExpr("doc_id", "array_join(matches.label, ',')")
    ) == to_multiset([(1, "cc-by-sa")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [LicenseTemplate("none", "...")])
