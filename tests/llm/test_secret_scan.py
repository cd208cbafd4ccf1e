"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tidemark.llm import queries, secret_scan
from tidemark.llm.char_cnn import CharCnn, windows
from tidemark.llm.secret_examples import (
    FINDINGS_SCHEMA,
    generate_synthetic_findings,
    generate_bootstrap_findings,
)
from tidemark.llm.secret_rules import find_all_spans

HEX = "0123456789abcdef" * 2
AWS_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
UNKNOWN_FORMAT_SECRET = "zq_" + "Xk3Tn8Qw1Zr5Lp9Vb2Hs6Jd4Mf7Gc0Ye"


@pytest.fixture(scope="module")
def scanner(spark):
    docs = documents(
        spark,
        [(100 + seed, generate_text(seed, 60)) for seed in range(200)]
        + make_edge_case_documents(),
    )
    return secret_scan.train(generate_bootstrap_findings(docs))


@pytest.mark.parametrize(
    "text, expected",
    [
        (f'🙂 Token = "{HEX}"', [("assign", 2, 43), ("hex", 11, 43)]),
        (
            f"x{AWS_ACCESS_KEY_ID} {AWS_ACCESS_KEY_ID[:19]} {HEX[:23]}",
            [("access", 1, 21)],
        ),
        ("'APIKEY' : abc.de api_key=short", [("assign", 1, 17)]),
        ("token=token: abcdefgh", []),
        ("toKen=abcdefgh password\t=abcdefgh", []),
    ],
)
def test_rules_find_leftmost_matches_and_enforce_min_length(text, expected):
    assert [
        (span.kind, span.start, span.end) for span in find_all_spans(text) if span.kind
    ] == expected


def test_rule_matches_are_excluded_from_model_candidates():
    assert all(
        span.kind
        for span in find_all_spans(f"Use password={HEX[:18]} or {AWS_ACCESS_KEY_ID}.")
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharCnn(
        {
            name: matrix.astype(float)
            for name, matrix in CharCnn.untrained(rng).weights.items()
        }
    )
    inputs = rng.integers(0, 256, (4, 20), dtype=np.uint8)
    targets = np.array([0.0, 1, 1, 0])

    def loss(name: str, delta: np.ndarray) -> float:
        logits = CharCnn(
            network.weights | {name: network.weights[name] + delta}
        ).forward(inputs)["logits"]
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in network.gradients(inputs, targets).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        assert loss(name, delta) - loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-4
        )


def test_windows_cover_last_character_of_long_span():
    assert ord("!") + 128 in windows(("before", "x" * 1000 + "!", "after"))[-1]


def test_recall_and_calibration_on_unseen_findings(scanner):
    findings = list(
        generate_synthetic_findings(generate_text(999, 40), seed=999, count=3000)
    )
    is_secret = np.array([finding[3] for finding in findings])
    logits = scanner.network.logits([finding[:3] for finding in findings])
    assert np.mean(logits[is_secret] >= scanner.threshold) >= 0.97
    assert np.mean(logits[~is_secret] >= scanner.threshold) <= 0.01
    assert np.mean((scanner.calibration.probability(logits) - is_secret) ** 2) < 0.01


def test_model_detects_unknown_secret_formats_without_false_positives(scanner):
    non_secrets = "card 4000123412341234 from 192.168.100.200. mail anna.42@mail3.example.com AbstractWidgetFactory"
    text = f"{generate_text(1, 20)} {UNKNOWN_FORMAT_SECRET} {generate_text(2, 20)} {non_secrets} {generate_text(3, 9)} mysql://app:h7Gq2Lx9Tb@db"
    findings = [
        (span["kind"], text[span["start"] : span["end"]]) for span in scanner.find(text)
    ]
    assert findings[0] == ("learned", UNKNOWN_FORMAT_SECRET)
    assert findings[1:] and all(
        value.startswith("h7Gq2Lx9Tb") for _, value in findings[1:]
    )


def test_preserves_edge_case_rows_and_redacts_secrets_in_long_text(spark, scanner):
    long_text = generate_text(1, 40_000)
    docs = documents(
        spark,
        [
            *make_edge_case_documents(),
            (99, f"{AWS_ACCESS_KEY_ID} {long_text} token={HEX}"),
        ],
    )
    counts = scanner.scan(docs).selectExpr("doc_id", "size(spans)")
    assert to_multiset(counts) == to_multiset(
        [*((doc_id, 0) for doc_id, _ in make_edge_case_documents()), (99, 3)]
    )
    redacted_docs = scanner.redact(docs)
    assert redacted_docs.columns == docs.columns
    expected = [
        *make_edge_case_documents(),
        (99, f"<SECRET> {long_text} token=<SECRET>"),
    ]
    assert to_multiset(redacted_docs.select("doc_id", "text")) == to_multiset(expected)


def test_reports_full_assignment_and_redacts_only_its_value(
    spark, scanner, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "secret_scanner", lambda docs: scanner)
    docs = documents(spark, [(1, f'🙂 Token = "{HEX}" and passwd:{AWS_ACCESS_KEY_ID}')])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.secret_spans(spark, str(tmp_path)).collect()
    spans = "assign:2:43,hex:11:43,assign:49:76,access:56:76"
    assert row[:6] == (1, 2, 1, 1, sha256(spans.encode()).hexdigest(), spans)
    assert (
        scanner.redact(docs).first().text == '🙂 Token = "<SECRET>" and passwd:<SECRET>'
    )


def test_empty_input_returns_no_rows(spark, scanner):
    assert (
        scanner.scan(documents(spark, [])).isEmpty()
        and scanner.redact(documents(spark, [])).isEmpty()
    )


def test_bootstrap_findings_are_diverse_when_all_rows_are_duplicates(spark):
    duplicate_docs = spark.range(5000).selectExpr(
        "1L AS doc_id", "'the same text' AS text"
    )
    assert (
        generate_bootstrap_findings(duplicate_docs, count=400)
        .select("span")
        .distinct()
        .count()
        > 200
    )


def test_rejects_training_data_without_positive_examples(spark):
    with pytest.raises(ValueError):
        secret_scan.train(
            spark.createDataFrame(
                [(None, "x", None, False), ("", "y", "", None)], FINDINGS_SCHEMA
            ).coalesce(1)
        )
