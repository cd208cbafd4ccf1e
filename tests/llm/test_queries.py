"""End-to-end query tests on the sample corpus, covering output schemas and values derived from the operators."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import to_multiset, reference_token_ids
from tests.llm.test_byte_bpe import DEFAULT_RANKS_FILE, public
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_simhash import reference_fingerprint_groups, reference_fingerprint
from tests.support.compare import assert_matches_sql
from tidemark.llm import cli, queries, queries_sql
from tidemark.llm.tokenizing import vocabulary_path


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def columns(df) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def test_line_dedup(spark, small_dir, texts):
    rows = queries.line_dedup(spark, small_dir).collect()
    lines = [line for row in rows for line in row.text.split("\n") if line.strip()]
    distinct_input_lines = {
        line for text in texts.values() for line in text.split("\n") if line.strip()
    }
    assert (
        len(set(lines))
        == len(lines)
        == len(distinct_input_lines) - sum(row.n_near_repeats for row in rows)
    )
    assert sorted(row.doc_id for row in rows) == sorted(texts)


def test_secret_spans(spark, medium_dir):
    result = queries.secret_spans(spark, medium_dir)
    counts = result.select("doc_id", "n_assign", "n_access", "n_hex")
    assert_matches_sql(counts, queries_sql.SECRET_RULE_COUNTS, medium_dir)
    rows = result.collect()
    for row in rows:
        assert row.base_sha256 == sha256(
            ",".join(span for span in row.spans.split(",") if "learned" not in span)
        )
    assert any(row.spans for row in rows) and sum(row.n_learned for row in rows) <= 2


def test_best_fit_packing(spark, small_dir, texts):
    result = queries.best_fit_packing(spark, small_dir)
    assert columns(result) == (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )
    encoded = {
        doc_id: reference_token_ids(vocabulary_path("word_bpe_49k.json"), text, 0)
        for doc_id, text in texts.items()
    }
    rows = result.collect()
    assert all(
        row.ids_crc32 == crc32(encoded[row.doc_id][row.start : row.start + 2048])
        for row in rows
    )
    lengths = get_sequence_lengths(rows, 2048)
    assert sum(lengths) == sum(map(len, encoded.values())) > 2048 * (len(lengths) - 2)


def test_toxicity_scores(spark, medium_dir):
    result = queries.toxicity_scores(spark, medium_dir)
    assert (
        columns(result)
        == "doc_id bigint, held_out boolean, score double, predicted int"
    )
    rows = result.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    non_toxic_scores, toxic_scores = (
        [row.score for row in rows if row.held_out and labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    roc_auc = (
        np.sign(np.subtract.outer(toxic_scores, non_toxic_scores)).mean() + 1
    ) / 2
    assert roc_auc > 0.85


def test_simhash_near_dedup(spark, small_dir, texts):
    expected = reference_fingerprint_groups(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in texts.items()]
    )
    actual = queries.simhash_near_dedup(spark, small_dir)
    assert to_multiset(actual) == to_multiset(
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )


def test_token_id_output(spark, small_dir, texts):
    expected, start = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = reference_token_ids(vocabulary_path("byte_bpe_50k.json"), text, 2)
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert to_multiset(queries.token_id_output(spark, small_dir)) == to_multiset(
        expected
    )


def test_exact_dedup_via_cli(spark, medium_dir, tmp_path):
    cli.main(
        ["exact_dedup", "--data", medium_dir, "--output", f"{tmp_path}/result"], spark
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), queries_sql.EXACT_DEDUP, medium_dir
    )
    assert len(cli.get_named_queries()) == 10


def test_byte_bpe_round_trip(spark, small_dir, texts):
    encoded = {
        doc_id: public(DEFAULT_RANKS_FILE)[1].encode_ordinary(text)
        for doc_id, text in texts.items()
    }
    assert to_multiset(queries.byte_bpe_round_trip(spark, small_dir)) == to_multiset(
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in encoded.items()
    )


def test_embedding_near_dedup(spark, small_dir):
    result = queries.embedding_near_dedup(spark, small_dir)
    assert (
        columns(result)
        == "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    )
    table = pq.read_table(f"{small_dir}/embeddings.parquet")
    vectors = np.array(table["embedding"].to_pylist())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    degrees = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    assert to_multiset(result.select("vec_id", "n_links")) == to_multiset(
        zip(table["vec_id"].to_pylist(), degrees)
    )


def test_license_labels(spark, medium_dir):
    result = queries.license_labels(spark, medium_dir)
    assert_matches_sql(
        result.drop("labels", "score"), queries_sql.BASE_LICENSE_PHRASES, medium_dir
    )
    rows = result.collect()
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in rows
    )
