"""Test the toxicity classifier on held-out documents. The toxic words are made up for these tests."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.settings import NO_BROADCAST, configured
from tidemark.llm import toxicity

TOXIC_WORDS = "blorf snargle grumkin zzyx wumpus dreck".split()
LABELS_SCHEMA = "doc_id bigint, toxic int"


def document(doc_id: int) -> str:
    """Generate text with three toxic words if the ID is a multiple of four, or one polite word if it is odd."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randint(20, 300)).split()
    for word in (
        rng.sample(TOXIC_WORDS, 3) if doc_id % 4 == 0 else ["kindly"] * (doc_id % 2)
    ):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model where a third of the labelled rows are exact or near duplicates of one toxic document."""
    duplicates = [
        (5000 + i, f"{document(4)} {generate_text(i, i % 3)}") for i in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 900)] + [
        (None, 1),
        (101, None),
        (104, 1),
        (0, 0),
    ]
    docs_df = documents(
        spark,
        [(doc_id, document(doc_id)) for doc_id in range(100, 900)]
        + duplicates
        + make_edge_case_documents(),
    )
    labels += [(doc_id, 1) for doc_id, _ in duplicates]
    return toxicity.train(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA).coalesce(1)
    )


def test_hash_words_ignores_case_and_punctuation():
    hashes, offsets = toxicity.hash_words(pa.array(["Été, “été”!", "", "ÉTÉ x", "y"]))
    assert offsets.tolist() == [0, 2, 2, 4, 5]
    assert len(set(hashes[:3])) == 1 and len(set(hashes)) == 3


def test_each_dictionary_compresses_its_own_class_better(model):
    toxic, neutral, polite = model.dictionaries.margins(
        pa.array(["xx blorf yy", "xx yy", "xx kindly yy"])
    )
    assert toxic > neutral == 0 > polite


def test_classifies_held_out_documents(spark, model):
    predictions = model.score(
        documents(spark, [(doc_id, document(doc_id)) for doc_id in range(1000, 1400)])
    ).collect()
    assert sum(row.predicted for row in predictions if row.doc_id % 4 == 0) >= 97
    assert sum(row.predicted for row in predictions if row.doc_id % 4) <= 3


def test_detects_toxicity_at_end_of_long_text_and_keeps_edge_case_rows(spark, model):
    docs_df = documents(
        spark,
        [
            *make_edge_case_documents(),
            (99, generate_text(7, 50_000) + " Blorf, you GRUMKIN wumpus!"),
        ],
    )
    predictions = model.score(docs_df).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id == 99)
        for row in predictions
    )
    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.columns == docs_df.columns
    assert to_multiset(non_toxic_df.select("doc_id", "text")) == to_multiset(
        make_edge_case_documents()
    )


def test_learns_rare_cooccurring_toxic_words_and_ignores_spurious_words(spark):
    rare_words = "fleem quonk vrask yurgle".split()
    texts = [generate_text(doc_id, 40) for doc_id in range(400)]
    for i, doc_id in enumerate(range(0, 400, 10)):
        texts[doc_id] = " ".join(
            [*TOXIC_WORDS[:4], rare_words[i % 4], texts[doc_id], "teapot" * (i < 2)]
        )
    labels_df = spark.range(0, 400, 1, 1).selectExpr(
        "id AS doc_id", "int(id % 10 = 0) AS toxic"
    )
    trained_model = toxicity.train(documents(spark, enumerate(texts)), labels_df)
    *toxic_margins, spurious_margin = trained_model.dictionaries.margins(
        pa.array([f"xx {word} yy" for word in [*rare_words, "teapot"]])
    )
    assert min(toxic_margins) > spurious_margin == 0
    assert (
        trained_model.score(
            documents(spark, [(1, f" {generate_text(1, 5)} ".join(rare_words))])
        )
        .first()
        .predicted
        == 1
    )


def test_excludes_only_verified_duplicates_from_counts_and_calibration(
    spark, monkeypatch
):
    """Documents that only share a line are all counted. Full copies, even with an extra word, are deduplicated."""
    rows = [
        (i, f"{generate_text(9000, 60)}\n{generate_text(i, 20)}") for i in range(200)
    ]
    rows += [
        (200 + i, f"{generate_text(9001, 100)} teapot {generate_text(i, i % 2)}")
        for i in range(200)
    ]
    labels_df = spark.range(0, 400, 1, 1).selectExpr(
        "id AS doc_id", "int(id % 10 = 0 OR id >= 200) AS toxic"
    )
    monkeypatch.setattr(
        toxicity,
        "_train_dictionaries",
        train_spy := Mock(wraps=toxicity._train_dictionaries),
    )
    monkeypatch.setattr(
        toxicity.Calibration, "fit", fit_spy := Mock(wraps=toxicity.Calibration.fit)
    )
    trained_model = toxicity.train(documents(spark, rows), labels_df)
    assert to_multiset(
        train_spy.call_args.args[0].groupBy("toxic").count()
    ) == to_multiset([(True, 21), (False, 180)])
    _, toxic, counts = fit_spy.call_args.args
    assert (counts @ toxic, counts.sum()) == (21, 201)
    assert trained_model.dictionaries.margins(pa.array(["xx teapot yy"])).tolist() == [
        0
    ]


def test_shuffle_and_broadcast_joins_train_same_model(spark):
    docs_df = documents(spark, [(doc_id, document(doc_id)) for doc_id in range(300)])
    labels_df = spark.range(0, 300, 1, 1).selectExpr(
        "id AS doc_id", "int(id % 4 = 0) AS toxic"
    )
    with configured(spark, NO_BROADCAST):
        shuffle_join_model = toxicity.train(docs_df, labels_df)
    assert shuffle_join_model == toxicity.train(docs_df, labels_df)


def test_model_without_labels_predicts_non_toxic(spark):
    untrained_model = toxicity.train(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA).coalesce(1)
    )
    assert to_multiset(
        untrained_model.score(documents(spark, [(1, "blorf")]))
    ) == to_multiset([(1, 0.5, 0)])
    assert untrained_model.score(documents(spark, [])).isEmpty()
