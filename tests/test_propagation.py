"""Tests for label propagation with many categories: scores against a matrix-based reference, and disk usage."""

from __future__ import annotations

from contextlib import suppress
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np

from tests.support.compare import assert_same_rows
from tests.support.logs import create_df
from tidemark.models import graphs, propagation
from tidemark.session import shared_folder, ship_library

USERS, UNKNOWN_ITEMS, CATEGORIES = 40, 60, 70


def check_label_propagation(spark, name_length):
    """Assert that propagated scores match a NumPy reference, and return them.

    Each category has one labelled item. The first user has interacted with every unlabelled item except the first.
    """
    counts = np.random.default_rng(0).poisson(0.08, (USERS, UNKNOWN_ITEMS + CATEGORIES))
    counts[0, 1:UNKNOWN_ITEMS] += 1
    events = [
        (f"u{user}", f"i{item}")
        for (user, item), count in np.ndenumerate(counts)
        for _ in range(count)
    ]
    categories = [str(index).ljust(name_length, "x") for index in range(CATEGORIES)]
    changelog = [
        (index, f"i{UNKNOWN_ITEMS + index}", category)
        for index, category in enumerate(categories)
    ]

    user_weights, item_weights = (
        matrix / matrix.sum(axis=1, keepdims=True).clip(1)
        for matrix in (counts, counts.T)
    )
    scores = np.eye(UNKNOWN_ITEMS + CATEGORIES, CATEGORIES, -UNKNOWN_ITEMS)
    for _ in range(5):
        scores[:UNKNOWN_ITEMS] = (item_weights @ user_weights @ scores)[:UNKNOWN_ITEMS]
    expected = [
        (f"i{item}", categories[n], score)
        for (item, n), score in np.ndenumerate(scores[:UNKNOWN_ITEMS])
        if score
    ]

    result_df = graphs.propagate_categories(
        create_df(spark, events, "user_id string, content_id string"),
        create_df(
            spark, changelog, "arrival_seq bigint, content_id string, category string"
        ),
    )
    assert_same_rows(result_df, expected)
    return result_df


def test_scores_are_exact_with_multiple_passes_and_user_exceeding_block_size(
    spark, monkeypatch
):
    monkeypatch.setattr(propagation, "LINKS_PER_BLOCK", 20)
    monkeypatch.setattr(propagation, "MIN_BANDS_PER_PASS", 2)
    monkeypatch.setattr(propagation, "SCORES_PER_PASS", 0)
    check_label_propagation(spark, name_length=3)


def test_category_names_are_not_stored_with_every_score(spark):
    ship_library(spark)
    checkpoint_dir = Path(urlsplit(shared_folder(spark)).path)
    name_length = 2000
    existing_paths = set(checkpoint_dir.iterdir())
    bytes_written = 0
    result_df = check_label_propagation(spark, name_length)
    for table_dir in set(checkpoint_dir.iterdir()) - existing_paths:
        with suppress(FileNotFoundError):
            bytes_written += sum(file.stat().st_size for file in table_dir.rglob("*"))
    assert bytes_written < result_df.count() * name_length / 4
