"""Tests for probability calibration and recall-constrained thresholds."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.calibration import Calibration, recall_threshold, sigmoid


def test_fit_recovers_true_sigmoid_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    fitted = Calibration.fit(
        scores, rng.random(len(scores)) < sigmoid(2 * scores - 1), np.ones(len(scores))
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((2, -1), abs=0.1)


def test_separable_classes_yield_steep_finite_slope():
    low, high = Calibration.fit([0, 10], [False, True], [998, 98]).probability([0, 10])
    assert (low, high) == pytest.approx((0.001, 0.99))


@pytest.mark.parametrize(
    "scores, labels, share",
    [
        ([], [], 1 / 2),
        ([1, 2], [0, 0], 1 / 4),
        ([1, 1], [0, 1], 1 / 2),
        ([1, 2], [1, 0], 1 / 2),
    ],
)
def test_uninformative_scores_fall_back_to_base_rate(scores, labels, share):
    assert Calibration.fit(scores, labels, [1] * len(scores)).probability(
        [-9, 9]
    ) == pytest.approx([share, share])


def test_threshold_meets_target_recall_at_expected_confidence():
    samples = np.sort(np.random.default_rng(0).random((1000, 500)), axis=1)
    recalls = np.array(
        [1 - recall_threshold(scores, np.ones(500), recall=0.9) for scores in samples]
    )
    assert 0.93 < np.mean(recalls >= 0.9) < 0.99


def test_threshold_keeps_all_positives_in_small_sample():
    assert recall_threshold(np.array([0.2, 0.9]), np.array([1, 5]), recall=0.99) == 0.2
