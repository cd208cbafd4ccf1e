"""Calibrate a classifier's raw scores into probabilities and thresholds, using held-out labelled data."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing logistic mapping from raw score to probability."""

    slope: float
    intercept: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.asarray(scores, float) + self.intercept)

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> Calibration:
        """Fit Platt scaling with `counts` as frequency weights. Target smoothing keeps the parameters finite.

        If the scores are uninformative, as with single-class or empty input, every score maps to the smoothed
        positive rate.
        """
        scores, labels, counts = (
            np.asarray(scores, float),
            np.asarray(labels, bool),
            np.asarray(counts, float),
        )
        positives = counts[labels].sum()
        negatives = counts[~labels].sum()
        baseline = cls(0.0, math.log((positives + 1) / (negatives + 1)))
        if not positives or not negatives or np.ptp(scores) == 0:
            return baseline
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design_matrix = np.column_stack((scores, np.ones(len(scores))))

        def loss(params: np.ndarray) -> float:
            return counts @ (
                np.logaddexp(0, design_matrix @ params)
                - targets * (design_matrix @ params)
            )

        params = np.array([baseline.slope, baseline.intercept])
        for _ in range(50):
            probs = sigmoid(design_matrix @ params)
            hessian = design_matrix.T * (
                counts * probs * (1 - probs)
            ) @ design_matrix + 1e-9 * np.eye(2)
            newton_step = np.linalg.solve(
                hessian, design_matrix.T @ (counts * (probs - targets))
            )
            params = min(
                (params - newton_step / 4**damping for damping in range(5)), key=loss
            )
        return cls(*params.tolist()) if params[0] > 0 else baseline


def recall_threshold(
    scores: np.ndarray, counts: np.ndarray, recall: float, confidence: float = 0.95
) -> float:
    """Return the highest threshold that achieves at least `recall` on unseen positives with the given `confidence`.

    `scores` holds the scores of the positive examples in ascending order and `counts` their frequencies. The binomial
    distribution bounds how many may fall below the threshold. If there are too few examples to reach the confidence
    level, the lowest score is returned.
    """
    total = int(np.sum(counts))
    if not total or not 0 < recall < 1:
        raise ValueError(
            "a threshold needs positive examples and a recall between 0 and 1"
        )
    misses = np.arange(total)
    log_binom = np.concatenate(
        ([0], np.cumsum(np.log((total - misses[:-1]) / misses[1:])))
    )
    cdf = np.cumsum(
        np.exp(
            log_binom
            + misses * math.log(1 - recall)
            + (total - misses) * math.log(recall)
        )
    )
    max_misses = max(0, np.searchsorted(cdf, 1 - confidence, side="right") - 1)
    return float(scores[np.searchsorted(np.cumsum(counts), max_misses, side="right")])
