"""Multiprobe cross-polytope LSH for unit vectors (Andoni et al., 2015).

Each hash function applies a pseudo-random rotation to a vector and returns the nearest signed axis. The rotation is
three rounds of random sign flips and the fast Hadamard transform. Several hashes are combined into one bucket key per
table, and each vector also probes the next closest buckets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from tidemark.llm.batches import splitmix64

# Below this width, three rounds do not mix well enough to approximate a random rotation.
_MIN_WIDTH = 32
_TRIAL_PAIRS = 2000
# Minimum ratio of buckets to probes in a table, to keep collisions between unrelated vectors rare.
_BUCKETS_PER_PROBE = 8


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n). Height must be a power of two."""
    height = len(matrix)
    result = matrix / math.sqrt(len(matrix))
    for level in range(height.bit_length() - 1):
        upper, lower = result.reshape(height >> level + 1, 2, -1).swapaxes(0, 1)
        result = np.stack((upper + lower, upper - lower), axis=1)
    return result.reshape(matrix.shape)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with enough tables to reach `recall` for pairs exactly at `threshold`. Closer pairs have higher recall.

    A table has (2 x width) ** `hashes` buckets, about two million for 64 dimensions and three hashes. As the corpus
    size `vectors` grows, hashes are added to limit collisions, and tables are added to maintain the target recall.
    """

    threshold: float = 0.95
    recall: float = 0.995
    hashes: int = 3
    probes: int = 4
    seed: int = 0
    vectors: int = 1

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe. The first probe is the vector's home bucket."""
        return np.stack(
            [
                self._probe(unit_vectors, table_idx)
                for table_idx in range(
                    _estimate_table_count(self, unit_vectors.shape[1])
                )
            ],
            axis=1,
        )

    def _probe(self, unit_vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return the lowest-cost buckets in one table. A probe's cost is the sum of squared gaps to the best axes."""
        num_vectors, dim = unit_vectors.shape
        width = max(_MIN_WIDTH, 1 << (dim - 1).bit_length())
        padded = np.zeros((width, num_vectors), np.float32)
        padded[:dim] = unit_vectors.T
        num_hashes = max(
            self.hashes,
            math.ceil(
                math.log(self.vectors * self.probes * _BUCKETS_PER_PROBE, 2 * width)
            ),
        )
        signs = np.random.default_rng((self.seed, table_idx)).choice(
            np.float32([-1, 1]), (num_hashes, 3, width, 1)
        )
        keys = splitmix64(np.full((num_vectors, 1), dim << 24 | table_idx))
        costs = np.zeros((num_vectors, 1), np.float32)
        for hash_signs in signs:
            rotated = padded
            for round_signs in hash_signs:
                rotated = hadamard_transform(rotated * round_signs)
            axes, gaps = _nearest_axes(
                np.ascontiguousarray(rotated.T), min(self.probes, width)
            )
            keys = (keys[:, :, None] + axes[:, None, :]).reshape(num_vectors, -1)
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(num_vectors, -1)
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = splitmix64(np.take_along_axis(keys, best_idx, 1))
            costs = np.take_along_axis(costs, best_idx, 1)
        return keys.view(np.int64)


def _nearest_axes(rotated: np.ndarray, num_axes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's nearest signed axes and their gaps to the largest absolute coordinate."""
    row_idx = np.arange(len(rotated))
    magnitudes = np.abs(rotated)
    axes = np.empty((len(rotated), num_axes), np.int64)
    for rank in range(num_axes):
        axes[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[row_idx, axes[:, rank]] = -1
    values = np.take_along_axis(rotated, axes, 1)
    return (2 * axes + (values < 0)).astype(np.uint64), np.abs(values[:, :1]) - np.abs(
        values
    )


@lru_cache(maxsize=64)
def _estimate_table_count(hasher: CrossPolytopeLSH, length: int) -> int:
    """Estimate the tables needed for the target recall from the collision rate of random pairs at the threshold."""
    rng = np.random.default_rng(hasher.seed)
    num_pairs = max(100, _TRIAL_PAIRS * 256 // max(length, 256))
    anchors, orthogonal = rng.normal(size=(2, num_pairs, max(length, 2)))
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    orthogonal -= (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    neighbours = (
        hasher.threshold * anchors + math.sqrt(1 - hasher.threshold**2) * orthogonal
    )
    keys_a = hasher._probe(anchors, 0)
    keys_b = hasher._probe(neighbours, 0)
    num_collisions = (
        ((keys_a == keys_b[:, :1]) | (keys_b == keys_a[:, :1])).any(axis=1).sum()
    )
    conservative_rate = max(num_collisions - math.sqrt(num_collisions), 1) / num_pairs
    return math.ceil(math.log(1 - hasher.recall) / math.log(1 - conservative_rate))


def first_collision_bucket(
    buckets: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """For each vector pair, return the first home bucket of one that the other probes, or 0 if they never collide."""
    collision_buckets = np.zeros(len(a), np.int64)
    pending = np.arange(len(a))
    for table in buckets.swapaxes(0, 1):
        for home_idx, query_idx in ((a, b), (b, a)):
            home_buckets = table[home_idx[pending], 0]
            has_collision = (table[query_idx[pending]] == home_buckets[:, None]).any(
                axis=1
            )
            collision_buckets[pending[has_collision]] = home_buckets[has_collision]
            pending = pending[~has_collision]
    return collision_buckets
