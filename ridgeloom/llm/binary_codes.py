"""Balanced binary codes by iterative quantisation (Gong and Lazebnik, 2011), split for multi-index Hamming search.

Vectors are centred and projected onto their principal components. A learned rotation aligns them with the vertices
of a hypercube, and their signs become the bits. Randomly initialised rotations are concatenated to extend the code.
Each hash table is keyed by a different substring, so similar codes are likely to collide in at least one table.
"""

import math
from dataclasses import dataclass

import numpy as np

from ridgeloom.functions.arrays import row_dots, unit_rows

MAX_DIRECTIONS = 64
ROTATION_STEPS = 20
MAX_TABLES = 256
# Candidates that share a bucket are prefiltered on this many bits before their vectors are compared.
FILTER_BITS = 256
CALIBRATION_PAIRS = 4096


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation of the centred `points` by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(ROTATION_STEPS):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def _trial_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Build pairs with similarity `cosine` by rotating sampled unit vectors towards other sampled vectors."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))]
    targets = targets + 1e-3 * unit_rows(rng.standard_normal(targets.shape))
    orthogonal = unit_rows(targets - anchors * row_dots(anchors, targets)[:, None])
    return np.stack([anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal])


@dataclass(frozen=True)
class HammingIndex:
    """Maps unit vectors to binary codes and hash table keys. `recall` is measured on pairs at the cosine threshold."""

    mean: np.ndarray
    planes: np.ndarray
    tables: int
    key_bits: int
    radius: int
    recall: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        cosine: float,
        key_bits: int,
        target_recall: float,
        seed: int = 0,
    ) -> "HammingIndex":
        """Train on half of the unit vectors in `sample`, adding tables until held-out pairs reach `target_recall`.

        If `MAX_TABLES` tables are not enough, the keys are shortened, down to one table with a single bucket.
        """
        rng = np.random.default_rng(seed)
        training, held_out = (
            sample[: (len(sample) + 1) // 2],
            sample[len(sample) // 2 :],
        )
        mean = training.mean(axis=0)
        components = np.linalg.eigh(
            (training - mean).T @ (training - mean)
        ).eigenvectors[:, -MAX_DIRECTIONS:]
        points, pairs = (training - mean) @ components, (
            _trial_pairs(held_out, cosine, rng) - mean
        ) @ components
        rotations, bit_diffs = [], np.empty((CALIBRATION_PAIRS, 0), bool)

        def count_bit_diffs(start: int, stop: int) -> np.ndarray:
            nonlocal bit_diffs
            while bit_diffs.shape[1] < stop:
                rotations.append(learn_rotation(points, rng))
                bit_diffs = np.hstack(
                    [bit_diffs, np.not_equal(*(pairs @ rotations[-1] > 0))]
                )
            return bit_diffs[:, start:stop].sum(axis=1)

        distances = count_bit_diffs(0, FILTER_BITS)
        radius = int(distances.max() + distances.std()) + 1
        num_tables, matched = 0, np.zeros(CALIBRATION_PAIRS, bool)
        while matched.mean() < target_recall:
            if num_tables == MAX_TABLES:
                num_tables, matched, key_bits = (
                    0,
                    np.zeros(CALIBRATION_PAIRS, bool),
                    key_bits - 1,
                )
            matched |= (
                count_bit_diffs(num_tables * key_bits, (num_tables + 1) * key_bits) == 0
            )
            num_tables += 1
        # Round up to whole bytes so that packing adds no constant padding bits.
        code_bits = 8 * math.ceil(max(FILTER_BITS, num_tables * key_bits) / 8)
        count_bit_diffs(0, code_bits)
        planes = components @ np.hstack(rotations)[:, :code_bits]
        return cls(mean, planes, num_tables, key_bits, radius, float(matched.mean()))

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the packed code of each unit vector. The filter bits come first."""
        return np.packbits((unit_vectors - self.mean) @ self.planes > 0, axis=1)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return the bucket key of each packed code in each hash table."""
        bits = np.unpackbits(codes, axis=1)[:, : self.tables * self.key_bits]
        return bits.reshape(len(codes), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits, dtype=np.int32)
        )
