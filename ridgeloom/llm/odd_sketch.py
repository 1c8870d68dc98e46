"""Compute shingle sets, MinHash signatures, LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples shared by two sets
cancel in the XOR of their sketches, so its popcount (the Hamming distance) estimates how much the sets differ. The
estimate is more precise for more similar sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ridgeloom.llm.texts import lengths_to_offsets, run_sums, splitmix64, word_hashes

# Number of standard deviations between the similarity threshold and the sketch filter's rejection cutoff.
SAFETY_MARGIN = 4.5


def _odd_factors(count: int) -> np.ndarray:
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over `width`-word shingles, with a Jaccard similarity threshold of `percent`.

    With the defaults, a pair exactly at the threshold shares no band with a probability of about 2e-6.
    """

    width: int = 5
    percent: int = 75
    bands: int = 48
    band_samples: int = 5
    sketch_words: int = 16

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets.

        A text with fewer than `width` words produces one shingle of all its words, or none if it has no words.
        """
        words, offsets = word_hashes(texts)
        lengths = np.diff(offsets)
        words_remaining = np.repeat(offsets[1:], lengths) - np.arange(len(words))
        shingles = np.zeros_like(words)
        for shift, multiplier in enumerate(_odd_factors(self.width)[: len(words)]):
            limit = len(words) - shift
            shingles[:limit] += (
                words[shift:] * multiplier * (words_remaining[:limit] > shift)
            )
        is_complete = words_remaining >= np.repeat(
            np.minimum(lengths, self.width), lengths
        )
        shingles = splitmix64(shingles[is_complete])
        offsets = lengths_to_offsets(run_sums(is_complete, offsets))
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        return shingles[is_new[:-1]], lengths_to_offsets(run_sums(is_new[:-1], offsets))

    def samples(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's MinHash signature, with each minimum rehashed together with its hash function's index."""
        multipliers = (
            _odd_factors(self.bands * self.band_samples) & 0xFFFFFFFF
        ).astype(np.uint32)
        hashes = (shingles >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        minima = np.zeros((len(offsets) - 1, len(multipliers)), np.uint64)
        starts = offsets[non_empty]
        permuted = np.empty_like(hashes)
        for index, multiplier in enumerate(multipliers):
            minima[non_empty, index] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
        return splitmix64(minima << 32 | np.arange(len(multipliers), dtype=np.uint64))

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band. Two sets share a key if all their samples in that band match."""
        return (
            signatures.reshape(len(signatures), self.bands, self.band_samples)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return a bit-packed sketch per set, where each bit is the parity of the number of samples hashed to it."""
        n_bits = 64 * self.sketch_words
        bit_indices = (signatures % n_bits).astype(np.int64) + n_bits * np.arange(
            len(signatures)
        )[:, None]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=n_bits * len(signatures)) & 1
        )
        return np.packbits(parity.reshape(len(signatures), n_bits).astype(bool), axis=1)

    def similarity(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        n_bits = 64 * self.sketch_words
        parity_bias = np.maximum(1 - 2.0 * distance / n_bits, 1 / n_bits)
        return 1 + n_bits * np.log(parity_bias) / (4 * self.bands * self.band_samples)

    @property
    def max_population(self) -> int:
        """The maximum sketch Hamming distance at which a pair remains a candidate for exact verification."""
        n_bits = 64 * self.sketch_words
        n_samples = self.bands * self.band_samples
        jaccard_dist = 1 - self.percent / 100
        load = 8 * n_samples * jaccard_dist / n_bits
        variance = (
            jaccard_dist * (1 - jaccard_dist) / n_samples
            + n_bits * (math.expm1(load) - load) / (4 * n_samples) ** 2
        )
        min_similarity = self.percent / 100 - SAFETY_MARGIN * math.sqrt(variance)
        return int(
            np.flatnonzero(self.similarity(np.arange(n_bits + 1)) >= min_similarity)[-1]
        )

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether non-empty sets of these sizes that share `overlap` shingles meet the Jaccard threshold."""
        return (overlap > 0) & (
            100 * overlap >= self.percent * (size + other_size - overlap)
        )
