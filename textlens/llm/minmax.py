"""Min-max hash signatures of word shingles (Ji et al., 2013), with LSH banding.

Under a random permutation, the maximum hashes of two sets match with the same probability as their
minimum hashes: the Jaccard similarity. Keeping both halves the number of permutations a signature
needs. The two are sampled without replacement, which also lowers the variance of the estimate.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from textlens.llm.arrays import hash_ngrams, mix64, hash_words

_SHINGLE_BATCH_SIZE = 2048


def shingle_words(text: bytes, width: int) -> list[bytes]:
    """Split into ASCII-lowercased words, padding a non-empty list to ``width`` with empty words."""
    words = text.lower().split()
    return words + [b""] * (width - len(words)) if words else words


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = shingle_words(text, width)
    return set(zip(*(words[offset:] for offset in range(width))))


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words, offsets = hash_words(
        [shingle_words(text, width) for text in texts.to_pylist()]
    )
    shingles = hash_ngrams(words, width)
    hash_sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes = np.sort(shingles[start : max(start, end - width + 1)])
        hash_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return hash_sets


@dataclass(frozen=True)
class MinMaxBands:
    """LSH with ``bands`` bands, each holding the minima and maxima of ``per_band`` permutations."""

    bands: int
    per_band: int = 3

    @classmethod
    def for_threshold(cls, threshold: float, miss_prob: float) -> "MinMaxBands":
        """Choose enough bands to limit the false negative rate at the threshold to ``miss_prob``."""
        per_band = 3 if threshold >= 0.75 else 2 if threshold >= 0.6 else 1
        collision_prob = min(threshold ** (2 * per_band), 1 - miss_prob)
        return cls(
            math.ceil(math.log(miss_prob) / math.log1p(-collision_prob)), per_band
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the 32-bit integers."""
        seeds = np.arange(1, self.bands * self.per_band + 1, dtype=np.uint64)
        return (mix64(seeds) | 1).astype(np.uint32)[:, None]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum of a set's hashes under each permutation."""
        min_hashes = np.full(len(self._multipliers), 0xFFFFFFFF, np.uint32)
        max_hashes = np.zeros_like(min_hashes)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            batch = hashes[start : start + _SHINGLE_BATCH_SIZE]
            permuted = self._multipliers * batch.astype(np.uint32)
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.column_stack([min_hashes, max_hashes])

    def buckets(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Hash each band's index and values into a bucket ID, by set (rows) and band (columns)."""
        signatures = np.array([self.signature(hashes) for hashes in hash_sets])
        signatures = signatures.reshape(len(hash_sets), self.bands, 2 * self.per_band)
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(signatures.shape[2]):
            buckets = mix64(buckets + signatures[:, :, row])
        return buckets.view(np.int64)
