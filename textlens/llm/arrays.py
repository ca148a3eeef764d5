"""Helpers for blocks of texts stored as ragged arrays: one flat array plus row offsets."""

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently of the others. Empty rows sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the row offsets of a binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(rows: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the row offsets."""
    offsets = lengths_to_offsets([len(words) for words in rows])
    hashes = map(xxh3_64_intdigest, chain.from_iterable(rows))
    return np.fromiter(hashes, np.uint64, offsets[-1]), offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_SECOND)
    return values ^ (values >> 31)


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` symbols with a polynomial hash built by length doubling."""
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    hashes, covered = symbols.astype(np.uint64), 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(_GOLDEN, covered, 2**64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN) + symbols[covered:]
            covered += 1
    return mix64(hashes)


def merged_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = merged[-1][0], end
    return merged
