"""Split texts into passages so that identical windows across the corpus share a grouping key.

The anchor of a window is its lowest-ranking n-gram (a minimizer: Roberts et al., 2004), which
depends only on the window's content. Consecutive windows with the same anchor form a passage. Each
window thus belongs to exactly one passage, and can only match passages with the same anchor.

Two techniques limit skew in the number of passages per anchor. N-grams that are common in a sample
rank last, so a line shared by many documents anchors only the windows entirely inside it. If an
anchor is still a hot key, each of its windows becomes a separate passage keyed by its own hash.
Sampling only affects load balancing: any n-gram ranking finds exactly the same duplicates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, length, lit, rand, substring

from textlens.llm.arrays import hash_ngrams, mix64, lengths_to_offsets, concat_ranges
from textlens.llm.tasks import iter_blocks, map_partitions
from textlens.operators.joins import measured, get_table_size

# Maximum number and size of excerpts collected to the driver, regardless of corpus size.
EXCERPTS, EXCERPT_BYTES = 512, 4096

# The distinct passage count above which an anchor is a hot key, and the cap on hot keys tracked.
PASSAGES_PER_ANCHOR = 50_000
_MOST_CROWDED = 1 << 20

_TABLE_BITS = 22
_WINDOW_BATCH_SIZE = 1 << 16


class Passages(NamedTuple):
    """Half-open spans of a block's symbols. ``tag`` hashes the anchor, ``content`` the passage."""

    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray
    tag: np.ndarray
    content: np.ndarray


@dataclass(frozen=True)
class Anchors:
    """A minimizer scheme that selects the anchor of every window of ``width`` symbols."""

    width: int
    gram: int
    is_common: np.ndarray
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    @classmethod
    def avoiding(cls, sample: np.ndarray, width: int, gram: int) -> "Anchors":
        """Build a scheme in which n-grams that repeat in the ``sample`` symbols rank last."""
        ngram_hashes, counts = np.unique(hash_ngrams(sample, gram), return_counts=True)
        is_common = np.zeros(1 << _TABLE_BITS, bool)
        is_common[_slots(ngram_hashes[counts > 1])] = True
        return cls(width, gram, is_common)

    def common_windows(self, symbols: np.ndarray) -> np.ndarray:
        """Return the start positions of windows that contain only common n-grams."""
        rare_cumsum = lengths_to_offsets(
            ~self.is_common[_slots(hash_ngrams(symbols, self.gram))]
        )
        ngrams_per_window = self.width - self.gram + 1
        return np.flatnonzero(
            rare_cumsum[ngrams_per_window:] == rare_cumsum[:-ngrams_per_window]
        )

    def passages(
        self, symbols: np.ndarray, start_mask: np.ndarray
    ) -> Iterator[Passages]:
        """Yield batches of passages covering the windows selected by ``start_mask``."""
        for offset in range(0, len(symbols) - self.width + 1, _WINDOW_BATCH_SIZE):
            chunk = symbols[offset : offset + _WINDOW_BATCH_SIZE + self.width - 1]
            window_starts = np.flatnonzero(
                start_mask[offset : offset + _WINDOW_BATCH_SIZE]
            )
            if len(window_starts):
                start, anchor, end, *hashes = self._passages(chunk, window_starts)
                yield Passages(offset + start, offset + anchor, offset + end, *hashes)

    def _passages(self, symbols: np.ndarray, window_starts: np.ndarray) -> Passages:
        ngram_hashes = hash_ngrams(symbols, self.gram)
        ranks = (
            ngram_hashes >> 33
            | self.is_common[_slots(ngram_hashes)].astype(np.uint64) << 31
        )
        rolling_min = ranks << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
        covered = 1
        ngrams_per_window = self.width - self.gram + 1
        while step := min(covered, ngrams_per_window - covered):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered += step
        anchor_positions = (rolling_min[window_starts] & 0xFFFFFFFF).view(np.int64)
        is_boundary = (np.diff(anchor_positions) != 0) | (np.diff(window_starts) != 1)
        run_starts = np.flatnonzero(np.r_[True, is_boundary])
        start = window_starts[run_starts]
        anchor = anchor_positions[run_starts]
        n_windows = np.diff(run_starts, append=len(window_starts))
        tag = mix64(ngram_hashes[anchor])

        if (is_hot := _isin_sorted(tag, self.crowded)).any():
            hot_starts = concat_ranges(start[is_hot], n_windows[is_hot])
            start = np.r_[start[~is_hot], hot_starts]
            anchor = np.r_[anchor[~is_hot], hot_starts]
            n_windows = np.r_[n_windows[~is_hot], np.ones_like(hot_starts)]
            tag = np.r_[tag[~is_hot], hash_ngrams(symbols, self.width)[hot_starts]]
        end = start + n_windows + self.width - 1
        hash_sums = np.r_[np.zeros(1, np.uint64), np.cumsum(ngram_hashes)]
        return Passages(
            start, anchor, end, tag, hash_sums[end - self.gram + 1] - hash_sums[start]
        )

    def splitting_crowds(
        self,
        sample_df: DataFrame,
        fraction: float,
        read_block: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        limit: int,
    ) -> "Anchors":
        """Return a scheme that splits anchors estimated to exceed ``limit`` distinct passages.

        ``sample_df`` contains the given ``fraction`` of the texts. ``read_block`` converts a block
        of texts into the arguments of ``passages``.
        """
        anchors_bc = sample_df.sparkSession.sparkContext.broadcast(self)

        def hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for (texts,) in iter_blocks(batches):
                for passages in anchors_bc.value.passages(*read_block(texts)):
                    yield passages.tag.view(np.int64), passages.content.view(np.int64)

        hashes_df = map_partitions(
            sample_df, hash_passages, "tag long, content long"
        ).distinct()
        hot_keys_df = measured(
            hashes_df.groupBy("tag").count().filter(col("count") > limit * fraction)
        )
        if not get_table_size(hot_keys_df).rows:
            return self
        (total,) = hot_keys_df.agg(F.sum("count")).first()
        tags = hot_keys_df.filter(col("count") > total / _MOST_CROWDED).toArrow()["tag"]
        return replace(self, crowded=np.sort(tags.to_numpy().view(np.uint64)))


def _slots(ngram_hashes: np.ndarray) -> np.ndarray:
    return (ngram_hashes & ((1 << _TABLE_BITS) - 1)).view(np.int64)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )


def window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of block positions where a window can start without crossing texts."""
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - width + 1, 0)
    run_lengths = np.column_stack([n_windows, lengths - n_windows]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def sample_excerpts(sample_df: DataFrame) -> list[bytes]:
    """Collect one random excerpt of binary ``text`` from up to ``EXCERPTS`` materialized rows."""
    fraction = min(1.0, 2 * EXCERPTS / max(get_table_size(sample_df).rows, 1))
    max_start = greatest(length("text") - EXCERPT_BYTES, lit(0))
    # Draw offsets beyond both ends so that a text's first and last bytes are not undersampled.
    random_start = (rand(1) * (length("text") + EXCERPT_BYTES)).cast(
        "int"
    ) - EXCERPT_BYTES
    start = least(greatest(col("drawn"), lit(0)), max_start) + 1
    excerpts_df = (
        sample_df.sample(fraction, seed=2)
        .withColumn("drawn", random_start)
        .select(substring("text", start, lit(EXCERPT_BYTES)).alias("text"))
        .withColumn("lot", rand(3))
        .orderBy("lot")
        .limit(EXCERPTS)
    )
    return excerpts_df.toArrow()["text"].to_pylist()
