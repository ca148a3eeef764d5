"""Compact text fingerprints for estimating Jaccard similarity.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum
hash per bin. Empty bins are filled by optimal densification (Shrivastava, 2017), and only the
lowest bits of each bin are stored (Li and König, 2010). All steps are native column expressions, so
they run in the same stage as the scan, with no Python UDF or shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

_WORD_BITS, _WORD_DIGITS = 32, 8

# Number of random probes per empty bin before falling back to a scan of all non-empty bins.
_PROBES = 12


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element recomputation."""
    return transform(array(value), body)[0]


def _indexes(count: int) -> Column:
    return sequence(lit(0), lit(count - 1))


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares hex-encoded MinHash fingerprints of ``bins * bits`` bits.

    Text is lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` consecutive
    words. Shorter texts form a single shingle, so null, empty and blank texts share a fingerprint.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and shingle_words positive"
            )
        if self.bins < _WORD_BITS or self.bins & self.bins - 1:
            raise ValueError(f"bins must be a power of two from 32 on, not {self.bins}")

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text. The result is never null."""
        min_hashes = _let(self._sorted_hashes(text), self._first_of_each_bin)
        return _let(_let(min_hashes, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity, in [0, 1], from two fingerprints.

        Corrects for chance collisions: unrelated bins match with probability ``2 ** -bits``.
        """
        low_bit_mask = sum(1 << i for i in range(0, _WORD_BITS, self.bits))

        def get_word(fingerprint: Column, i: Column) -> Column:
            digits = substring(fingerprint, i * _WORD_DIGITS + 1, lit(_WORD_DIGITS))
            return conv(digits, 16, 10).cast("long")

        def count_nonzero_bins(xor_word: Column) -> Column:
            shifted = (shiftright(xor_word, shift) for shift in range(self.bits))
            any_bit = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return bit_count(any_bit.bitwiseAND(low_bit_mask))

        def count_mismatches(pair: Column) -> Column:
            idxs = _indexes(self.bins * self.bits // _WORD_BITS)
            xor = transform(
                idxs, lambda i: get_word(pair[0], i).bitwiseXOR(get_word(pair[1], i))
            )
            return aggregate(xor, lit(0), lambda acc, x: acc + count_nonzero_bins(x))

        mismatch_rate = _let(array(left, right), count_mismatches) / self.bins
        estimate = 1 - mismatch_rate / (1 - 2.0**-self.bits)
        return _let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _sorted_hashes(self, text: Column) -> Column:
        tokens = split(lower(coalesce(text, lit(""))), r"\s+")
        width = self.shingle_words

        def hash_shingles(words: Column) -> Column:
            starts = sequence(lit(0), greatest(size(words) - width, lit(0)))
            return transform(
                starts,
                lambda i: xxhash64(
                    *(get(words, i + offset) for offset in range(width))
                ),
            )

        return sort_array(_let(array_remove(tokens, ""), hash_shingles))

    def _bin(self, hash_value: Column) -> Column:
        """Return the bin index from the high bits, so sorted hashes are also sorted by bin."""
        return (
            shiftright(hash_value, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _first_of_each_bin(self, hashes: Column) -> Column:
        return F.filter(
            hashes, lambda h, i: ~self._bin(h).eqNullSafe(self._bin(get(hashes, i - 1)))
        )

    def _densified(self, min_hashes: Column) -> Column:
        """Return one value per bin, filling each empty bin from the first non-empty bin probed.

        Probe sequences depend only on the empty bin's index and are independent across bins. If the
        initial probes miss, non-empty bins are ranked by a hash of both bin indices and the lowest
        is used, which is equivalent to continuing to probe in random order. Copied values are
        rehashed with the target bin so that one low-bit collision is not repeated across many bins.
        """

        def pad_empty_bins(h: Column, i: Column) -> Column:
            gap = (
                self._bin(h) - coalesce(self._bin(get(min_hashes, i - 1)), lit(-1)) - 1
            )
            return concat(array_repeat(lit(None).cast("long"), gap), array(h))

        def fill_bin(by_bin: Column, bin_id: Column) -> Column:
            probes = (
                pmod(xxhash64(bin_id, lit(-n - 1)), self.bins) for n in range(_PROBES)
            )
            # Encode the bin index in each rank's low bits so it can be recovered from the minimum.
            ranks = transform(
                min_hashes,
                lambda h: xxhash64(bin_id, self._bin(h)).bitwiseAND(-self.bins)
                + self._bin(h),
            )
            source_bins = *probes, pmod(array_min(ranks), self.bins)
            source_hash = coalesce(
                *(get(by_bin, source.cast("int")) for source in source_bins)
            )
            return coalesce(get(by_bin, bin_id), xxhash64(source_hash, bin_id))

        return _let(
            flatten(transform(min_hashes, pad_empty_bins)),
            lambda by_bin: transform(
                _indexes(self.bins), lambda i: fill_bin(by_bin, i)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def to_hex(i: Column) -> Column:
            word = aggregate(
                F.slice(values, i * bins_per_word + 1, bins_per_word),
                lit(0).cast("long"),
                lambda acc, x: shiftleft(acc, self.bits)
                + x.bitwiseAND(2**self.bits - 1),
            )
            return lpad(F.hex(word), _WORD_DIGITS, "0")

        return lower(
            array_join(transform(_indexes(self.bins // bins_per_word), to_hex), "")
        )


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, for use with ``Fingerprinter.likeness``.

    Identical texts, including duplicate rows, get identical fingerprints. Null text is treated as
    empty, and texts are never truncated. IDs are not used, so they may be null or duplicated. Empty
    input gives empty output. An existing ``fingerprint`` column is replaced; others are preserved.
    """
    return docs.withColumn(
        "fingerprint", fingerprinter.fingerprint(col("text").cast("string"))
    )
