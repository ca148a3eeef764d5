"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts up to a maximum order, with next-byte counts. A byte is
encoded in the longest context in which it was observed, after an escape from each longer context.
Escapes use method C (Moffat, 1990) with exclusion: bytes seen in a longer context are excluded from
shorter ones. Counts are frozen after training, so a text's code length is an exact sum over its
bytes. The predicted language is the one with the shortest code length.

A gram packs a context and its next byte into one integer: a leading 1, then nine bits per symbol,
oldest first. Symbol 256 pads the positions before the start of a text.

Contexts ending in the same two symbols form a branch; shorter contexts form the shared trunk.
Encoding a byte needs only its branch and the trunk, so trees too large for a single broadcast are
sharded by branch and the per-shard code lengths are summed. Grams are never pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, shiftright, when

from textlens.llm.arrays import flatten_bytes, lengths_to_offsets, row_sums
from textlens.llm.documents import (
    KEY_COLUMN_NAMES,
    attach,
    select_keyed_texts,
    text_bytes,
    unique_column_name,
)
from textlens.llm.tasks import iter_blocks, map_partitions, with_computed_columns
from textlens.scratch import materialize

UNDETERMINED_LANG = "und"

_SYMBOL_BITS, _BYTE_VALUES = 9, 256
_N_BRANCHES = 1 << 2 * _SYMBOL_BITS
_BYTES_AT_ONCE = 1 << 21
_GRAM_BATCH_SIZE = 1 << 20


def _last_symbols(grams, count: int):
    """Truncate each gram to its last ``count`` symbols."""
    marker = 1 << _SYMBOL_BITS * count
    return grams % marker + marker


def _branch_id() -> Column:
    """Return the branch ID of each ``gram``, or null for grams in the trunk."""
    context = shiftright("gram", _SYMBOL_BITS)
    return when(context >= _N_BRANCHES, context % _N_BRANCHES)


def _lookup(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each query in the sorted ``keys`` and a mask of which were found."""
    idx = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return idx, keys[idx] == queries


@dataclass(frozen=True)
class ContextTree:
    """One language's code length per known gram and escape cost per known context, in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray
    n_bytes: int

    @classmethod
    def from_counts(
        cls, grams: np.ndarray, counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build a tree from sorted grams of all orders. Every gram's suffixes must be present."""
        contexts, context_idx, n_distinct = np.unique(
            grams >> _SYMBOL_BITS, return_inverse=True, return_counts=True
        )
        weight = row_sums(counts, lengths_to_offsets(n_distinct)) + n_distinct

        # Find each byte's probability in the next shorter context (uniform below order 0).
        prob = counts / weight[context_idx]
        backoff_prob = np.full(len(grams), 1 / _BYTE_VALUES)
        for length in range(2, order + 2):
            mask = grams >> _SYMBOL_BITS * length == 1
            suffixes = _last_symbols(grams[mask], length - 1)
            backoff_prob[mask] = prob[np.searchsorted(grams, suffixes)]
        # Exclusion renormalizes over the remaining bytes, which lowers the escape cost.
        remaining_mass = 1 - row_sums(backoff_prob, lengths_to_offsets(n_distinct))
        escape = n_distinct / weight / np.where(remaining_mass > 0, remaining_mass, 1)
        return cls(
            grams,
            -np.log2(prob),
            contexts,
            -np.log2(escape),
            int(weight[0] - n_distinct[0]),
        )

    def code_lengths(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each full-order gram's last byte, including escapes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length in range(order + 1, 0, -1):
            suffixes = _last_symbols(grams[pending], length)
            idx, gram_found = _lookup(self.grams, suffixes)
            bits[pending[gram_found]] += self.gram_bits[idx[gram_found]]
            pending = pending[~gram_found]
            idx, context_found = _lookup(
                self.contexts, suffixes[~gram_found] >> _SYMBOL_BITS
            )
            bits[pending[context_found]] += self.escape_bits[idx[context_found]]
        bits[pending] += np.log2(_BYTE_VALUES)
        return bits


@dataclass(frozen=True)
class ModelShard:
    """The trunk and a range of ``branches`` of each tree, keyed and sorted by language."""

    order: int
    branches: range
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return this shard's partial code lengths by binary text (rows) and language (columns)."""
        totals = np.zeros((len(texts), len(self.trees)))
        for grams, offsets in _iter_gram_batches(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            inverse_idx = encoded.indices.to_numpy()
            branch = (unique_grams >> _SYMBOL_BITS) % _N_BRANCHES
            idx = np.flatnonzero(
                (branch >= self.branches.start) & (branch < self.branches.stop)
            )
            sorted_idx = idx[np.argsort(unique_grams[idx])]
            bits = np.zeros(len(unique_grams))
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[sorted_idx] = tree.code_lengths(
                    unique_grams[sorted_idx], self.order
                )
                totals[:, lang_idx] += row_sums(bits.take(inverse_idx), offsets)
        return totals


@dataclass(frozen=True)
class LanguageModel:
    """Materialized ``count_grams`` output for ``order``. Save ``counts`` to reuse the model."""

    order: int
    counts: DataFrame

    def shards(self, shard_grams: int) -> Iterator[ModelShard]:
        """Split the model into one or more shards.

        Each shard holds at most ``shard_grams`` grams plus one branch and the trunks. Branch sizes
        (at most 257 * 257 rows) are collected to the driver first, then one shard at a time.
        """
        sizes = (
            self.counts.groupBy(_branch_id().alias("branch")).count().dropna().toArrow()
        )
        branch, size = (column.to_numpy() for column in sizes.sort_by("branch").columns)
        shard_starts = (
            np.flatnonzero(np.diff(lengths_to_offsets(size)[:-1] // shard_grams)) + 1
        )
        bounds = [0, *branch[shard_starts].tolist(), _N_BRANCHES]
        return map(self._shard, map(range, bounds, bounds[1:]))

    def _shard(self, branches: range) -> ModelShard:
        in_shard = _branch_id().isNull() | _branch_id().between(
            branches[0], branches[-1]
        )
        table = self.counts.filter(in_shard).toArrow().sort_by("gram")
        languages = table["lang"].combine_chunks().dictionary_encode()
        trees = {}
        for lang_idx, language in enumerate(languages.dictionary.to_pylist()):
            lang_table = table.filter(languages.indices.to_numpy() == lang_idx)
            grams = lang_table["gram"].to_numpy()
            counts = lang_table["n"].to_numpy()
            trees[language] = ContextTree.from_counts(grams, counts, self.order)
        return ModelShard(self.order, branches, dict(sorted(trees.items())))


def _iter_gram_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of grams, one gram ending at each byte, with the text offsets in each batch."""
    data, offsets = flatten_bytes(texts)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        overlap = min(start, order)
        symbols = data[start - overlap : start + _BYTES_AT_ONCE].astype(np.int64)
        bounds = np.clip(offsets - start + overlap, 0, len(symbols))
        grams = symbols | 1 << _SYMBOL_BITS * (order + 1)
        for lag in range(1, order + 1):
            symbols = np.roll(symbols, 1)
            symbols[bounds[bounds < len(symbols)]] = _BYTE_VALUES
            grams |= symbols << _SYMBOL_BITS * lag
        yield grams[overlap:], np.maximum(bounds - overlap, 0)


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """Return the count ``n`` per ``lang`` and ``gram``, for all orders up to ``order``."""

    def merge_counts(partials: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(partials).group_by(
            ["lang", "gram"], use_threads=False
        )
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partials: list[pa.Table] = []
        for texts, languages in iter_blocks(batches):
            encoded = languages.dictionary_encode()
            for lang_idx, language in enumerate(encoded.dictionary):
                for grams, _ in _iter_gram_batches(
                    texts.filter(encoded.indices.to_numpy() == lang_idx), order
                ):
                    unique_grams, counts = np.unique(grams, return_counts=True)
                    lang_col = pa.repeat(language, len(unique_grams))
                    partials.append(
                        pa.table({"lang": lang_col, "gram": unique_grams, "n": counts})
                    )
            if sum(map(len, partials)) >= _GRAM_BATCH_SIZE:
                yield from (
                    batch.columns for batch in merge_counts(partials).to_batches()
                )
                partials = []
        if partials:
            yield from (batch.columns for batch in merge_counts(partials).to_batches())

    labelled = docs.filter(col("lang").isNotNull())
    texts = labelled.select(text_bytes(), col("lang").cast("string"))
    partial_counts = map_partitions(
        texts, count_partition, "lang string, gram long, n long"
    )
    full_order_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n")
    )
    suffixes = (_last_symbols(col("gram"), length) for length in range(1, order + 2))
    suffix_counts = full_order_counts.withColumn("gram", explode(array(*suffixes)))
    return suffix_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train_language_model(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train a context tree for each ``lang`` on the full ``text`` of its documents.

    Rows with a null language or null or empty text are ignored; duplicate rows are counted each
    time. If no rows remain, the model contains no languages.
    """
    if not 0 <= order <= 5:
        raise ValueError(f"order must be from 0 to 5, not {order}")
    return LanguageModel(order, materialize(count_grams(docs, order)))


def identify_language(
    docs: DataFrame, model: LanguageModel, *, shard_grams: int = 4_000_000
) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score``, and its ``bits_per_byte``.

    A language's prior is its fraction of the training bytes, and ties are broken alphabetically.
    Predictions depend only on the text, which is never truncated.

    ``shard_grams`` limits the broadcast size, at up to 32 bytes per gram. A model within the limit
    needs no shuffle. A larger model gives the same results but scans the documents once per shard.

    Text that is null or has no letters gets ``und``, a score of 0 and null ``bits_per_byte``, as
    does all text if the model has no languages. Duplicate rows get identical results, and IDs may
    be null or duplicated. Empty input gives empty output. Existing columns are preserved unless an
    output column has the same name.
    """
    shard_bits = []
    for shard in model.shards(shard_grams):
        if shard.branches.stop < _N_BRANCHES:
            shard_bits.append(_stored_bits(docs, shard))
    last_shard_bc = docs.sparkSession.sparkContext.broadcast(shard)

    temp_cols = [unique_column_name(docs, "bits")] if shard_bits else []
    if shard_bits:
        totals = array(*(F.sum(col("bits")[i]) for i in range(len(shard.trees))))
        summed = (
            reduce(DataFrame.union, shard_bits)
            .groupBy(*KEY_COLUMN_NAMES)
            .agg(totals.alias(*temp_cols))
        )
        docs = attach(docs, summed)

    def predict(
        texts: pa.Array, has_letter: pa.Array, partial_bits: pa.Array | None = None
    ) -> tuple:
        trees = last_shard_bc.value.trees
        if not trees:
            return (
                [UNDETERMINED_LANG] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        bits = last_shard_bc.value.code_lengths(texts)
        if partial_bits is not None:
            bits += partial_bits.flatten().to_numpy().reshape(bits.shape)
        costs = bits - np.log2([tree.n_bytes for tree in trees.values()])
        best = costs.argmin(axis=1)
        posterior = 1 / np.exp2(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        bits_per_byte = bits[np.arange(len(best)), best] / np.maximum(
            np.diff(flatten_bytes(texts)[1]), 1
        )
        is_valid = has_letter.to_numpy(zero_copy_only=False)
        lang_pred = pa.array([*trees, UNDETERMINED_LANG]).take(
            np.where(is_valid, best, len(trees))
        )
        return lang_pred, posterior * is_valid, pa.array(bits_per_byte, mask=~is_valid)

    has_letter = text_bytes().cast("string").rlike(r"\p{L}")
    schema = "lang_pred string, score double, bits_per_byte double"
    scored = with_computed_columns(
        docs, predict, schema, text_bytes(), has_letter, *map(col, temp_cols)
    )
    return scored.drop(*temp_cols)


def _stored_bits(docs: DataFrame, shard: ModelShard) -> DataFrame:
    """Materialize one shard's per-language code lengths (``bits``) for each document key."""
    shard_bc = docs.sparkSession.sparkContext.broadcast(shard)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for texts, *key in iter_blocks(batches):
            yield *key, list(shard_bc.value.code_lengths(texts))

    schema = "key_id long, key_text long, bits array<double>"
    result = materialize(
        map_partitions(
            select_keyed_texts(docs), score_partition, schema
        ).dropDuplicates(list(KEY_COLUMN_NAMES))
    )
    shard_bc.unpersist()
    return result
