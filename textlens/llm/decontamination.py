"""Detect and remove benchmark contamination by streaming texts through a suffix automaton.

The normalised benchmark items are indexed in a generalised suffix automaton, which is broadcast.
Each text is scanned once, word by word, and the longest match length identifies where an item's
window ends. Texts are only shuffled if the benchmark is too large for one automaton.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, flatten

from textlens.llm.arrays import merged_spans
from textlens.llm.automaton import SuffixAutomaton
from textlens.llm.documents import (
    KEY_COLUMN_NAMES,
    attach,
    select_keyed_texts,
    text_bytes,
    unique_column_name,
)
from textlens.llm.spans import SPANS_TYPE, Span, remove_word_spans
from textlens.llm.tasks import (
    to_column_batches,
    map_partitions,
    iter_rows,
    values_of,
    with_computed_columns,
)
from textlens.scratch import materialize

# Words consist of ASCII letters, digits and any non-ASCII characters.
_NORMALISATION_TABLE = bytes(
    n if n > 0x7F or chr(n).isalnum() else ord(" ") for n in range(256)
).lower()
_IS_WORD_BYTE = np.frombuffer(_NORMALISATION_TABLE, np.uint8) != ord(" ")

BenchmarkItem = tuple[str | None, list[bytes]]


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


class BenchmarkIndex:
    """A suffix automaton of benchmark items that maps each window's state to its item ids."""

    def __init__(self, items: Iterable[BenchmarkItem], window: int):
        items = list(items)
        self._automaton = automaton = SuffixAutomaton(words for _, words in items)
        self._window = window
        self._shortest = min([window, *(len(words) for _, words in items)])
        longest, link = automaton.longest, automaton.link
        states_by_length = sorted(range(1, len(longest)), key=longest.__getitem__)

        # Map each state to that of its last ``window`` words, or to itself if it has fewer.
        suffix_state = list(range(len(longest)))
        for state in states_by_length:
            if longest[link[state]] >= window:
                suffix_state[state] = suffix_state[link[state]]
        ids_by_state = defaultdict(set)
        for item_id, words in items:
            for _, _, state in automaton.matches(words, min(window, len(words))):
                ids_by_state[suffix_state[state]].add(item_id)
        self._owners = {
            state: tuple(ids - {None}) for state, ids in ids_by_state.items()
        }

        # The nearest window state on each state's suffix-link path to the root, or 0 if none.
        self._nearest = [0] * len(longest)
        for state in states_by_length:
            self._nearest[state] = (
                state if state in ids_by_state else self._nearest[link[state]]
            )

    def hits(self, words: list[bytes]) -> tuple[list[Span], set[str]]:
        """Return the merged word spans that match a window, and the ids of the matched items."""
        spans, hit_states = [], set()
        for end, match_length, state in self._automaton.matches(words, self._shortest):
            while state := self._nearest[state]:
                length = min(self._window, self._automaton.longest[state])
                if length <= match_length:
                    spans.append((end - length, end))
                    hit_states.add(state)
                state = self._automaton.link[state]
        return merged_spans(spans), {
            item for state in hit_states for item in self._owners[state]
        }


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    *,
    index_words: int = 200_000,
) -> DataFrame:
    """Find and remove the windows of ``benchmark`` (``item_id``, ``text``) in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window`` consecutive words of an item, or the whole item if shorter. Added columns:

    - ``n_words`` and ``n_hit``: the word count, and the number of words in a matched window;
    - ``hit_spans`` and ``kept_text``: the merged hits as word positions, and the text without them;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``contaminated``: true if ``n_hit > 0`` and ``n_hit / n_words >= max_coverage``.

    Each automaton indexes at most about ``index_words`` words, which bounds the broadcast size. A
    larger benchmark is split across several automata, each requiring one pass over the documents.

    Null document and item texts are treated as empty. Items with a null id still match but are
    omitted from ``item_ids``. Texts are never truncated. Duplicate rows get identical results, and
    ids may be null or duplicated. An empty benchmark produces no hits, and empty ``docs`` an empty
    result. Other columns pass through unless an added column has the same name.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    sc = docs.sparkSession.sparkContext
    index, hit_dfs = None, []
    for items in _batch_benchmark_items(benchmark, window, index_words):
        if index:
            hit_dfs.append(_materialize_hits(docs, index))
            index.unpersist()
        index = sc.broadcast(BenchmarkIndex(items, window))

    temp_names = (
        [unique_column_name(docs, "spans"), unique_column_name(docs, "items")]
        if hit_dfs
        else []
    )
    if hit_dfs:
        agg_exprs = (flatten(collect_set(name)) for name in ("spans", "items"))
        hits_df = (
            reduce(DataFrame.union, hit_dfs).groupBy(*KEY_COLUMN_NAMES).agg(*agg_exprs)
        )
        docs = attach(docs, hits_df.toDF(*KEY_COLUMN_NAMES, *temp_names))
    scored_df = with_computed_columns(
        docs,
        partial(_compute_contamination, index, Fraction(str(max_coverage))),
        f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, kept_text string, item_ids array<string>, "
        "contaminated boolean",
        text_bytes(),
        *map(col, temp_names),
    )
    return scored_df.drop(*temp_names)


def _batch_benchmark_items(
    benchmark: DataFrame, window: int, index_words: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield at least one batch of items, each with at most ``index_words`` + ``window`` words.

    Items are streamed to the driver one partition at a time. Oversized items are split into
    overlapping chunks so that every window is preserved.
    """
    batch, n_words = [], 0
    items_df = benchmark.select(col("item_id").cast("string"), text_bytes())
    for item_id, text in items_df.toLocalIterator():
        words = normalised_words(bytes(text))
        n_windows = max(len(words) - window + 1, 1) if words else 0
        for start in range(0, n_windows, index_words):
            chunk = words[start : start + index_words + window - 1]
            if batch and n_words + len(chunk) > index_words:
                yield batch
                batch, n_words = [], 0
            batch.append((item_id, chunk))
            n_words += len(chunk)
    yield batch


def _materialize_hits(docs: DataFrame, index: Broadcast[BenchmarkIndex]) -> DataFrame:
    def find_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for text, *key in iter_rows(batches):
            spans, item_ids = index.value.hits(normalised_words(text))
            if spans:
                yield *key, spans, sorted(item_ids)

    schema = f"key_id long, key_text long, spans {SPANS_TYPE}, items array<string>"
    hits_df = map_partitions(
        select_keyed_texts(docs),
        lambda batches: to_column_batches(find_hits(batches), 1000),
        schema,
    )
    return materialize(hits_df)


def _compute_contamination(
    index: Broadcast[BenchmarkIndex], max_coverage: Fraction, *columns: pa.Array
) -> Iterable:
    """Compute the output columns for a block of texts, merging any hits from earlier automata."""

    def score_text(
        text: bytes, prior_spans: Iterable[Span] = (), prior_ids: Iterable = ()
    ) -> tuple:
        words = normalised_words(text)
        spans, matched_ids = index.value.hits(words)
        hit_spans = merged_spans([*spans, *prior_spans])
        n_hit = sum(end - start for start, end in hit_spans)
        contaminated = n_hit >= max(1, math.ceil(max_coverage * len(words)))
        item_ids = sorted(matched_ids.union(prior_ids))
        kept_text = remove_word_spans(text, _IS_WORD_BYTE, hit_spans)
        return len(words), n_hit, hit_spans, kept_text, item_ids, contaminated

    return zip(*map(score_text, *map(values_of, columns)))
