"""Exact word-level substring deduplication using matching statistics on suffix automata.

The corpus is matched against itself. Streaming every document through an automaton for every shard
would be quadratic, so the corpus is sharded such that each window needs only two automata:

1. The first shard, a bounded sample, is broadcast. Documents with the n-grams needed for a match
   are streamed through it map-side. This resolves text common to many documents before it can
   cause skew in a shuffle.
2. The remaining windows are partitioned by anchor (see ``anchors``). Passages with a unique anchor
   cannot match and are filtered out. Each remaining shard is built in the task that holds all
   passages that can match it, and those passages are streamed through it locally.

Hashes are used only to select the shard. Matching always compares the actual words.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    spark_partition_id,
    struct,
    xxhash64,
)

from textlens.llm.anchors import (
    PASSAGES_PER_ANCHOR,
    Anchors,
    sample_excerpts,
    window_start_mask,
)
from textlens.llm.arrays import merged_spans, hash_words
from textlens.llm.automaton import SuffixAutomaton
from textlens.llm.documents import KEY_COLUMN_NAMES, select_keyed_texts
from textlens.llm.spans import (
    KEYED_SPANS_SCHEMA,
    SPANS_TYPE,
    Span,
    with_spans_applied,
    remove_word_spans,
)
from textlens.llm.tasks import iter_blocks, to_column_batches, map_partitions, iter_rows
from textlens.operators.joins import measured, skew_join
from textlens.scratch import materialize

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

# A passage's words, whether it has duplicates, its anchor hash (tag) and its location.
# Duplicates represented by another passage have empty words and a null tag.
_PASSAGES_SCHEMA = f"words binary, has_copies boolean, tag long, {KEYED_SPANS_SCHEMA}"

_PASSAGE_BATCH_SIZE = 50_000


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 35,
    *,
    shard_words: int = 20_000,
    sample_share: float = 1 / 32,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR // 10,
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``removed`` (the
    merged removed spans, as word positions) and ``kept_text`` (the remaining words with their
    original spacing). All occurrences are removed, including overlapping ones within a document.
    Matches never cross documents. The keyword-only arguments affect only how work is distributed.

    Null text is treated as empty, and nothing is removed from texts shorter than ``min_words``.
    Text is never truncated. Duplicate rows match each other, but no rows are dropped. Ids may be
    null or duplicated. Empty input gives an empty result. Other columns are preserved unless they
    share a name with an output column.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}")
    sc = docs.sparkSession.sparkContext
    texts = select_keyed_texts(docs)
    sample = measured(texts.select("text").sample(sample_share, seed=1))
    # Drop the first and last word, since an excerpt may start or end mid-word.
    sample_words = [excerpt.split()[1:-1] for excerpt in sample_excerpts(sample)]
    automaton_bc = sc.broadcast(SuffixAutomaton(sample_words))
    base_anchors = Anchors.avoiding(
        hash_words(sample_words)[0], min_words, gram=math.ceil(min_words / 5)
    )
    anchors = base_anchors.splitting_crowds(
        sample,
        sample_share,
        lambda block: _stream_block(automaton_bc.value, base_anchors, block)[:2],
        passages_per_anchor,
    )

    scan_partition = partial(_stream_documents, automaton_bc, sc.broadcast(anchors))
    locations = materialize(
        map_partitions(texts, scan_partition, f"{KEYED_SPANS_SCHEMA}, tag long")
    )
    broadcast_matches = locations.filter(F.col("tag").isNull()).drop("tag")
    passages = _fetch_candidate_passages(
        texts, locations.filter(F.col("tag").isNotNull())
    )
    partition_key = coalesce(
        "tag", xxhash64(*KEY_COLUMN_NAMES, "start", spark_partition_id())
    )
    shard_matches = map_partitions(
        passages.withColumn("tag", partition_key)
        .repartition("tag")
        .sortWithinPartitions("tag"),
        lambda batches: to_column_batches(
            _match_shards(batches, min_words, shard_words), 10_000
        ),
        KEYED_SPANS_SCHEMA,
    )
    return with_spans_applied(
        docs,
        broadcast_matches.union(materialize(shard_matches)),
        lambda text, spans: (
            len(text.split()),
            spans,
            remove_word_spans(text, _IS_WORD_BYTE, spans),
        ),
        f"n_words long, removed {SPANS_TYPE}, kept_text string",
    )


def _stream_block(
    shard: SuffixAutomaton, anchors: Anchors, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[Span]]]:
    """Return word hashes, an unmatched-window mask, row offsets and spans matched by ``shard``."""
    rows = [text.split() for text in texts.to_pylist()]
    word_hashes, offsets = hash_words(rows)
    width = anchors.width
    is_unmatched = window_start_mask(offsets, width)
    # Prefilter: a match consists only of common n-grams, i.e. those that repeat in the shard.
    candidate_mask = (
        np.diff(np.searchsorted(anchors.common_windows(word_hashes), offsets)) > 0
    )
    spans = [
        shard.repeated_spans(words, width) if is_candidate else []
        for words, is_candidate in zip(rows, candidate_mask)
    ]
    for offset, row_spans in zip(offsets.tolist(), spans):
        for start, end in row_spans:
            is_unmatched[offset + start : offset + end - width + 1] = False
    return word_hashes, is_unmatched, offsets, spans


def _stream_documents(
    shard: Broadcast[SuffixAutomaton], anchors: Broadcast[Anchors], batches: Iterator
) -> Iterator[tuple]:
    """Yield spans that repeat in the broadcast shard (null tag) and the remaining passages."""
    for texts, *key_columns in iter_blocks(batches):
        word_hashes, is_unmatched, offsets, spans = _stream_block(
            shard.value, anchors.value, texts
        )
        if matches := [
            (row, *span) for row, row_spans in enumerate(spans) for span in row_spans
        ]:
            row, start, end = np.array(matches).T
            yield *(col.take(row) for col in key_columns), start, end, [None] * len(row)
        for passages in anchors.value.passages(word_hashes, is_unmatched):
            row = np.searchsorted(offsets, passages.start, "right") - 1
            start = passages.start - offsets[row]
            end = passages.end - offsets[row]
            yield *(
                col.take(row) for col in key_columns
            ), start, end, passages.tag.view(np.int64)


def _fetch_candidate_passages(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Fetch the words of passages whose anchor occurs more than once."""
    duplicate_tags = measured(
        locations.groupBy("tag").count().filter(F.col("count") > 1)
    )
    candidates = (
        skew_join(locations, duplicate_tags, ["tag"], "semi", key_rows="count")
        .groupBy(*KEY_COLUMN_NAMES)
        .agg(collect_set(struct("tag", "start", "end")).alias("places"))
    )
    joined = texts.join(
        materialize(candidates).hint("shuffle_hash"), list(KEY_COLUMN_NAMES)
    )
    # Sort so that a retried task picks the same representative for each set of duplicates.
    return map_partitions(
        joined.select("text", *KEY_COLUMN_NAMES, "places").sortWithinPartitions(
            *KEY_COLUMN_NAMES
        ),
        lambda batches: to_column_batches(_deduplicate_passages(batches), 5_000),
        _PASSAGES_SCHEMA,
    )


def _deduplicate_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Extract a partition's passages, emitting the words of duplicates once per buffer flush."""
    buffer: dict[bytes, list] = {}
    for text, *key, locations in iter_rows(batches):
        doc_words, duplicate_spans = text.split(), []
        for tag, start, end in locations:
            words = b" ".join(doc_words[start:end])
            if words in buffer:
                buffer[words][1] = True
                duplicate_spans.append((start, end))
            else:
                buffer[words] = [words, False, tag, *key, start, end]
        yield from (
            (b"", False, None, *key, *span) for span in merged_spans(duplicate_spans)
        )
        if len(buffer) >= _PASSAGE_BATCH_SIZE:
            yield from buffer.values()
            buffer = {}
    yield from buffer.values()


def _match_shards(
    batches: Iterator[pa.RecordBatch], width: int, shard_words: int
) -> Iterator:
    """Group passages, already sorted by anchor, into shards and yield their repeated spans."""
    locations: dict[bytes, list] = {}
    duplicates: set[bytes] = set()
    n_words, prev_tag = 0, None
    for words, has_copies, tag, *location in iter_rows(batches):
        if n_words >= shard_words and tag != prev_tag:
            yield from _match_shard(locations, duplicates, width)
            locations, duplicates, n_words = {}, set(), 0
        prev_tag = tag
        if has_copies or words in locations:
            duplicates.add(words)
        if words in locations or not words:
            yield location
        else:
            locations[words] = location
            n_words += location[-1] - location[-2]
    yield from _match_shard(locations, duplicates, width)


def _match_shard(
    locations: dict[bytes, list], duplicates: set[bytes], width: int
) -> Iterator[tuple]:
    passages = {words: words.split() for words in locations}
    automaton = SuffixAutomaton(
        [*passages.values(), *(passages[words] for words in duplicates)]
    )
    for words, (*key, offset, _) in locations.items():
        for start, end in automaton.repeated_spans(passages[words], width):
            yield *key, offset + start, offset + end
