"""Exact removal of repeated byte strings, by a distributed merge sort of suffixes.

Sorting a suffix for every byte would move hundreds of times the corpus. The suffix array here is
sparse: it has the suffixes that start at an anchor (see ``anchors``), about one in ninety, each cut
off where its passage ends and followed by the passage's bytes before the anchor, backwards.

1. Each task sorts the suffixes of its texts into runs, and sends equal ones only once.
2. The runs are cut at fixed keys, front-coded and exchanged. A key starts with a hash of its
   anchor, so the ranges are even without sampled splitters. Where there are more tasks than
   ``fan_out``, this takes several levels, each of which merges and cuts more finely.
3. Each task merges its runs with a loser tree that carries the lengths of common prefixes.
4. A window repeats if its suffix shares enough with another one that also agrees far enough
   before the anchor. The bytes themselves are compared; no hash decides a match.
"""

import math
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from textlens.llm.anchors import (
    PASSAGES_PER_ANCHOR,
    Anchors,
    sample_excerpts,
    window_start_mask,
)
from textlens.llm.arrays import flatten_bytes
from textlens.llm.documents import KEY_COLUMN_NAMES, select_keyed_texts
from textlens.llm.spans import (
    KEYED_SPANS_SCHEMA,
    SPANS_TYPE,
    with_spans_applied,
    remove_spans,
)
from textlens.llm.string_runs import (
    Entry,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
    build_sorted_run,
)
from textlens.llm.tasks import iter_blocks, to_column_batches, map_partitions, iter_rows
from textlens.operators.joins import measured
from textlens.scratch import materialize
from textlens.settings import SHUFFLE_PARTITIONS

# Key layout: anchor hash, suffix, reversed left context, left context length.
_TAG_BYTES, _LEAD_BYTES = 4, 2

# Value layout: document key and passage start offset. A span also has an end offset.
_ORIGIN = struct.Struct("<qqi")
_SPAN = struct.Struct("<qqii")
_SPAN_DTYPE = np.dtype("<i8, <i8, <i4, <i4")

# A shuffle record holds either a segment of a sorted run or spans already known to be duplicates.
_SHUFFLE_RECORD_SCHEMA = "content binary, is_run boolean, task int"
ShuffleRecord = tuple[bytes, bool, int]

_SUFFIX_BATCH_SIZE = 8192


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    suffixes_per_task: int = 150_000,
    fan_out: int = 4096,
    sample_share: float = 1 / 32,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Adds ``removed``, the byte offsets of the maximal removed spans, and ``kept``, the remaining
    bytes. ``kept`` is binary because a span may end inside a multibyte character. All occurrences
    are removed, including overlapping ones within a text, and matches never cross documents. The
    keyword-only arguments control how the work is distributed and do not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts
    are not truncated. Duplicate rows count as repeated text, but no rows are dropped. IDs may be
    null or duplicated. Empty input returns an empty result. Other columns are preserved unless they
    share a name with an output column.
    """
    if not 0 < min_bytes < 1 << 8 * _LEAD_BYTES:
        raise ValueError(f"min_bytes must be from 1 to 65535, not {min_bytes}")
    spark = docs.sparkSession
    texts_df = select_keyed_texts(docs)
    corpus_stats = Observation()
    observed_df = texts_df.select("text").observe(
        corpus_stats, F.sum(length("text")).alias("bytes")
    )
    sample = measured(observed_df.sample(sample_share, seed=1))
    sample_bytes = np.frombuffer(b"".join(sample_excerpts(sample)), np.uint8)
    anchors = Anchors.avoiding(
        sample_bytes, min_bytes, gram=math.ceil(min_bytes / 8)
    ).splitting_crowds(
        sample, sample_share, partial(_read_block, width=min_bytes), passages_per_anchor
    )

    estimated_suffixes = (
        2 * (corpus_stats.get.get("bytes") or 0) / (anchors.width - anchors.gram + 2)
    )
    n_tasks = max(
        SHUFFLE_PARTITIONS.of(spark),
        math.ceil(estimated_suffixes / suffixes_per_task),
        2,
    )
    n_levels = math.ceil(math.log(n_tasks, fan_out))
    level_fan_out = math.ceil(n_tasks ** (1 / n_levels))
    n_tasks = level_fan_out**n_levels
    first_partitioner, *merge_partitioners = (
        partial(_range_partition_run, n_tasks, level_fan_out**level)
        for level in reversed(range(n_levels))
    )

    sort_runs = partial(
        _sort_runs,
        spark.sparkContext.broadcast(anchors),
        suffixes_per_task,
        first_partitioner,
    )
    # Sort the input so that a retried task emits exactly the same shuffle records.
    sorted_df = texts_df.sortWithinPartitions(*KEY_COLUMN_NAMES)
    records_df = map_partitions(
        sorted_df,
        lambda batches: to_column_batches(sort_runs(batches), 16),
        _SHUFFLE_RECORD_SCHEMA,
    )
    for partitioner in merge_partitioners:
        shuffled_df = records_df.repartitionById(n_tasks, "task")
        records_df = map_partitions(
            shuffled_df,
            partial(_merge_and_partition, partitioner),
            _SHUFFLE_RECORD_SCHEMA,
        )
    find_repeats = partial(_merge_and_find_repeats, anchors.width, anchors.gram)
    spans_df = map_partitions(
        records_df.repartitionById(n_tasks, "task"), find_repeats, KEYED_SPANS_SCHEMA
    )
    return with_spans_applied(
        docs,
        materialize(spans_df),
        lambda text, spans: (spans, remove_spans(text, spans)),
        f"removed {SPANS_TYPE}, kept binary",
    )


def _read_block(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    return data, window_start_mask(offsets, width)


def _iter_suffixes(
    anchors: Anchors, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[bytes, bytes]]:
    """Yield the sort key and origin of every anchored suffix in a partition."""
    for texts, doc_ids, digests in iter_blocks(batches):
        byte_array, offsets = flatten_bytes(texts)
        data = byte_array.tobytes()
        for passages in anchors.passages(
            byte_array, window_start_mask(offsets, anchors.width)
        ):
            row_indices = np.searchsorted(offsets, passages.start, "right") - 1
            origin_fields = (
                doc_ids.to_numpy()[row_indices],
                digests.to_numpy()[row_indices],
                passages.start - offsets[row_indices],
            )
            key_fields = (
                passages.tag >> 64 - 8 * _TAG_BYTES,
                passages.start,
                passages.anchor,
                passages.end,
            )
            keys = [
                tag.to_bytes(_TAG_BYTES, "big")
                + data[anchor:end]
                + data[start:anchor][::-1]
                + (anchor - start).to_bytes(_LEAD_BYTES, "big")
                for tag, start, anchor, end in zip(
                    *(field.tolist() for field in key_fields)
                )
            ]
            yield from zip(
                keys, map(_ORIGIN.pack, *(field.tolist() for field in origin_fields))
            )


def _encode_passage_span(key: bytes, origin: bytes) -> bytes:
    *doc_key, start = _ORIGIN.unpack(origin)
    return _SPAN.pack(*doc_key, start, start + len(key) - _TAG_BYTES - _LEAD_BYTES)


def _sort_runs(
    anchors: Broadcast[Anchors],
    run_length: int,
    deal: partial,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ShuffleRecord]:
    run: dict[bytes, bytes] = {}
    repeats: set[bytes] = set()
    for key, origin in _iter_suffixes(anchors.value, batches):
        if key in run:
            repeats.update(
                (_encode_passage_span(key, run[key]), _encode_passage_span(key, origin))
            )
        else:
            run[key] = origin
        if max(len(run), len(repeats)) >= run_length:
            yield from deal(build_sorted_run(run), repeats)
            run, repeats = {}, set()
    yield from deal(build_sorted_run(run), repeats)


def _range_partition_run(
    tasks: int, stride: int, run: Iterable[Entry], repeats: set[bytes]
) -> Iterator[ShuffleRecord]:
    """Partition a sorted run into key ranges, each shared by ``stride`` tasks of the next level."""
    source_task = TaskContext.get().partitionId() % tasks

    def get_range_id(entry: Entry) -> int:
        return (
            int.from_bytes(entry[1][:_TAG_BYTES], "big") * tasks >> 8 * _TAG_BYTES
        ) // stride

    for range_id, entries in groupby(run, get_range_id):
        yield encode_run(list(entries)), True, range_id * stride + source_task % stride
    # Known duplicate spans can go to any task, so distribute them round-robin.
    sorted_repeats = sorted(repeats)
    for batch_index, start in enumerate(range(0, len(sorted_repeats), 1024)):
        yield b"".join(sorted_repeats[start : start + 1024]), False, (
            source_task + batch_index
        ) % tasks


def _merge_distinct(
    batches: Iterator[pa.RecordBatch], repeats: set[bytes]
) -> Iterator[Entry]:
    """Yield one entry per distinct key in sorted order, adding duplicate spans to ``repeats``."""
    runs = []
    for content, is_run, _ in iter_rows(batches):
        if is_run:
            runs.append(decode_run(content))
        else:
            repeats.update(
                span for (span,) in struct.iter_unpack(f"{_SPAN.size}s", content)
            )
    prev_key = prev_origin = b""
    for entry in merge_runs(runs):
        lcp, key, origin = entry
        if lcp == len(key) == len(prev_key):
            repeats.update(
                (
                    _encode_passage_span(key, prev_origin),
                    _encode_passage_span(key, origin),
                )
            )
        else:
            prev_key, prev_origin = key, origin
            yield entry


def _merge_and_partition(deal: partial, batches: Iterator[pa.RecordBatch]) -> Iterator:
    repeats: set[bytes] = set()
    return to_column_batches(deal(_merge_distinct(batches, repeats), repeats), 16)


def _merge_and_find_repeats(
    width: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    repeats: set[bytes] = set()
    candidates: list[Entry] = []
    pending_entry = None
    for entry in _merge_distinct(batches, repeats):
        if entry[0] < _TAG_BYTES + gram:
            pending_entry = entry
            if len(candidates) >= _SUFFIX_BATCH_SIZE:
                repeats.update(_find_repeated_spans(candidates, width, gram))
                candidates = []
        else:
            candidates += [pending_entry, entry] if pending_entry else [entry]
            pending_entry = None
    if candidates:
        repeats.update(_find_repeated_spans(candidates, width, gram))
    spans = np.frombuffer(b"".join(sorted(repeats)), _SPAN_DTYPE)
    yield [spans[name].copy() for name in _SPAN_DTYPE.names]


def _find_repeated_spans(
    entries: list[Entry], width: int, gram: int
) -> Iterator[bytes]:
    """Yield the span covered by duplicate windows in each passage, given sorted suffix entries.

    A window starting ``lookback`` bytes before its anchor matches another if their suffixes share
    ``width - lookback`` bytes and their reversed left contexts share ``lookback`` bytes. Each
    condition splits a sort order into intervals, so a window is a duplicate if another window falls
    into the same pair of intervals.
    """
    key_lcp, keys, origins = zip(*entries)
    context_lengths = np.array(
        [int.from_bytes(key[-_LEAD_BYTES:], "big") for key in keys]
    )
    suffix_lengths = (
        np.array([len(key) for key in keys])
        - context_lengths
        - _TAG_BYTES
        - _LEAD_BYTES
    )
    suffix_lcp = np.array(key_lcp) - _TAG_BYTES
    contexts = [
        key[-_LEAD_BYTES - n : -_LEAD_BYTES]
        for key, n in zip(keys, context_lengths.tolist())
    ]
    context_order = sorted(range(len(contexts)), key=contexts.__getitem__)
    sorted_contexts = [contexts[i] for i in context_order]
    context_lcp = np.array(
        [0, *map(common_prefix, sorted_contexts, sorted_contexts[1:])]
    )
    context_ranks = np.argsort(context_order)

    min_lookback = np.full(len(keys), width)
    max_lookback = np.full(len(keys), -1)
    for lookback in range(width - gram + 1):
        valid_indices = np.flatnonzero(
            (context_lengths >= lookback) & (suffix_lengths >= width - lookback)
        )
        suffix_intervals = np.cumsum(suffix_lcp < width - lookback)[valid_indices]
        context_intervals = np.cumsum(context_lcp < lookback)[
            context_ranks[valid_indices]
        ]
        window_keys = suffix_intervals << 32 | context_intervals
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        duplicate_indices = valid_indices[counts[inverse] > 1]
        min_lookback[duplicate_indices] = np.minimum(
            min_lookback[duplicate_indices], lookback
        )
        max_lookback[duplicate_indices] = lookback
    # Every window of a passage contains its anchor, so duplicate windows form one contiguous span.
    for i in np.flatnonzero(max_lookback >= 0).tolist():
        *doc_key, start = _ORIGIN.unpack(origins[i])
        anchor = start + context_lengths[i]
        yield _SPAN.pack(
            *doc_key, anchor - max_lookback[i], anchor - min_lookback[i] + width
        )
