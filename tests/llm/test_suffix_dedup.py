import hashlib
import os
import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    repeated_window_masks,
    generate_text,
    mask_to_spans,
    rows_match,
)
from tests.support import collect_rows
from textlens.llm import queries, string_runs
from textlens.llm.anchors import Anchors, window_start_mask
from textlens.llm.arrays import flatten_bytes
from textlens.llm.string_runs import (
    decode_run,
    encode_run,
    merge_runs,
    build_sorted_run,
)
from textlens.llm.suffix_dedup import remove_repeated_bytes

keys = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=6).map(bytes)


def brute_force_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    return [
        (
            doc_id,
            mask_to_spans(mask),
            bytes(byte for byte, is_repeated in zip(text, mask) if not is_repeated),
        )
        for (doc_id, _), text, mask in zip(
            rows, texts, repeated_window_masks(texts, width)
        )
    ]


def removed(docs, width, **tuning):
    return collect_rows(
        remove_repeated_bytes(docs, width, **tuning), "doc_id", "removed", "kept"
    )


@given(st.lists(st.sets(keys), max_size=9))
def test_merge_returns_sorted_keys_with_common_prefix_lengths(key_sets):
    merged = list(
        merge_runs(
            build_sorted_run(dict.fromkeys(key_set, b"v")) for key_set in key_sets
        )
    )
    sorted_keys = sorted(key for key_set in key_sets for key in key_set)
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_keys], sorted_keys)
    ]
    assert merged == [
        (length, key, b"v") for length, key in zip(prefix_lengths, sorted_keys)
    ]


def test_merge_scans_shared_prefix_only_during_tree_initialization():
    prefix = b"x" * 100
    runs = [
        list(build_sorted_run({prefix + bytes([n, m]): b"" for n in range(50)}))
        for m in range(8)
    ]
    prefix_spy = mock.Mock(wraps=string_runs.common_prefix)
    with mock.patch.object(string_runs, "common_prefix", prefix_spy):
        assert len(list(merge_runs(map(iter, runs)))) == 400
    assert (
        sum(call.args[2] < len(prefix) for call in prefix_spy.call_args_list)
        == len(runs) - 1
    )


@given(st.dictionaries(keys, st.binary(min_size=3, max_size=3), min_size=1))
def test_front_coding_round_trip(values):
    run = list(build_sorted_run(values))
    assert list(decode_run(encode_run(run))) == run


def test_edge_cases_match_brute_force(awkward, awkward_rows):
    assert rows_match(removed(awkward, 200), brute_force_dedup(awkward_rows, 200))


@pytest.mark.parametrize(
    "width, tuning",
    [
        (1, {}),
        (17, {"sample_share": 1.0}),
        (20, {"fan_out": 2, "suffixes_per_task": 300}),
        (18, {"sample_share": 1.0, "passages_per_anchor": 40}),
    ],
    ids=["single bytes", "common grams", "several levels", "crowded anchors"],
)
def test_two_letter_alphabet_matches_brute_force(documents, width, tuning):
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("aab", k=rng.randrange(200)))) for n in range(80)]
    assert rows_match(
        removed(documents(rows), width, **tuning), brute_force_dedup(rows, width)
    )


def test_ignores_partial_matches_and_windows_crossing_document_boundaries(documents):
    rows = [
        (1, "0123456789"),
        (2, "x012345678y"),
        (3, "abcde"),
        (4, "fghij"),
        (5, "abcdefghij"),
    ]
    assert all(not spans for _, spans, _ in removed(documents(rows), 10))


def test_boilerplate_line_does_not_cause_anchor_skew():
    line = generate_text("line", 12)
    texts = pa.array(
        [
            f"{generate_text(n, 60)} {line} {generate_text(n + 500, 60)}".encode()
            for n in range(300)
        ]
    )
    symbols, offsets = flatten_bytes(texts)
    anchors = Anchors.avoiding(symbols[: offsets[60]], width=200, gram=25)
    passage_batches = list(anchors.passages(symbols, window_start_mask(offsets, 200)))
    assert (
        max(Counter(np.concatenate([batch.tag for batch in passage_batches])).values())
        < 15
    )
    assert (
        sum((batch.end - batch.start - 199).sum() for batch in passage_batches)
        == len(symbols) - 300 * 199
    )


def test_repeated_bytes_report_matches_brute_force(spark, small_dir, small_rows):
    sizes = [len(text.encode()) for _, text in small_rows]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for size, (doc_id, spans, retained_bytes) in zip(
            sizes, brute_force_dedup(small_rows, 200)
        )
    ]
    assert rows_match(collect_rows(queries.repeated_bytes(spark, small_dir)), expected)
