import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_token_ids, rows_match
from tests.support import collect_rows
from tests.support import settings as spark_settings
from textlens.llm import queries
from textlens.llm.pfor import decode_blocks, encode_blocks
from textlens.llm.queries import WORD_TOKENIZER
from textlens.llm.token_files import (
    ShardReader,
    ShardWriter,
    read_token_files,
    write_token_files,
)
from textlens.llm.tokenizer import resolve_tokenizer_path

token_id_strategy = (
    st.integers(0, 2**32 - 1) | st.integers(0, 9) | st.sampled_from([0, 2**32 - 1])
)


@settings(deadline=None)
@given(
    st.lists(token_id_strategy, min_size=1, max_size=60),
    st.integers(1, 9),
    st.integers(1, 100),
)
def test_blocks_round_trip(values, repeats, percentile):
    ids = np.tile(np.array(values, "<u4"), repeats)
    assert (decode_blocks(*encode_blocks(ids, percentile))[: len(ids)] == ids).all()


def test_outliers_are_patched_without_increasing_bit_width():
    ids = (50_000 + np.arange(128) % 8).astype("<u4")
    ids[[5, 77]] += 1000
    data, block_offsets = encode_blocks(ids, percentile=90)
    assert block_offsets.tolist() == [0]
    assert data[:7].tobytes() == (50_000).to_bytes(4, "little") + bytes([3, 2, 2])
    assert data[7 + 3 * 16 :].tolist() == [5, 1005 >> 3, 77, 1005 >> 3]


def test_shard_supports_random_access():
    ids = np.random.default_rng(0).zipf(1.3, 1000).astype("<u4")
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, percentile=90)
    writer.append(pa.array([4, None]), ids[:300], np.array([0, 1, 300]))
    writer.append(pa.array([9]), ids[300:], np.array([0, 700]))
    writer.finish()
    shard = sink.getvalue()
    reader = ShardReader(pa.BufferReader(shard))
    assert reader.doc_ids.to_pylist() == [4, None, 9]
    assert reader.offsets.tolist() == [0, 1, 300, 1000]
    for start, end in [(0, 1000), (127, 129), (128, 256), (999, 1000), (256, 256)]:
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()
    # A truncated shard must be rejected.
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(shard[:-3]))


def test_edge_cases_round_trip_across_multiple_shards(
    spark, awkward, awkward_rows, tmp_path
):
    output_dir = tmp_path / "with space"
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            awkward, str(output_dir), resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
        )
    assert len(list(output_dir.glob("shards/*.pfor"))) > 1
    # Simulate a partial shard left by a failed task attempt.
    (output_dir / "shards" / "000000-lost.pfor").write_bytes(b"half a shard")

    rows = sorted(
        collect_rows(read_token_files(spark, str(output_dir))), key=lambda row: row[1]
    )
    doc_ids, starts, lengths, data = zip(*rows)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]
    assert rows_match(
        zip(doc_ids, (np.frombuffer(ids, "<u4").tolist() for ids in data)),
        [
            (doc_id, [*reference_token_ids(WORD_TOKENIZER, text), 2])
            for doc_id, text in awkward_rows
        ],
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            awkward, str(output_dir), resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
        )


def test_stored_token_ids_report_matches_reference_tokenizer(
    spark, small_dir, small_rows
):
    expected, start = [], 0
    for doc_id, text in sorted(small_rows):
        ids = np.array([*reference_token_ids(WORD_TOKENIZER, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_rows(queries.stored_token_ids(spark, small_dir))) == expected
