import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import reference_token_ids
from tests.support import collect_rows
from textlens.llm import queries
from textlens.llm.packing import Packer, Piece, pack_documents
from textlens.llm.queries import BYTE_TOKENIZER
from textlens.llm.tokenizer import resolve_tokenizer_path


def make_document(doc_id, length):
    return Piece(doc_id, 0, length, np.arange(length, dtype="<u4").tobytes())


def get_piece_lengths(windows):
    return [[piece.length for piece in window.pieces] for window in windows]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = Packer(capacity=10, open_windows=2, max_padding=10)
    closed = [
        window for n in (5, 7, 2, 6) for window in packer.add(make_document(n, n))
    ]
    assert get_piece_lengths(closed) == [[7, 2]]
    assert get_piece_lengths(packer.windows) == [[6], [5]]


@given(st.lists(st.integers(1, 50)), st.integers(1, 4), st.integers(0, 16))
def test_packer_respects_limits_and_preserves_all_tokens(
    sizes, open_windows, max_padding
):
    packer, closed = Packer(16, open_windows, max_padding), []
    for doc_id, size in enumerate(sizes):
        closed += packer.add(make_document(doc_id, size))
        assert len(packer.windows) <= open_windows
    closed += packer.drain()
    token_counts = list(map(sum, get_piece_lengths(closed)))
    assert all(0 < count <= 16 for count in token_counts)
    assert sum(16 - count > max_padding for count in token_counts) <= 1
    pieces = sorted(piece for window in closed for piece in window.pieces)
    assert b"".join(p.ids for p in pieces) == b"".join(
        make_document(0, size).ids for size in sizes
    )
    if max_padding == 16:
        assert len(pieces) == sum(-(-size // 16) for size in sizes)


def test_edge_case_tokens_are_packed_exactly_once(awkward, awkward_rows):
    sequences = pack_documents(
        awkward.repartition(20),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        1,
        256,
        open_windows=3,
    )
    rows = collect_rows(sequences)
    packed_tokens = Counter()
    assert len({sequence_id for sequence_id, *_ in rows}) == len(rows)
    for _, data, pieces in rows:
        positions = [
            (piece["doc_id"], piece["doc_tokens"], piece["start"] + n)
            for piece in pieces
            for n in range(piece["length"])
        ]
        assert len(positions) <= 256
        assert [p["offset"] for p in pieces] == [
            0,
            *np.cumsum([p["length"] for p in pieces])[:-1],
        ]
        packed_tokens.update(
            zip(positions, np.frombuffer(data, "<u4").tolist(), strict=True)
        )
    encoded = [
        (doc_id, [*reference_token_ids(BYTE_TOKENIZER, text), 1])
        for doc_id, text in awkward_rows
    ]
    assert packed_tokens == Counter(
        ((doc_id, len(ids), i), token_id)
        for doc_id, ids in encoded
        for i, token_id in enumerate(ids)
    )


def test_report_covers_every_document_with_bounded_padding(
    spark, small_dir, small_rows
):
    ids_by_doc = {
        n: np.array([*reference_token_ids(BYTE_TOKENIZER, text), 1], "<u4")
        for n, text in small_rows
    }
    doc_offsets = defaultdict(int)
    token_counts = Counter()
    for doc_id, start, length, crc, doc_tokens, sequence_id, _ in sorted(
        collect_rows(queries.packed_pieces(spark, small_dir))
    ):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(ids_by_doc[doc_id]))
        assert crc == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        doc_offsets[doc_id] += length
        token_counts[sequence_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(token_counts.values()) <= 2048
    assert sum(count < 2048 - 16 for count in token_counts.values()) <= 1
