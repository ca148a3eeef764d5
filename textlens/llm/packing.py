"""Online, bounded-space packing of tokenized documents into training sequences.

Each partition keeps a bounded number of windows open (Csirik and Johnson, 2001) and places each
piece in the best-fitting one. If the piece fits in none, the fullest window is emitted to free a
slot. Only the windows still open at the end are shuffled, to be merged across partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from textlens.llm.documents import text_bytes
from textlens.llm.tasks import iter_blocks, to_column_batches, map_partitions, iter_rows
from textlens.llm.tokenizer import ID_DTYPE, broadcast_tokenizer, worker_encoder
from textlens.scratch import materialize

ID_BYTES = ID_DTYPE.itemsize

_PIECE_TYPE = (
    "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
)
_SEQUENCES_SCHEMA = (
    f"ids binary, pieces array<{_PIECE_TYPE}>, sequence_id long, is_leftover boolean"
)

# Sequence id layout, from high bits to low: partition id, merge-stage flag, serial number.
_TASK_SHIFT, _MERGED = 33, 1 << 32

# Number of input partitions whose leftover windows are merged in one task.
_PARTITIONS_PER_MERGE = 16

_get_remaining_capacity = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token index ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        length = min(self.room, piece.length)
        self.pieces.append(piece.part(0, length))
        self.room -= length
        return piece.part(length, piece.length)


@dataclass
class Packer:
    """Best-fit bin packer with at most ``open_windows`` windows, sorted by remaining capacity."""

    capacity: int
    open_windows: int
    max_padding: int
    windows: list[Window] = field(default_factory=list)

    def add(self, piece: Piece) -> Iterator[Window]:
        """Pack a piece of any length and yield any windows closed as a result."""
        aligned_length = piece.length - piece.length % self.capacity
        for start in range(0, aligned_length, self.capacity):
            yield Window(0, [piece.part(start, start + self.capacity)])
        piece = piece.part(aligned_length, piece.length)
        while piece.length:
            index = bisect_left(self.windows, piece.length, key=_get_remaining_capacity)
            if index == self.open_windows:
                fullest = self.windows.pop(0)
                if fullest.room > self.max_padding:
                    piece = fullest.take(piece)
                yield fullest
                continue
            window = (
                self.windows.pop(index)
                if index < len(self.windows)
                else Window(self.capacity)
            )
            piece = window.take(piece)
            if window.room:
                insort(self.windows, window, key=_get_remaining_capacity)
            else:
                yield window

    def drain(self) -> Iterator[Window]:
        """Flush all windows, first repacking the emptiest into the others to reduce padding."""
        while len(self.windows) > 1 and self.windows[-1].room > self.max_padding:
            emptiest = self.windows.pop()
            self.open_windows = len(self.windows)
            for piece in emptiest.pieces:
                yield from self.add(piece)
        while self.windows:
            yield self.windows.pop(0)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    *,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack the token ids into sequences.

    Returns one row per sequence with a unique ``sequence_id``, ``ids`` (up to ``capacity``
    little-endian uint32 values, unpadded) and ``pieces``. Each entry of ``pieces``, in order, holds
    the piece's ``doc_id``, its ``start`` in the document, its ``length``, the document's token
    count ``doc_tokens`` and its ``offset`` in the sequence.

    A document is split only if it exceeds ``capacity``, or to fill a window that would otherwise
    need more than ``max_padding`` padding tokens. At most one sequence per 16 input partitions can
    exceed that limit. If ``max_padding`` equals ``capacity``, documents that fit are never split.

    Null or empty text produces only ``end_id``, and text is never truncated. Every row is packed,
    including duplicates and rows with null ids. Ties between equally full windows go to the older
    one. Empty input produces no sequences. Other columns are not read.
    """
    if min(capacity, open_windows) < 1:
        raise ValueError("capacity and open_windows must be positive")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Window, bool]]:
        packer = Packer(capacity, open_windows, max_padding)
        for texts, doc_ids in iter_blocks(batches):
            ids, offsets = worker_encoder(tokenizer_bc.value).encode(texts, end_id)
            for doc_id, start, end in zip(doc_ids.to_pylist(), offsets, offsets[1:]):
                document = Piece(doc_id, 0, int(end - start), ids[start:end].tobytes())
                yield from ((window, False) for window in packer.add(document))
        yield from ((window, window.room > 0) for window in packer.windows)

    def merge_leftovers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Window, bool]]:
        packer = Packer(capacity, open_windows * _PARTITIONS_PER_MERGE, max_padding)
        leftovers = sorted(iter_rows(batches), key=lambda row: row[2])
        pieces = [
            piece
            for ids, metadata, *_ in leftovers
            for piece in _iter_pieces(ids, metadata)
        ]
        for piece in sorted(pieces, key=attrgetter("length"), reverse=True):
            yield from ((window, False) for window in packer.add(piece))
        yield from ((window, False) for window in packer.drain())

    texts = docs.select(text_bytes(), col("doc_id").cast("long"))
    packed = materialize(
        map_partitions(
            texts, lambda batches: _rows(pack(batches), 0), _SEQUENCES_SCHEMA
        )
    )
    leftovers = packed.filter("is_leftover")
    merge_group = (shiftright("sequence_id", _TASK_SHIFT) / _PARTITIONS_PER_MERGE).cast(
        "int"
    )
    (max_group,) = leftovers.agg(F.max(merge_group)).first()
    merged = map_partitions(
        leftovers.repartitionById((max_group or 0) + 1, merge_group),
        lambda batches: _rows(merge_leftovers(batches), _MERGED),
        _SEQUENCES_SCHEMA,
    )
    return (
        packed.filter(~col("is_leftover"))
        .union(merged)
        .select("sequence_id", "ids", "pieces")
    )


def _iter_pieces(ids: bytes, metadata: list[tuple]) -> Iterator[Piece]:
    for doc_id, start, length, doc_tokens, offset in metadata:
        piece_ids = ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        yield Piece(doc_id, start, doc_tokens, piece_ids)


def _rows(windows: Iterable[tuple[Window, bool]], first_serial: int) -> Iterator:
    first_id = TaskContext.get().partitionId() << _TASK_SHIFT | first_serial

    def build_row(sequence_id: int, window: Window, is_leftover: bool) -> tuple:
        metadata, offset = [], 0
        for piece in window.pieces:
            metadata.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            )
            offset += piece.length
        return (
            b"".join(piece.ids for piece in window.pieces),
            metadata,
            sequence_id,
            is_leftover,
        )

    rows = (
        build_row(sequence_id, *window)
        for sequence_id, window in enumerate(windows, first_id)
    )
    return to_column_batches(rows, 256)
