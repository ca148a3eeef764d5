"""Tokenize blocks of texts with a ``tokenizers`` file, caching the result for each distinct chunk.

Texts are split into chunks where a space or line feed follows a visible character, or a period or
comma follows an ASCII letter. Word-based pre-tokenizers always split at these boundaries, so the
token IDs of a text are the concatenated token IDs of its chunks.
"""

import os
from array import array
from collections.abc import Callable
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from textlens.llm.arrays import flatten_bytes, mix64, lengths_to_offsets, concat_ranges
from textlens.llm.tasks import kept_for_step

ID_DTYPE = np.dtype("<u4")

# Per-worker cache capacity: log2 of the slot count (one chunk per slot), and total cached values.
_SLOT_BITS, _MEMO_VALUES = 20, 1 << 23

# A cache key is the chunk padded with 0xFF, which UTF-8 never uses. Longer chunks are not cached.
_KEY_BYTES = 24
_KEY_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)

# Non-ASCII code points that a regular expression may treat as whitespace.
_MULTIBYTE_SPACES = [0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029]
_MULTIBYTE_SPACES += [0x202F, 0x205F, 0x3000]
_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:], "big")
    for code_point in _MULTIBYTE_SPACES
]

# Covers every kind of chunk boundary, to verify that a tokenizer splits at each of them.
_PROBE_TEXT = "It 's  one of the 12 3 , . É \u0301b ΟΣ Σ\t c \n\n 漢 字 a, b.c.\nd,\n\ne\n f ".encode()

# Delimiter chunk used to encode many chunks in a single tokenizer call.
_SEPARATOR = " \x01"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file, whose size is fixed, so that executors need no local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, using only its task's core by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts as a flat array, and the offset of each text into it."""
    data, offsets = flatten_bytes(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((next_bytes == ord(".")) | (next_bytes == ord(","))) & (
        (prev_bytes | 0x20) - ord("a") < 26
    )
    space_indices = (
        np.flatnonzero(
            ((next_bytes == ord(" ")) | (next_bytes == ord("\n")))
            & (prev_bytes > ord(" "))
        )
        + 1
    )
    suffixes = data[space_indices - 2].astype(np.uint16) << 8 | data[space_indices - 1]
    is_boundary[space_indices] = ~np.isin(suffixes, _SPACE_SUFFIXES)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return chunks, np.searchsorted(boundaries, offsets)


def splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Check whether encoding chunk by chunk gives the same token IDs as encoding the whole text."""

    def encode(text: bytes) -> list[int]:
        return tokenizer.encode(text.decode(), add_special_tokens=False).ids

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    added_chunks, _ = split_chunks(
        pa.array([token.content.encode() for token in added_tokens], pa.binary())
    )
    crosses_boundary = len(added_chunks) > len(added_tokens) or any(
        token.rstrip for token in added_tokens
    )
    if tokenizer.pre_tokenizer is None or crosses_boundary:
        return False
    chunks = split_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist()
    splits_words = len(tokenizer.pre_tokenizer.pre_tokenize_str("one of the")) >= 3
    return splits_words and encode(_PROBE_TEXT) == [
        token_id for chunk in chunks for token_id in encode(chunk)
    ]


class ChunkCache:
    """Direct-mapped cache from text chunks to sequences of 32-bit values, computed on a miss.

    Each chunk hashes to one slot and evicts any entry already there. The whole cache is cleared
    when the value buffer fills up, which bounds memory at about 64 MB. If the tokenizer does not
    split at spaces, each text is treated as a single chunk.
    """

    def __init__(
        self, tokenizer: Tokenizer, compute: Callable[[list[str]], list[bytes]]
    ):
        self.splits = splits_at_spaces(tokenizer)
        self._compute = compute
        # Each slot holds a key and a 64-bit pointer that packs the offset and count of its values.
        self._slots = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8 + 1), np.uint64)
        self._values = np.empty(_MEMO_VALUES, np.uint32)
        self._used = 1

    def values(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all chunks, and the offset of each text into them."""
        chunks, row_offsets = (
            split_chunks(texts) if self.splits else (texts, np.arange(len(texts) + 1))
        )
        keys, is_cacheable = _compute_cache_keys(chunks)
        slot_ids = (
            reduce(lambda acc, word: mix64(acc + word), keys.T, 0) >> 64 - _SLOT_BITS
        )
        *cached_keys, pointers = self._slots.take(slot_ids.view(np.int64), axis=0).T
        is_hit = reduce(
            np.logical_and,
            map(np.equal, cached_keys, keys.T),
            is_cacheable & (pointers > 0),
        )
        pointers = pointers.astype(np.int64)

        miss_indices = np.flatnonzero(~is_hit)
        missed_chunks = chunks.take(miss_indices).dictionary_encode()
        distinct_chunks = missed_chunks.dictionary.to_numpy(zero_copy_only=False)
        chunk_values = self._compute(
            [chunk.decode(errors="replace") for chunk in distinct_chunks]
        )
        pointers[miss_indices] = self._store(chunk_values)[
            missed_chunks.indices.to_numpy()
        ]
        insert_indices = miss_indices[is_cacheable[miss_indices]]
        self._slots[slot_ids[insert_indices]] = np.column_stack(
            [keys[insert_indices], pointers[insert_indices].view(np.uint64)]
        )

        counts = pointers & 0xFFFFFFFF
        values = self._values.take(concat_ranges(pointers >> 32, counts))
        if self._used > _MEMO_VALUES:
            self._slots.fill(0)
            self._values, self._used = np.empty(_MEMO_VALUES, np.uint32), 1
        return values, lengths_to_offsets(counts)[row_offsets]

    def _store(self, chunk_values: list[bytes]) -> np.ndarray:
        """Append values to the buffer and return a packed (offset, count) pointer per chunk."""
        data, offsets = flatten_bytes(pa.array(chunk_values, pa.large_binary()))
        offsets = offsets // self._values.itemsize + self._used
        if offsets[-1] > len(self._values):
            self._values = np.resize(self._values, offsets[-1])
        self._values[self._used : offsets[-1]] = data.view(np.uint32)
        self._used = offsets[-1]
        return offsets[:-1] << 32 | np.diff(offsets)


def _compute_cache_keys(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's key as 64-bit words, and whether it uniquely identifies the chunk."""
    data, offsets = flatten_bytes(chunks)
    padded = np.pad(data, (0, _KEY_BYTES))
    sliding_windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=1)
    words = sliding_windows[offsets[:-1]].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    lengths = np.diff(offsets)
    is_cacheable = (lengths <= _KEY_BYTES) & (padded[offsets[1:] - 1] != 0xFF)
    return words | _KEY_PADDING.take(lengths, axis=0, mode="clip"), is_cacheable


class Encoder:
    """Encodes texts exactly as the tokenizer does with ``add_special_tokens=False``."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._memo = ChunkCache(self._tokenizer, self._encode_chunks)
        self._separator_ids = self._encode(_SEPARATOR) if self._memo.splits else b""

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and text offsets."""
        token_ids, offsets = self._memo.values(texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        return token_ids.astype(ID_DTYPE, copy=False), offsets + np.arange(len(offsets))

    def _encode(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    def _encode_chunks(self, chunks: list[str], batch_size: int = 128) -> list[bytes]:
        """Encode chunks, batching those that can follow any word to amortize per-call overhead."""
        if not self._separator_ids:
            return list(map(self._encode, chunks))
        batchable_chunks = [
            c for c in chunks if c[0] in " \n" and c[-1] != " " and c[-1].isprintable()
        ]
        encoded: dict[str, bytes] = {}
        for start in range(0, len(batchable_chunks), batch_size):
            batch = batchable_chunks[start : start + batch_size]
            parts = self._encode(_SEPARATOR.join(batch)).split(self._separator_ids)
            # Extra parts only occur when a chunk's token IDs collide with the separator's.
            if len(parts) == len(batch):
                encoded.update(zip(batch, parts))
        return [encoded.get(chunk) or self._encode(chunk) for chunk in chunks]


@kept_for_step
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, whose chunk cache is reused by its tasks in a step."""
    return Encoder(definition)
