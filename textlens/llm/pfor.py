"""Patched frame-of-reference (PFOR) coding (Zukowski et al., 2006) for blocks of 128 uint32 values.

Each block stores deltas from its minimum, at a bit width that covers a given percentile of them.
The high bits of the remaining outliers go into an exception list. Block layout (little-endian):

    minimum: 4 bytes | width in bits: 1 | number of exceptions: 1 | bytes per exception: 1
    low bits of all values: 16 * width bytes
    each exception: position (1 byte), followed by its high bits
"""

import math

import numpy as np

from textlens.llm.arrays import lengths_to_offsets, concat_ranges

IDS_PER_BLOCK = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("size", "u1")]
)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _span_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def encode_blocks(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block offsets. A partial block is padded with its last id."""
    blocks = np.pad(ids, (0, -len(ids) % IDS_PER_BLOCK), "edge").reshape(
        -1, IDS_PER_BLOCK
    )
    minimum = blocks.min(axis=1)
    deltas = (blocks - minimum[:, None]).astype("<u4")
    sorted_deltas = np.sort(deltas, axis=1)
    width = _bit_lengths(
        sorted_deltas[:, math.ceil(percentile / 100 * IDS_PER_BLOCK) - 1]
    )
    high_bits = deltas >> width[:, None]
    block, position = np.nonzero(high_bits)
    n_exceptions = np.bincount(block, minlength=len(blocks))
    patch_size = 1 + (_bit_lengths(sorted_deltas[:, -1]) - width + 7) // 8

    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + width * IDS_PER_BLOCK // 8 + n_exceptions * patch_size
    )
    data = np.empty(offsets[-1], np.uint8)
    headers = np.rec.fromarrays(
        [minimum, width, n_exceptions, patch_size], _HEADER_DTYPE
    )
    data[_span_indices(offsets[:-1], _HEADER_DTYPE.itemsize).ravel()] = np.frombuffer(
        headers, np.uint8
    )
    for bits in np.unique(width[width > 0]).tolist():
        mask = width == bits
        delta_bytes = deltas[mask].view(np.uint8).reshape(-1, IDS_PER_BLOCK, 4)
        low_bits = np.unpackbits(delta_bytes.ravel(), bitorder="little").reshape(
            -1, 32
        )[:, :bits]
        indices = _span_indices(
            offsets[:-1][mask] + _HEADER_DTYPE.itemsize, bits * IDS_PER_BLOCK // 8
        )
        data[indices.ravel()] = np.packbits(low_bits, bitorder="little")
    patches = (
        (high_bits[block, position] << 8 | position)
        .astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    patch_mask = np.arange(8) < patch_size[block, None]
    data[
        concat_ranges(
            offsets[1:] - n_exceptions * patch_size, n_exceptions * patch_size
        )
    ] = patches[patch_mask]
    return data, offsets[:-1]


def decode_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the ids of the blocks that start at ``offsets`` in ``data``."""
    headers = data[_span_indices(offsets, _HEADER_DTYPE.itemsize).ravel()].view(
        _HEADER_DTYPE
    )
    width, n_exceptions, patch_size = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    deltas = np.zeros((len(offsets), IDS_PER_BLOCK), "<u4")
    for bits in np.unique(width[width > 0]).tolist():
        mask = width == bits
        packed = data[
            _span_indices(
                offsets[mask] + _HEADER_DTYPE.itemsize, bits * IDS_PER_BLOCK // 8
            ).ravel()
        ]
        unpacked = np.zeros((mask.sum() * IDS_PER_BLOCK, 32), np.uint8)
        unpacked[:, :bits] = np.unpackbits(packed, bitorder="little").reshape(-1, bits)
        deltas[mask] = (
            np.packbits(unpacked, bitorder="little")
            .view("<u4")
            .reshape(-1, IDS_PER_BLOCK)
        )

    block = np.repeat(np.arange(len(offsets)), n_exceptions)
    patches = np.zeros((len(block), 8), np.uint8)
    patch_indices = concat_ranges(
        offsets + _HEADER_DTYPE.itemsize + width * IDS_PER_BLOCK // 8,
        n_exceptions * patch_size,
    )
    patches[np.arange(8) < patch_size[block, None]] = data[patch_indices]
    patches = patches.view("<i8").ravel()
    deltas[block, patches & 0xFF] |= (patches >> 8 << width[block]).astype("<u4")
    return (deltas + headers["minimum"][:, None]).astype("<u4", copy=False).ravel()
