"""Sorted runs of byte strings, annotated with longest common prefix (LCP) lengths.

Each entry stores its LCP length with the previous key. This is enough for front coding and lets a
merge skip bytes known to be equal (Ng and Kakehi, 2008; Bingmann, Sanders and Schimek, 2020).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

# (LCP length with the previous key in the run, key, value)
Entry = tuple[int, bytes, bytes]

_EXHAUSTED: Entry = (-1, b"", b"")


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known`` bytes are equal."""
    end = min(len(left), len(right))
    if known == end or left[known] != right[known]:
        return known
    diff_bits = int.from_bytes(left[known:end], "big") ^ int.from_bytes(
        right[known:end], "big"
    )
    return end - (diff_bits.bit_length() + 7) // 8


def build_sorted_run(values: dict[bytes, bytes]) -> Iterator[Entry]:
    prev_key = b""
    for key in sorted(values):
        yield common_prefix(prev_key, key), key, values[key]
        prev_key = key


def encode_run(entries: Sequence[Entry]) -> bytes:
    """Front-code and compress a slice of a run. All values must have the same size."""
    lcps, keys, values = map(list, zip(*entries))
    lcps[0] = 0
    suffixes = [key[lcp:] for key, lcp in zip(keys, lcps)]
    header = np.array([len(keys), len(values[0]), *lcps, *map(len, suffixes)], "<u4")
    # Values compress better as byte planes: all first bytes, then all second bytes, and so on.
    byte_planes = np.frombuffer(b"".join(values), np.uint8).reshape(len(keys), -1).T
    compressor = zstandard.ZstdCompressor(level=3).compressobj()
    encoded = compressor.compress(header.tobytes() + byte_planes.tobytes())
    encoded += compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return encoded + compressor.compress(b"".join(suffixes)) + compressor.flush()


def decode_run(encoded: bytes) -> Iterator[Entry]:
    data = zstandard.ZstdDecompressor().decompressobj().decompress(encoded)
    count, value_size = np.frombuffer(data, "<u4", 2).tolist()
    lcps, suffix_lengths = (
        np.frombuffer(data, "<u4", 2 * count, 8).reshape(2, -1).tolist()
    )
    offset = 8 + 8 * count
    values = (
        np.frombuffer(data, np.uint8, count * value_size, offset)
        .reshape(value_size, count)
        .T.tobytes()
    )
    offset += count * value_size
    key = b""
    for i, (lcp, suffix_length) in enumerate(zip(lcps, suffix_lengths)):
        key = key[:lcp] + data[offset : offset + suffix_length]
        offset += suffix_length
        yield lcp, key, values[i * value_size : (i + 1) * value_size]


def merge_runs(runs: Iterable[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs using an LCP-aware loser tree.

    Each node stores the losing run and its key's LCP length with the winner. On the path from the
    run just advanced to the root, all LCPs are relative to the last emitted key. The longer LCP
    therefore wins without a key comparison, and on a tie the comparison starts after the prefix.
    """
    runs = list(runs)
    n_runs = len(runs)
    heads = [next(run, _EXHAUSTED) for run in runs]
    losers: list[int | None] = [None] * n_runs
    loser_lcps = [0] * n_runs

    def sift_up(run_idx: int) -> tuple[int, int] | None:
        lcp = heads[run_idx][0]
        node = (n_runs + run_idx) >> 1
        while node:
            other_idx = losers[node]
            other_lcp = loser_lcps[node]
            if other_idx is None:
                losers[node], loser_lcps[node] = run_idx, lcp
                return None
            if other_lcp > lcp:
                losers[node], loser_lcps[node] = run_idx, lcp
                run_idx, lcp = other_idx, other_lcp
            elif other_lcp == lcp >= 0:
                key = heads[run_idx][1]
                other_key = heads[other_idx][1]
                offset = loser_lcps[node] = common_prefix(key, other_key, lcp)
                if other_key[offset : offset + 1] < key[offset : offset + 1]:
                    losers[node], run_idx = run_idx, other_idx
            node >>= 1
        return run_idx, lcp

    winner = None
    for run_idx in range(n_runs):
        winner = sift_up(run_idx)
    while winner and winner[1] >= 0:
        run_idx, lcp = winner
        _, key, value = heads[run_idx]
        yield lcp, key, value
        heads[run_idx] = next(runs[run_idx], _EXHAUSTED)
        winner = sift_up(run_idx)
