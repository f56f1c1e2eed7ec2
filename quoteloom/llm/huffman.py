"""Canonical length-limited Huffman codes, and bit streams coded and decoded with array operations.

Codes are at most ``MAX_BITS`` long, so one table lookup decodes a token.
A stream keeps the bit offset of every ``EVERY``-th token; all stretches
between such checkpoints are decoded side by side.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
EVERY = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code by package-merge; 0 for symbols that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols don't fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    n, merged, levels = len(order), weights, []
    for _ in range(max_bits - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < n)  # a leaf, or else a package of the level before
        merged = both[rank]
    # Take the 2n-2 cheapest items of the last level, then what their packages hold, level by level.
    take, bits = 2 * n - 2, np.zeros(n, np.int64)
    for leaf in reversed(levels):
        leaves = int(leaf[:take].sum())
        bits[:leaves] += 1
        take = 2 * (take - leaves)
    bits[:take] += 1
    lengths[order] = bits
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes, top = np.zeros(len(lengths), np.uint32), int(lengths.max(initial=1))
    spans = np.int64(1) << (top - lengths[order].astype(np.int64))
    starts = np.cumsum(spans) - spans
    codes[order] = starts >> (top - lengths[order].astype(np.int64))
    return codes


def encode(ids: np.ndarray, stream_sizes: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes streams that lie one after another in ``ids``; each starts at a whole byte.

    Returns all bytes, each stream's number of bytes, and the bit offset of every token in its stream.
    """
    bits = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    token_ends = np.cumsum(stream_sizes)
    first = ends[token_ends - stream_sizes]
    stream_bytes = (ends[token_ends] - first + 7) // 8
    within = ends[:-1] - np.repeat(first, stream_sizes)
    at = within + np.repeat((np.cumsum(stream_bytes) - stream_bytes) * 8, stream_sizes)
    shifted = codes[ids].astype(np.int64) << (32 - bits - (at & 7))
    total = int(stream_bytes.sum())
    # The codes' bits are disjoint, so adding the parts that fall into a byte is the same as or-ing them.
    out = sum(np.bincount((at >> 3) + k, (shifted >> (24 - 8 * k)) & 255, total + 4) for k in range(4))
    return np.asarray(out)[:total].astype(np.uint8), stream_bytes, within


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """For every value of the next ``bits`` bits: symbol times 32 plus the code's length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    bits = int(lengths.max(initial=1))
    table = np.repeat(order.astype(np.uint32) * 32 + lengths[order], 1 << (bits - lengths[order].astype(np.int64)))
    return np.concatenate([table, np.zeros((1 << bits) - len(table), np.uint32)]), bits


def decode(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, table: np.ndarray, bits: int) -> np.ndarray:
    """Tokens of the stretches that start at the bits ``starts`` and hold ``sizes`` tokens, one after another."""
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    order = np.argsort(-sizes, kind="stable")
    at, left = starts[order].copy(), sizes[order]
    longest = int(left.max(initial=0))
    out = np.empty((len(order), longest), np.uint32)
    active = np.searchsorted(-left, -np.arange(longest), side="left")
    for step in range(longest):
        now = at[: active[step]]
        found = table[(window[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(32 - bits)]
        out[: active[step], step] = found >> 5
        now += found & 31
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return out[back][np.arange(longest) < sizes[:, None]]
