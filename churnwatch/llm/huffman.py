"""Canonical Huffman codes of limited length, written and read a block at a time with NumPy."""

from __future__ import annotations

import numpy as np

MAX_BITS = 16
#: A bit offset is kept for every so many ids; from each of them decoding can start.
STRIDE = 256


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Code length of every id with a count above 0 (others get 0), none above ``most``, by package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} ids don't fit codes of {most} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    level, leaf_flags = leaves, [np.ones(len(leaves), bool)]
    for _ in range(most - 1):
        packages = level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([leaves, packages])
        place = np.argsort(merged, kind="stable")
        level = merged[place]
        leaf_flags.append(place < len(leaves))
    take = 2 * len(leaves) - 2
    for flags in reversed(leaf_flags):  # what a level takes is its cheapest leaves and packages of the level below
        own = int(flags[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


def canonical(lengths: np.ndarray) -> np.ndarray:
    """Codes that follow from the lengths alone: shorter first, then by id."""
    ids = np.flatnonzero(lengths)
    ids = ids[np.argsort(lengths[ids], kind="stable")]
    steps = np.uint64(1) << (np.uint64(MAX_BITS) - lengths[ids].astype(np.uint64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[ids] = (np.cumsum(steps) - steps) >> (np.uint64(MAX_BITS) - lengths[ids].astype(np.uint64))
    return codes


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """The id whose code begins each possible run of MAX_BITS bits."""
    ids = np.flatnonzero(lengths)
    ids = ids[np.argsort(lengths[ids], kind="stable")]
    table = np.repeat(ids, 1 << (MAX_BITS - lengths[ids].astype(np.int64)))
    return np.concatenate([table, np.zeros((1 << MAX_BITS) - len(table), np.int64)]).astype(np.int32)


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of a block, and the bit offset of every STRIDE-th id."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    word, shift = starts >> 6, 64 - (ends - (starts >> 6 << 6))  # a negative shift spills into the next word
    values = codes[ids]
    high = np.where(shift >= 0, values << np.maximum(shift, 0).astype(np.uint64), values >> np.maximum(-shift, 0).astype(np.uint64))
    out = np.zeros((ends[-1] + 63) // 64 + 1, np.uint64)
    firsts = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[firsts]] = np.bitwise_or.reduceat(high, firsts)
    over = np.flatnonzero(shift < 0)
    out[word[over] + 1] |= values[over] << (64 + shift[over]).astype(np.uint64)
    return out.astype(">u8").tobytes()[:(int(ends[-1]) + 7) // 8], starts[::STRIDE]


def unpack(blocks: list[tuple[bytes, np.ndarray, int]], table: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Ids of (bits, offsets, number of ids) blocks; the runs between offsets are decoded side by side."""
    bits = np.frombuffer(b"".join(b for b, _, _ in blocks) + bytes(4), np.uint8)
    begins = np.cumsum([0, *(len(b) for b, _, _ in blocks)])[:-1] * 8
    at = np.concatenate([o + b for (_, o, _), b in zip(blocks, begins)]).astype(np.int64)
    out = np.empty((STRIDE, len(at)), np.int32)
    for k in range(STRIDE if len(at) else 0):
        byte = np.minimum(at >> 3, len(bits) - 3)
        window = (bits[byte].astype(np.int32) << 16) | (bits[byte + 1].astype(np.int32) << 8) | bits[byte + 2]
        out[k] = table[(window >> (8 - (at & 7)).astype(np.int32)) & 0xFFFF]
        at += lengths[out[k]]
    runs, found, first = out.T, [], 0
    for _, offsets, n in blocks:  # the last run of a block reads on into what follows; that is cut off
        found.append(runs[first:first + len(offsets)].reshape(-1)[:n])
        first += len(offsets)
    return found
