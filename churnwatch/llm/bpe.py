"""Byte-level BPE encoding and decoding of a text column with a file of merge ranks.

A text is first cut into pieces: contractions, letter runs, number runs and runs of other signs, each with
one leading space, and white space.  No regular expression is used.  Every code point gets a symbol from a
class table; a symbol stands for a function from automaton state to automaton state.  Composing functions is
associative, so the text is laid out in rows, every row is folded to one function, a scan over the rows gives
each row's first state, and all rows then run side by side.  The pieces that a slice of texts holds are made
distinct, and only those unknown to the worker's cache go through pair merging.

Defined cases: a null text counts as empty and gives no ids; an empty table gives an empty table; rows are
independent of one another, so repeated rows and ids give repeated results.  All other columns are kept.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnwatch.llm.text_arrays import list_column, runs, slices, span_hashes

CACHED_PIECES = 1_000_000
#: A byte offset is kept for every so many ids; from each of them decoding can start.
OFFSET_STRIDE = 64
ROW_WIDTH = 256

# Symbols of code points.  A mark ending in LAST is white space before something else than white space;
# QUOTE_1 and QUOTE_2 are apostrophes before the one or two letters of a contraction.
LETTER, NUMBER, OTHER, BLANK, BLANK_LAST, SPACE_LAST, QUOTE_1, QUOTE_2 = range(8)
# States: what the piece may take next.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, IN_BLANKS, ONE_MORE, TWO_MORE = range(8)
N = 8
START = 256


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at this code point."""
    if state in (ONE_MORE, TWO_MORE):
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    if symbol == BLANK:
        return IN_BLANKS, state != IN_BLANKS
    if symbol in (BLANK_LAST, SPACE_LAST):
        return (FRESH if symbol == BLANK_LAST else AFTER_SPACE), True
    if symbol in (QUOTE_1, QUOTE_2) and state not in (IN_OTHER, AFTER_SPACE):
        return (ONE_MORE if symbol == QUOTE_1 else TWO_MORE), True
    inside = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(symbol, IN_OTHER)
    return inside, state not in (inside, AFTER_SPACE)


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables: function then symbol, function then function, state after a function from FRESH, and moves.

    Symbols from N on are the same ones at the start of a text, where the state before doesn't matter.
    The first and last table are flat, with 2 * N entries for each function or state, and hold the places of such
    rows; a move has START added if a piece starts.
    """
    steps = [tuple(_step(s, x)[0] for s in range(N)) for x in range(N)]
    steps += [(step[FRESH],) * N for step in steps]
    functions, known = [tuple(range(N))], {tuple(range(N)): 0}
    for f in functions:
        for g in steps:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(functions)
                functions.append(h)
    add = np.array([[known[tuple(g[s] for s in f)] for g in steps] for f in functions], np.uint16)
    join = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    starts = np.array([[_step(s, x)[1] for x in range(N)] + [True] * N for s in range(N)])
    moves = np.array(steps, np.uint16).T * 2 * N + starts * START
    return add.reshape(-1) * 2 * N, join, np.array(functions, np.uint8)[:, FRESH], moves.reshape(-1).astype(np.uint16)


@lru_cache(1)
def _classes() -> np.ndarray:
    table = np.full(0x110000, OTHER, np.uint8)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LN":
            table[c] = LETTER if kind == "L" else NUMBER
    blanks = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    table[blanks] = BLANK
    return table


def _symbols(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Symbols of code points; ``firsts`` are the positions where texts start."""
    symbols = _classes()[points]
    opens = np.zeros(len(points) + 1, bool)
    opens[firsts] = opens[-1] = True
    last = np.zeros(len(points), bool)
    last[:-1] = (symbols[:-1] == BLANK) & (symbols[1:] != BLANK) & ~opens[1:-1]
    quotes = np.flatnonzero(points == ord("'"))
    after = np.concatenate([points, [0, 0]])
    one, two = after[quotes + 1] * ~opens[np.minimum(quotes + 1, len(points))], after[quotes + 2]
    two = two * ~opens[np.minimum(quotes + 2, len(points))]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE_1
    for a, b in ("re", "ve", "ll"):
        symbols[quotes[(one == ord(a)) & (two == ord(b))]] = QUOTE_2
    symbols[last] = np.where(points[last] == 32, SPACE_LAST, BLANK_LAST)
    symbols[firsts] += N
    return symbols


def piece_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Positions of the code points at which pieces start."""
    if not len(points):
        return np.zeros(0, np.int64)
    add, join, after, moves = _automaton()
    symbols = _symbols(points, firsts)
    rows = -(-len(points) // ROW_WIDTH)
    grid = np.zeros(rows * ROW_WIDTH, np.uint8)
    grid[:len(points)] = symbols
    grid = np.ascontiguousarray(grid.reshape(rows, ROW_WIDTH).T)
    folded = np.zeros(rows, np.uint16)
    for column in grid:
        folded = add[folded + column]
    folded //= 2 * N
    reach = 1
    while reach < rows:  # inclusive scan: after it, folded[i] stands for all rows up to i
        folded[reach:] = join[folded[:-reach], folded[reach:]]
        reach *= 2
    state = np.concatenate([[FRESH], after[folded[:-1]]]).astype(np.uint16) * 2 * N
    found = np.empty((ROW_WIDTH, rows), np.uint16)
    for i, column in enumerate(grid):
        found[i] = moves[state + column]
        state = found[i] & (START - 1)
    return np.flatnonzero((found >= START).T.reshape(-1)[:len(points)])


def cut(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which the pieces of a slice of texts start, and those at which they end."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    starts = places[piece_starts(points, np.searchsorted(places, filled))]
    return starts, np.append(starts[1:], len(data))


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: the neighbours whose union has the lowest rank merge first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    after = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece)))
    heap = [(ranks[piece[i:i + 2]], i, i + 1, i + 2) for i in range(len(piece) - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, a, b, c = heapq.heappop(heap)
        if after[a] != b or b >= len(piece) or after[b] != c:
            continue
        after[a], after[b] = c, -1
        if c < len(piece):
            before[c] = a
            if (r := ranks.get(piece[a:after[c]])) is not None:
                heapq.heappush(heap, (r, a, c, after[c]))
        if (z := before[a]) >= 0 and (r := ranks.get(piece[z:c])) is not None:
            heapq.heappush(heap, (r, z, a, c))
    ids, at = [], 0
    while at < len(piece):
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class PairMerger:
    """Merges the pairs of many pieces at once; only very long pieces go through a heap one by one."""

    LONG = 400
    NONE = np.iinfo(np.int32).max

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[piece[:i]] << 32) | ranks[piece[i:]]: rank for piece, rank in ranks.items()
                 for i in range(1, len(piece)) if piece[:i] in ranks and piece[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], self.NONE)

    def __call__(self, pieces: list[bytes]) -> list[list[int]]:
        found = [[self.ranks[p]] if p in self.ranks else merge_pairs(p, self.ranks) if len(p) > self.LONG else None
                 for p in pieces]
        open_ = [i for i, x in enumerate(found) if x is None]
        if not open_:
            return found
        ids = self.single[np.frombuffer(b"".join(pieces[i] for i in open_), np.uint8)]
        lengths = np.array([len(pieces[i]) for i in open_])
        owner = np.repeat(np.array(open_), lengths)
        rank = self._rank(ids, np.append(ids[1:], 0))
        rank[np.cumsum(lengths) - 1] = self.NONE
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(np.append(starts, len(ids)))
            best = np.minimum.reduceat(rank, starts)
            done = best == self.NONE
            for a, n in zip(starts[done].tolist(), lengths[done].tolist()):
                found[owner[a]] = ids[a:a + n].tolist()
            hits = np.flatnonzero((rank == np.repeat(best, lengths)) & (rank != self.NONE))
            hits = hits[np.diff(owner[hits], prepend=-1) != 0]  # the leftmost of each piece
            ids[hits] = rank[hits]
            stays = np.repeat(~done, lengths)
            stays[hits + 1] = False
            moved = np.cumsum(stays) - 1
            hits, ids, owner, rank = moved[hits], ids[stays], owner[stays], rank[stays]
            for left in (hits, hits[hits > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                rank[left] = np.where((owner[left] == owner[right]) & (left != right), self._rank(ids[left], ids[right]), self.NONE)
        return found


class PieceCoder:
    """Encodes slices of texts, keeping the ids of pieces it has met, by the hash of their bytes."""

    def __init__(self, encode_pieces):
        """``encode_pieces`` takes a list of distinct pieces and returns the ids of each."""
        self.encode_pieces = encode_pieces
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.at, self.lengths, self.flat = (np.zeros(0, np.int32) for _ in range(3))

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        found = self.encode_pieces(pieces)
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        order = np.argsort(hashes)
        place = np.searchsorted(self.hashes, hashes[order])
        at = len(self.flat) + np.cumsum(lengths) - lengths
        self.hashes = np.insert(self.hashes, place, hashes[order])
        self.at = np.insert(self.at, place, at[order])
        self.lengths = np.insert(self.lengths, place, lengths[order])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))])

    def ids(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice of texts, and how many each text has."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds) - 1, np.int64)
        if len(self.hashes) > CACHED_PIECES:
            self._forget()
        starts, ends = cut(data, bounds)
        which, distinct = pd.factorize(span_hashes(data, starts, ends))
        order = np.argsort(distinct)  # looked up in order, they touch the cache from end to end
        near = np.empty(len(distinct), np.int64)
        near[order] = np.searchsorted(self.hashes, distinct[order])
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[near] != distinct)
        if len(new):
            first = np.empty(len(distinct), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            near[order] = np.searchsorted(self.hashes, distinct[order])
        counts, at = self.lengths[near][which], self.at[near][which]
        ids = self.flat[np.repeat(at, counts) + runs(counts)]
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(before[np.searchsorted(starts, bounds)])


def read_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, content.splitlines())}


@lru_cache(2)
def _coder(content: bytes) -> PieceCoder:
    return PieceCoder(PairMerger(read_ranks(content)))


@lru_cache(2)
def _spellings(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all ids behind one another, and each id's place and length there."""
    ranks = read_ranks(content)
    spelled = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        spelled[rank] = piece
    lengths = np.array([len(x) for x in spelled])
    return np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(lengths) - lengths, lengths


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, ranks: str, text: str = "text", ids: str = "token_ids", offsets: str = "token_offsets") -> DataFrame:
    """Add the ids of each text and the byte offset of every OFFSET_STRIDE-th id in it.

    ``ranks`` is the path of a rank file.  Columns that already have the new names are replaced.
    """
    with open(ranks, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = docs.drop(ids, offsets)
    place = kept.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, lengths = _coder(content.value), _spellings(content.value)[2]
        for batch in batches:
            for first, last, data, bounds in slices(batch.column(place)):
                found, counts = coder.ids(data, bounds)
                total = np.concatenate([[0], np.cumsum(lengths[found])])
                marks = -(-counts // OFFSET_STRIDE)
                marked = np.repeat(np.cumsum(counts) - counts, marks) + OFFSET_STRIDE * runs(marks)
                at = total[marked] - np.repeat(bounds[:-1], marks)
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, list_column(found, counts), list_column(at.astype(np.int32), marks)],
                    [*rows.schema.names, ids, offsets])

    array = T.ArrayType(T.IntegerType())
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(ids, array), T.StructField(offsets, array)]))


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column behind one another, and their number by row."""
    return column.flatten().to_numpy(), pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def _spell(ids: tuple, offsets: tuple, letters: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The bytes of texts given by (values, number by text) of their ids and of the offsets kept for them."""
    (ids, counts), (marks, blocks) = ids, offsets
    sizes = lengths[ids]
    total = np.concatenate([[0], np.cumsum(sizes)])
    begins = np.cumsum(counts) - counts
    ends = total[begins + counts]
    bounds = np.concatenate([[0], ends]).astype(np.int64)
    first = np.repeat(begins, blocks) + OFFSET_STRIDE * runs(blocks)
    inside = np.diff(np.append(first, len(ids)))
    start = np.repeat(np.repeat(bounds[:-1], blocks) + marks - total[first], inside) + total[:-1]
    text = np.empty(int(bounds[-1]), np.uint8)
    for size in np.unique(sizes).tolist():  # all ids of one length are written at once, at their offsets
        own = np.flatnonzero(sizes == size)
        to, source = start[own], places[ids[own]]
        for k in range(size):
            text[to + k] = letters[source + k]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(text)]).cast(pa.binary())


def decode(tokens: DataFrame, ranks: str, ids: str = "token_ids", offsets: str = "token_offsets", out: str = "decoded") -> DataFrame:
    """Replace ids and offsets by the bytes they stand for; null ids give null."""
    with open(ranks, "rb") as f:
        content = tokens.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in tokens.columns if c not in (ids, offsets, out)]
    tokens = tokens.select(*(f"`{c}`" for c in kept), ids, offsets)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, places, lengths = _spellings(content.value)
        for batch in batches:
            for first in range(0, len(batch), 200):
                rows = batch.slice(first, 200)
                known = rows.column(len(kept)).is_valid()
                texts = _spell(*(_flat(rows.column(len(kept) + k)) for k in (0, 1)), letters, places, lengths)
                yield pa.RecordBatch.from_arrays([*rows.columns[:len(kept)], pc.if_else(known, texts, None)], [*kept, out])

    fields = [f for f in tokens.schema.fields if f.name in kept]
    return tokens.mapInArrow(run, T.StructType([*fields, T.StructField(out, T.BinaryType())]))
