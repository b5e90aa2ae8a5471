"""Hard negatives: vectors of another label that are almost as near to an anchor as those of its own.

Every vector is stored with a few one-bit codes.  The first holds the signs of the vector after a random rotation, the
next the signs of what the ones before leave over, rotated anew.  Each comes with its alignment, the inner product of
code and coded vector.  Bit counts between the codes and an anchor, cut to a few bits, then estimate the inner product.
By the Cauchy-Schwarz inequality the error is at most the anchor's length times that of what all codes leave over.  That
interval is certain, so a pair is dropped only if it can't matter; the pairs that remain are scored in whole numbers.

Anchors are broadcast in blocks of at most ``BLOCK`` and compared with all rows where these lie, one pass for a block
and step.  A task returns its best few rows for each anchor, so neither labels nor vectors are ever grouped, however
many rows one of them has.

Defined cases: rows whose key, label or vector is null, or whose vector holds a null, take no part; equal scores rank by
smaller key; a row never answers an anchor of its own key; other rows that repeat a key each count; of anchors that
repeat a key the least by label and vector stands for all; an anchor with fewer rows of either kind gets those; an empty
table, or no anchors, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.llm.tables import numbered, written

#: Codes of a vector.  Each leaves about 0.6 of the length that the ones before have left.
LEVELS = 4
#: Bits for each component of a rotated anchor.
PLANES = 6
#: Anchors that are compared in one pass; at 1,000 components a block takes less than 100 MB.
BLOCK = 8_192
PAIRS = 1 << 20


def _rotation(width: int, level: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(1000 + level).standard_normal((width, width)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), np.uint8)
    padded[..., :bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By row and level: the words of the code, its alignment, and the length that is left over."""
    width = vectors.shape[1]
    left, words, alignment, rest = vectors.astype(np.float64), [], [], []
    for level in range(LEVELS):
        turn = _rotation(width, level)
        turned = left @ turn
        sign = np.where(turned >= 0, 1.0, -1.0)
        alignment.append(np.abs(turned).sum(1) / width ** 0.5)
        left = left - (alignment[-1][:, None] / width ** 0.5) * (sign @ turn.T)
        words.append(_packed(turned >= 0))
        rest.append(np.sqrt((left * left).sum(1)))
    return np.stack(words, 1), np.stack(alignment, 1), np.stack(rest, 1)


@dataclass
class Anchors:
    """A block of anchors with the scores that are asked for: windows of least and most, each with its own answers."""

    key: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def __post_init__(self) -> None:
        v = self.vector.astype(np.float64)
        width = v.shape[1]
        self.length = np.sqrt((v * v).sum(1))
        self.planes, self.low, self.step, self.total, self.loss = [], [], [], [], []
        for level in range(LEVELS):
            turned = v @ _rotation(width, level)
            low = turned.min(1)
            step = np.maximum(turned.max(1) - low, 1e-9) / (2 ** PLANES - 1)
            cut = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
            near = low[:, None] + step[:, None] * cut
            self.planes.append(np.stack([_packed(cut >> p & 1) for p in range(PLANES)], 1))
            self.low.append(low)
            self.step.append(step)
            self.total.append(near.sum(1))
            self.loss.append(np.abs(turned - near).sum(1) / width ** 0.5)

    def estimate(self, level: int, i, j, words: np.ndarray, alignment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What a level adds to the inner products of anchors i and rows j, and how far that may be off."""
        code = words[j, level]
        bits = np.zeros(np.broadcast_shapes(np.shape(i), np.shape(j)), np.int32)
        for p in range(PLANES):
            bits += np.bitwise_count(self.planes[level][i, p] & code).sum(-1, dtype=np.int32) << p
        ones = np.bitwise_count(code).sum(-1, dtype=np.int32)
        both = 2 * (self.low[level][i] * ones + self.step[level][i] * bits) - self.total[level][i]
        own = alignment[j, level]
        return both * (own / self.vector.shape[1] ** 0.5), own * self.loss[level][i]


def _best(found: list[np.ndarray], keep: int) -> np.ndarray:
    """Of rows (anchor, window, score, key): the first ``keep`` of each window, by falling score and key."""
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 3], -rows[:, 2], rows[:, 1], rows[:, 0]))]
    opens = np.flatnonzero(np.any(np.diff(rows[:, :2], axis=0, prepend=-1) != 0, axis=1))
    place = np.arange(len(rows)) - np.repeat(opens, np.diff(np.append(opens, len(rows))))
    return rows[place < keep]


def _pairs(anchors: Anchors, floor: np.ndarray, same: bool, key, label, vector, words, alignment, rest) -> np.ndarray:
    """(anchor, window, score, key) of all pairs with a score in a window and not below its floor."""
    found = []
    for a in range(0, len(anchors.key), max(1, PAIRS // len(key))):
        i, j = np.arange(a, min(len(anchors.key), a + max(1, PAIRS // len(key))))[:, None], np.arange(len(key))[None]
        allowed = ((anchors.label[i] == label[j]) == same) & (anchors.key[i] != key[j])
        sure, off = 0.0, 0.0
        for level in range(LEVELS):
            more, loss = anchors.estimate(level, i, j, words, alignment)
            sure, off = sure + more, off + loss
            reach = off + anchors.length[i] * rest[j, level] * (1 + 1e-9) + 1e-3
            if level == 0:
                open_ = allowed & (sure + reach >= floor[i].min(-1)) & (sure - reach <= anchors.most[i].max(-1))
                at = np.nonzero(open_)
                sure, off, i, j = sure[at], off[at], at[0] + a, at[1]
            else:
                open_ = ((sure + reach)[:, None] >= floor[i]) & ((sure - reach)[:, None] <= anchors.most[i])
                open_ = np.flatnonzero(open_.any(1))
                sure, off, i, j = sure[open_], off[open_], i[open_], j[open_]
        score = np.einsum("ij,ij->i", anchors.vector[i], vector[j])
        pair, window = np.nonzero((score[:, None] >= floor[i]) & (score[:, None] <= anchors.most[i]))
        found.append(np.stack([i[pair], window, score[pair], key[j[pair]]], 1))
    return np.concatenate(found)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _answers(rows: DataFrame, anchors: Anchors, same: bool, keep: int) -> DataFrame:
    """The best ``keep`` rows for each window of the anchors, of the same label or of others."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        best, floor = np.zeros((0, 4), np.int64), own.least.copy()
        for whole in batches:
            for first in range(0, len(whole), 2048):
                batch = whole.slice(first, 2048)
                words = _matrix(batch.column(3), np.int64).view(np.uint64).reshape(len(batch), LEVELS, -1)
                best = _best([best, _pairs(own, floor, same, batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2), np.int64),
                                           words, _matrix(batch.column(4), np.float64), _matrix(batch.column(5), np.float64))], keep)
                last = best[keep - 1:][(best[keep - 1:, :2] == best[:len(best) - keep + 1, :2]).all(1)]  # windows that are full
                floor[last[:, 0], last[:, 1]] = last[:, 2]
        yield pa.RecordBatch.from_arrays([pa.array(own.key[best[:, 0]]), *map(pa.array, best[:, 1:].T)], ["anchor_id", "window", "score", "key"])

    found = rows.select("key", "label", "vector", "words", "alignment", "rest").mapInArrow(run, "anchor_id long, window long, score long, key long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   key: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label: the nearest rows of other labels, from ``least``
    to ``most`` percent of the positive's score.

    ``key`` and ``label`` are integers and vectors hold whole numbers; scores are inner products.
    """
    whole = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull()))
    plain = whole.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<long>").alias("vector"),
                         is_anchor.alias("asks"))

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                words, alignment, rest = encode(_matrix(batch.column(2), np.float64))
                places = lambda x: pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * (x.size // len(x)), x.reshape(-1))
                yield pa.RecordBatch.from_arrays([*batch.columns, places(words.view(np.int64)), places(alignment), places(rest)],
                                                 [*batch.schema.names, "words", "alignment", "rest"])

    rows = written(plain.mapInArrow(coded, "key long, label long, vector array<long>, asks boolean, words array<long>, alignment array<double>, rest array<double>"),
                   "vector-codes")
    asking = rows.where("asks").groupBy("key").agg(F.min(F.struct("label", "vector")).alias("row")).select("key", "row.*")
    asking = written(numbered(asking, [F.col("key")], "at", "anchors").withColumn("block", F.floor(F.col("at") / BLOCK)), "anchor-blocks")
    blocks = asking.agg(F.max("block")).first()[0]
    pairs = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result = vectors.sparkSession.createDataFrame([], pairs)
    for block in range(0 if blocks is None else blocks + 1):
        own = asking.where(F.col("block") == block).orderBy("key").toPandas()
        keys, labels, matrix = own["key"].to_numpy(), own["label"].to_numpy(), np.stack(own["vector"].to_numpy())
        any_score = np.full((len(own), 1), np.iinfo(np.int64).max)
        near = written(_answers(rows, Anchors(keys, labels, matrix, -any_score, any_score), True, positives), "positives")
        found = near.toPandas()  # a few rows for each anchor of the block
        at, place, score = np.searchsorted(keys, found["anchor_id"]), found["rank"].to_numpy() - 1, found["score"].to_numpy()
        low, high = np.full((len(own), positives), np.iinfo(np.int64).max), np.full((len(own), positives), -np.iinfo(np.int64).max)
        low[at, place], high[at, place] = -(-score * least // 100), score * most // 100
        far = written(_answers(rows, Anchors(keys, labels, matrix, low, high), False, negatives), "negatives")
        positive = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score"))
        result = result.union(far.join(positive, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return result
