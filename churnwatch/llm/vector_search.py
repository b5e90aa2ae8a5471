"""Exact top-k search by inner product with a pivot-distance index.

One more component gives all vectors the same length, so that the highest inner product means the smallest distance.
Every vector goes to its nearest pivot; the vectors of a pivot, sorted by their distance from it, are cut into rings
of a few thousand rows.  A query first searches the ring it would lie in itself.  Its k-th best distance then bounds
the rest: by the triangle inequality a ring between radii a and b around a pivot at distance d holds nothing nearer
than a - d or d - b, so only the rings that this leaves open are searched.  No ring is skipped otherwise.

Components are whole numbers, so scores are exact.  Pivots are fitted on at most ``SAMPLE`` vectors; they decide which
rings are searched, never the result.

Defined cases: vectors that are null or hold nulls take no part; equal scores rank by smaller key; a query isn't its
own answer, and neither are rows that repeat its key; a query with fewer than k others gets all of them; an empty
table, or no queries, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.llm.tables import numbered, written

PIVOTS = 64
SAMPLE = 8_192
RING_ROWS = 4_096
#: Rings are tables of the driver: beyond so many of them they get more rows instead.
MOST_RINGS = 100_000
QUERY_ROWS = 4_096


def fit_pivots(vectors: np.ndarray, count: int = PIVOTS, rounds: int = 5) -> np.ndarray:
    """Centres of the sample, started from vectors far from one another."""
    chosen = [0]
    near = np.full(len(vectors), np.inf)
    for _ in range(min(count, len(vectors)) - 1):
        near = np.minimum(near, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(near.argmax()))
    pivots = vectors[chosen]
    for _ in range(rounds):
        own = _distances(vectors, pivots).argmin(1)
        pivots = np.stack([vectors[own == i].mean(0) if (own == i).any() else p for i, p in enumerate(pivots)])
    return pivots


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _raised(vectors: np.ndarray, square: float) -> np.ndarray:
    """Vectors with the component that makes their squared length ``square``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(square - (vectors * vectors).sum(1), 0))])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _search(k: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(queries: pd.DataFrame, ring: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(ring):
            return pd.DataFrame({"query_id": [], "key": [], "score": []}).astype("int64")
        ring = ring.sort_values("key")
        keys, asked = ring["key"].to_numpy(), queries["query_id"].to_numpy()
        vectors, rows, own = _matrix(ring["vector"]), [], -np.iinfo(np.int64).max
        for a in range(0, len(asked), 512):
            score = (_matrix(queries["vector"].iloc[a:a + 512]) @ vectors.T).astype(np.int64)
            rank = score * len(keys) - np.arange(len(keys))  # equal scores: the smaller key first
            rank[asked[a:a + 512, None] == keys] = own
            top = np.argpartition(-rank, min(k, len(keys)) - 1, 1)[:, :k]
            line = np.arange(len(top))[:, None]
            real = rank[line, top] != own
            rows.append(pd.DataFrame({"query_id": np.broadcast_to(asked[a:a + 512, None], top.shape)[real],
                                      "key": keys[top][real], "score": score[line, top][real]}))
        return pd.concat(rows)

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For the rows where ``is_query`` holds: query_id, rank from 1, the answer's key and its score."""
    whole = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull()))
    rows = written(whole.select(F.col(key).alias("key"), F.col(vector).cast("array<long>").alias("vector"), is_query.alias("asks")), "vectors")
    length = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("queries"), F.max(length).alias("square")).first()
    named = [F.col("query_id"), F.col("rank"), F.col("key").alias(key), F.col("score")]
    if not size.n or not size.queries:
        return rows.select(F.col("key").alias("query_id"), F.lit(1).alias("rank"), "key", F.lit(0).cast("long").alias("score")).limit(0).select(named)
    square = float(size.square)
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).toPandas()
    pivots = fit_pivots(_raised(_matrix(sample["vector"]), square))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                far = _distances(_raised(_matrix(b["vector"]), square), pivots)
                yield b.assign(cell=far.argmin(1), distance=far.min(1))

    placed = rows.select("key", "vector").mapInPandas(place, "key long, vector array<long>, cell int, distance double")
    ring_rows = max(RING_ROWS, size.n // MOST_RINGS)
    index = written(numbered(placed, [F.col("cell"), F.col("distance"), F.col("key")], "at", "vector-order").select(
        "key", "vector", "cell", "distance", (F.floor(F.col("at") / ring_rows) * PIVOTS + F.col("cell")).alias("ring")), "vector-rings")
    rings = index.groupBy("ring", "cell").agg(F.min("distance").alias("low"), F.max("distance").alias("high")).toPandas()
    ring, cell, low, high = (rings[c].to_numpy() for c in ("ring", "cell", "low", "high"))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The rings a query has to search; without a reach only the one nearest to it."""
        for batch in batches:
            for a in range(0, len(batch), 256):
                b = batch.iloc[a:a + 256]
                v = _matrix(b["vector"])
                far = _distances(np.column_stack([v, np.zeros(len(v))]), pivots)
                own = far[:, cell]
                bound = np.maximum(np.maximum(low - own, own - high), 0)
                home = (bound + own * 1e-6).argmin(1)
                if "reach" in b:
                    open_ = bound <= b["reach"].to_numpy()[:, None] * (1 + 1e-9) + 1e-3
                    open_[np.arange(len(b)), home] = False
                else:
                    open_ = np.arange(len(ring)) == home[:, None]
                i, j = np.nonzero(open_)
                yield pd.DataFrame({"query_id": b["query_id"].to_numpy()[i], "vector": b["vector"].to_numpy()[i], "ring": ring[j]})

    parts = -(-size.queries // QUERY_ROWS)
    spread = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def searched(queries: DataFrame) -> DataFrame:
        asked = queries.mapInPandas(visits, "query_id long, vector array<long>, ring long").withColumn(
            "part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
        return written(asked.groupBy("ring", "part").cogroup(spread.groupBy("ring", "part")).applyInPandas(
            _search(k), "query_id long, key long, score long"), "vector-answers")

    queries = rows.where("asks").select(F.col("key").alias("query_id"), "vector").dropDuplicates(["query_id"])
    near = searched(queries)
    worst = near.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("score"))
    reach = F.when(F.col("found") >= k, F.sqrt(F.greatest(F.lit(0.0), F.lit(square) + length - 2.0 * F.col("score")))).otherwise(float("inf"))
    rest = searched(queries.join(worst, "query_id", "left").select("query_id", "vector", F.coalesce(reach, F.lit(float("inf"))).alias("reach")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return near.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(named)
