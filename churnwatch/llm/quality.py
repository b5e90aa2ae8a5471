"""Quality scores from a logistic regression over hashed word n-grams.

Features are the single words and word pairs of a text, lower-cased, and the same over word outlines (``Aa.``,
``0-0``; a repeated word has an outline of its own), hashed into ``BUCKETS`` slots.  A text's margin is the mean
weight of its features, scaled, plus a bias: a sparse dot product.  Weights are learnt by
follow-the-regularised-leader steps on at most ``max_rows`` labelled documents, taken by the smallest hash of
their id, so the sample doesn't depend on partitioning.  Scoring covers every row and whole texts.

Defined cases: null and empty texts have no features and get the score of the bias alone; repeated rows get equal
scores; labels that are null take no part; with no usable labels every score is 0.5; an empty table stays empty.
Columns that already have the name of the score are replaced, all others are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.llm.text_arrays import LOWER, list_column, mix, ngram_hashes, outline_hashes, slices, span_hashes, words

BUCKETS = 1 << 18
SCALE = 20.0


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all features of a slice of texts, text by text, and the number each text has."""
    starts, ends, at = words(data, bounds)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(bounds) - 1, np.int64)
    plain = span_hashes(LOWER[data], starts, ends)
    shape = outline_hashes(data, starts, ends)
    again = np.zeros(len(plain), bool)
    again[1:] = plain[1:] == plain[:-1]
    shape = mix(shape + again.astype(np.uint64) + np.uint64(7))
    pair = lambda x: np.append(ngram_hashes(x, 2), np.uint64(0))  # pairs may reach into the next text: masked below
    slots = np.stack([plain, shape, pair(plain), pair(shape)], 1) % np.uint64(BUCKETS)
    real = np.ones(slots.shape, bool)
    lasts = at[1:][at[1:] > at[:-1]] - 1
    real[lasts, 2:] = False
    counts = np.diff(at)
    return slots[real].astype(np.int64), 4 * counts - 2 * (counts > 0)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, float]], alpha: float = 0.5, beta: float = 1.0,
                      l1: float = 1e-4, l2: float = 1e-4, passes: int = 4) -> QualityModel:
    """Weights from (slots, values, label) rows by follow-the-regularised-leader-proximal updates."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    weight = lambda z, n: np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    for k in range(passes):
        for i in np.random.default_rng(k).permutation(len(rows)):
            slots, values, label = rows[i]
            own_z, own_n = z[slots], n[slots]
            w = weight(own_z, own_n)
            g = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            z[slots] = own_z + g - (np.sqrt(own_n + g * g) - np.sqrt(own_n)) / alpha * w
            n[slots] = own_n + g * g
    w = weight(z, n)
    return QualityModel(w[:BUCKETS].astype(np.float32), float(w[BUCKETS]))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
                max_rows: int = 5_000) -> QualityModel:
    """Learn from the rows of ``labels`` (at most ``max_rows``, so that they fit the driver)."""
    sample = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(max_rows))
    known = docs.select(key, text).join(F.broadcast(sample), key).select("_label", text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(batch.column(1)):
                slots, counts = _features(data, bounds)
                distinct, values, sizes, at = [], [], [], 0
                for c in counts.tolist():
                    s, v = np.unique(slots[at:at + c], return_counts=True)
                    distinct.append(s.astype(np.int32))
                    values.append((v * (SCALE / max(c, 1))).astype(np.float32))
                    sizes.append(len(s))
                    at += c
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).cast(pa.float64()),
                     list_column(np.concatenate(distinct), np.array(sizes)), list_column(np.concatenate(values), np.array(sizes))],
                    ["label", "slots", "values"])

    table = known.mapInArrow(run, "label double, slots array<int>, values array<float>").toArrow()
    rows = []
    for i in range(len(table)):
        y, s, v = (table.column(c)[i] for c in range(3))
        rows.append((np.append(s.values.to_numpy(), BUCKETS), np.append(v.values.to_numpy().astype(float), 1.0), y.as_py()))
    rows.sort(key=lambda r: (len(r[0]), r[2], r[0].tobytes()))  # the order in which tasks end doesn't matter
    return follow_the_leader(rows)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "quality_score") -> DataFrame:
    """Add the probability that a text has label 1."""
    kept = docs.drop(out)
    place = kept.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias
        for batch in batches:
            for first, last, data, bounds in slices(batch.column(place)):
                slots, counts = _features(data, bounds)
                total = np.concatenate([[0.0], np.cumsum(weights[slots], dtype=np.float64)])
                ends = np.cumsum(counts)
                margin = SCALE * (total[ends] - total[ends - counts]) / np.maximum(counts, 1) + bias
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))],
                                                 [*rows.schema.names, out])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(out, T.DoubleType())]))
