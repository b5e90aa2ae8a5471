"""Passages that occur more than once, removed wherever they stand.

A byte goes when it lies in a string of ``length`` bytes that also starts anywhere else in the corpus, in the same
document or another.  Strings are judged on the input, not on what is left, and never reach across documents.

Every window of ``length`` bytes has an anchor: of the half-length strings in it the one with the smallest hash, the
leftmost of equals.  Equal windows have equal anchors in equal places, so only windows that share an anchor can be
equal.  Consecutive windows with one anchor form a run, a few dozen of them in a stretch of text.

1. Count runs by anchor.  Most anchors occur once; their runs are done.
2. Runs whose whole stretch occurs twice are repeated as a whole; only hashes travel for them.
3. Where stretches with one anchor differ, as at the ends of a common passage, the stretches themselves are brought
   together and their windows compared.
4. An anchor with very many runs, as in a passage that much of the corpus has, would overfill one task.  The windows of
   its stretches are hashed where they are and counted by hash.

Defined cases: null texts count as empty; texts shorter than ``length`` lose nothing; rows that repeat a key are told
apart, so that equal rows remove each other's text; an empty table stays empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.llm.key_filter import KeyFilter
from churnwatch.llm.tables import written
from churnwatch.llm.text_arrays import least_places, list_column, runs, slices, span_hashes

#: Anchors with more runs have their windows counted by hash, all over the cluster.  The windows of so many take about 150 MB in a task.
CROWDED = 20_000
#: In small tables fewer are enough, if they are a tenth of all runs: one task would do most of the work.
CROWDED_LEAST = 1000
#: Up to so many repeated hashes are sent to all tasks, which then look them up themselves; more are joined.
LOOKUP = 1 << 20


def window_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window, number of windows, hash of the anchor, hash of the stretch."""
    half = length // 2
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    first = np.arange(len(data) - half + 1)
    grams = span_hashes(data, first, first + half)
    anchor = least_places(grams, length - half + 1)
    text = np.searchsorted(bounds, np.arange(len(anchor)), "right") - 1
    inside = np.flatnonzero(np.arange(len(anchor)) + length <= bounds[text + 1])
    opens = np.flatnonzero((np.diff(anchor[inside], prepend=-1) != 0) | (np.diff(text[inside], prepend=-1) != 0))
    start, count = inside[opens], np.diff(np.append(opens, len(inside)))
    stretch = span_hashes(data, start, start + count + length - 1)
    return text[start], start - bounds[text[start]], count, grams[anchor[start]].view(np.int64), stretch.view(np.int64)


def _body_windows(bodies: Iterable[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of the stretches: which stretch it is in, where, and its hash."""
    bodies = list(bodies)
    sizes = np.array([len(b) for b in bodies], np.int64)
    count = sizes - length + 1
    owner, inner = np.repeat(np.arange(len(sizes)), count), runs(count)
    start = np.repeat(np.cumsum(sizes) - sizes, count) + inner
    return owner, inner, span_hashes(np.frombuffer(b"".join(bodies), np.uint8), start, start + length)


def _ranges(stretches: pa.Array, owner: np.ndarray, inner: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    """Runs of neighbours among the windows numbered ``again``."""
    opens = np.flatnonzero((np.diff(again, prepend=-2) != 1) | (np.diff(owner[again], prepend=-1) != 0))
    closes = np.append(opens[1:], len(again))[:len(opens)] - 1
    first, last = again[opens], again[closes]
    return pa.RecordBatch.from_arrays([stretches.take(pa.array(owner[first])), pa.array(inner[first].astype(np.int32)),
                                       pa.array(inner[last].astype(np.int32))], ["stretch", "low", "high"])


def _crowded_ranges(stretches: DataFrame, length: int) -> DataFrame:
    """From distinct stretches (stretch, body): the ranges of windows that occur more than once, however many share an anchor."""
    def windows(table=None):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, len(batch), 2000):
                    rows = batch.slice(first, 2000)
                    owner, inner, window = _body_windows(rows.column(1).to_pylist(), length)
                    window = window.view(np.int64)
                    if table is not None:
                        take = np.flatnonzero(table.value.may_have(window))
                        owner, inner, window = owner[take], inner[take], window[take]
                    yield pa.RecordBatch.from_arrays([pa.array(window), rows.column(0).take(pa.array(owner)), pa.array(inner.astype(np.int32))],
                                                     ["window", "stretch", "at"])

        return stretches.mapInArrow(run, "window long, stretch long, at int")

    again = written(windows().groupBy("window").count().where("count > 1").select("window"), "window-hashes")
    if again.count() <= LOOKUP:
        known = stretches.sparkSession.sparkContext.broadcast(again.toArrow()["window"].to_numpy())

        def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                owner, inner, window = _body_windows(batch.column(1).to_pylist(), length)
                yield _ranges(batch.column(0), owner, inner, np.flatnonzero(np.isin(window.view(np.int64), known.value)))

        return stretches.mapInArrow(look_up, "stretch long, low int, high int")
    likely = windows(stretches.sparkSession.sparkContext.broadcast(KeyFilter(again, "window")))  # the others needn't travel
    place = F.row_number().over(Window.partitionBy("stretch").orderBy("at"))  # a stretch has few windows
    return likely.join(again, "window", "left_semi").withColumn("run", F.col("at") - place).groupBy("stretch", "run").agg(
        F.min("at").alias("low"), F.max("at").alias("high")).drop("run")


def _repeated_windows(length: int):
    """From stretches (anchor, stretch, body) sorted by anchor: the ranges of windows that occur in another stretch."""
    def ranges(group: pd.DataFrame) -> pa.RecordBatch:
        group = group.drop_duplicates("stretch")
        owner, inner, window = _body_windows(group["body"], length)
        which, distinct = pd.factorize(window)
        again = np.flatnonzero(np.bincount(which, minlength=len(distinct))[which] > 1)
        return _ranges(pa.array(group["stretch"].to_numpy()), owner, inner, again)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = batch.to_pandas()
            rows = rows if waiting is None else pd.concat([waiting, rows])
            last = rows["anchor"].iloc[-1] if len(rows) else None
            done = rows[rows["anchor"] != last]
            if len(done):
                yield ranges(done)
            waiting = rows[rows["anchor"] == last].drop_duplicates("stretch")
        if waiting is not None and len(waiting):
            yield ranges(waiting)

    return run


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """One row per input row: key, kept (the remaining bytes), n_bytes, n_removed and the removed spans."""
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0)):
                _, _, _, anchor, stretch = window_runs(data, bounds, length)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(stretch)], ["anchor", "stretch"])

    counted = source.select("text").mapInArrow(anchors, "anchor long, stretch long").groupBy("anchor").agg(
        F.count("*").alias("runs"), F.min("stretch").alias("low"), F.max("stretch").alias("high")).where("runs > 1")
    counted = written(counted.select("anchor", "runs", (F.col("low") != F.col("high")).alias("differ")), "anchors")
    crowd = min(CROWDED, max(CROWDED_LEAST, (counted.agg(F.sum("runs")).first()[0] or 0) // 10))
    crowds = KeyFilter(counted.where("differ").where(F.col("runs") > crowd), "anchor")
    shared = docs.sparkSession.sparkContext.broadcast((KeyFilter(counted, "anchor"), KeyFilter(counted.where("differ"), "anchor"), crowds))

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again, differ, crowded = shared.value
        for batch in batches:
            for first, _, data, bounds in slices(batch.column(1)):
                owner, start, count, anchor, stretch = window_runs(data, bounds, length)
                take = np.flatnonzero(again.may_have(anchor))
                sent = differ.may_have(anchor[take])
                begin = bounds[owner[take]] + start[take]
                bodies = [data[a:a + n].tobytes() if s else None for a, n, s in zip(begin.tolist(), (count[take] + length - 1).tolist(), sent.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + owner[take])), pa.array(start[take].astype(np.int32)), pa.array(count[take].astype(np.int32)),
                     pa.array(anchor[take]), pa.array(stretch[take]), pa.array(bodies, pa.binary()),
                     pa.array(crowded.may_have(anchor[take]))],
                    ["row", "start", "windows", "anchor", "stretch", "body", "crowded"])

    found = written(source.select("row", "text").mapInArrow(
        candidates, "row long, start int, windows int, anchor long, stretch long, body binary, crowded boolean"), "window-runs")
    whole = found.groupBy("stretch").agg(F.count("*").alias("times"), F.first("windows").alias("windows")).where("times > 1").select(
        "stretch", F.lit(0).alias("low"), (F.col("windows") - 1).alias("high"))
    # copies of a stretch merge in the tasks that hold them, so a common passage doesn't crowd its anchor's task
    distinct = lambda which: found.where("body is not null").where(which).groupBy("anchor", "stretch").agg(F.first("body").alias("body"))
    partly = distinct("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _repeated_windows(length), "stretch long, low int, high int")
    if crowds.table.any():
        partly = partly.union(_crowded_ranges(written(distinct("crowded").select("stretch", "body"), "crowded-stretches"), length))
    ranges = written(whole.union(partly), "repeated-windows")
    spans = found.select("row", "start", "stretch").join(ranges, "stretch").groupBy("row").agg(F.collect_set(
        F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + length).alias("end"))).alias("spans"))
    spans = written(spans, "repeated-spans")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(batch.column(1)):
                kept, sizes, removed, starts, ends, numbers = [], np.diff(bounds), [], [], [], []
                for i, own in enumerate(batch.column(2).slice(first, last - first)):
                    body = data[bounds[i]:bounds[i + 1]]
                    gone = np.zeros(len(body) + 1, np.int32)
                    if own.is_valid:
                        np.add.at(gone, own.values.field("start").to_numpy(), 1)
                        np.add.at(gone, own.values.field("end").to_numpy(), -1)
                    gone = np.cumsum(gone[:-1]) > 0
                    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                    kept.append(body[~gone].tobytes())
                    removed.append(int(gone.sum()))
                    starts.append(edges[::2])
                    ends.append(edges[1::2])
                    numbers.append(len(edges) // 2)
                numbers = np.array(numbers)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(kept, pa.binary()), pa.array(sizes.astype(np.int64)), pa.array(removed, pa.int64()),
                     list_column(np.concatenate(starts).astype(np.int32), numbers), list_column(np.concatenate(ends).astype(np.int32), numbers)],
                    [key, "kept", "n_bytes", "n_removed", "starts", "ends"])

    ints = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField(key, source.schema["key"].dataType), T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("starts", ints), T.StructField("ends", ints)])
    return source.join(spans, "row", "left").select("key", "text", "spans").mapInArrow(cut, schema)
