"""Passages of words that an earlier document has too, removed from all later ones.

A window is ``window`` consecutive words of a document.  A word goes when a window over it also stands in a document
with a smaller key.  Windows are judged on the input, not on what is left.

Repeats are the deep nodes of a suffix tree over all documents, which is never built as a whole.  Its suffixes are split
into groups that fit in memory, and a tree is built for each group:

1. In every window one run of ``prefix`` words has the smallest hash.  Equal windows have it in the same place, so they
   meet in the group of that run.  Neighbouring windows mostly share it and travel together, as one stretch of text.
2. Equal stretches are merged first; of those only the smallest key matters.  Most groups then hold a single stretch and
   need no tree.
3. In the others, suffixes branch by their first 1, 2, 4 ... words.  One that is alone in its branch is a leaf and drops
   out.  What is left at the depth of a window is repeated; the smallest key below the node tells where it stays.
4. A group of more than ``CROWDED`` stretches is split by longer prefixes, up to whole windows, all over the cluster.

Words are compared by 64-bit hashes.

Defined cases: keys are integers; a null key counts as larger than all others, and rows with equal keys take nothing from
one another; null texts have no words; texts shorter than a window lose nothing; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.llm.key_filter import KeyFilter
from churnwatch.llm.tables import written
from churnwatch.llm.text_arrays import least_places, list_column, ngram_hashes, runs, sequence_hashes, slices, span_hashes, words

#: Stretches of about 500 bytes that one tree may hold.
CROWDED = 50_000


def _word_runs(data: np.ndarray, bounds: np.ndarray, window: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one group: text, first word, number of windows, hash of the group's run, hash of the stretch."""
    starts, ends, at = words(data, bounds)
    if len(starts) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    word = span_hashes(data, starts, ends)
    grams = ngram_hashes(word, prefix)
    group = least_places(grams, window - prefix + 1)
    text = np.searchsorted(at, np.arange(len(group)), "right") - 1
    inside = np.flatnonzero(np.arange(len(group)) + window <= at[text + 1])
    opens = np.flatnonzero((np.diff(group[inside], prepend=-1) != 0) | (np.diff(text[inside], prepend=-1) != 0))
    first, count = inside[opens], np.diff(np.append(opens, len(inside)))
    stretch = sequence_hashes(word, first, first + count + window - 1)
    return text[first], first - at[text[first]], count, grams[group[first]].view(np.int64), stretch.view(np.int64)


def _repeated_suffixes(word: np.ndarray, at: np.ndarray, least: np.ndarray, depth: int) -> np.ndarray:
    """Where suffixes begin whose first ``depth`` words also begin a suffix of a stretch with a smaller key.

    ``at`` holds the bounds of the stretches in the words, ``least`` the key of each.
    """
    end = np.repeat(at[1:], np.diff(at))
    names, size = pd.factorize(word)[0], 1  # a branch's number by place; -1 where a suffix is alone
    while size < depth:
        step = min(size, depth - size)
        i = np.flatnonzero((names[:len(names) - step] >= 0) & (np.arange(len(names) - step) + size + step <= end[:len(names) - step]))
        i = i[names[i + step] >= 0]
        branch = pd.factorize(names[i] * len(names) + names[i + step])[0]
        names = np.full(len(names), -1)
        alone = np.bincount(branch)[branch] == 1
        names[i] = np.where(alone, -1, branch)
        size += step
    i = np.flatnonzero(names >= 0)
    own = np.repeat(least, np.diff(at))[i]
    smallest = np.full(len(names), np.iinfo(np.int64).max)
    np.minimum.at(smallest, names[i], own)
    return i[smallest[names[i]] < own]


def _words_of(bodies: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found, bounds, before = [], [np.zeros(1, np.int64)], 0
    for _, _, data, edges in slices(bodies):
        starts, ends, at = words(data, edges)
        found.append(span_hashes(data, starts, ends))
        bounds.append(before + at[1:])
        before += len(starts)
    return np.concatenate(found), np.concatenate(bounds)


def _ranges(stretch: np.ndarray, least: np.ndarray, owner: np.ndarray, inner: np.ndarray) -> pa.RecordBatch:
    """Runs of neighbours among windows, given by stretch and place."""
    opens = np.flatnonzero((np.diff(inner, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
    closes = np.append(opens[1:], len(inner))[:len(opens)] - 1
    own = owner[opens]
    return pa.RecordBatch.from_arrays([pa.array(stretch[own]), pa.array(least[own]), pa.array(inner[opens].astype(np.int32)),
                                       pa.array(inner[closes].astype(np.int32))], ["stretch", "least", "low", "high"])


def _trees(window: int):
    """From stretches (group, stretch, least, body) sorted by group: the ranges of windows that a smaller key has too."""
    def tree(rows: pa.Table) -> pa.RecordBatch:
        word, at = _words_of(rows["body"].combine_chunks())
        least = rows["least"].to_numpy()
        begin = _repeated_suffixes(word, at, least, window)
        owner = np.searchsorted(at, begin, "right") - 1
        return _ranges(rows["stretch"].to_numpy(), least, owner, begin - at[owner])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if len(batch):
                rows = pa.Table.from_batches([batch])
                rows = rows if waiting is None else pa.concat_tables([waiting, rows])
                group = rows["group"].to_numpy()
                whole = int(np.searchsorted(group, group[-1]))
                if whole:
                    yield tree(rows.slice(0, whole))
                waiting = rows.slice(whole)
        if waiting is not None:
            yield tree(waiting)

    return run


def _crowded_ranges(stretches: DataFrame, window: int) -> DataFrame:
    """The same of groups that are too large for one tree: suffixes are split by all words of their window."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, at = _words_of(batch.column(2))
            count = np.diff(at) - window + 1
            owner, inner = pa.array(np.repeat(np.arange(len(batch)), count)), runs(count)
            begin = np.repeat(at[:-1], count) + inner
            yield pa.RecordBatch.from_arrays([pa.array(sequence_hashes(word, begin, begin + window).view(np.int64)), batch.column(0).take(owner),
                                              batch.column(1).take(owner), pa.array(inner.astype(np.int32))], ["suffix", "stretch", "least", "at"])

    suffixes = written(stretches.select("stretch", "least", "body").mapInArrow(run, "suffix long, stretch long, least long, at int"), "word-suffixes")
    nodes = suffixes.groupBy("suffix").agg(F.min("least").alias("smallest"), F.count("*").alias("times")).where("times > 1")
    return suffixes.join(nodes, "suffix").where("smallest < least").select("stretch", "least", F.col("at").alias("low"), F.col("at").alias("high"))


def _bodies(texts: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """Add to stretches (group, stretch, first: least, row, start, windows) their text."""
    own = stretches.groupBy("first.row").agg(F.collect_list(F.struct(
        "first.start", F.col("first.windows") + (window - 1), "group", "stretch", "first.least")).alias("wanted"))
    needed = texts.sparkSession.sparkContext.broadcast(KeyFilter(own, "row"))

    def likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(needed.value.may_have(batch.column(0).to_numpy())))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(batch.column(0)):
                starts, ends, at = words(data, bounds)
                wanted = batch.column(1).slice(first, last - first)
                start, size, *others = wanted.flatten().flatten()
                begin = np.repeat(at[:-1], wanted.value_lengths().to_numpy()) + start.to_numpy()
                edges = np.stack([starts[begin], ends[begin + size.to_numpy() - 1]], 1).tolist()
                yield pa.RecordBatch.from_arrays([*others, pa.array([data[a:b].tobytes() for a, b in edges], pa.binary()).cast(pa.string())],
                                                 ["group", "stretch", "least", "body"])

    rows = texts.select("row", "text").mapInArrow(likely, "row long, text string").dropDuplicates(["row"])
    return rows.join(own, "row").select("text", "wanted").mapInArrow(run, "group long, stretch long, least long, body string")


def remove_repeated_words(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50, prefix: int = 20) -> DataFrame:
    """One row per input row: key, kept (the remaining words, joined by a space), n_words, n_removed and the removed spans of words."""
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in slices(batch.column(2)):
                owner, start, count, group, stretch = _word_runs(data, bounds, window, prefix)
                owner = pa.array(first + owner)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), pa.array(start.astype(np.int32)),
                                                  pa.array(count.astype(np.int32)), pa.array(group), pa.array(stretch)],
                                                 ["row", "least", "start", "windows", "group", "stretch"])

    fields = "row long, least long, start int, windows int, group long, stretch long"
    place = F.coalesce(F.col("key").cast("long"), F.lit(2 ** 63 - 1))
    every = written(source.select("row", place.alias("least"), "text").mapInArrow(find, fields), "word-stretches")
    groups = every.groupBy("group").agg(F.count("*").alias("times"), F.min("stretch").alias("low"), F.max("stretch").alias("high")).where("times > 1")
    groups = written(groups.select("group", (F.col("low") != F.col("high")).alias("differ")), "word-groups")
    tables = docs.sparkSession.sparkContext.broadcast((KeyFilter(groups, "group"), KeyFilter(groups.where("differ"), "group")))

    def again(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        several, differ = tables.value
        for batch in batches:
            batch = batch.filter(pa.array(several.may_have(batch.column(4).to_numpy())))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(differ.may_have(batch.column(4).to_numpy()))], [*batch.schema.names, "differ"])

    found = written(every.mapInArrow(again, fields + ", differ boolean"), "word-stretches")
    copies = found.groupBy("stretch").agg(F.min("least").alias("smallest"), F.count("*").alias("times")).where("times > 1").select("stretch", "smallest")
    first = F.min(F.struct("least", "row", "start", "windows")).alias("first")
    distinct = written(found.where("differ").groupBy("group", "stretch").agg(first), "distinct-stretches")
    sizes = distinct.groupBy("group").count().where("count > 1").withColumn("crowded", F.col("count") > CROWDED).drop("count")
    bodies = written(_bodies(source, distinct.join(sizes, "group"), window), "stretch-texts")
    crowds = written(sizes.where("crowded").select("group"), "crowded-groups")
    ranges = bodies.join(crowds, "group", "left_anti").repartition("group").sortWithinPartitions("group").mapInArrow(
        _trees(window), "stretch long, least long, low int, high int")
    if not crowds.isEmpty():
        ranges = ranges.union(_crowded_ranges(bodies.join(crowds, "group", "left_semi"), window))
    # later copies of a stretch go whole; of its first one, the windows that another stretch has in an earlier document
    whole = found.join(copies, "stretch").where("smallest < least").select("row", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end"))
    partly = found.where("differ").join(ranges, ["stretch", "least"]).select(
        "row", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + window).alias("end"))
    spans = written(whole.union(partly).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "word-spans")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(batch.column(1)):
                starts, ends, at = words(data, bounds)
                own = batch.column(2).slice(first, last - first)
                begin, end = own.flatten().flatten()
                offset = np.repeat(at[:-1], own.fill_null([]).value_lengths().to_numpy())
                edge = np.bincount(offset + begin.to_numpy(), minlength=len(starts) + 1) - np.bincount(offset + end.to_numpy(), minlength=len(starts) + 1)
                gone = np.cumsum(edge[:-1]) > 0
                text = np.repeat(np.arange(last - first), np.diff(at))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), _joined(data, starts[~gone], ends[~gone], np.bincount(text[~gone], minlength=last - first)),
                    pa.array(np.diff(at)), pa.array(np.bincount(text[gone], minlength=last - first)), *_removed(gone, text, at)],
                    [key, "kept", "n_words", "n_removed", "starts", "ends"])

    ints = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField(key, source.schema["key"].dataType), T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("starts", ints), T.StructField("ends", ints)])
    return source.join(spans, "row", "left").select("key", "text", "spans").mapInArrow(cut, schema)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> pa.StringArray:
    """Texts of ``counts`` words each, with a space between words."""
    sizes = ends - starts + 1  # each with the byte behind it, which becomes the space
    place = np.repeat(starts, sizes) + runs(sizes)
    out = np.append(data, np.uint8(32))[place]
    total = np.concatenate([[0], np.cumsum(sizes)])
    out[total[1:] - 1] = 32
    bounds = total[np.concatenate([[0], np.cumsum(counts)])]
    last = bounds[1:][counts > 0] - 1  # no space behind the last word of a text
    out = np.delete(out, last)
    bounds = bounds - np.concatenate([[0], np.cumsum(counts > 0)])
    return pa.StringArray.from_buffers(len(counts), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(out)))


def _removed(gone: np.ndarray, text: np.ndarray, at: np.ndarray) -> tuple[pa.ListArray, pa.ListArray]:
    """Starts and ends of the removed runs of words of each text."""
    new = np.diff(text, prepend=-1) != 0
    opens = np.flatnonzero(gone & (new | ~np.concatenate([[False], gone[:-1]])))
    closes = np.flatnonzero(gone & np.append(new[1:] | ~gone[1:], True)[:len(gone)]) + 1
    own = text[opens]
    counts = np.bincount(own, minlength=len(at) - 1)
    return list_column((opens - at[own]).astype(np.int32), counts), list_column((closes - at[own]).astype(np.int32), counts)
