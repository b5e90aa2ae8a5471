"""Documents whose sets of word n-grams are similar, and the groups that they form.

Two sets are linked when the size of their intersection is at least ``threshold`` percent of their union.  The join
is exact.  All sets are put in one order, rare n-grams first.  A set of n needs at least threshold % of n in common
with any partner, so two linked sets share one n-gram, and a little further on two or three, among the few first ones of each.

* Small sets list every subset of three of their first n-grams: together, those are rarer than a single one.
* Large sets, for which subsets would be too many, go into inverted lists by their single first n-grams.
* Small sets just below the boundary do both, as they can be linked with large ones, and so do those next to sets that
  are too small for a subset.  The boundary is where the subsets
  of a set begin to cost more than the rows of the lists that it would meet; it is computed from their measured lengths.

Sets that share a key are not all compared with one another.  In rounds, each is compared with one leader among those
of its keys; sets already in one component need no further look, and only pairs across components remain.  A parity sketch
excludes most wrong pairs (it differs in no more bits than the sets do in n-grams), and the rest is counted exactly.

Defined cases: words are lower-cased (A-Z) runs of other bytes than white space; a text with fewer than ``size`` words
counts as one n-gram; null texts and texts without words have an empty set and link with nothing; rows with a null key
are linked like others, and a component's name is its smallest known key; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.llm.components import joined_components
from churnwatch.llm.key_filter import KeyFilter
from churnwatch.llm.tables import Rounds, written
from churnwatch.llm.text_arrays import LOWER, list_column, mix, ngram_hashes, runs, slices, span_hashes, words

#: Bits of the table of frequent n-grams; at most an eighth of them get set.
COMMON_BITS = 1 << 24
#: Small sets are keyed by so many of their first n-grams at once.
SUBSET = 3
LEADER_ROUNDS = 6
#: Once the pairs across components are at most so many for each row left, all of them are compared.
PAIRS_PER_ROW = 8
#: A row of a key names so many keys of its set that come before.
EARLIER = 4
#: Sets send their sketches to keys that more sets than this have in common.
CROWDED = 32
#: Texts are looked at in slices of so many bytes: hashes take many times the room of their text.
SLICE = 1 << 18


def ngram_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, behind one another, and their number by text."""
    starts, ends, at = words(data, bounds)
    counts = np.diff(at)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    word = span_hashes(LOWER[data], starts, ends)
    text = np.repeat(np.arange(len(counts)), counts)
    whole = np.flatnonzero(np.arange(len(word)) + size <= at[1:][text])
    found, owner = [ngram_hashes(word, size)[whole] if len(whole) else word[:0]], [text[whole]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            found.append(mix(ngram_hashes(word, n)[at[short]] + np.uint64(n)))
            owner.append(short)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.bincount(owner[new], minlength=len(counts))


def _totals(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _set_ids(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit name for equal sets."""
    return mix(_totals(mix(sets + np.uint64(77)), counts) + counts.astype(np.uint64)).view(np.int64)


def _sketches(sets: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Parity sketches: bit i tells whether an odd number of hashes leave the rest i.

    Each has 1 to 2 bits for every n-gram, and a power of two, so that a longer one can be folded onto a shorter one.
    """
    size = np.int64(1) << np.maximum(7, np.ceil(np.log2(np.maximum(counts, 1)))).astype(np.int64)
    begin = np.cumsum(size) - size
    place = np.repeat(begin, counts) + (sets & np.repeat(size - 1, counts).astype(np.uint64)).astype(np.int64)
    bits = np.bincount(place, minlength=int(size.sum())) & 1
    return list_column(np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64), size // 64)


def _mapped(docs: DataFrame, make, schema: str | T.StructType, size: int) -> DataFrame:
    """Rows that ``make`` gives for the sets of a slice of texts; ``docs`` has (key, text)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(batch.column(1), SLICE):
                columns = make(*ngram_sets(data, bounds, size), batch.column(0).slice(first, last - first))
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))

    return docs.mapInArrow(run, schema)


def bit_table(rows: DataFrame, column: str) -> np.ndarray:
    """A table of COMMON_BITS bits, those of the column's values set."""
    place = F.pmod(column, F.lit(COMMON_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    found = rows.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()  # at most 256 Ki rows
    table = np.zeros(COMMON_BITS // 64, "<i8")
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def _common(docs: DataFrame, size: int, threshold: int) -> tuple[np.ndarray, float]:
    """A bit table of frequent n-grams, and how many other sets an average n-gram outside it is in.

    Hashes above the lowest ones rarely stand among a set's first; they count only where a slice of texts repeats them.  The table
    just gives the order: whatever it holds, the join finds the same links.
    """
    lowest = np.uint64(int((100 - threshold) / 75 * 2 ** 64))

    def count(sets, counts, _):
        values, times = np.unique(sets, return_counts=True)
        take = (values < lowest) | (times > 1)
        return {"gram": values[take].view(np.int64), "times": times[take]}

    grams = _mapped(docs, count, "gram long, times long", size).groupBy("gram").agg(F.sum("times").alias("times")).where("times > 1")
    grams = written(grams, "gram-counts")
    by_level = dict(grams.groupBy(F.floor(F.log2("times")).alias("level")).count().collect())
    level = 3
    while sum(n for k, n in by_level.items() if k >= level) > COMMON_BITS // 8:
        level += 1
    table = bit_table(grams.where(F.col("times") >= 2 ** level), "gram")
    rest = grams.where(F.col("times") < 2 ** level).agg(F.sum(F.col("times") * (F.col("times") - 1)), F.sum("times")).first()
    return table, (rest[0] / rest[1] if rest[1] else 0.0)


def _shared_keys(docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """(gram, id, rare) rows of grams that several sets have: linked sets that aren't equal share one.  ``rare`` is the set's share of rare n-grams.

    Most grams belong to one set.  Which don't is found first; a bit table then stops nearly all others at their source.
    """
    table, others = _common(docs, size, threshold)
    shared = docs.sparkSession.sparkContext.broadcast(table)
    first = lambda n: n - -(-threshold * n // 100) + 1  # so many first n-grams: one is shared with any partner
    boundary = int((1 + 2 * others) * 100 / (100 - threshold))  # up to here the subsets cost less than the lists

    def keys(sets, counts, _):
        ids, text = _set_ids(sets, counts), np.repeat(np.arange(len(counts)), counts)
        place = (sets % np.uint64(COMMON_BITS)).astype(np.int64)
        common = (shared.value[place >> 3] >> (place & 7)) & 1
        sets = sets[np.lexsort((sets, common, text))]
        begins = np.cumsum(counts) - counts
        small = (counts <= boundary) & (counts >= SUBSET)
        # equality is the only link of sets so small that one n-gram more or less is too much
        able = counts * 100 >= threshold * (counts + 1)
        able |= (counts - 1) * 100 >= threshold * counts
        beside = (counts * 100 >= threshold * (boundary + 1)) | (counts * threshold <= 100 * (SUBSET - 1))
        lists = np.flatnonzero(able & (~small | beside))
        take = first(counts[lists])
        grams, owners = [sets[np.repeat(begins[lists], take) + runs(take)]], [np.repeat(lists, take)]
        for n in np.unique(counts[able & small]).tolist():
            own = np.flatnonzero(able & (counts == n))
            picks = np.array(list(combinations(range(min(first(n) + SUBSET - 1, n)), SUBSET)))
            chosen = np.sort(sets[begins[own][:, None, None] + picks], 2)
            grams.append(ngram_hashes(chosen.reshape(-1), SUBSET)[::SUBSET])
            owners.append(np.repeat(own, len(picks)))
        owners = np.concatenate(owners)
        rare = 1 - np.bincount(text, common, len(counts)) / np.maximum(counts, 1)
        return {"gram": np.concatenate(grams).view(np.int64), "id": ids[owners], "rare": rare[owners].astype(np.float32)}

    several = written(_mapped(docs, keys, "gram long, id long, rare float", size).groupBy("gram").agg(
        F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("gram"), "shared-grams")
    wanted = docs.sparkSession.sparkContext.broadcast(KeyFilter(several, "gram"))

    def shared_keys(*args):
        found = keys(*args)
        take = wanted.value.may_have(found["gram"])
        return {name: column[take] for name, column in found.items()}

    return _mapped(docs, shared_keys, "gram long, id long, rare float", size).join(several, "gram").distinct()


def _differ(a: str, b: str) -> Column:
    """In how many bits two sketches differ, the longer one folded: never more than their sets do."""
    width = F.least(F.size(a), F.size(b))
    fold = lambda c: F.when(F.size(c) == width, F.col(c)).otherwise(
        F.zip_with(F.slice(c, 1, width), F.slice(c, width + 1, width), lambda x, y: x.bitwiseXOR(y)))
    return F.aggregate(F.zip_with(fold(a), fold(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)


def _maybe(a: str, b: str, threshold: int) -> Column:
    """Whether sizes (n...) and sketches (s...) leave it open that two sets are linked."""
    x, y = F.col(f"n{a}"), F.col(f"n{b}")
    least = F.ceil((x + y) * threshold / (100 + threshold))  # in common
    return (F.least(x, y) * 100 >= F.greatest(x, y) * threshold) & (_differ(f"s{a}", f"s{b}") <= x + y - 2 * least)


def _described(sets: DataFrame, side: str) -> DataFrame:
    return sets.select(F.col("id").alias(side), F.col("n").alias(f"n{side}"), F.col("sketch").alias(f"s{side}"))


def _members(keys: DataFrame, sets: DataFrame) -> DataFrame:
    """What each set shows the others at its keys.

    A sketch is larger than all the rest of a row, so it goes only to crowded keys, where it saves writing most of the pairs.
    """
    before = Window.partitionBy("id").orderBy("gram").rowsBetween(-EARLIER, -1)
    return keys.withColumn("before", F.collect_list("gram").over(before)).join(sets, "id").select(
        "gram", "id", "component", "before", "n", F.when(F.col("crowded"), F.col("sketch")).alias("s"))


def _all_pairs(keys: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) of sets in different components that have a key in common and may be linked."""
    members = _members(keys, sets)
    # both sides are one and the same table, so that it is shuffled once
    met = members.alias("a").join(members.alias("b"), "gram").select(*(
        F.col(f"{side}.{old}").alias(new + side) for side in "ab"
        for old, new in (("id", ""), ("n", "n"), ("s", "s"), ("component", "component_"), ("before", "before_"))))
    # two sets with dozens of keys in common meet at the first, and at others only if none of the few before is common too
    met = met.where("a < b and component_a != component_b and not arrays_overlap(before_a, before_b)")
    pairs = met.where(F.coalesce(_maybe("a", "b", threshold), F.lit(True))).select("a", "b").distinct()  # null without sketches
    return pairs.join(_described(sets, "a"), "a").join(_described(sets, "b"), "b").where(_maybe("a", "b", threshold)).select("a", "b")


def _full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(id, grams) of these sets and a few others: 48 bits of each n-gram's hash.  Equal texts have a row each."""
    needed = docs.sparkSession.sparkContext.broadcast(KeyFilter(ids, "id", bits=64))  # a set takes kilobytes

    def make(found, counts, _):
        ids, ends = _set_ids(found, counts), np.cumsum(counts)
        wanted = np.flatnonzero(needed.value.may_have(ids))
        short = np.ascontiguousarray((found >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6])
        return {"id": ids[wanted], "grams": pa.array([short[ends[i] - counts[i]:ends[i]].tobytes() for i in wanted], pa.binary())}

    return _mapped(docs, make, "id long, grams binary", size)


def _linked(close: DataFrame, docs: DataFrame, rounds: Rounds, size: int, threshold: int) -> DataFrame:
    """Those of the (a, b) pairs whose sets are similar enough; many a may have one b in common."""
    close = rounds.written(close, "close-pairs")
    ids = close.select(F.col("a").alias("id")).union(close.select("b")).distinct()
    full = rounds.written(_full_sets(docs, ids, size), "gram-sets").groupBy("id").agg(F.first("grams").alias("grams"))
    side = lambda name, grams: full.select(F.col("id").alias(name), F.col("grams").alias(grams))
    both = close.join(side("a", "left"), "a").join(side("b", "right"), "b")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(v.as_buffer(), "V6") for v in (x, y))
                together = len(x) + len(y)
                union = len(pd.unique(_wide(np.concatenate([x, y]))))
                keep.append(100 * (together - union) >= threshold * union)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(keep, pa.bool_())) for c in ("a", "b")], ["a", "b"])

    return rounds.written(both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"), "links")


def _wide(short: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(short), 8), np.uint8)
    wide[:, :6] = short.view(np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).reshape(-1)


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, threshold: int = 85) -> DataFrame:
    """One row per document: its key, n_shingles and component_id, the smallest key of its group."""
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def describe(found, counts, keys):
        return {"key": keys, "n": counts, "id": _set_ids(found, counts), "sketch": _sketches(found, counts)}

    fields = T.StructType([T.StructField("key", source.schema["key"].dataType), T.StructField("n", T.LongType()),
                           T.StructField("id", T.LongType()), T.StructField("sketch", T.ArrayType(T.LongType()))])
    rows = written(_mapped(source, describe, fields, size), "gram-documents")
    sets = written(rows.where("n > 0").groupBy("id").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch")), "gram-documents")
    rounds, labels = Rounds(), None
    open_ = rounds.written(_shared_keys(source, size, threshold).select("*", F.col("id").alias("component"), F.lit(True).alias("crowded")), "gram-keys")
    few = False
    for turn in range(LEADER_ROUNDS + 1):
        # variants of one text differ least from the one with the fewest n-grams of its own; later rounds draw others, such ones rather
        draw = F.pmod(F.xxhash64(F.lit(turn), "id"), F.lit(1 << 20)) + 1 if turn else F.lit(1)
        leader = F.min_by(F.struct(F.col("id").alias("leader"), F.col("component").alias("theirs")), F.struct((F.col("rare") + 0.01) * draw, "id"))
        groups = open_.groupBy("gram").agg(leader.alias("leader"), F.count("*").alias("rows"))
        cost = groups.agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.col("rows")).alias("pairs")).first()
        if not cost.rows:
            break
        every = turn == LEADER_ROUNDS or few or turn and cost.pairs <= PAIRS_PER_ROW * cost.rows
        if every:  # few enough: all pairs across components
            close = _all_pairs(open_, sets, threshold)
        else:  # a set is compared with the leader of another component that it shares most keys with
            leaders = rounds.written(groups.select("gram", "leader.*"), "leaders")
            shared = open_.join(leaders, "gram").where("component != theirs").groupBy("id", "leader").count()
            pairs = shared.groupBy(F.col("id").alias("a")).agg(F.max_by("leader", F.struct("count", "leader")).alias("b"))
            close = pairs.join(_described(sets, "a"), "a").join(_described(sets, "b"), "b").where(_maybe("a", "b", threshold)).select("a", "b")
        found = _linked(close, source, rounds, size, threshold)
        few = found.count() * 100 <= cost.rows  # once a round finds hardly any links, the sets that are left differ
        labels = joined_components(labels, found)
        if every:
            break
        named = open_.select("gram", "id", "rare").join(labels, F.col("id") == F.col("node"), "left").select(
            "gram", "id", "rare", F.coalesce("component", "id").alias("component"))
        named = rounds.written(named, "gram-components")
        mixed = named.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("rows")).where(
            "low < high").select("gram", (F.col("rows") > CROWDED).alias("crowded"))
        open_ = rounds.written(named.join(mixed, "gram"), "gram-keys")
    rounds.drop(docs.sparkSession, "gram-keys", "gram-components", "leaders", "close-pairs", "gram-sets", "links")
    group = F.col("id")
    if labels is not None:
        rows = rows.join(labels, F.col("id") == F.col("node"), "left")
        group = F.coalesce("component", "id")
    rows = written(rows.select("key", "n", group.alias("set")), "gram-groups")
    least = written(rows.where("n > 0").groupBy("set").agg(F.min("key").alias("least")), "gram-groups")
    alone = F.when(F.col("n") == 0, F.col("key"))
    return rows.join(least, "set", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                                                  F.coalesce(alone, F.when(F.col("n") > 0, F.col("least"))).alias("component_id"))
