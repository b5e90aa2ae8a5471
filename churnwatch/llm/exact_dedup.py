"""Exact duplicates by naming blocks: equal texts get equal integers, different texts never do.

Texts are equal when they are the same after each run of white space becomes one space.  A text is cut into blocks
of a fixed number of bytes.  The distinct blocks are sorted by a 64-bit mark and take their place as integer name.
Neighbouring names are then paired and the distinct pairs named alike, again and again, until one name is left
for each document.  No two blocks may share a mark: should it happen, all marks are taken anew with another seed.

Only the marks' check moves text over the network, once, and map-side aggregation folds copies first.

Defined cases: null texts count as empty and are equal to one another and to texts of no characters; of equal texts
the row with the smallest key stays, a null key last; rows that repeat a key are told apart and only one of them
stays if their texts are equal; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.tables import written

BLOCK_BYTES = 2048


def block_mark(block: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), block)


def normal_text(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(body: Column, size: int) -> Column:
    count = F.greatest(F.lit(1), F.ceil(F.octet_length(body) / F.lit(size))).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(body, i * size + 1, F.lit(size)))


def _named(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Integer names for distinct keys: their place in sorted order, partition by partition."""
    return written(groups.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id()), "block-names")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES,
                     mark: Callable[[Column, int], Column] = block_mark) -> DataFrame:
    """One row per input row: key, keep_id, group_size, kept and text_sha256."""
    source = docs.select(F.col(key).alias("key"), normal_text(F.col(text)).cast("binary").alias("body"))
    seed = 0
    while True:
        blocks = source.select(F.explode(_blocks(F.col("body"), block_bytes)).alias("block"))
        checked = blocks.groupBy(mark(F.col("block"), seed).alias("mark")).agg(F.min("block").alias("low"), F.max("block").alias("high"))
        names = _named(checked.select("mark", (F.col("low") != F.col("high")).alias("shared")), ["mark"])
        if names.where("shared").isEmpty():
            break
        seed += 1
    rows = written(source.select(
        F.monotonically_increasing_id().alias("row"), "key", F.sha2("body", 256).alias("text_sha256"),
        F.transform(_blocks(F.col("body"), block_bytes), lambda b: mark(b, seed)).alias("marks")), "block-marks")
    level = (rows.select("row", F.size("marks").alias("blocks"), F.posexplode("marks").alias("at", "mark"))
             .join(names, "mark").select("row", "blocks", "at", "name"))
    longest = rows.agg(F.max(F.size("marks"))).first()[0] or 1
    done, width = None, 1
    while True:  # a text of n blocks has its one name once width reaches n
        level = written(level, "block-level")
        own = level.where((F.col("blocks") <= width) & (F.col("blocks") > width // 2)).select("row", "blocks", "name")
        done = own if done is None else done.unionByName(own)
        if width >= longest:
            break
        pairs = level.where(F.col("blocks") > width).groupBy("row", "blocks", F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        pairs = written(pairs, "block-pairs")
        level = (pairs.join(_named(pairs.select("left", "right").distinct(), ["left", "right"]), ["left", "right"])
                 .select("row", "blocks", "at", "name"))
        width *= 2
    identified = written(rows.select("row", "key", "text_sha256").join(done, "row"), "block-identities")
    first = F.min(F.struct(F.col("key").isNull().alias("absent"), F.col("key").alias("key"), F.col("row").alias("row")))
    groups = written(identified.groupBy("blocks", "name").agg(first.alias("first"), F.count("*").alias("group_size")), "copy-groups")
    return identified.join(groups, ["blocks", "name"]).select(
        F.col("key").alias(key), F.col("first.key").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
