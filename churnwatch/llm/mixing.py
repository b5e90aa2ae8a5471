"""Mixing sources to target weights by repeating documents.

A document's size is its number of words.  Sizes are summed per source; every source then gets a target number
of words from its weight, at most ``most`` times its size, with the excess shared among the others by weight.
The repetition rate is target over size.  A document is taken floor(rate) times, and once more if a number
drawn from a hash of its key and the seed is below the fraction, so a rerun takes the same copies.

Defined cases: null texts have size 0; a null source is a source of its own, the last in order; a source without
words has target and rate 0; rows that repeat a key draw alike; rows without a key draw by their text; an empty
table stays empty.  Columns of the input are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.tables import numbered, written


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """From rows (source, size): one row per source with its source_size, target and rate.

    Sources in code-point order take the weights in turn.  Together the targets are ``share`` times all sizes.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = numbered(per_source, [F.col("source").isNull(), F.col("source")], "place", "mix-sources")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    placed = placed.withColumn("weight", weight)
    limit = most * F.col("source_size")
    level, full = 0.0, -1
    while True:  # raise the words per unit of weight until no further source is full
        over = F.col("weight") * level > limit
        r = placed.agg(F.sum("source_size").alias("total"), F.sum(F.when(over, limit)).alias("fixed"),
                       F.sum(F.when(~over, F.col("weight"))).alias("open"), F.count_if(over).alias("full")).first()
        if r.full == full or not r.open:
            break
        full = r.full
        level = (share * (r.total or 0) - (r.fixed or 0.0)) / r.open
    target = F.least(limit, F.col("weight") * level)
    return placed.select("source", "source_size", target.alias("target"),
                         F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))


def copies(rate: Column, *key: Column, seed: int = 11) -> Column:
    """floor(rate), plus one with the probability of the fraction."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **how) -> DataFrame:
    """One row per document: key, source, size, source_size, target and how many copies the mix takes."""
    sizes = written(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                                F.when(F.col(key).isNull(), F.xxhash64(text)).alias("instead")), "mix-sizes")
    targets = written(source_targets(sizes, **how), "mix-targets")
    t = targets.withColumnRenamed("source", "of")
    return sizes.join(t, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("key").alias(key), "source", "size", "source_size", "target", copies(F.col("rate"), F.col("key"), F.col("instead")).alias("copies"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **how) -> DataFrame:
    """The mixed documents themselves: every row as many times as the mix takes it, with the input's columns."""
    row = docs.select(F.struct("*").alias("document"), F.col(source).alias("source"), F.col(key).alias("key"),
                      F.when(F.col(key).isNull(), F.xxhash64(text)).alias("instead"), word_count(F.col(text)).alias("size"))
    targets = written(source_targets(row.select("source", "size"), **how), "mix-targets").select(F.col("source").alias("of"), "rate")
    taken = row.join(targets, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("copies", copies(F.col("rate"), F.col("key"), F.col("instead")))
    return taken.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
