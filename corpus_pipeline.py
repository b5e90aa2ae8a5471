"""From raw documents to token ids, in five stages that each write a table.

    quality     drop documents that the quality model rejects
    copies      keep one document of each group of equal texts
    similar     keep one document of each group of similar texts (five-word shingles, 80 % in common)
    mix         repeat or thin out documents until every source has its share of words
    encode      add token ids

Every stage takes the columns of ``documents`` and, but for the last, returns them.  Different texts are different
documents, also if their doc_id is null or repeated.  Of equal or similar texts the one with the smallest doc_id stays, a null one last.
Further columns keep their values, whatever their names.  An empty table stays empty in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm import bpe
from churnwatch.llm.exact_dedup import exact_duplicates
from churnwatch.llm.mixing import mix
from churnwatch.llm.ngram_join import similar_documents
from churnwatch.llm.quality import fit_quality, score_quality
from churnwatch.llm.tables import written


def _one_row_each(docs: DataFrame) -> DataFrame:
    """``document, row, text``: whole rows apart from what the stages add, so that no column name can clash.

    ``row`` is a key of id and text that orders null ids last.  Rows with both in common are copies, of which one stays.
    """
    marks = [F.xxhash64(F.lit(seed), "doc_id", F.col("text").isNull(), "text").alias(name) for seed, name in enumerate(("low", "high"))]
    rows = docs.select(F.struct("*").alias("document"), F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", *marks).alias("row"), "text")
    if rows.groupBy("row").count().where("count > 1").isEmpty():
        return rows
    one = F.min_by("document", F.xxhash64("document")).alias("document")
    return written(rows.groupBy("row").agg(one), "corpus-rows").select("document", "row", "document.text")


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    marks = kept.select(F.col("row.low").alias("low"), F.col("row.high").alias("high"))
    return rows.join(marks, (F.col("row.low") == F.col("low")) & (F.col("row.high") == F.col("high")), "left_semi").select("document.*")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a quality score of 0.3 or more, empty texts scored like any others; an empty table stays empty."""
    score = "score"
    while score in docs.columns:
        score += "_"
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model, out=score).where(F.col(score) >= 0.3).drop(score)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text, white space apart; null and empty texts count as one text."""
    rows = _one_row_each(docs)
    return _only(rows, exact_duplicates(rows, key="row").where("kept"))


def keep_one_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts; texts without words are similar to none and all stay."""
    rows = _one_row_each(docs)
    groups = similar_documents(rows, key="row", size=5, threshold=80)
    return _only(rows, groups.where("component_id.low = row.low and component_id.high = row.high"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as many times as the mix takes them, drawn by id and text; a null source is a source of its own."""
    # by id alone, all rows without one would be taken or left together
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("draw"), "text", "source")
    return mix(rows, key="draw").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and offsets beside the columns of the documents; null texts have none."""
    return bpe.encode(docs, bpe.rank_file())


STAGES = [
    ("quality", keep_good),
    ("copies", keep_one_copy),
    ("similar", keep_one_similar),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
