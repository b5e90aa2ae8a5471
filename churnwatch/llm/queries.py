"""The training-data operators over whole tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm import (bpe, exact_dedup, hard_negatives, html_text, mixing, ngram_join, personal_data, quality,
                            repeated_passages, token_files, vector_search, whitening,
                            word_repeats)
from churnwatch.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = bpe.rank_file()
    tokens = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    ids = F.col("token_ids")
    tokens = tokens.withColumns({"n_tokens": F.size(ids).cast("long"), "ids_sha256": F.sha2(F.array_join(ids, " "), 256)})
    return bpe.decode(tokens, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix_counts(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def held_out(key: str = "doc_id"):
    """Rows kept from training, by a checksum of their key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(~held_out()))
    score = quality.score_quality(docs, model, out="score").drop("text")
    return score.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the equal one that stays, and its group's size."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document's ids, read back from newly written token-id files."""
    out = run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), token_files.tokenizer_file(), out, end_id=2)
    return token_files.read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the patterns find, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), out="found").drop("text")
    spelled = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["pattern"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(spelled(base), 256).alias("base_sha256"), spelled(F.col("found")).alias("spans"))


def _whole_vectors(spark: SparkSession, folder: str, scale: int, *others: str) -> DataFrame:
    """Vectors of finite components, scaled and rounded down to whole numbers."""
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return _table(spark, folder, "embeddings").where(usable).select("vec_id", *others, F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 32 leading components of all vectors, each with unit variance."""
    vectors = _whole_vectors(spark, folder, 64).withColumn("vector", F.transform("vector", lambda x: x + 1_000_000))
    fit = whitening.fit_whitening(vectors, count=32)
    shares = F.array(*map(F.lit, (fit.variances / (fit.total_variance or 1)).tolist())).cast("array<double>")
    white = whitening.whiten(vectors, fit).select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return white.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"), "deviation", "whitened",
                        F.get(shares, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = _whole_vectors(spark, folder, 256)
    found = vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)
    return found


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Near vectors of other labels for every fiftieth vector; some labels are moved on by one first, as wrong labels to be told apart."""
    vectors = _whole_vectors(spark, folder, 256, "label")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length."""
    texts = html_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by similar sets of four-word shingles."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    left = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that an earlier document has too."""
    left = word_repeats.remove_repeated_words(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
