"""Streaming jobs over the request log.

Each job reads the log with ``readStream`` (declared schema, files picked up as
they land), keeps its progress in a checkpoint under the shared folder and
writes to a sink that a restart can replay safely:

* what a micro-batch gives is written to the batch's own folder, so a replayed batch
  overwrites rather than repeats.  Late rows count like any others;
* scoring keeps state: when a request was first received, and where that row stands
  in the log.  Its body is read from there once, so each request is scored and
  written once, whatever retries follow.  Should a retry have been received earlier
  than the row that came first, only that time is set right;
* scoring re-reads the registry in every micro-batch, so a newly promoted version
  is used from the next one on; if the registry can't be read, the models read
  last stay in use;
* both scoring and de-duplication hold one small entry per request id, without a
  watermark.  On a cluster, set ``spark.sql.streaming.stateStore.providerClass`` to the
  RocksDB provider, so that the state lives on disk rather than the executor heap.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.operators.registry import broadcast_if_small
from churnwatch.operators.outcomes import failed, score_outcomes, scored, serving_models
from churnwatch.session import run_dir
from churnwatch.sources.tables import SCORE_REQUEST_SCHEMA, is_directory, table_path


def request_stream(spark: SparkSession, source_dir: str, file_name: str = "score_requests.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log as a stream, new files picked up as they land.

    ``<source_dir>/<file_name>`` may be a folder of Parquet files (the usual
    layout of a large log), which is watched as a whole; otherwise files named
    ``file_name`` (a glob) directly under ``source_dir`` are read.
    """
    reader = spark.readStream.schema(SCORE_REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = os.path.join(source_dir, file_name)
    if "*" not in file_name and is_directory(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", file_name).parquet(source_dir)


def _read_batches(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.option("basePath", sink).parquet(os.path.join(sink, "batch=*"))


def run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- counts per ten-minute window ---------------------------------------------------

def start_request_counts(stream: DataFrame, out_dir: str):
    """Deliveries per (model, window, request) of every micro-batch."""
    w = F.window("received_at", "10 minutes").start.alias("window_start")

    def count(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("model_name", w, "request_id").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            os.path.join(out_dir, "sink", f"batch={batch_id}"))

    return (
        stream.select("model_name", "received_at", "request_id").writeStream
        .foreachBatch(count)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def request_counts_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts of all micro-batches so far: per request, then per window."""
    b = _read_batches(spark, os.path.join(out_dir, "sink"))
    per_req = b.groupBy("model_name", "window_start", "request_id").agg(F.sum("n").alias("n"))
    return per_req.groupBy("model_name", "window_start").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_requests")
    )


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute window counts per model from the request stream, late rows included."""
    out = run_dir(spark, "stream_request_counts")
    run_available(start_request_counts(request_stream(spark, data_dir), out))
    return request_counts_view(spark, out)


# -- exactly-once de-duplication --------------------------------------------------------

def start_request_dedup(stream: DataFrame, out_dir: str):
    """Each request_id once, across micro-batches and restarts (state store + file sink)."""
    first = stream.dropDuplicates(["request_id"]).select("request_id", "model_name", "body")
    return (
        first.writeStream.outputMode("append")
        .format("parquet")
        .option("path", os.path.join(out_dir, "sink"))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def stream_request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request once from a stream of retries and repeats."""
    out = run_dir(spark, "stream_request_dedup")
    run_available(start_request_dedup(request_stream(spark, data_dir), out))
    return spark.read.parquet(os.path.join(out, "sink"))


# -- scoring -------------------------------------------------------------------------

def _receipts(stream: DataFrame) -> DataFrame:
    """For each request of a micro-batch: its earliest receipt so far, and what is new about it.

    Only times and places in the log are kept as state, no bodies.
    """
    rows = stream.select("request_id", "received_at", F.current_timestamp().alias("batch_at"),  # the same when a micro-batch is replayed
                         F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    state = rows.groupBy("request_id").agg(
        F.min(F.struct("received_at", "batch_at", "file", "row")).alias("first"),
        F.min(F.struct("batch_at", "received_at")).alias("seen"), F.max("batch_at").alias("now"))
    return state.where("first.batch_at = now").select(
        "request_id", "first.received_at", "first.file", "first.row", (F.col("seen.batch_at") == F.col("now")).alias("fresh"),
        F.col("seen.received_at").alias("scored_as"))


def _requests_at(spark: SparkSession, receipts: DataFrame) -> DataFrame:
    """The rows of the log that receipts point at."""
    files = [unquote(r["file"]) for r in receipts.select("file").distinct().collect()]  # those of one micro-batch
    if not files:
        return spark.createDataFrame([], SCORE_REQUEST_SCHEMA)
    log = spark.read.schema(SCORE_REQUEST_SCHEMA).parquet(*files).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return log.join(receipts.select("request_id", "file", "row"), ["request_id", "file", "row"]).select(*SCORE_REQUEST_SCHEMA.names)


def start_scoring(stream: DataFrame, registry_path: str, out_dir: str, then: Callable[[int], None] | None = None):
    """Score every request once, with the versions in production when its first row came in.

    ``stream`` reads Parquet files, as :func:`request_stream` does.  ``then`` is called with a micro-batch's number once its
    outcomes are written, and again should it be replayed.
    """
    spark = stream.sparkSession
    held: list[DataFrame] = []  # the models read last

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(out_dir, "models", f"batch={batch_id}")
        try:
            models = serving_models(spark.read.parquet(registry_path))
            models.write.mode("overwrite").parquet(path)
            held[:] = [spark.read.schema(models.schema).parquet(path)]
        except PySparkException:
            if not held:
                raise
            logging.getLogger(__name__).exception("can't read %s; the models read before stay in use", registry_path)
        own = os.path.join(out_dir, "receipts", f"batch={batch_id}")
        batch.write.mode("overwrite").parquet(own)
        fresh = spark.read.schema(batch.schema).parquet(own).where("fresh")
        score_outcomes(_requests_at(spark, fresh), held[0]).write.mode("overwrite").parquet(os.path.join(out_dir, "outcomes", f"batch={batch_id}"))
        if then:
            then(batch_id)

    return (
        _receipts(stream).writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def earlier_receipts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests of which a row received earlier came in after they were scored: few, as rows mostly arrive in order."""
    return _read_batches(spark, os.path.join(out_dir, "receipts")).where("not fresh").groupBy("request_id").agg(
        F.min("received_at").alias("earlier"))


def final_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each request's one outcome, with the time of its earliest receipt."""
    every = _read_batches(spark, os.path.join(out_dir, "outcomes")).drop("batch")
    return every.join(broadcast_if_small(earlier_receipts(spark, out_dir)), "request_id", "left").withColumn(
        "received_at", F.coalesce("earlier", "received_at")).drop("earlier")


def scoring_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return scored(final_outcomes(spark, out_dir))


def scoring_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    return failed(final_outcomes(spark, out_dir))


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the request stream with the serving versions, refreshed every micro-batch."""
    out = run_dir(spark, "stream_score")
    run_available(start_scoring(request_stream(spark, data_dir), table_path(data_dir, "model_registry"), out))
    return scoring_results(spark, out)
