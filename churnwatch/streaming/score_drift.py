"""Daily drift of production scores, kept up to date by the stream that scores requests.

The baseline is a closed period, so its score range and bin counts are worked out once, in batch, and stored.  From then
on every micro-batch adds its own scores to a small table of counts per day and bin and writes it anew.  Reading the
drift costs days x bins, however many scores there are, and a replayed micro-batch gives the same table again.

Defined cases: without baseline scores there is no drift to report; a request whose first row turns out to be from
another day moves to that day.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.timeparts import utc_date
from churnwatch.operators import psi as P
from churnwatch.operators.outcomes import score_outcomes, scored, serving_models
from churnwatch.operators.requests import first_receipts
from churnwatch.session import run_dir
from churnwatch.sources.tables import read_table, table_path
from churnwatch.streaming.requests import request_stream, run_available, start_scoring

BINS = 10
COUNTS = "day date, bin int, n long"
BASELINE = "lo double, span double, counts array<long>"


def _binned(scores: DataFrame, base: Row) -> DataFrame:
    """Scores with their bin in the baseline's range."""
    return scores.withColumns({c: F.lit(base[c]) for c in ("lo", "span")}).withColumn("bin", P.bin_of(F.col("probability"), BINS))


def _bin_counts(n: Column) -> Column:
    return F.array(*[F.coalesce(F.sum(F.when(F.col("bin") == i, n)), F.lit(0)) for i in range(BINS)])


def store_baseline(scores: DataFrame, path: str) -> None:
    """One row with the range of the probabilities and how many fall into each bin; none without scores."""
    ranges = P.ranges(scores.select(F.lit(P.BASELINE).alias("side"), F.col("probability").alias("value")), [], BINS).first()
    if ranges["lo"] is None:
        scores.sparkSession.createDataFrame([], BASELINE).write.parquet(path)
    else:
        _binned(scores, ranges).agg(_bin_counts(F.lit(1)).alias("counts")).select(
            F.lit(ranges["lo"]).alias("lo"), F.lit(ranges["span"]).alias("span"), "counts").write.parquet(path)


def _baseline(spark: SparkSession, out_dir: str) -> Row:
    return spark.read.schema(BASELINE).parquet(os.path.join(out_dir, "baseline")).first() or Row(lo=0.0, span=1.0, counts=[0] * BINS)


def start_score_drift(stream: DataFrame, registry_path: str, out_dir: str, name: str, start: str):
    """Score the stream and keep the counts of each day from ``start`` on; ``out_dir`` has a stored baseline."""
    spark = stream.sparkSession
    baseline = _baseline(spark, out_dir)
    batch_of = lambda table, i: os.path.join(out_dir, table, f"batch={i}")

    def counted(outcomes: DataFrame, day: Column, n: int) -> DataFrame:
        own = outcomes.where((F.col("model_name") == name) & F.col("position").isNotNull()).withColumn("day", day)
        return _binned(own.where(F.col("day") >= F.lit(start).cast("date")), baseline).select("day", "bin", F.lit(n).cast("long").alias("n"))

    def add(batch_id: int) -> None:
        changes = counted(spark.read.parquet(batch_of("outcomes", batch_id)), utc_date("received_at"), 1)
        moved = spark.read.parquet(batch_of("receipts", batch_id)).where("not fresh")
        if not moved.isEmpty():
            receipts = spark.read.option("basePath", os.path.join(out_dir, "receipts")).parquet(os.path.join(out_dir, "receipts", "batch=*"))
            before = receipts.where(~F.col("fresh") & (F.col("batch") < batch_id)).groupBy("request_id").agg(F.min("received_at").alias("before"))
            moved = moved.join(before, "request_id", "left").select(
                "request_id", utc_date("received_at").alias("new_day"), utc_date(F.coalesce("before", "scored_as")).alias("old_day")).where("new_day != old_day")
            if not moved.isEmpty():  # a retry around midnight
                theirs = spark.read.parquet(os.path.join(out_dir, "outcomes", "batch=*")).join(moved, "request_id", "inner")
                changes = changes.union(counted(theirs, F.col("old_day"), -1)).union(counted(theirs, F.col("new_day"), 1))
        if batch_id:
            changes = changes.union(spark.read.schema(COUNTS).parquet(batch_of("counts", batch_id - 1)))
        changes.groupBy("day", "bin").agg(F.sum("n").alias("n")).where("n != 0").coalesce(1).write.mode("overwrite").parquet(batch_of("counts", batch_id))

    return start_scoring(stream, registry_path, out_dir, add)


def daily_drift(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, n, psi`` from the counts of the last micro-batch."""
    every = spark.read.option("basePath", os.path.join(out_dir, "counts")).parquet(os.path.join(out_dir, "counts", "batch=*"))
    last = every.select(F.max("batch")).first()[0]
    days = every.where(F.col("batch") == last).groupBy("day").agg(F.sum("n").alias("n"), _bin_counts(F.col("n")).alias("current"))
    counts = F.array(*map(F.lit, _baseline(spark, out_dir)["counts"]))
    return days.select("day", "n", P.psi_of_counts(counts, F.col("current")).alias("psi")).where("psi is not null")


def stream_score_drift(spark: SparkSession, data_dir: str, name: str = "churn_log_reg", start: str = "2024-07-01") -> DataFrame:
    """Daily guarded PSI of streamed production scores against the first half of the year."""
    out, registry_path = run_dir(spark, "stream_score_drift"), table_path(data_dir, "model_registry")
    earlier = read_table(spark, data_dir, "score_requests").where((F.col("model_name") == name) & (utc_date("received_at") < F.lit(start).cast("date")))
    first = first_receipts(earlier).withColumnRenamed("first_received_at", "received_at")
    store_baseline(scored(score_outcomes(first, serving_models(spark.read.parquet(registry_path)))), os.path.join(out, "baseline"))
    run_available(start_score_drift(request_stream(spark, data_dir), registry_path, out, name, start))
    return daily_drift(spark, out)
