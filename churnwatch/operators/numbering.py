"""Numbers for the rows of a sorted table, without bringing them into one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.session import run_dir


def numbered(df: DataFrame, order: list[Column], out: str, job: str) -> DataFrame:
    """Add ``out``, a row's place from 0 in the given order.

    The sorted rows are written once, so that numbers stay the same whatever is read again later.
    """
    path = run_dir(df.sparkSession, job)
    df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    part = F.shiftright("_at", 33)  # the id holds the partition above its 33 lowest bits
    counts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))  # a row for each partition
    return rows.join(F.broadcast(first), part == F.col("_part")).withColumn(
        out, F.col("_first") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_part", "_first")
