"""Tables that operators write between their steps, and global numbering of sorted rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwatch.session import run_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write to a new folder under the shared one and read it back: later steps survive lost executors."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rounds:
    """Tables that each round of a job writes anew.  The one that a new table replaces is removed, so disk use doesn't add up."""

    def __init__(self) -> None:
        self.paths: dict[str, str] = {}

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """Write the next table of this name.  It may be made from the one before, but nothing else may still need that."""
        spark, path = df.sparkSession, run_dir(df.sparkSession, name)
        df.write.parquet(path)
        self.drop(spark, name)
        self.paths[name] = path
        return spark.read.schema(df.schema).parquet(path)

    def drop(self, spark: SparkSession, *names: str) -> None:
        for name in names:
            if old := self.paths.pop(name, None):
                folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
                folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(df: DataFrame, order: list[Column], out: str, job: str) -> DataFrame:
    """Number all rows from 0 in a sorted order, without bringing them into one partition."""
    rows = written(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), job)
    part = F.shiftright("_at", 33)  # the id holds the partition above its 33 lowest bits
    counts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))  # a row per partition
    return (rows.join(F.broadcast(first), part == F.col("_part"))
            .withColumn(out, F.col("_first") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_part", "_first"))
