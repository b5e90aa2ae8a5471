"""Drift reports as JSON files: written by the drift check, read by the decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report(df: DataFrame, path: str) -> None:
    """Write a one-row report (e.g. ``psi``) as JSON, replacing an earlier one."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_psi(spark: SparkSession, path: str) -> float:
    """The report's ``psi``; a report without the key reads as 0.0."""
    row = spark.read.schema("psi double").json(path).select(F.coalesce(F.max("psi"), F.lit(0.0)).alias("psi")).first()
    return float(row["psi"]) if row is not None else 0.0
