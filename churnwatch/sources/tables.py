"""Reading the input tables of a data folder."""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared layout of a raw monthly subscriber extract, in delivery order.
SUBSCRIBER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("senior_citizen", T.IntegerType()),
        T.StructField("partner", T.StringType()),
        T.StructField("dependents", T.StringType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("phone_service", T.StringType()),
        T.StructField("multiple_lines", T.StringType()),
        T.StructField("internet_service", T.StringType()),
        T.StructField("online_security", T.StringType()),
        T.StructField("online_backup", T.StringType()),
        T.StructField("device_protection", T.StringType()),
        T.StructField("tech_support", T.StringType()),
        T.StructField("streaming_tv", T.StringType()),
        T.StructField("streaming_movies", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("paperless_billing", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("monthly_charges", T.DoubleType()),
        T.StructField("total_charges", T.StringType()),
        T.StructField("churn", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SCORE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; its schema comes from the Parquet footer."""
    return spark.read.parquet(table_path(data_dir, name))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet, or headered CSV files where the path ends in ``.csv``, with a declared schema and no inference pass.

    Spark would fill a missing column with nulls, which hides a broken delivery,
    so the footer's column names are checked against the declaration first
    (a metadata read, no data is scanned).
    """
    if path.rstrip("/").endswith(".csv"):
        return read_extract_csv(spark, path, schema)
    found = spark.read.parquet(path)
    missing = [f.name for f in schema.fields if f.name not in found.columns]
    if missing:
        raise ValueError(f"{path} lacks declared columns: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def extract_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored extract row and value exactly as delivered, with declared types."""
    return read_declared(spark, table_path(data_dir, "subscribers"), SUBSCRIBER_SCHEMA)


def csv_layouts(spark: SparkSession, path: str) -> dict[str, tuple[tuple[str, ...], bool]]:
    """For every CSV file below ``path``: its column names, and whether a cell holds a line break.

    One pass over the lines as text, split like any text.  A line with an odd number of quotes begins or ends a cell that
    goes on over several lines.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("place"),
        F.col("value"), (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("open"))
    found = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"), F.bool_or("open").alias("broken")).collect()  # a row per file
    return {r["file"]: (tuple(next(csv.reader([r["header"].lstrip("\ufeff")]), ())), r["broken"]) for r in found}


def read_extract_csv(spark: SparkSession, path: str, schema: T.StructType = SUBSCRIBER_SCHEMA) -> DataFrame:
    """Read headered CSV files with declared types, columns matched by name in each file.

    Text stays as delivered: nothing is trimmed, and quoted cells may hold quotes,
    backslashes and line breaks.  An empty cell is null.  Columns that aren't declared
    are left out; a file without a declared one is an error.  Files without any line
    are skipped, and a folder of only such files gives an empty table.  A file is read
    by several tasks unless a cell in it holds a line break.
    """
    layouts: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for file, (header, broken) in sorted(csv_layouts(spark, path).items()):
        missing = [name for name in schema.names if name not in header]
        if missing:
            raise ValueError(f"{file} lacks declared columns: {', '.join(missing)}")
        layouts.setdefault((header, broken), []).append(file)
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "mode": "FAILFAST", "recursiveFileLookup": True}
    text = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    rows = spark.createDataFrame([], schema)
    for (header, broken), files in layouts.items():
        types = T.StructType([schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in header])
        part = spark.read.options(**options, multiLine=broken).schema(types).csv(files).select(*schema.names)
        rows = rows.unionByName(part.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text}))
    return rows


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
