"""Feature preparation: the fitted encoding of one extract and the feature tables.

The state is fitted on the train rows of one extract (2024-11-01 by default)
and applied unchanged to its test rows and to any other extract.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.split import is_test, split_label
from churnwatch.functions.text import parse_number
from churnwatch.operators import encoding as enc
from churnwatch.operators.schema_encoding import SchemaEncoding, by_role, column_roles
from churnwatch.operators.records import (
    CATEGORICAL,
    ID,
    LABEL,
    NUMERIC,
    ONE_HOT,
    SNAPSHOT,
    as_date,
    is_kept,
    kept_rows,
    latest_records,
    normalised,
    with_total,
)
from churnwatch.plans.extracts import subscribers
from churnwatch.session import run_dir
from churnwatch.sources.tables import SUBSCRIBER_SCHEMA, read_declared, read_table, table_path

EXTRACT = dt.date(2024, 11, 1)


def split_rows(kept: DataFrame, test_ratio: float = 0.3, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    return kept.where(~is_test(ID, test_ratio, seed)), kept.where(is_test(ID, test_ratio, seed))


def extract_rows(spark: SparkSession, data_dir: str, snapshot=EXTRACT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(kept, train, test) rows of one extract."""
    kept = kept_rows(subscribers(spark, data_dir), snapshot)
    train, test = split_rows(kept)
    return kept, train, test


def fitted_encoding(spark: SparkSession, data_dir: str, snapshot=EXTRACT) -> enc.Encoding:
    kept, train, _ = extract_rows(spark, data_dir, snapshot)
    return enc.Encoding.fit(kept, train)


def label_index(spark: SparkSession, data_dir: str, snapshot=EXTRACT) -> DataFrame:
    """Label text to 0.0, 1.0 by falling frequency over the kept rows of one extract."""
    kept, _, _ = extract_rows(spark, data_dir, snapshot)
    return enc.label_index(kept)


def category_index(spark: SparkSession, data_dir: str, snapshot=EXTRACT) -> DataFrame:
    """Level numbering of every categorical column by falling train frequency."""
    _, train, _ = extract_rows(spark, data_dir, snapshot)
    return enc.category_index(train)


def one_hot_encode(spark: SparkSession, data_dir: str, snapshot=EXTRACT) -> DataFrame:
    """One-hot vectors of the three one-hot columns, the rarest level all zeros."""
    _, train, _ = extract_rows(spark, data_dir, snapshot)
    return enc.one_hot_table(enc.category_index(train, ONE_HOT))


def standard_scale(spark: SparkSession, data_dir: str, snapshot=EXTRACT) -> DataFrame:
    """Train mean and sample standard deviation of tenure, monthly charges and total."""
    _, train, _ = extract_rows(spark, data_dir, snapshot)
    return enc.standard_scale(train)


def assemble_numeric(spark: SparkSession, data_dir: str, snapshot=EXTRACT) -> DataFrame:
    """The unscaled numeric vector [tenure, monthly charges, total] of each kept row."""
    kept, _, _ = extract_rows(spark, data_dir, snapshot)
    return kept.select(ID, F.array(*[F.col(c).cast("double") for c in NUMERIC]).alias("numeric"))


def fit_on_train(spark: SparkSession, data_dir: str, snapshot=EXTRACT) -> DataFrame:
    """The fitted state as one row per output slot."""
    return fitted_encoding(spark, data_dir, snapshot).slot_table(spark)


def encodable(rec: DataFrame):
    """Raw records the encoding accepts: charges, categories and a usable total."""
    total = parse_number("total_charges")
    ok = F.col("monthly_charges").isNotNull() & ~F.isnan("monthly_charges") & total.isNotNull() & ~F.isnan(total)
    for c in CATEGORICAL:
        ok = ok & F.col(c).isNotNull()
    return ok


def encodable_records(raw: DataFrame) -> DataFrame:
    """Latest records of every extract that the encoding accepts; churn may be null."""
    rec = latest_records(raw)
    return normalised(with_total(rec.where(encodable(rec))))


def assemble_features(spark: SparkSession, data_dir: str, snapshot=EXTRACT) -> DataFrame:
    """Every extract's records encoded with the state fitted on one extract's train rows."""
    state = fitted_encoding(spark, data_dir, snapshot)
    rec = encodable_records(subscribers(spark, data_dir))
    return state.encode(rec).select(ID, SNAPSHOT, "features")


# -- the preparation job -------------------------------------------------------

def prepare(raw: DataFrame, snapshot=EXTRACT, test_ratio: float = 0.3, seed: int = 42,
            positive_label: str | None = None):
    """(encoding, encoded rows with split and label, quarantine, cached records) for one extract.

    The latest records of the extract are persisted for the fit and the two
    writes; the caller releases them (``cached.unpersist()``) when done.  A lost
    cached block is recomputed from its lineage.
    """
    snap = raw.where(F.col(SNAPSHOT) == as_date(snapshot))
    rec = with_total(latest_records(snap))
    null_category = F.lit(False)
    for c in CATEGORICAL:
        null_category = null_category | F.col(c).isNull()
    reason = (
        F.when(F.col(LABEL).isNull(), F.lit("missing_label"))
        .when(null_category, F.lit("null_category"))
        .when(F.col("monthly_charges").isNull() | F.isnan("monthly_charges"), F.lit("missing_monthly"))
        .when(F.col("total").isNull() | F.isnan("total"), F.lit("missing_total"))
    )
    rec = rec.withColumn("reason", reason).persist()
    quarantine = rec.where(F.col("reason").isNotNull()).select(ID, SNAPSHOT, "loaded_at", "reason")
    kept = normalised(rec.where(F.col("reason").isNull() & is_kept(rec)))
    train, _ = split_rows(kept, test_ratio, seed)
    state = enc.Encoding.fit(kept, train, positive_label)
    rows = state.label(state.encode(kept)).withColumn("split", split_label(ID, test_ratio, seed))
    return state, rows.select(ID, SNAPSHOT, "split", "label", "features"), quarantine, rec


def prepare_features_into(spark: SparkSession, extract_path: str, out_dir: str, snapshot=EXTRACT,
                          test_ratio: float = 0.3, seed: int = 42, positive_label: str | None = None) -> DataFrame:
    """Daily entry point: train and test feature tables, quarantine and encoding under ``out_dir``."""
    raw = read_declared(spark, extract_path, SUBSCRIBER_SCHEMA)
    state, rows, quarantine, cached = prepare(raw, snapshot, test_ratio, seed, positive_label)
    rows.write.mode("overwrite").partitionBy("split").parquet(os.path.join(out_dir, "features"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    cached.unpersist()
    spark.createDataFrame([(state.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(out_dir, "encoding")
    )
    state.slot_table(spark).coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "slots"))
    return spark.read.parquet(os.path.join(out_dir, "features"))


def prepare_features(spark: SparkSession, data_dir: str, snapshot=EXTRACT) -> DataFrame:
    """Train and test feature rows of one extract with split and label (run folder kept)."""
    out = run_dir(spark, "prepare_features")
    feats = prepare_features_into(spark, table_path(data_dir, "subscribers"), out, snapshot)
    return feats.select(ID, "split", "label", "features")


def prepare_by_schema(raw: DataFrame, out_dir: str, snapshot=EXTRACT, test_ratio: float = 0.3, seed: int = 42) -> DataFrame:
    """Feature rows of one extract that may hold columns no job has seen: each of them becomes a category.

    Everything else is as in :func:`prepare_features`.  ``out_dir`` gets ``features``, ``quarantine`` (dropped records with
    the reason) and ``encoding``, which :meth:`SchemaEncoding.load` reads to encode later extracts of the same columns.
    """
    roles = column_roles(raw.schema, id=ID, label=LABEL, numeric=("tenure", "monthly_charges", "total_charges"), one_hot=tuple(ONE_HOT),
                         unused=(SNAPSHOT, "loaded_at"))
    rows = by_role(latest_records(raw.where(F.col(SNAPSHOT) == as_date(snapshot))), roles)
    missing = lambda name: F.col("numbers")[roles.numeric.index(name)].isNull() | F.isnan(F.col("numbers")[roles.numeric.index(name)])
    reason = (
        F.when(F.col("label").isNull(), F.lit("missing_label"))
        .when(F.exists("categories", lambda c: c.isNull()), F.lit("null_category"))
        .when(missing("monthly_charges"), F.lit("missing_monthly"))
        .when(missing("total_charges"), F.lit("missing_total"))
    )
    checked = os.path.join(run_dir(raw.sparkSession, "checked_records"), "rows")
    rows.withColumn("reason", reason).write.parquet(checked)
    rows = raw.sparkSession.read.parquet(checked)
    rows.where(F.col("reason").isNotNull()).select(F.col("id").alias(ID), "reason").write.parquet(os.path.join(out_dir, "quarantine"))
    kept = rows.where(F.col("reason").isNull()).drop("reason")
    fitted = SchemaEncoding.fit(kept, kept.where(~is_test("id", test_ratio, seed)), roles, os.path.join(out_dir, "encoding"))
    fitted.encode(kept).select(F.col("id").alias(ID), split_label("id", test_ratio, seed).alias("split"), "label", "features").write.parquet(
        os.path.join(out_dir, "features"))
    return raw.sparkSession.read.parquet(os.path.join(out_dir, "features"))


# -- encoded feature rows ----------------------------------------------------------

def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def explode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table (row, slot, value) of every stored feature vector."""
    fr = feature_rows(spark, data_dir)
    return fr.select(ID, SNAPSHOT, F.posexplode("features").alias("slot", "value")).withColumn(
        "slot", F.col("slot").cast("int")
    )


def example_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five stable input examples from the train feature rows (inputs only)."""
    fr = feature_rows(spark, data_dir)
    train = fr.where(F.col("churn").isNotNull() & F.col("features").isNotNull() & ~is_test(ID))
    return train.orderBy(ID, SNAPSHOT, "features").limit(n).select(ID, SNAPSHOT, "features")
