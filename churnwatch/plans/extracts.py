"""Raw extract checks and subscriber base reports.

All of these read the raw ``subscribers`` extracts.  Where a report works on
records, a record is the latest load of a (customer, extract) pair; exact
repeats count once.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwatch.functions.text import is_blank, norm_text, parse_number
from churnwatch.functions.timeparts import month_start_instant, seconds_between
from churnwatch.operators.records import (
    CANONICAL_LEVELS,
    CATEGORICAL,
    ID,
    LOADED,
    SNAPSHOT,
    category_text,
    latest_records,
)
from churnwatch.session import run_dir
from churnwatch.sources.tables import SUBSCRIBER_SCHEMA, extract_scan, is_directory, read_declared, table_path


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_scan(spark, data_dir)


def extract_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored extract row, as delivered, with the declared column types."""
    return extract_scan(spark, data_dir)


# -- validation ---------------------------------------------------------------

def canonical_level(c: str) -> Column:
    """The canonical spelling matching the trimmed value case-insensitively, else null."""
    pairs = list(itertools.chain.from_iterable((F.lit(v.lower()), F.lit(v)) for v in CANONICAL_LEVELS[c]))
    return F.create_map(*pairs)[norm_text(category_text(c))]


def is_canonical_exact(c: str) -> Column:
    return category_text(c).isin(CANONICAL_LEVELS[c])


def failure_reason(df: DataFrame) -> Column:
    """First failing check of a record, or null when it is valid."""
    null_cat = F.lit(False)
    unknown = F.lit(False)
    for c in CATEGORICAL:
        null_cat = null_cat | F.col(c).isNull()
        unknown = unknown | (F.col(c).isNotNull() & canonical_level(c).isNull())
    bad_total = ~is_blank("total_charges") & parse_number("total_charges").isNull()
    return (
        F.when(null_cat, F.lit("null_category"))
        .when(unknown, F.lit("unknown_category"))
        .when(F.col("monthly_charges").isNull(), F.lit("null_monthly"))
        .when(bad_total, F.lit("bad_total"))
    )


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records failing validation, each with the first reason it fails."""
    rec = latest_records(subscribers(spark, data_dir))
    return rec.withColumn("reason", failure_reason(rec)).where(F.col("reason").isNotNull()).select(
        ID, SNAPSHOT, LOADED, "reason"
    )


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: repeats, corrections, blank or malformed totals, missing charges, bad categories."""
    raw = subscribers(spark, data_dir)
    bad_cat = F.lit(False)
    for c in CATEGORICAL:
        bad_cat = bad_cat | F.col(c).isNull() | ~is_canonical_exact(c)
    blank = is_blank("total_charges")
    counts = {
        "n_rows": F.lit(True),
        "n_blank_total": blank,
        "n_bad_total": ~blank & parse_number("total_charges").isNull(),
        "n_null_monthly": F.col("monthly_charges").isNull(),
        "n_bad_category": bad_cat,
    }
    # Rows equal in customer, extract and load time are copies of one delivery.
    rows = raw.groupBy(SNAPSHOT, ID, LOADED).agg(*[F.count(F.when(flag, 1)).alias(c) for c, flag in counts.items()])
    per_snapshot = rows.groupBy(SNAPSHOT).agg(
        *[F.sum(c).alias(c) for c in counts], (F.sum("n_rows") - F.count(F.lit(1))).alias("n_repeats")
    )
    corrected = (
        rows.groupBy(SNAPSHOT, ID)
        .agg(F.count_distinct(LOADED).alias("loads"))
        .groupBy(SNAPSHOT)
        .agg(F.count(F.when(F.col("loads") > 1, 1)).alias("n_corrected"))
    )
    out = per_snapshot.join(corrected, SNAPSHOT, "left")
    return out.select(
        SNAPSHOT,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
            "n_rows", "n_repeats", "n_corrected", "n_blank_total", "n_bad_total", "n_null_monthly", "n_bad_category")],
    )


def late_rows_report(spark: SparkSession, data_dir: str, late_days: float = 10.0) -> DataFrame:
    """How late rows arrive after their extract month ends, per extract."""
    raw = subscribers(spark, data_dir)
    delay = seconds_between(LOADED, month_start_instant(SNAPSHOT)) / F.lit(86400.0)
    return raw.withColumn("delay", delay).groupBy(SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay") > F.lit(late_days), 1)).alias("n_late"),
        F.max("delay").alias("max_delay_days"),
    )


def total_charges_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct total_charges text with its parsed value and row count."""
    raw = subscribers(spark, data_dir)
    return raw.groupBy("total_charges").agg(F.count(F.lit(1)).alias("n")).select(
        "total_charges", parse_number("total_charges").alias("value"), "n"
    )


def drop_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and dropped per extract when null or NaN totals are removed."""
    raw = subscribers(spark, data_dir)
    total = parse_number("total_charges")
    dropped = total.isNull() | F.isnan(total)
    return raw.groupBy(SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~dropped, 1)).alias("n_kept"),
        F.count(F.when(dropped, 1)).alias("n_dropped"),
    )


def train_test_split(spark: SparkSession, data_dir: str, test_ratio: float = 0.3, seed: int = 42) -> DataFrame:
    """Every distinct customer with its reproducible split."""
    from churnwatch.functions.split import split_label

    ids = subscribers(spark, data_dir).select(ID).distinct()
    return ids.select(ID, split_label(ID, test_ratio, seed).alias("split"))


# -- subscriber base reports -----------------------------------------------------

def records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Latest records with the given columns; the others are neither read nor shuffled."""
    return latest_records(subscribers(spark, data_dir).select(ID, SNAPSHOT, LOADED, *columns))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts of every categorical column per extract, after normalising text."""
    rec = records(spark, data_dir, *CATEGORICAL)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), norm_text(category_text(c)).alias("level")) for c in CATEGORICAL])
    long = rec.select(SNAPSHOT, F.explode(pairs).alias("p")).select(SNAPSHOT, "p.column", "p.level")
    counts = long.groupBy(SNAPSHOT, "column", "level").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(SNAPSHOT, "column"))
    return counts.withColumn("share", F.col("n") / total)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, missing, mean, sample std, min and max of each numeric column per extract."""
    rec = records(spark, data_dir, "tenure", "monthly_charges", "total_charges").withColumn("total", parse_number("total_charges"))
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in ("tenure", "monthly_charges", "total")]
    )
    long = rec.select(SNAPSHOT, F.explode(pairs).alias("p")).select(SNAPSHOT, "p.column", "p.x")
    x = F.when(~F.isnan("x"), F.col("x"))
    long = long.withColumn("x", x)
    return long.groupBy(SNAPSHOT, "column").agg(
        F.count("x").alias("n"),
        F.count(F.when(F.col("x").isNull(), 1)).alias("n_missing"),
        F.mean("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate per (contract, internet service, payment method) over labelled records."""
    rec = records(spark, data_dir, "contract", "internet_service", "payment_method", "churn").where(F.col("churn").isNotNull())
    churned = (norm_text("churn") == F.lit("yes")).cast("int")
    return rec.groupBy(
        norm_text("contract").alias("contract"),
        norm_text("internet_service").alias("internet_service"),
        norm_text("payment_method").alias("payment_method"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(churned).cast("bigint").alias("n_churn")).withColumn(
        "churn_rate", F.col("n_churn") / F.col("n")
    )


def tenure_cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per extract and tenure band of 12 months (72 and more in band 6)."""
    rec = records(spark, data_dir, "tenure", "churn").where(F.col("churn").isNotNull() & F.col("tenure").isNotNull())
    band = F.least(F.floor(F.col("tenure") / 12), F.lit(6)).cast("int")
    churned = (norm_text("churn") == F.lit("yes")).cast("int")
    return rec.groupBy(SNAPSHOT, band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(churned).cast("bigint").alias("n_churn")
    ).withColumn("churn_rate", F.col("n_churn") / F.col("n"))


def monthly_churn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers present, new and churned per extract.

    Built from partial aggregates only (records per extract, first extract per
    customer), so a customer with very many rows never lands in one task.
    """
    rec = records(spark, data_dir, "churn")
    churned = norm_text("churn") == F.lit("yes")
    per = rec.groupBy(SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count(F.when(churned, 1)).alias("n_churned"),
        F.count("churn").alias("n_labelled"),
    )
    new = rec.groupBy(ID).agg(F.min(SNAPSHOT).alias(SNAPSHOT)).groupBy(SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n_new")
    )
    out = per.join(new, SNAPSHOT, "left")
    rate = F.when(F.col("n_labelled") > 0, F.col("n_churned") / F.col("n_customers"))
    return out.select(
        SNAPSHOT, "n_customers", F.coalesce("n_new", F.lit(0)).alias("n_new"), "n_churned", rate.alias("churn_rate")
    )


def distinct_customers_approx(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Stored rows and an approximate distinct customer count per extract and overall.

    HyperLogLog sketches merge map-side, so the total costs one pass and no
    shuffle of ids.
    """
    raw = subscribers(spark, data_dir)
    return raw.rollup(SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(ID, rsd).alias("n_customers")
    )


def contract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose contract type changed between consecutive extracts they appear in."""
    rec = records(spark, data_dir, "contract").withColumn("c", norm_text("contract")).where(F.col("c").isNotNull())
    prev = F.lag("c").over(Window.partitionBy(ID).orderBy(SNAPSHOT))
    return rec.withColumn("from_contract", prev).where(
        F.col("from_contract").isNotNull() & (F.col("from_contract") != F.col("c"))
    ).select(ID, SNAPSHOT, "from_contract", F.col("c").alias("to_contract"))


# -- current-state merge -------------------------------------------------------

CURRENT_STATE_SCHEMA = (
    "customer_id string, snapshot_date date, loaded_at timestamp, tenure int, contract string, "
    "monthly_charges double, churn string, first_snapshot date, snapshots array<date>"
)


BUCKET_CUSTOMERS = 500_000


def merge_current(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert extract rows into the per-customer current state.

    The newest record wins by (snapshot_date, loaded_at); the first snapshot and
    the set of extracts seen are merged.  Every part is a max, min or set union,
    so merging is order-free and loading an extract twice changes nothing.  Rows of
    the batch are merged first, where they lie, so that a customer with very many
    deliveries brings one row.
    """
    newest = F.max_by(
        F.struct(SNAPSHOT, LOADED, "tenure", "contract", "monthly_charges", "churn"),
        F.struct(SNAPSHOT, LOADED),
    ).alias("r")
    incoming = batch.groupBy(ID).agg(newest, F.min(SNAPSHOT).alias("first_snapshot"), F.collect_set(SNAPSHOT).alias("snapshots")).select(
        ID, "r.*", "first_snapshot", "snapshots")
    merged = state.select(*incoming.columns).unionByName(incoming).groupBy(ID).agg(
        newest, F.min("first_snapshot").alias("first_snapshot"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("snapshots")))).alias("snapshots"),  # of two rows at most
    )
    return merged.select(ID, "r.*", "first_snapshot", "snapshots")


def current_view(state: DataFrame) -> DataFrame:
    status = F.when(norm_text("churn") == F.lit("yes"), F.lit("churned")).otherwise(F.lit("active"))
    return state.select(
        ID, SNAPSHOT, LOADED, "tenure", "contract", "monthly_charges", status.alias("status"),
        "first_snapshot", F.size("snapshots").cast("int").alias("n_extracts"),
    )


def merge_extract_into(spark: SparkSession, extract_path: str, state_dir: str, buckets: int | None = None) -> DataFrame:
    """Daily entry point: merge one delivered extract into the stored state and return the state.

    Customers are dealt to buckets by a hash of their id, each a folder of its own.  Only those that the extract has
    customers of are read and written anew; the files of all others stay as they are.  The number of buckets is
    fixed by the first extract: one for ``BUCKET_CUSTOMERS`` customers, and at least 16.
    """
    batch, state = read_declared(spark, extract_path, SUBSCRIBER_SCHEMA), spark.createDataFrame([], CURRENT_STATE_SCHEMA)
    bucket = lambda n: F.pmod(F.xxhash64(ID), F.lit(n)).cast("int")
    if is_directory(spark, state_dir):
        stored = spark.read.schema(f"{CURRENT_STATE_SCHEMA}, buckets int, bucket int").parquet(state_dir)
        if first := stored.select("buckets").first():
            buckets = first[0]
            touched = [r[0] for r in batch.select(bucket(buckets)).distinct().collect()]  # numbers of buckets
            state = stored.where(F.col("bucket").isin(touched)).drop("buckets", "bucket")
    merged = os.path.join(run_dir(spark, "state_merge"), "rows")  # the stored buckets can't be read while they are replaced
    merge_current(state, batch).write.parquet(merged)
    rows = spark.read.schema(CURRENT_STATE_SCHEMA).parquet(merged)
    buckets = buckets or max(16, rows.count() // BUCKET_CUSTOMERS)
    rows.withColumns({"buckets": F.lit(buckets), "bucket": bucket(buckets)}).repartition("bucket").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(state_dir)
    return spark.read.schema(CURRENT_STATE_SCHEMA).parquet(state_dir).drop("bucket")


def subscriber_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record per customer after merging every delivered extract."""
    out = os.path.join(run_dir(spark, "subscriber_current"), "state")
    return current_view(merge_extract_into(spark, table_path(data_dir, "subscribers"), out))


# -- typed ingest -----------------------------------------------------------------

def checked_records(latest: DataFrame) -> DataFrame:
    """Latest records with canonical levels and parsed totals, and the ``reason`` of those that fail (else null)."""
    rec = latest.withColumn("reason", failure_reason(latest))
    fixed = {c: canonical_level(c) for c in CATEGORICAL if c != "senior_citizen"}
    fixed["senior_citizen"] = canonical_level("senior_citizen").cast("int")
    fixed["total_charges"] = parse_number("total_charges")
    return rec.withColumns(fixed).select(*SUBSCRIBER_SCHEMA.names, "reason")


def extract_ingest_into(spark: SparkSession, extract_path: str, out_dir: str) -> DataFrame:
    """Daily entry point: typed, de-duplicated extract table partitioned by extract month.

    A delivery may hold late rows of earlier months.  The latest record of every
    customer and month is kept as delivered in ``records``; a month that the
    delivery touches is merged with its stored records by load time, then checked
    and typed anew into ``checked``.  Only these months are overwritten, so a rerun or
    a restart gives the same tables.  Valid and failing records share one table: with
    the month, a record that was corrected also leaves the quarantine.
    """
    raw = read_declared(spark, extract_path, SUBSCRIBER_SCHEMA)
    records = os.path.join(out_dir, "records")
    if is_directory(spark, records):
        stored = spark.read.schema(SUBSCRIBER_SCHEMA).parquet(records)
        raw = raw.unionByName(stored.join(raw.select(SNAPSHOT).distinct(), SNAPSHOT, "left_semi"))
    merged = os.path.join(run_dir(spark, "extract_merge"), "records")  # the stored months can't be read while they are replaced
    latest_records(raw).write.parquet(merged)
    latest = spark.read.schema(SUBSCRIBER_SCHEMA).parquet(merged)
    for table, name in ((latest, "records"), (checked_records(latest), "checked")):
        table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            SNAPSHOT).parquet(os.path.join(out_dir, name))
    return clean_extracts(spark, out_dir)


def clean_extracts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid records of an ingest folder, typed."""
    return spark.read.parquet(os.path.join(out_dir, "checked")).where("reason is null").select(*SUBSCRIBER_SCHEMA.names)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records of an ingest folder that fail, each with the first reason."""
    return spark.read.parquet(os.path.join(out_dir, "checked")).where("reason is not null").select(ID, SNAPSHOT, LOADED, "reason")


def extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated extract table partitioned by extract month, with a quarantine beside it."""
    return extract_ingest_into(spark, table_path(data_dir, "subscribers"), run_dir(spark, "extract_ingest"))
