"""Drift of raw columns, categories and feature slots, and the retrain decision.

Baseline and current sides are chosen by extract date (defaults: extracts
before 2024-07-01 against the 2024-12-01 extract).  Every report is one plan
over a long ``(key, side, value)`` table; see :mod:`churnwatch.operators.psi`.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.scoring import sigmoid
from churnwatch.functions.text import parse_number
from churnwatch.operators import psi as P
from churnwatch.operators.records import CATEGORICAL, ID, SNAPSHOT, as_date, category_text
from churnwatch.operators.registry import ServingModel
from churnwatch.plans.extracts import subscribers
from churnwatch.plans.features import feature_rows
from churnwatch.session import run_dir
from churnwatch.sources.reports import read_psi, write_report
from churnwatch.sources.runlog import log_run


BASELINE_BEFORE = dt.date(2024, 7, 1)
CURRENT = dt.date(2024, 12, 1)
THRESHOLD = 0.2


def side_of(date_col: str | Column, baseline_before=BASELINE_BEFORE, current=CURRENT) -> Column:
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.when(d < as_date(baseline_before), F.lit(P.BASELINE)).when(d == as_date(current), F.lit(P.CURRENT))


def with_side(df: DataFrame, baseline_before=BASELINE_BEFORE, current=CURRENT) -> DataFrame:
    """Rows of either side, tagged; the date filter reaches the Parquet scan."""
    cond = (F.col(SNAPSHOT) < as_date(baseline_before)) | (F.col(SNAPSHOT) == as_date(current))
    return df.where(cond).withColumn("side", side_of(SNAPSHOT, baseline_before, current))


# -- one raw numeric column ------------------------------------------------------

def column_values(spark: SparkSession, data_dir: str, column: str = "monthly_charges",
                  baseline_before=BASELINE_BEFORE, current=CURRENT) -> DataFrame:
    raw = with_side(subscribers(spark, data_dir), baseline_before, current)
    x = parse_number("total_charges") if column == "total" else F.col(column).cast("double")
    return raw.select(F.lit(column).alias("column"), "side", x.alias("value"))


def baseline_histogram(spark: SparkSession, data_dir: str, column: str = "monthly_charges") -> DataFrame:
    """Ten equal-width bins over the baseline range of a raw column, with baseline counts."""
    h = P.histograms(column_values(spark, data_dir, column), ["column"])
    return h.where(F.col("side") == P.BASELINE).select(
        "bin", F.col("bin_lo").alias("lo"), F.col("bin_hi").alias("hi"), F.col("n_all").cast("bigint").alias("n")
    )


def histogram_on_edges(spark: SparkSession, data_dir: str, column: str = "monthly_charges") -> DataFrame:
    """Current counts in the baseline's bins, plus the count of dropped out-of-range values."""
    v = column_values(spark, data_dir, column)
    h = P.histograms(v, ["column"]).where(F.col("side") == P.CURRENT)
    per_bin = h.select("bin", F.col("n_in").cast("bigint").alias("n"))
    dropped = h.agg((F.sum("n_all") - F.sum("n_in")).cast("bigint").alias("n")).select(
        F.lit(None).cast("int").alias("bin"), "n"
    )
    return per_bin.unionByName(dropped)


def bin_shares(spark: SparkSession, data_dir: str, column: str = "monthly_charges") -> DataFrame:
    """In-range bin counts and shares of both sides, the inputs of the raw PSI."""
    h = P.histograms(column_values(spark, data_dir, column), ["column"])
    return P.shares(h, ["column"], "raw").select("side", "bin", F.col("n").cast("bigint").alias("n"), "share")


def psi_raw(spark: SparkSession, data_dir: str, column: str = "monthly_charges") -> DataFrame:
    """Raw PSI of a raw column (out-of-range current values dropped; NaN or +inf for empty bins)."""
    return P.psi_by_key(column_values(spark, data_dir, column), ["column"], "raw").select(
        "psi", "n_baseline", "n_current"
    )


def psi_guarded(spark: SparkSession, data_dir: str, column: str = "monthly_charges") -> DataFrame:
    """Guarded PSI of a raw column (end bins clamp, shares floored at 1e-4)."""
    return P.psi_by_key(column_values(spark, data_dir, column), ["column"], "guarded").select(
        "psi", "n_baseline", "n_current"
    )


def raw_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded PSI of tenure, monthly charges and total charges, in one plan."""
    raw = with_side(subscribers(spark, data_dir))
    pairs = F.array(
        F.struct(F.lit("tenure").alias("column"), F.col("tenure").cast("double").alias("value")),
        F.struct(F.lit("monthly_charges").alias("column"), F.col("monthly_charges").alias("value")),
        F.struct(F.lit("total").alias("column"), parse_number("total_charges").alias("value")),
    )
    long = raw.select("side", F.explode(pairs).alias("p")).select("p.column", "side", "p.value")
    return P.psi_by_key(long, ["column"], "guarded").select("column", "psi")


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI over normalised level shares of every categorical column."""
    raw = with_side(subscribers(spark, data_dir))
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.lower(F.trim(category_text(c))).alias("level")) for c in CATEGORICAL]
    )
    long = raw.select("side", F.explode(pairs).alias("p")).select("p.column", "side", "p.level")
    return P.level_psi(long, ["column"])


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the current extract never seen in the baseline, compared as stored."""
    raw = with_side(subscribers(spark, data_dir))
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), category_text(c).alias("level")) for c in CATEGORICAL])
    long = raw.select("side", F.explode(pairs).alias("p")).select("p.column", "side", "p.level").where(
        F.col("level").isNotNull()
    )
    counts = long.groupBy("column", "level").agg(
        F.count(F.when(F.col("side") == P.CURRENT, 1)).alias("n_current"),
        F.count(F.when(F.col("side") == P.BASELINE, 1)).alias("n_baseline"),
    )
    return counts.where((F.col("n_current") > 0) & (F.col("n_baseline") == 0)).select("column", "level", "n_current")


# -- feature slots -------------------------------------------------------------------

def slot_values(features: DataFrame) -> DataFrame:
    """``(slot, side, value)`` from tagged feature rows; null vectors give nothing."""
    return features.where(F.col("features").isNotNull()).select(
        "side", F.posexplode("features").alias("slot", "value")
    ).select(F.col("slot").cast("int").alias("slot"), "side", "value")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and guarded PSI of every feature slot, all slots at once."""
    long = slot_values(with_side(feature_rows(spark, data_dir)))
    return P.psi_both_forms(long, ["slot"])



def largest_psi(per_slot: DataFrame) -> float | None:
    """The largest non-NaN PSI (one row reaches the driver)."""
    row = per_slot.agg(F.max(F.when(~F.isnan("psi"), F.col("psi"))).alias("m")).first()
    return None if row is None or row["m"] is None else float(row["m"])


def decide(largest: float | None, threshold: float = THRESHOLD) -> bool:
    return largest is not None and largest > threshold


def monthly_drift_trend(spark: SparkSession, data_dir: str, baseline=dt.date(2024, 1, 1),
                        threshold: float = THRESHOLD) -> DataFrame:
    """Guarded PSI of every slot for each later month against the baseline month."""
    fr = feature_rows(spark, data_dir).where(F.col("features").isNotNull() & (F.col(SNAPSHOT) >= as_date(baseline)))
    side = F.when(F.col(SNAPSHOT) == as_date(baseline), F.lit(P.BASELINE)).otherwise(F.lit(P.CURRENT))
    month = F.when(F.col(SNAPSHOT) > as_date(baseline), F.col(SNAPSHOT))
    long = fr.select(side.alias("side"), month.alias("month"), F.posexplode("features").alias("slot", "value"))
    long = long.withColumn("slot", F.col("slot").cast("int"))
    out = P.psi_by_key(long, ["slot"], "guarded", groups=["month"])
    return out.select(
        "slot", F.col("month").alias(SNAPSHOT), "psi", P.retrain_decision(F.col("psi"), threshold).alias("alert")
    )


# -- the drift check and retrain job ---------------------------------------------

def drift_retrain_into(spark: SparkSession, baseline: DataFrame, current: DataFrame, out_dir: str,
                       extract_path: str | None = None, threshold: float = THRESHOLD, snapshot=None) -> DataFrame:
    """Daily entry point: per-slot PSI, a JSON report, a run-log entry, retrain on drift.

    ``baseline`` and ``current`` are feature rows; sides are tagged here, so any
    two tables encoded by the same fitted encoding can be compared.  Only the
    largest PSI reaches the driver.  When it is strictly above the threshold the
    training run is started on ``extract_path`` and registers a new version;
    otherwise nothing is registered.  It trains on the month ``snapshot``, by
    default the latest one in the extract whose outcomes are known.
    """
    from churnwatch.plans.model import churn_training_run_into
    from churnwatch.session import store_dir
    from churnwatch.sources.tables import SUBSCRIBER_SCHEMA, read_declared

    tagged = baseline.withColumn("side", F.lit(P.BASELINE)).unionByName(current.withColumn("side", F.lit(P.CURRENT)))
    per_slot = P.psi_by_key(slot_values(tagged), ["slot"], "guarded").select("slot", "psi")
    per_slot.write.mode("overwrite").parquet(os.path.join(out_dir, "psi_by_slot"))
    per_slot = spark.read.parquet(os.path.join(out_dir, "psi_by_slot"))
    largest = largest_psi(per_slot)
    report = os.path.join(out_dir, "drift_report")
    write_report(spark.createDataFrame([(largest,)], "psi double"), report)
    psi = read_psi(spark, report)
    import uuid

    log_run(spark, store_dir(spark, "tracking"), uuid.uuid4().hex, "drift_detection", "drift_retrain",
            metrics={"psi": psi})
    retrain = decide(psi, threshold)
    if retrain and extract_path is not None:
        if snapshot is None:
            known = read_declared(spark, extract_path, SUBSCRIBER_SCHEMA).where(F.col("churn").isNotNull())
            snapshot = known.agg(F.max(SNAPSHOT)).first()[0]
            if snapshot is None:
                raise ValueError(f"{extract_path} holds no month with known outcomes to train on")
        churn_training_run_into(spark, extract_path, os.path.join(out_dir, "retrain"), snapshot)
    return per_slot.withColumn("retrain", F.lit(retrain))


def drift_retrain(spark: SparkSession, data_dir: str, baseline_before=BASELINE_BEFORE, current=CURRENT) -> DataFrame:
    """Per-slot guarded PSI, JSON report, run-log entry, and a retrain when PSI passes 0.2."""
    from churnwatch.sources.tables import table_path

    fr = feature_rows(spark, data_dir)
    base = fr.where(F.col(SNAPSHOT) < as_date(baseline_before))
    cur = fr.where(F.col(SNAPSHOT) == as_date(current))
    return drift_retrain_into(spark, base, cur, run_dir(spark, "drift_retrain"), table_path(data_dir, "subscribers"))


def slot_quantiles_approx(spark: SparkSession, data_dir: str, slots=(20, 21, 22), accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of the continuous slots per extract, from mergeable sketches.

    ``percentile_approx`` with accuracy ``a`` has rank error at most ``n / a``,
    so 10,000 keeps every decile within 0.0001 n of its exact rank.
    """
    fr = feature_rows(spark, data_dir).where(F.col("features").isNotNull())
    pairs = F.array(*[F.struct(F.lit(s).alias("slot"), F.try_element_at("features", F.lit(s + 1)).alias("v")) for s in slots])
    long = fr.select(SNAPSHOT, F.explode(pairs).alias("p")).select(SNAPSHOT, "p.slot", "p.v").where(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    qs = [i / 10 for i in range(1, 10)]
    agg = long.groupBy(SNAPSHOT, "slot").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", qs, accuracy).alias("q"))
    return agg.select(SNAPSHOT, F.col("slot").cast("int"), "n", *[F.col("q")[i].alias(f"q{(i + 1) * 10}") for i in range(9)])


def slot_psi_equal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded PSI per slot on bins cut at the baseline deciles (equal-frequency bins).

    Less sensitive than equal-width bins to a few extreme values stretching
    the range.  The edge table has one short array per slot and is broadcast.
    """
    long = slot_values(with_side(feature_rows(spark, data_dir)))
    edges = P.quantile_edges(long, ["slot"])
    return P.psi_on_edges(long, edges, ["slot"])


# -- simulated drift -------------------------------------------------------------

def drifted_rows(rows: DataFrame, slots: tuple[int, ...], strengths: tuple[float, ...]) -> DataFrame:
    """Every row once per slot and strength, with the strength added to that slot of its features."""
    cases = F.array(*[F.struct(F.lit(s).alias("slot"), F.lit(float(d)).alias("strength")) for s in slots for d in strengths])
    moved = F.transform("features", lambda x, i: F.when(i == F.col("slot"), x + F.col("strength")).otherwise(x))
    return rows.withColumn("original", F.col("features")).select("*", F.inline(cases)).withColumn("features", moved)


def simulate_drift_into(spark: SparkSession, rows: DataFrame, model: ServingModel, out_dir: str, slots: tuple[int, ...] = (20, 21, 22),
                        strengths: tuple[float, ...] = (0.0, 0.25, 0.5, 1.0, 2.0), threshold: float = 0.2) -> DataFrame:
    """PSI alarm and model quality at each strength of drift in each slot of labelled feature rows.

    The drifted rows are kept as one feature table for each case, in
    ``<out_dir>/slot=<slot>/strength=<strength>``, for trials of the drift and training jobs.
    """
    for i, (slot, strength) in enumerate(itertools.product(slots, strengths)):
        # one case at a time: Spark sorts by partition columns that vary, and a task would hold its rows of all cases
        case = drifted_rows(rows, (slot,), (strength,)).drop("original").withColumns({"slot": F.lit(slot), "strength": F.lit(float(strength))})
        case.write.mode("append" if i else "overwrite").partitionBy("slot", "strength").parquet(out_dir)
    drifted = drifted_rows(rows, slots, strengths)
    at = lambda features: F.element_at(features, F.col("slot") + 1)
    # only the drifted slot is compared, so the whole drifted vectors are not needed here
    current = drifted.select("slot", "strength", F.lit(P.CURRENT).alias("side"), (at("original") + F.col("strength")).alias("value"))
    baseline = rows.withColumn("slot", F.explode(F.array(*map(F.lit, slots)))).select(
        "slot", F.lit(None).cast("double").alias("strength"), F.lit(P.BASELINE).alias("side"), at("features").alias("value"))
    psi = P.psi_by_key(current.unionByName(baseline), ["slot"], "guarded", groups=["strength"]).select("slot", "strength", "psi")
    m, yes = F.col("m"), F.col("churn").cast("double")
    loss = F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m))) - yes * m
    flipped = (sigmoid(m) > 0.5) != (sigmoid(model.margin("original")) > 0.5)
    quality = drifted.withColumn("m", model.margin("features")).groupBy("slot", "strength").agg(
        F.mean(loss).alias("log_loss"), F.count(F.when(flipped, 1)).alias("n_flipped"))
    return psi.join(F.broadcast(quality), ["slot", "strength"]).select(
        "slot", "strength", "psi", P.retrain_decision(F.col("psi"), threshold).alias("retrain"), "log_loss", "n_flipped")


def drift_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether PSI would raise the alarm as drift grows, and how well the production model still works."""
    from churnwatch.plans.model import production_model, usable_rows

    rows = usable_rows(feature_rows(spark, data_dir)).select(ID, SNAPSHOT, "churn", "features")
    return simulate_drift_into(spark, rows, production_model(spark, data_dir), run_dir(spark, "drift_simulation"))
