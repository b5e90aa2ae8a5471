"""The scoring service's data: serving versions, the request log and its health.

Requests are counted once, at their earliest receipt; retries and repeated
deliveries share a request_id.  Model names are case-sensitive.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.scoring import sigmoid
from churnwatch.functions.timeparts import MICROS_PER_HOUR, seconds_between, utc_date, utc_floor
from churnwatch.operators import outcomes as O
from churnwatch.operators import psi as P
from churnwatch.operators import registry as R
from churnwatch.operators import requests as Q
from churnwatch.operators.records import ID, LABEL, LOADED, SNAPSHOT
from churnwatch.session import run_dir
from churnwatch.sources.tables import read_table

MODEL_NAME = "churn_log_reg"


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def first_receipt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request_id at its earliest receipt: ``request_id, model_name, body, received_at``."""
    return Q.first_receipts(score_requests(spark, data_dir)).select(
        "request_id", "model_name", "body", F.col("first_received_at").alias("received_at"), "n_deliveries"
    )


def receipt_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """First receipts without their bodies: ``request_id, model_name, received_at, n_deliveries``."""
    log = score_requests(spark, data_dir).select("request_id", "model_name", "received_at")
    return Q.first_receipts(log).drop("last_received_at").withColumnRenamed("first_received_at", "received_at")


def production_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving version of every model name: highest version tagged exactly Production."""
    reg = read_table(spark, data_dir, "model_registry")
    return R.production_versions(reg).select(
        "model_name", "version", "created_at", "run_id", F.col("weights").isNotNull().alias("has_weights")
    )


def production_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals in which each version was its model's serving version, from the tag history."""
    return R.serving_timeline(read_table(spark, data_dir, "stage_changes"))


def production_version_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with the version that was serving its model name when it was received."""
    req = receipt_times(spark, data_dir).select("request_id", "model_name", "received_at")
    tl = production_timeline(spark, data_dir)
    return R.attribute_versions(req, tl).select("request_id", "model_name", "received_at", "version")


def requests_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per model name, and those with no serving version at receipt."""
    a = production_version_asof(spark, data_dir)
    return a.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count(F.when(F.col("version").isNull(), 1)).alias("n_unserved")
    )


def replay_requests_into(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Score the logged requests with the models that their servers held, failed reloads included.

    Writes ``outcomes`` (scored vectors, and one row with a reason per failed request)
    and ``failed_reloads`` (when, what was found in production, which version stayed).
    """
    reloads = R.server_reloads(read_table(spark, data_dir, "stage_changes"), read_table(spark, data_dir, "model_registry"))
    reloads.where(~F.col("loaded")).select("model_name", F.col("t").alias("reloaded_at"), "found", F.col("version").alias(
        "kept_version")).write.mode("overwrite").parquet(os.path.join(out_dir, "failed_reloads"))
    served = R.attribute_versions(first_receipt_rows(spark, data_dir), R.held_timeline(reloads)).withColumnRenamed(
        "version", "model_version")
    missing = F.when(F.col("model_version").isNull(), F.lit("no model was loaded when the request came"))
    O.apply_models(served, missing).write.mode("overwrite").parquet(os.path.join(out_dir, "outcomes"))
    return spark.read.parquet(os.path.join(out_dir, "outcomes"))


def served_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score that every caller got: each request with the version its server held at that moment."""
    return O.scored(replay_requests_into(spark, data_dir, run_dir(spark, "served_scores")))


def online_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served churn probability against the churn seen in the same month, in ten bins per model version."""
    month = lambda day: F.trunc(day, "month")
    customers = read_table(spark, data_dir, "request_customers").where(F.col(ID).isNotNull()).dropDuplicates(["request_id", "position"])
    outcomes = read_table(spark, data_dir, "subscribers").groupBy(ID, month(F.col(SNAPSHOT)).alias("month")).agg(
        F.max_by(LABEL, LOADED).alias(LABEL))
    observed = outcomes.where(F.col(LABEL).isin("Yes", "No")).withColumn("churned", (F.col(LABEL) == "Yes").cast("double"))
    scores = served_scores(spark, data_dir).withColumn("month", month(utc_date("received_at")))
    p = F.col("probability")
    return (scores.join(customers, ["request_id", "position"]).join(observed, [ID, "month"])
            .groupBy("model_name", F.col("model_version").alias("version"), F.least(F.floor(p * 10), F.lit(9)).cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.mean(p).alias("mean_p"), F.mean("churned").alias("churn_rate")))


def stage_tag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with near-miss Production tags or Production tags without weights."""
    return R.stage_anomalies(read_table(spark, data_dir, "model_registry"))


def request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request at its first receipt, with first and last receipt and deliveries."""
    return Q.first_receipts(score_requests(spark, data_dir))


def request_volume_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests per model at first receipt, with all their deliveries."""
    r = receipt_times(spark, data_dir)
    return r.groupBy("model_name", utc_floor("received_at", MICROS_PER_HOUR).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("n_deliveries").cast("bigint").alias("n_deliveries")
    )


def request_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of requests with invalid bodies per model."""
    r = Q.check_bodies(first_receipt_rows(spark, data_dir), Q.default_width())
    valid = F.col("_error").isNull()
    return r.groupBy("model_name", utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count(F.when(~valid, 1)).alias("n_invalid")
    ).withColumn("error_rate", F.col("n_invalid") / F.col("n_requests"))


def unpack_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid request bodies as one row per feature vector; invalid ones as one error row."""
    r = first_receipt_rows(spark, data_dir)
    return Q.unpack(r).select("request_id", F.col("position").cast("int"), "features", "error")


def ingest_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of receipt-to-log delay per model, from mergeable sketches."""
    r = score_requests(spark, data_dir).withColumn("lag", seconds_between("ingested_at", "received_at"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return r.groupBy("model_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "model_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def scored_vectors(requests: DataFrame, model: R.ServingModel) -> DataFrame:
    """Probabilities of every vector of the valid requests for one model.

    Only valid bodies have vectors.  They are picked after an outer explode: Spark moves a filter on the checked body, also
    the one that an inner explode implies, below the parse and parses each body again for every mention of it.
    """
    mine = requests.where(F.col("model_name") == F.lit(model.name))
    checked = Q.check_bodies(mine, F.lit(model.width))
    vec = checked.select("request_id", "received_at", F.explode_outer("_vectors").alias("x")).where(F.col("x").isNotNull())
    return vec.withColumn("p", sigmoid(model.margin("x")))


def score_drift(spark: SparkSession, data_dir: str, name: str = MODEL_NAME,
                baseline_before=dt.date(2024, 7, 1), current_month=dt.date(2024, 12, 1)) -> DataFrame:
    """Guarded PSI of the production model's probabilities, early year against December."""
    model = R.serving_model(read_table(spark, data_dir, "model_registry"), name)
    v = scored_vectors(first_receipt_rows(spark, data_dir), model)
    d = utc_date("received_at")
    side = F.when(d < F.lit(baseline_before), F.lit(P.BASELINE)).when(
        F.trunc(d, "month") == F.lit(current_month), F.lit(P.CURRENT)
    )
    long = v.select(F.lit("p").alias("key"), side.alias("side"), F.col("p").alias("value")).where(
        F.col("side").isNotNull()
    )
    return P.psi_by_key(long, ["key"], "guarded").select("psi", "n_baseline", "n_current")


def score_drift_by_model(spark: SparkSession, data_dir: str, baseline_before=dt.date(2024, 7, 1),
                         current_month=dt.date(2024, 12, 1)) -> DataFrame:
    """Guarded PSI of predicted probabilities per served model, early year against December.

    Each first receipt is scored by the model version serving now (the
    registry's production row of its name, joined as a small table); bins are
    per model, so one plan covers every model name.
    """
    from churnwatch.functions.scoring import margin
    from churnwatch.operators.registry import production_versions

    reg = read_table(spark, data_dir, "model_registry")
    prod = R.broadcast_if_small(production_versions(reg).where(F.col("weights").isNotNull()).select(
        F.col("model_name").alias("m_name"), "intercept", "weights"
    ))
    req = first_receipt_rows(spark, data_dir)
    r = req.join(prod, req["model_name"] == prod["m_name"])
    r = Q.check_bodies(r, F.size("weights")).where(F.col("_error").isNull())
    vec = r.select("model_name", "received_at", "intercept", "weights", F.explode("_vectors").alias("x"))
    p = sigmoid(margin("x", "weights", "intercept"))
    d = utc_date("received_at")
    side = F.when(d < F.lit(baseline_before), F.lit(P.BASELINE)).when(
        F.trunc(d, "month") == F.lit(current_month), F.lit(P.CURRENT)
    )
    long = vec.select("model_name", side.alias("side"), p.alias("value")).where(F.col("side").isNotNull())
    return P.psi_by_key(long, ["model_name"], "guarded").select("model_name", "psi", "n_baseline", "n_current")
