"""What becomes of scoring requests: one row per scored vector, or one with the reason of the failure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.functions.scoring import margin, predicted_class, sigmoid
from churnwatch.operators import requests as Q
from churnwatch.operators.registry import broadcast_if_small, production_versions

RESULT_COLUMNS = ["request_id", "position", "model_name", "model_version", "probability", "prediction", "received_at"]


def serving_models(registry: DataFrame) -> DataFrame:
    """The production version of each model name: ``model_name, model_version, intercept, weights``."""
    return production_versions(registry).select("model_name", F.col("version").alias("model_version"), "intercept", "weights")


def score_outcomes(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Outcomes of first receipts ``request_id, model_name, body, received_at`` with the serving models.

    The models (one small row per name) are broadcast to the requests after a
    row count, so the request side is never shuffled and a dominant model name
    cannot skew a task.
    """
    held = broadcast_if_small(models.withColumnRenamed("model_name", "m_name"))
    served = requests.join(held, F.col("model_name") == F.col("m_name"), "left")
    missing = F.when(F.col("m_name").isNull(), F.lit("no production version for this model name")).when(
        F.col("weights").isNull(), F.lit("production version has no weights"))
    return apply_models(served, missing)


def apply_models(served: DataFrame, missing: Column) -> DataFrame:
    """Outcomes of requests that carry their model's ``model_version, intercept, weights``.

    A valid request yields one row per vector (``reason`` null), a failed one a
    single row with its ``reason``: ``missing`` where that isn't null, else what
    is wrong with the body.  A valid request without vectors keeps one row whose
    ``position`` is null, so that it can stand for its later retries.
    """
    chk = Q.check_bodies(served, F.coalesce(F.size("weights"), Q.default_width()))
    chk = chk.withColumn("reason", F.coalesce(missing, F.col("_error")))
    out = chk.select(
        "request_id", "model_name", "model_version", "received_at", "intercept", "weights", "reason",
        F.posexplode_outer(F.when(F.col("reason").isNull(), F.col("_vectors"))).alias("position", "x"),
    )
    p = F.when(F.col("reason").isNull(), sigmoid(margin("x", "weights", "intercept")))
    return out.withColumn("probability", p).select(
        "request_id", F.col("position").cast("int"), "model_name", "model_version", "probability",
        F.when(F.col("position").isNotNull(), predicted_class(F.col("probability"))).alias("prediction"),
        "received_at", "reason",
    )


def scored(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("position").isNotNull()).select(*RESULT_COLUMNS)


def failed(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reason").isNotNull()).select("request_id", "model_name", "received_at", "reason")
