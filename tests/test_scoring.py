"""Scoring queries: consistency between paths, clear failures, brute-force back-tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from churnwatch.operators.registry import NoServingModel
from churnwatch.plans import model
from churnwatch.sources.tables import table_path
from churnwatch.streaming import requests as S


def test_batch_score_agrees_with_predict(spark, sf001):
    a = {(r["customer_id"], r["snapshot_date"], r["probability"]) for r in model.batch_score(spark, sf001).collect()}
    b = {(r["customer_id"], r["snapshot_date"], r["probability"][1]) for r in model.logreg_predict(spark, sf001).collect()}
    assert a == b
    rows = model.batch_score(spark, sf001).select("model_version", "model_stage").distinct().collect()
    assert [(r[0], r[1]) for r in rows] == [(model.production_model(spark, sf001).version, "Production")]


def test_batch_score_fails_without_a_production_version(spark, sf001):
    root = tempfile.mkdtemp(prefix="no-prod-")
    os.symlink(table_path(sf001, "feature_rows"), table_path(root, "feature_rows"))
    reg = spark.read.parquet(table_path(sf001, "model_registry"))
    reg.withColumn("tags", F.map_filter("tags", lambda k, v: k != "stage")).write.parquet(table_path(root, "model_registry"))
    with pytest.raises(NoServingModel):
        model.batch_score(spark, root)


def test_stream_score_drift_equals_batch(spark, sf001):
    from churnwatch.functions.timeparts import utc_date
    from churnwatch.operators.psi import psi_by_key
    from churnwatch.streaming.score_drift import stream_score_drift

    stream = stream_score_drift(spark, sf001)
    log = spark.read.parquet(table_path(sf001, "score_requests"))
    first = log.groupBy("request_id").agg(
        F.min_by(F.struct("model_name", "body"), "received_at").alias("f"), F.min("received_at").alias("received_at")
    ).select("request_id", "f.model_name", "f.body", "received_at")
    results = S.scored(S.score_outcomes(first, S.serving_models(spark.read.parquet(table_path(sf001, "model_registry")))))
    current = utc_date("received_at") >= F.lit("2024-07-01").cast("date")
    batch = psi_by_key(results.where(F.col("model_name") == "churn_log_reg").select(
        F.lit("p").alias("key"), F.when(current, "current").otherwise("baseline").alias("side"),
        F.when(current, utc_date("received_at")).alias("day"), F.col("probability").alias("value")), ["key"], groups=["day"])
    a = {r["day"]: (r["n"], r["psi"]) for r in stream.collect()}
    b = {r["day"]: (r["n_current"], r["psi"]) for r in batch.collect()}
    assert set(a) == set(b) and len(a) > 0
    for d in a:
        assert a[d][0] == b[d][0] and a[d][1] == pytest.approx(b[d][1], rel=1e-12)
