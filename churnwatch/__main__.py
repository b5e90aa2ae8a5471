"""Command line for the daily jobs, for a scheduler or ``spark-submit``.

    python -m churnwatch prepare  --extract PATH --out DIR [--snapshot 2024-11-01]
    python -m churnwatch train    --extract PATH --out DIR [--snapshot 2024-11-01]
    python -m churnwatch challenge --train PATH --test PATH --registry PATH [--model churn_log_reg]
    python -m churnwatch drift    --baseline PATH --current PATH --out DIR [--extract PATH] [--threshold 0.2] [--snapshot MONTH]
    python -m churnwatch ingest   --extract PATH --out DIR
    python -m churnwatch merge    --extract PATH --out DIR [--state DIR]
    python -m churnwatch score    --features PATH --registry PATH --out DIR [--model churn_log_reg]

The session comes from the environment (``spark-submit`` settings); outputs go
to ``--out``, and the model store and run log to the shared folder named by
``spark.checkpoint.dir``.  Each command prints one JSON line describing its result.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="churnwatch")
    sub = p.add_subparsers(dest="job", required=True)
    helps = {"prepare": "feature tables, quarantine and fitted encoding of one extract",
             "train": "prepare, train, evaluate, register the model and log the run"}
    for name in ("prepare", "train"):
        s = sub.add_parser(name, help=helps[name])
        s.add_argument("--extract", required=True)
        s.add_argument("--out", required=True)
        s.add_argument("--snapshot", default="2024-11-01")
    s = sub.add_parser("challenge", help="train on stored feature tables; promote if better than the model in production")
    s.add_argument("--train", required=True)
    s.add_argument("--test", required=True)
    s.add_argument("--registry", required=True)
    s.add_argument("--model", default="churn_log_reg")
    s = sub.add_parser("drift", help="per-slot PSI, drift report, run-log entry, retrain on drift")
    s.add_argument("--baseline", required=True)
    s.add_argument("--current", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--extract")
    s.add_argument("--threshold", type=float, default=0.2)
    s.add_argument("--snapshot", type=dt.date.fromisoformat, help="month to retrain on; default: the latest with known outcomes")
    s = sub.add_parser("ingest", help="typed, de-duplicated extract table and its quarantine")
    s.add_argument("--extract", required=True)
    s.add_argument("--out", required=True)
    s = sub.add_parser("merge", help="upsert an extract into the per-customer current state")
    s.add_argument("--extract", required=True)
    s.add_argument("--state", required=True)
    s = sub.add_parser("score", help="score encoded feature rows with the serving version")
    s.add_argument("--features", required=True)
    s.add_argument("--registry", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--model", default="churn_log_reg")
    return p


def run(spark: SparkSession, argv: list[str]) -> dict:
    """Run one job; returns the summary that the command prints."""
    from churnwatch.functions.scoring import predicted_class
    from churnwatch.operators.registry import serving_model
    from churnwatch.plans import drift, extracts, features, model

    a = _parser().parse_args(argv)
    if a.job == "prepare":
        df = features.prepare_features_into(spark, a.extract, a.out, dt.date.fromisoformat(a.snapshot))
        counts = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
        return {"job": "prepare", "out": a.out, **counts}
    if a.job == "train":
        out, version = model.churn_training_run_into(spark, a.extract, a.out, dt.date.fromisoformat(a.snapshot))
        r = out.first().asDict()
        return {"job": "train", "version": version, **{k: (str(v) if k == "snapshot" else v) for k, v in r.items()}}
    if a.job == "challenge":
        rows = model.challenge(spark, a.train, a.test, spark.read.parquet(a.registry), a.model).collect()
        return {"job": "challenge", "promoted": rows[0]["promote"], **{r["role"]: r["auc_roc"] for r in rows}}
    if a.job == "drift":
        res = drift.drift_retrain_into(spark, spark.read.parquet(a.baseline), spark.read.parquet(a.current), a.out,
                                       a.extract, a.threshold, a.snapshot)
        rows = res.collect()
        return {"job": "drift", "retrain": bool(rows and rows[0]["retrain"]),
                "max_psi": max((r["psi"] for r in rows if r["psi"] == r["psi"]), default=None)}
    if a.job == "ingest":
        df = extracts.extract_ingest_into(spark, a.extract, a.out)
        return {"job": "ingest", "out": a.out, "rows": df.count()}
    if a.job == "merge":
        df = extracts.merge_extract_into(spark, a.extract, a.state)
        return {"job": "merge", "state": a.state, "customers": df.count()}
    m = serving_model(spark.read.parquet(a.registry), a.model)
    rows = spark.read.parquet(a.features)
    scored = model.score(rows, m).select(
        "customer_id", "snapshot_date", "probability",
        predicted_class(F.col("probability")).alias("prediction"),
        F.lit(m.version).alias("model_version"), F.lit("Production").alias("model_stage"),
        F.current_timestamp().alias("scored_at"),
    )
    scored.write.mode("overwrite").parquet(a.out)
    return {"job": "score", "out": a.out, "model_version": m.version}


def main(argv: list[str] | None = None) -> None:
    spark = SparkSession.builder.appName("churnwatch").getOrCreate()
    print(json.dumps(run(spark, list(sys.argv[1:] if argv is None else argv))))


if __name__ == "__main__":
    main()
