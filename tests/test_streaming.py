"""Streaming jobs: several micro-batches, restarts and promotions give the batch answer."""

import os
import tempfile

from pyspark.sql import functions as F

from churnwatch.operators import requests as Q
from churnwatch.streaming import requests as S
from churnwatch.sources.tables import table_path
from tests.compare import assert_same, duck
from churnwatch.plans.reference_sql import STREAM_REQUEST_COUNTS_SQL


def _split_log(spark, sf001, parts=4):
    """The request log written as several files, plus the folder holding them."""
    src = tempfile.mkdtemp(prefix="requests-")
    log = spark.read.parquet(table_path(sf001, "score_requests"))
    chunks = log.withColumn("_c", F.abs(F.hash("request_id", "received_at")) % parts)
    paths = []
    for i in range(parts):
        p = os.path.join(src, f"chunk{i}")
        chunks.where(F.col("_c") == i).drop("_c").coalesce(1).write.parquet(p)
        paths.append(p)
    return log, paths


def _stage(paths, upto):
    """A landing folder holding the first ``upto`` chunk files (links, no copies)."""
    land = tempfile.mkdtemp(prefix="landing-")
    n = 0
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(p, f), os.path.join(land, f"{n:03d}-{f}"))
                n += 1
    return land


def _add(land, paths, frm, upto):
    n = len(os.listdir(land))
    for p in paths[frm:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(p, f), os.path.join(land, f"{n:03d}-{f}"))
                n += 1


def test_counts_survive_restart_and_late_files(spark, sf001):
    log, paths = _split_log(spark, sf001)
    land = _stage(paths, 2)
    out = tempfile.mkdtemp(prefix="counts-")
    S.run_available(S.start_request_counts(S.request_stream(spark, land, "*.parquet", 1), out))
    _add(land, paths, 2, 4)
    S.run_available(S.start_request_counts(S.request_stream(spark, land, "*.parquet", 1), out))
    S.run_available(S.start_request_counts(S.request_stream(spark, land, "*.parquet", 1), out))  # no new data
    assert_same(S.request_counts_view(spark, out), duck(sf001), STREAM_REQUEST_COUNTS_SQL)


def test_dedup_emits_each_request_once(spark, sf001):
    log, paths = _split_log(spark, sf001)
    land = _stage(paths, 3)
    out = tempfile.mkdtemp(prefix="dedup-")
    S.run_available(S.start_request_dedup(S.request_stream(spark, land, "*.parquet", 1), out))
    _add(land, paths, 3, 4)
    S.run_available(S.start_request_dedup(S.request_stream(spark, land, "*.parquet", 1), out))
    got = spark.read.parquet(os.path.join(out, "sink"))
    assert got.count() == got.select("request_id").distinct().count()
    want = log.select("request_id", "model_name", "body").distinct()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_scoring_equals_batch_and_takes_up_promotions(spark, sf001):
    log, paths = _split_log(spark, sf001)
    land = _stage(paths, 4)
    reg_dir = tempfile.mkdtemp(prefix="registry-")
    reg_path = os.path.join(reg_dir, "model_registry.parquet")
    registry = spark.read.parquet(table_path(sf001, "model_registry"))
    registry.write.parquet(reg_path)
    out = tempfile.mkdtemp(prefix="score-")
    S.run_available(S.start_scoring(S.request_stream(spark, land, "*.parquet", 2), reg_path, out))
    first = log.groupBy("request_id").agg(
        F.min_by(F.struct("model_name", "body"), "received_at").alias("f"), F.min("received_at").alias("received_at")
    ).select("request_id", "f.model_name", "f.body", "received_at")
    outcomes = S.score_outcomes(first, S.serving_models(registry))
    want, errors = S.scored(outcomes), S.failed(outcomes)
    got = S.scoring_results(spark, out)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    n_err = S.scoring_errors(spark, out).count()
    assert n_err == errors.count() and n_err > 0

    # promote a new version of churn_log_reg, then deliver a fresh request
    top = registry.where(F.col("model_name") == "churn_log_reg").agg(F.max(F.col("version").cast("int"))).first()[0]
    new = registry.where((F.col("model_name") == "churn_log_reg") & (F.col("version") == str(top))).withColumn(
        "version", F.lit(str(top + 1))).withColumn("tags", F.create_map(F.lit("stage"), F.lit("Production")))
    new.write.mode("append").parquet(reg_path)
    # a made-up request for the test, with a fresh id
    body = '{"features": [[' + ",".join(["0.0"] * 23) + "]]}"
    fresh = spark.createDataFrame(
        [(10**12, "churn_log_reg", "2024-12-31 00:00:00", "2024-12-31 00:00:01", body)],
        "request_id bigint, model_name string, received_at string, ingested_at string, body string",
    ).select("request_id", "model_name", F.to_timestamp("received_at").alias("received_at"),
             F.to_timestamp("ingested_at").alias("ingested_at"), "body")
    fresh.coalesce(1).write.parquet(os.path.join(land, "fresh"))
    for f in os.listdir(os.path.join(land, "fresh")):
        if f.endswith(".parquet"):
            os.rename(os.path.join(land, "fresh", f), os.path.join(land, "zz-fresh.parquet"))
    S.run_available(S.start_scoring(S.request_stream(spark, land, "*.parquet", 2), reg_path, out))
    row = S.scoring_results(spark, out).where(F.col("request_id") == 10**12).first()
    assert row["model_version"] == str(top + 1)

    # every request is delivered again, a second later: nothing changes, although another version serves now
    before = S.scoring_results(spark, out).persist()
    failures = S.scoring_errors(spark, out).count()
    again = log.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 400 DAYS"))
    again.coalesce(1).write.parquet(os.path.join(reg_dir, "again"))
    for f in os.listdir(os.path.join(reg_dir, "again")):
        if f.endswith(".parquet"):
            os.symlink(os.path.join(reg_dir, "again", f), os.path.join(land, "zzz-again.parquet"))
    S.run_available(S.start_scoring(S.request_stream(spark, land, "*.parquet", 2), reg_path, out))
    after = S.scoring_results(spark, out)
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
    assert S.scoring_errors(spark, out).count() == failures


def test_models_stay_in_use_when_the_registry_cannot_be_read(spark, sf001, monkeypatch):
    _, paths = _split_log(spark, sf001, 3)
    land = _stage(paths, 3)
    folder = tempfile.mkdtemp(prefix="registry-")
    path = os.path.join(folder, "registry")
    spark.read.parquet(table_path(sf001, "model_registry")).write.parquet(path)
    found = S.serving_models

    def once(registry):  # the registry disappears behind the first read
        models = found(registry)
        rows = spark.createDataFrame(models.collect(), models.schema)
        if os.path.isdir(path):
            os.rename(path, path + "-gone")
        return rows

    monkeypatch.setattr(S, "serving_models", once)
    out = tempfile.mkdtemp(prefix="score-")
    S.run_available(S.start_scoring(S.request_stream(spark, land, "*.parquet", 1), path, out))
    assert len(os.listdir(os.path.join(out, "outcomes"))) == 3
    assert S.scoring_results(spark, out).select("request_id").distinct().count() > 0


def test_score_drift_equals_batch_over_batches_replays_and_late_rows(spark, tmp_path):
    """Made-up calls around midnight: retries arrive before the first row, in other micro-batches, and once more after a replay."""
    import datetime as dt
    import shutil

    from churnwatch.operators.psi import psi_by_key
    from churnwatch.streaming import score_drift as D

    model = [("m", "1", {"stage": "Production"}, dt.datetime(2024, 1, 1), "r", 0.0, [1.0] * 23)]
    spark.createDataFrame(model, "model_name string, version string, tags map<string,string>, created_at timestamp, run_id string, "
                          "intercept double, weights array<double>").write.parquet(str(tmp_path / "registry"))
    at = lambda day, second: dt.datetime(2024, 7, day) + dt.timedelta(seconds=second)
    calls = [[(i, at(1 + i % 3, 10 if i % 5 else 90_000)) for i in range(60)],
             [(i, at(1 + i % 3, -20 if i % 4 == 0 else 30)) for i in range(0, 60, 2)],  # some were received the day before
             [(i, at(1 + i % 3, -40)) for i in range(0, 60, 8)] + [(100 + i, at(4, i)) for i in range(20)]]
    value = lambda i: (i * 37 % 50) / 25 - 1
    for n, part in enumerate(calls):
        rows = [(i, "m", t, t, '{"features": [[' + ",".join([str(value(i))] + ["0"] * 22) + "]]}") for i, t in part]
        spark.createDataFrame(rows, S.SCORE_REQUEST_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"part{n}"))
    land, out = tmp_path / "landing here", str(tmp_path / "out")
    land.mkdir()

    def deliver(n):
        for f in (tmp_path / f"part{n}").glob("*.parquet"):
            shutil.copy(f, land / f"{n}.parquet")
        S.run_available(D.start_score_drift(S.request_stream(spark, str(land), "*.parquet", 1), str(tmp_path / "registry"), out, "m", "2024-07-02"))

    score = lambda i: 1 / (1 + 2.718281828459045 ** -value(i))
    base = spark.createDataFrame([(score(i),) for i in range(0, 50, 3)], "probability double")
    D.store_baseline(base, f"{out}/baseline")
    deliver(0)
    os.remove(f"{out}/checkpoint/commits/0")  # the stop came before the micro-batch was confirmed, so it runs again
    for f in os.listdir(f"{out}/checkpoint/commits"):
        if f.startswith(".0"):
            os.remove(f"{out}/checkpoint/commits/{f}")
    deliver(1)
    deliver(2)
    first = {}
    for i, t in sum(calls, []):
        first[i] = min(t, first.get(i, t))
    rows = [("k", "baseline", None, r.probability) for r in base.collect()]
    rows += [("k", "current", t.date(), score(i)) for i, t in first.items() if t.date() >= dt.date(2024, 7, 2)]
    want = psi_by_key(spark.createDataFrame(rows, "key string, side string, day date, value double"), ["key"], groups=["day"])
    want = {r.day: (r.n_current, round(r.psi, 9)) for r in want.collect()}
    assert {r.day: (r.n, round(r.psi, 9)) for r in D.daily_drift(spark, out).collect()} == want and len(want) > 2
    assert S.final_outcomes(spark, out).count() == len(first)
    assert {r.request_id: r.received_at for r in S.final_outcomes(spark, out).collect()} == first


def test_checked_body_matches_unpack(spark, sf001):
    log = spark.read.parquet(table_path(sf001, "score_requests")).dropDuplicates(["request_id"])
    valid = Q.check_bodies(log, Q.default_width()).where(F.col("_error").isNull()).count()
    unpacked = Q.unpack(log).where(F.col("error").isNull()).select("request_id").distinct().count()
    empty = log.where(F.col("body").rlike(r'^\{"features": ?\[\]\}$')).count()
    assert valid == unpacked + empty


def test_log_written_as_a_folder_is_streamed(spark, sf001):
    root = tempfile.mkdtemp(prefix="folder-log-")
    log = spark.read.parquet(table_path(sf001, "score_requests"))
    log.repartition(5).write.parquet(os.path.join(root, "score_requests.parquet"))
    out = tempfile.mkdtemp(prefix="dedup-folder-")
    S.run_available(S.start_request_dedup(S.request_stream(spark, root), out))
    got = spark.read.parquet(os.path.join(out, "sink"))
    assert got.count() == log.select("request_id").distinct().count()
