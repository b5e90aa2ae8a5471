"""End-to-end jobs: preparation, training, save and load, drift decisions, ingest and merge."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from churnwatch.plans import drift, extracts, features, model
from churnwatch.sources.tables import SUBSCRIBER_SCHEMA, read_declared, table_path


def test_prepare_features_writes_its_run_folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="prepare-")
    feats = features.prepare_features_into(spark, table_path(sf001, "subscribers"), out)
    assert {"features", "quarantine", "encoding", "slots"} <= set(os.listdir(out))
    splits = {r["split"]: r["count"] for r in feats.groupBy("split").count().collect()}
    assert set(splits) == {"train", "test"}
    width = spark.read.parquet(os.path.join(out, "slots")).count()
    assert feats.where(F.size("features") != width).count() == 0
    assert spark.read.parquet(os.path.join(out, "quarantine")).where(F.col("reason").isNull()).count() == 0


def test_saved_pipeline_scores_like_the_fitted_one(spark, sf001):
    out = model.model_save_load(spark, sf001)
    assert out.count() > 0 and out.where(~F.col("same")).count() == 0


def test_report_without_psi_reads_as_zero(spark):
    from churnwatch.sources.reports import read_psi, write_report

    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "r")
    write_report(spark.createDataFrame([("x",)], "other string"), path)
    assert read_psi(spark, path) == 0.0


def test_ingest_rerun_gives_the_same_table(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-")
    a = extracts.extract_ingest_into(spark, table_path(odd, "subscribers"), out).collect()
    b = extracts.extract_ingest_into(spark, table_path(odd, "subscribers"), out).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    assert len(a) == len({(r["customer_id"], r["snapshot_date"]) for r in a})
    q = extracts.quarantined(spark, out)
    assert q.where(F.col("reason").isNull()).count() == 0 and q.count() > 0


def test_corrected_records_leave_the_quarantine(spark, odd, tmp_path):
    """The only failing record of its month is delivered again, repaired; then a month's only valid one turns out wrong."""
    good = spark.read.parquet(table_path(odd, "subscribers")).where("monthly_charges is not null").withColumn("total_charges", F.lit("5")).dropna(
        subset=extracts.CATEGORICAL).orderBy("customer_id").limit(1).persist()
    later = lambda df: df.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))
    out = str(tmp_path / "out")
    for step, (rows, clean) in enumerate([(good.withColumn("total_charges", F.lit("--")), 0), (later(good), 1),
                                          (later(later(good)).withColumn("monthly_charges", F.lit(None).cast("double")), 0)]):
        rows.write.parquet(str(tmp_path / f"extract{step}"))
        assert extracts.extract_ingest_into(spark, str(tmp_path / f"extract{step}"), out).count() == clean
        assert extracts.quarantined(spark, out).count() == 1 - clean


def test_late_rows_are_merged_with_the_stored_month(spark, odd):
    raw = spark.read.parquet(table_path(odd, "subscribers"))
    base, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="ingest-")
    october = raw.where("snapshot_date = '2024-10-01'")
    late = october.orderBy("customer_id").limit(1).withColumn("customer_id", F.lit("late-row"))  # made up for the test
    october.write.parquet(os.path.join(base, "first"))
    raw.where("snapshot_date = '2024-11-01'").unionByName(late).write.parquet(os.path.join(base, "second"))
    read = lambda table: {(r["customer_id"], r["snapshot_date"]) for r in table(spark, out).collect()}
    extracts.extract_ingest_into(spark, os.path.join(base, "first"), out)
    clean, failed = read(extracts.clean_extracts), read(extracts.quarantined)
    extracts.extract_ingest_into(spark, os.path.join(base, "second"), out)
    assert clean < read(extracts.clean_extracts) and failed <= read(extracts.quarantined)
    assert "late-row" in {c for c, _ in read(extracts.clean_extracts) | read(extracts.quarantined)}


def test_merge_is_order_free_and_idempotent(spark, odd):
    raw = spark.read.parquet(table_path(odd, "subscribers"))
    empty = spark.createDataFrame([], extracts.CURRENT_STATE_SCHEMA)
    early, late = raw.where(F.col("snapshot_date") < "2024-07-01"), raw.where(F.col("snapshot_date") >= "2024-07-01")
    one = extracts.merge_current(empty, raw)
    two = extracts.merge_current(extracts.merge_current(empty, late), early)
    again = extracts.merge_current(one, late)
    def rows(df):
        return sorted(map(repr, extracts.current_view(df).collect()))

    assert rows(one) == rows(two) == rows(again)


def test_a_small_extract_leaves_other_buckets_alone(spark, odd, tmp_path):
    raw, state = spark.read.parquet(table_path(odd, "subscribers")), str(tmp_path / "state")
    early, late = raw.where("snapshot_date < '2024-07-01'"), raw.where("snapshot_date >= '2024-07-01'")
    one = late.where(F.col("customer_id") == late.agg(F.min("customer_id")).first()[0])
    for name, rows in (("early", early), ("one", one), ("late", late)):
        rows.write.parquet(str(tmp_path / name))
    files = lambda: {str(f) for f in (tmp_path / "state").rglob("part-*")}
    extracts.merge_extract_into(spark, str(tmp_path / "early"), state, buckets=16)
    before = files()
    extracts.merge_extract_into(spark, str(tmp_path / "one"), state)
    assert len(before) == 16 and len(before & files()) == 15 and len(files()) == 16
    merged = extracts.merge_extract_into(spark, str(tmp_path / "late"), state)
    whole = extracts.merge_current(spark.createDataFrame([], extracts.CURRENT_STATE_SCHEMA), raw)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, whole.select(*merged.columns).collect()))


def test_missing_declared_column_fails(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="partial-"), "s.parquet")
    spark.read.parquet(table_path(sf001, "subscribers")).drop("churn").limit(10).write.parquet(path)
    with pytest.raises(ValueError):
        read_declared(spark, path, SUBSCRIBER_SCHEMA)


def test_churn_training_counts_match_preparation(spark, sf001):
    run = model.churn_training_run(spark, sf001).first()
    feats = features.prepare_features(spark, sf001)
    assert run["n_train"] == feats.where(F.col("split") == "train").count()
    assert run["n_test"] == feats.where(F.col("split") == "test").count()


def test_csv_extract_round_trip(spark, odd):
    from churnwatch.sources.tables import read_extract_csv

    src = spark.read.parquet(table_path(odd, "subscribers"))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "extract")
    src.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).option("emptyValue", "").option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)
    back = read_extract_csv(spark, path)
    assert back.schema == SUBSCRIBER_SCHEMA
    cols = [c for c in src.columns if c != "total_charges"]
    assert back.select(cols).exceptAll(src.select(cols)).count() == 0
    assert src.select(cols).exceptAll(back.select(cols)).count() == 0
    spaces = back.where(F.col("total_charges") == " ").count()
    assert spaces == src.where(F.col("total_charges") == " ").count() and spaces > 0


def test_random_split_is_disjoint_and_whole(spark, sf001):
    from churnwatch.functions.split import random_split

    ids = spark.read.parquet(table_path(sf001, "subscribers")).select("customer_id").distinct()
    train, test = random_split(ids)
    assert train.count() + test.count() == ids.count()
    assert train.join(test, "customer_id").count() == 0


def test_reports_hold_when_one_key_has_a_third_of_the_rows(spark, odd):
    """A hot customer and a hot request id: results still equal the reference SQL."""
    from churnwatch.plans import serving
    from churnwatch.plans.reference_sql import reference_sql
    from tests.compare import assert_same, duck

    root = tempfile.mkdtemp(prefix="skewed-")
    for t in ("feature_rows", "model_registry", "stage_changes", "run_log", "request_customers"):
        os.symlink(table_path(odd, t), table_path(root, t))
    subs = spark.read.parquet(table_path(odd, "subscribers"))
    hot = subs.where(F.col("snapshot_date") == "2024-11-01").limit(1)
    n = subs.count() // 2
    # made-up repeats of one delivered row, so that it holds a third of the table
    copies = hot.withColumn("_c", F.explode(F.sequence(F.lit(1), F.lit(n)))).drop("_c")
    subs.unionByName(copies).write.parquet(table_path(root, "subscribers"))
    reqs = spark.read.parquet(table_path(odd, "score_requests"))
    one = reqs.limit(1)
    later = one.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 SECOND"))
    retries = later.withColumn("_c", F.explode(F.sequence(F.lit(1), F.lit(reqs.count() // 2)))).drop("_c")
    reqs.unionByName(retries).write.parquet(table_path(root, "score_requests"))
    con = duck(root)
    sql = reference_sql()
    for name, fn in [("extract_quality_report", extracts.extract_quality_report),
                     ("monthly_churn_counts", extracts.monthly_churn_counts),
                     ("quarantine_bad_rows", extracts.quarantine_bad_rows),
                     ("request_dedup", serving.request_dedup),
                     ("request_volume_by_window", serving.request_volume_by_window),
                     ("label_index", features.label_index)]:
        assert_same(fn(spark, root), con, sql[name])


def test_command_line_jobs(spark, sf001):
    from churnwatch.__main__ import run

    base = tempfile.mkdtemp(prefix="cli-")
    sub = table_path(sf001, "subscribers")
    fr = table_path(sf001, "feature_rows")
    got = run(spark, ["prepare", "--extract", sub, "--out", os.path.join(base, "prep")])
    assert got["train"] > 0 and got["test"] > 0
    got = run(spark, ["train", "--extract", sub, "--out", os.path.join(base, "train")])
    assert got["n_train"] > 0 and 0 < got["auc_roc"] <= 1
    got = run(spark, ["drift", "--baseline", fr, "--current", fr, "--out", os.path.join(base, "drift")])
    assert got["retrain"] is False
    got = run(spark, ["score", "--features", fr, "--registry", table_path(sf001, "model_registry"),
                      "--out", os.path.join(base, "scores")])
    assert spark.read.parquet(os.path.join(base, "scores")).count() > 0
    got = run(spark, ["merge", "--extract", sub, "--state", os.path.join(base, "state")])
    assert got["customers"] > 0


def test_csv_columns_are_matched_by_name_and_text_is_kept(spark, tmp_path):
    from pyspark.sql import types as T

    from churnwatch.sources.tables import read_extract_csv

    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType())])
    # made-up deliveries for the test
    (tmp_path / "a.csv").write_text('id,note\n1," x "\n2,"two\nlines, a ""quote"" and \\"\n3,\n')
    (tmp_path / "b.csv").write_text('extra,note,id\nz, ,4\n')
    got = {r["id"]: r["note"] for r in read_extract_csv(spark, str(tmp_path), schema).collect()}
    assert got == {1: " x ", 2: 'two\nlines, a "quote" and \\', 3: None, 4: " "}
    (tmp_path / "c.csv").write_text("id\n5\n")
    with pytest.raises(ValueError, match="c.csv lacks declared columns: note"):
        read_extract_csv(spark, str(tmp_path), schema)


def test_drifted_tables_are_written_without_sorting_all_cases(spark, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from churnwatch.operators.registry import ServingModel
    from churnwatch.plans.drift import simulate_drift_into

    day = dt.date(2024, 1, 1)
    given = [("a", day, 1.0, [0.0, 1.0]), ("a", day, 1.0, [0.0, 1.0]), (None, day, 0.0, [2.0, -3.0])]
    rows = spark.createDataFrame(given, "customer_id string, snapshot_date date, churn double, features array<double>")
    out, written, parquet = str(tmp_path / "drifted"), [], DataFrameWriter.parquet
    rows.write.parquet(f"{out}/slot=9/strength=9.0")  # of an earlier run

    def spy(writer, *args, **options):
        written.append(writer._df)
        return parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    result = simulate_drift_into(spark, rows, ServingModel("m", "1", 0.0, (1.0, 1.0)), out, (0, 1), (0.0, 0.5))
    assert result.count() == 4
    for table in written:  # what the writer adds for partition columns
        assert "Sort" not in table.sortWithinPartitions("slot", "strength")._jdf.queryExecution().optimizedPlan().toString()
    got = sorted((r["slot"], r["strength"], r["customer_id"] or "", r["snapshot_date"], r["churn"], r["features"]) for r in spark.read.parquet(out).collect())
    assert got == sorted((slot, d, c or "", s, y, [v + d * (i == slot) for i, v in enumerate(x)])
                         for slot in (0, 1) for d in (0.0, 0.5) for c, s, y, x in given)


def test_drift_of_a_slot_is_measured_without_rebuilding_vectors(spark, tmp_path, monkeypatch):
    from churnwatch.operators.registry import ServingModel

    compared, psi_by_key = [], drift.P.psi_by_key

    def spy(values, *args, **options):
        compared.append(values._jdf.queryExecution().optimizedPlan().toString())
        return psi_by_key(values, *args, **options)

    monkeypatch.setattr(drift.P, "psi_by_key", spy)
    rows = spark.createDataFrame([(1.0, [0.0, 1.0]), (0.0, [2.0, -3.0])], "churn double, features array<double>")
    got = drift.simulate_drift_into(spark, rows, ServingModel("m", "1", 0.0, (1.0, 1.0)), str(tmp_path / "drifted"), (1,), (0.0, 9.0)).collect()
    assert len(compared) == 1 and "transform(" not in compared[0]
    assert {r["strength"]: r["retrain"] for r in got} == {0.0: False, 9.0: True}
