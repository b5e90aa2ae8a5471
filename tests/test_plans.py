"""Physical plans: no Python in drift or scoring, filters and column pruning reach the scan."""

import pytest

from churnwatch.plans import drift, extracts, model, serving


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("query", [drift.feature_drift, drift.monthly_drift_trend, drift.psi_guarded,
                                   model.batch_score, model.logreg_predict, serving.request_error_rate,
                                   serving.unpack_requests])
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_drift_scan_prunes_columns_and_pushes_dates(spark, sf001):
    plan = _plan(drift.feature_drift(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<snapshot_date:date,features:array<double>>" in s for s in scans)
    assert all("PushedFilters: [Or(LessThan(snapshot_date,2024-07-01),EqualTo(snapshot_date,2024-12-01))" in s
               for s in scans)


def test_raw_column_drift_reads_only_its_columns(spark, sf001):
    plan = _plan(drift.raw_column_drift(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    for s in scans:
        schema = s.split("ReadSchema: ")[1]
        assert "gender" not in schema and "customer_id" not in schema


def test_as_of_join_keeps_the_request_side_unshuffled(spark, sf001):
    plan = _plan(serving.production_version_asof(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_extract_scan_uses_the_declared_schema(spark, sf001):
    df = extracts.extract_scan_query(spark, sf001)
    assert [f.name for f in df.schema.fields][:3] == ["customer_id", "snapshot_date", "gender"]
    assert "InferSchema" not in _plan(df)


@pytest.mark.parametrize("query", [serving.request_volume_by_window, serving.request_error_rate,
                                   extracts.late_rows_report])
def test_calendar_reports_ignore_the_session_time_zone(spark, sf001, query):
    from churnwatch.plans import runs

    def rows(q):
        return sorted(map(repr, q(spark, sf001).collect()))

    base = rows(query)
    base_psi = rows(runs.psi_history)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows(query) == base
        assert rows(runs.psi_history) == base_psi
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("query, unread", [
    (serving.production_version_asof, ["body", "ingested_at"]), (serving.request_volume_by_window, ["body", "ingested_at"]),
    (extracts.tenure_cohort_churn, ["gender", "contract", "total_charges"]), (extracts.contract_changes, ["gender", "tenure"])])
def test_reports_read_only_their_columns(spark, sf001, query, unread):
    scans = [line for line in _plan(query(spark, sf001)).splitlines() if "FileScan parquet" in line]
    assert scans and not any(f"{c}:" in s.split("ReadSchema: ")[1] for s in scans for c in unread)


def test_scoring_parses_each_body_in_one_step(spark, sf001):
    m = model.production_model(spark, sf001)
    scored = serving.scored_vectors(serving.first_receipt_rows(spark, sf001), m)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert sum("from_json" in step for step in plan.splitlines()) == 1, plan


def test_back_test_shuffles_scores_once_before_their_running_sums(spark, sf001, monkeypatch):
    frame, plans = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def spy(df, *args, **options):
        plans.append(_plan(df))
        return checkpoint(df, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", spy)
    model.version_backtest(spark, sf001)
    after_scoring = plans[0].split("MapInPandas")[0]
    assert len(plans) == 1 and after_scoring.count("Exchange") == 1, plans
