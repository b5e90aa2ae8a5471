"""Queries without reference SQL, checked against brute-force Python on the same rows."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwatch.plans import drift, extracts, features, model, serving
from churnwatch.sources.tables import table_path


def _first_receipts(spark, data_dir):
    rows = spark.read.parquet(table_path(data_dir, "score_requests")).collect()
    first = {}
    for r in rows:
        cur = first.get(r["request_id"])
        if cur is None or r["received_at"] < cur["received_at"]:
            first[r["request_id"]] = r
    return first


def _no_constants(name):
    raise ValueError(name)


def _vectors(body, width):
    """The feature rows of a valid body, or None when the body is invalid."""
    try:
        doc = json.loads(body, parse_constant=_no_constants)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("features"), list):
        return None
    out = []
    for row in doc["features"]:
        if not isinstance(row, list) or len(row) != width:
            return None
        if not all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in row):
            return None
        out.append([float(x) for x in row])
    return out


def _width(name):
    return 20 if name == "churn_lr_legacy" else 23


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unpack_requests_matches_python_json(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = {}
    for rid, r in _first_receipts(spark, data_dir).items():
        vecs = _vectors(r["body"], _width(r["model_name"]))
        want[rid] = None if vecs is None else vecs
    got = {}
    for r in serving.unpack_requests(spark, data_dir).collect():
        if r["error"] is not None:
            assert r["position"] is None and r["features"] is None
            got[r["request_id"]] = None
        else:
            got.setdefault(r["request_id"], []).append((r["position"], r["features"]))
    for rid, vecs in want.items():
        if vecs is None:
            assert got[rid] is None, rid
        elif not vecs:
            assert rid not in got, rid
        else:
            assert [f for _, f in sorted(got[rid])] == vecs, rid
    assert set(got) <= set(want)


def test_request_error_rate_matches_python_json(spark, sf001):
    want = {}
    for r in _first_receipts(spark, sf001).values():
        key = (r["model_name"], r["received_at"].date())
        n, bad = want.get(key, (0, 0))
        want[key] = (n + 1, bad + (_vectors(r["body"], _width(r["model_name"])) is None))
    got = {(r["model_name"], r["day"]): (r["n_requests"], r["n_invalid"])
           for r in serving.request_error_rate(spark, sf001).collect()}
    assert got == want


def _guarded_psi(base, cur, bins=10):
    base, cur = np.asarray(base), np.asarray(cur)
    lo, hi = base.min(), base.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    edges = [lo + i * (hi - lo) / bins for i in range(1, bins)]
    def shares(v):
        b = sum((v >= e).astype(int) for e in edges)
        return np.maximum(np.bincount(b, minlength=bins) / len(v), 1e-4)
    s, c = shares(base), shares(cur)
    return float(np.sum((s - c) * np.log(s / c)))


def test_score_drift_matches_numpy(spark, sf001):
    m = model.production_model(spark, sf001)
    w, b = np.array(m.weights), m.intercept
    base, cur = [], []
    for r in _first_receipts(spark, sf001).values():
        if r["model_name"] != "churn_log_reg":
            continue
        vecs = _vectors(r["body"], 23)
        for x in vecs or []:
            p = 1.0 / (1.0 + math.exp(-(b + float(np.dot(x, w)))))
            d = r["received_at"].date()
            if d.isoformat() < "2024-07-01":
                base.append(p)
            elif d.year == 2024 and d.month == 12:
                cur.append(p)
    got = serving.score_drift(spark, sf001).first()
    assert got["n_baseline"] == len(base) and got["n_current"] == len(cur)
    assert got["psi"] == pytest.approx(_guarded_psi(base, cur), rel=1e-9)
    by_model = serving.score_drift_by_model(spark, sf001).where(F.col("model_name") == "churn_log_reg").first()
    assert by_model["psi"] == pytest.approx(got["psi"], rel=1e-9)


def _rank_ok(values, q, got, tol):
    v = np.sort(np.asarray(values))
    n = len(v)
    lo = np.searchsorted(v, got, side="left")
    hi = np.searchsorted(v, got, side="right")
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_ingest_lag_quantiles_rank_error(spark, sf001):
    log = spark.read.parquet(table_path(sf001, "score_requests")).collect()
    lags = {}
    for r in log:
        lags.setdefault(r["model_name"], []).append((r["ingested_at"] - r["received_at"]).total_seconds())
    for r in serving.ingest_lag_quantiles(spark, sf001).collect():
        v = lags[r["model_name"]]
        assert r["n"] == len(v)
        for q, c in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(v, q, r[c], 0.01), (r["model_name"], c)


def test_slot_quantiles_rank_error(spark, sf001):
    fr = spark.read.parquet(table_path(sf001, "feature_rows")).where(F.col("features").isNotNull()).collect()
    vals = {}
    for r in fr:
        for s in (20, 21, 22):
            x = r["features"][s]
            if x is not None and not math.isnan(x):
                vals.setdefault((r["snapshot_date"], s), []).append(x)
    for r in drift.slot_quantiles_approx(spark, sf001).collect():
        v = vals[(r["snapshot_date"], r["slot"])]
        assert r["n"] == len(v)
        for i in range(1, 10):
            assert _rank_ok(v, i / 10, r[f"q{i * 10}"], 0.001)


def test_distinct_customers_within_five_percent(spark, odd):
    raw = spark.read.parquet(table_path(odd, "subscribers")).collect()
    per = {}
    for r in raw:
        per.setdefault(r["snapshot_date"], set()).add(r["customer_id"])
    per[None] = {r["customer_id"] for r in raw}
    for r in extracts.distinct_customers_approx(spark, odd).collect():
        exact = len(per[r["snapshot_date"]])
        assert abs(r["n_customers"] - exact) <= 0.05 * exact


def test_binned_roc_close_to_exact(spark, sf001):
    exact = model.roc_auc(spark, sf001).first()
    binned = model.roc_auc_binned(spark, sf001).first()
    assert (binned["n_pos"], binned["n_neg"]) == (exact["n_pos"], exact["n_neg"])
    assert abs(binned["auc_roc"] - exact["auc_roc"]) <= 0.002


def test_assembled_features_follow_the_fitted_state(spark, sf001):
    slots = features.fit_on_train(spark, sf001).orderBy("slot").collect()
    index = {(r["column"], r["level"]): r["index"] for r in features.category_index(spark, sf001).collect()}
    k = {}
    for (c, _), i in index.items():
        k[c] = max(k.get(c, 0), int(i) + 1)
    rec = {(r["customer_id"], r["snapshot_date"]): r for r in
           features.encodable_records(spark.read.parquet(table_path(sf001, "subscribers"))).collect()}
    got = features.assemble_features(spark, sf001).collect()
    assert len(got) == len(rec)
    for g in got[:400]:
        r = rec[(g["customer_id"], g["snapshot_date"])]
        want = []
        for s in slots:
            if s["level"] is not None:
                want.append(1.0 if r[s["source"]] == s["level"] else 0.0)
            elif s["mean"] is None:
                want.append(index.get((s["source"], r[s["source"]]), float(k[s["source"]])))
            else:
                x = float(r[s["source"]])
                want.append(0.0 if not s["std"] else (x - s["mean"]) / s["std"])
        assert g["features"] == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_prepared_rows_agree_with_assembled_features(spark, sf001):
    prep = {r["customer_id"]: r for r in features.prepare_features(spark, sf001).collect()}
    asm = {r["customer_id"]: r["features"] for r in features.assemble_features(spark, sf001)
           .where(F.col("snapshot_date") == "2024-11-01").collect()}
    labels = {r["level"]: r["index"] for r in features.label_index(spark, sf001).collect()}
    assert set(prep) <= set(asm)
    for cid, r in prep.items():
        assert r["features"] == pytest.approx(asm[cid], rel=1e-12, abs=1e-12)
        assert r["label"] in labels.values()


def test_ingest_splits_latest_records(spark, odd):
    out = extracts.extract_ingest(spark, odd)
    q = extracts.quarantine_bad_rows(spark, odd)
    latest = spark.read.parquet(table_path(odd, "subscribers")).select("customer_id", "snapshot_date").distinct()
    assert out.count() + q.count() == latest.count()
    levels = extracts.CANONICAL_LEVELS
    for c in ("contract", "payment_method", "internet_service"):
        assert {r[0] for r in out.select(c).distinct().collect()} <= set(levels[c])


def test_equal_frequency_psi_matches_numpy(spark, sf001):
    fr = spark.read.parquet(table_path(sf001, "feature_rows")).where(F.col("features").isNotNull()).collect()
    base, cur = {}, {}
    for r in fr:
        d = r["snapshot_date"].isoformat()
        side = base if d < "2024-07-01" else cur if d == "2024-12-01" else None
        if side is None:
            continue
        for s, x in enumerate(r["features"]):
            if x is not None and math.isfinite(x):
                side.setdefault(s, []).append(x)
    got = {r["slot"]: r for r in drift.slot_psi_equal_frequency(spark, sf001).collect()}
    assert set(got) == set(base)
    for s, b in base.items():
        v = np.sort(np.asarray(b))
        edges = sorted(set(float(v[max(int(math.ceil(q / 10 * len(v))) - 1, 0)]) for q in range(1, 10)))
        def shares(vals):
            vals = np.asarray(vals)
            bins = sum((vals >= e).astype(int) for e in edges)
            return np.maximum(np.bincount(bins, minlength=10) / len(vals), 1e-4)
        sb, sc = shares(b), shares(cur[s])
        want = float(np.sum((sb - sc) * np.log(sb / sc)))
        assert got[s]["n_bins"] == len(edges) + 1
        assert got[s]["psi"] == pytest.approx(want, rel=1e-9, abs=1e-12), s
