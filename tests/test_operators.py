"""Hand-sized cases for the column helpers and operators."""

import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnwatch.functions.scoring import predicted_class
from churnwatch.functions.split import is_test, split_bucket
from churnwatch.functions.text import parse_number
from churnwatch.operators import psi as P
from churnwatch.operators import registry as R
from churnwatch.operators import requests as Q


def test_parse_number(spark):
    vals = ["12.5", " 7 ", " ", "", "abc", None, "NaN", "1e3", "1,234.50", "N/A", "--", "Infinity", "inf", "1.5d"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, s string")
    got = [r["v"] for r in df.select("i", parse_number("s").alias("v")).orderBy("i").collect()]
    assert got[:2] == [12.5, 7.0]
    assert got[2:6] == [None] * 4
    assert math.isnan(got[6]) and got[7] == 1000.0
    assert got[8:11] == [None] * 3
    assert got[11] == float("inf")
    assert got[12] is None and got[13] is None


def test_half_probability_is_class_zero(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,)], "p double")
    assert [r[0] for r in df.select(predicted_class(F.col("p"))).collect()] == [0.0, 1.0]


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1.0]
    neg = [s for s, y in pairs if y != 1.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


PSI_CASES = [
    ([0, 1, 2, 3], [0, 1, 2, 3], 2, 0.0, 0.0),
    ([0, 1, 2, 3], [0, 1, 1, 3], 2, 0.274653, 0.274653),
    ([0, 1, 2, 3], [0, 3, 99], 2, 0.0, 0.115525),
    ([0, 1, 2, 3], [0, 1], 2, float("inf"), 4.604318),
    ([0, 1, 2, 3], [99], 2, float("nan"), 4.604318),
    ([0, 3], [0, 3], 3, float("nan"), 0.0),
    ([3, 3], [3], 2, float("nan"), 0.0),
]


@pytest.mark.parametrize("base, cur, bins, raw, guarded", PSI_CASES)
def test_psi_forms(spark, base, cur, bins, raw, guarded):
    rows = [("k", "baseline", float(v)) for v in base] + [("k", "current", float(v)) for v in cur]
    df = spark.createDataFrame(rows, "key string, side string, value double")
    got_raw = P.psi_by_key(df, ["key"], "raw", bins).first()["psi"]
    got_guarded = P.psi_by_key(df, ["key"], "guarded", bins).first()["psi"]
    if math.isnan(raw):
        assert math.isnan(got_raw)
    else:
        assert got_raw == pytest.approx(raw, abs=1e-6)
    assert got_guarded == pytest.approx(guarded, abs=1e-6)


def test_psi_skips_nulls_and_non_finite(spark):
    rows = [("k", "baseline", v) for v in (0.0, 1.0, 2.0, 3.0, None, float("nan"), float("inf"))]
    rows += [("k", "current", v) for v in (0.0, 1.0, 2.0, 3.0, None)]
    df = spark.createDataFrame(rows, "key string, side string, value double")
    r = P.psi_by_key(df, ["key"], "guarded", 2).first()
    assert r["psi"] == pytest.approx(0.0) and r["n_baseline"] == 4 and r["n_current"] == 4


def test_retrain_decision(spark):
    df = spark.createDataFrame([(0.2,), (0.2001,), (float("inf"),), (float("nan"),), (None,)], "psi double")
    assert [r[0] for r in df.select(P.retrain_decision(F.col("psi"))).collect()] == [False, True, True, False, False]


def _registry(spark, rows):
    return spark.createDataFrame(
        rows, "model_name string, version string, tags map<string,string>, created_at timestamp, run_id string, "
              "intercept double, weights array<double>")


def test_production_version_numeric_order_and_rollback(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    rows = [("m", "9", {"stage": "Production"}, t, "r9", 0.0, [1.0]),
            ("m", "10", {"stage": "Production"}, t, "r10", 0.0, [1.0]),
            ("m", "11", {}, t, "r11", 0.0, [1.0]),
            ("m", "12", {"stage": "production"}, t, "r12", 0.0, [1.0])]
    assert R.serving_model(_registry(spark, rows), "m").version == "10"
    rows[1] = ("m", "10", {}, t, "r10", 0.0, [1.0])
    assert R.serving_model(_registry(spark, rows), "m").version == "9"
    with pytest.raises(R.NoServingModel):
        R.serving_model(_registry(spark, rows[2:]), "m")
    with pytest.raises(R.NoServingModel):
        R.serving_model(_registry(spark, [("m", "1", {"stage": "Production"}, t, "r", 0.0, None)]), "m")


def test_timeline_rollback_gives_two_intervals(spark):
    import datetime as dt
    d = [dt.datetime(2024, 1, i) for i in range(1, 6)]
    rows = [("m", "1", "Production", d[0]), ("m", "2", "Production", d[1]), ("m", "2", "Production", d[1]),
            ("m", "2", None, d[2]), ("m", "2", "Production", d[3]), ("m", "1", "Archived", d[4])]
    sc = spark.createDataFrame(rows, "model_name string, version string, stage string, changed_at timestamp")
    got = [(r["version"], r["valid_from"], r["valid_to"]) for r in R.serving_timeline(sc).orderBy("valid_from").collect()]
    assert got == [("1", d[0], d[1]), ("2", d[1], d[2]), ("1", d[2], d[3]), ("2", d[3], None)]


def test_unpack_requests_width_one(spark):
    # made-up request bodies for the test
    bodies = ['{"features":[[0],[1.0]]}', '{"features":[[null]]}', '{"features":[["a"]]}',
              '{"features":[[1],[1,2]]}', "{}", "oops", '{"features":[]}', '{"features": [[ 2e1 ]], "x": 1}',
              '{"features":[[true]]}', '[[1]]', '{"features":[[1]]']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id bigint, body string")
    got = Q.unpack(df, F.lit(1)).orderBy("request_id", "position").collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r["request_id"], []).append(r)
    assert [(r["position"], r["features"], r["error"]) for r in by_id[0]] == [(0, [0.0], None), (1, [1.0], None)]
    for i in (1, 2, 3, 4, 5, 8, 9, 10):
        assert len(by_id[i]) == 1 and by_id[i][0]["error"] is not None and by_id[i][0]["position"] is None
    assert 6 not in by_id
    assert by_id[7][0]["features"] == [20.0]


def test_split_is_stable_and_partition_free(spark):
    ids = [f"{i:04d}-ABCDE" for i in range(2000)]
    df = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    a = {r[0]: r[1] for r in df.select("customer_id", is_test("customer_id")).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).orderBy(F.rand(3)).select("customer_id", is_test("customer_id")).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.26 < share < 0.34
    h = spark.createDataFrame([("0427-KQZPD",)], "customer_id string").select(split_bucket("customer_id")).first()[0]
    import hashlib
    assert h == int(hashlib.md5(b"42:0427-KQZPD").hexdigest()[:8], 16) % 10000


def test_histogram_on_given_edges_matches_numpy(spark):
    import numpy as np

    vals = [0.0, 0.5, 1.0, 2.0, 2.5, 3.0, -1.0, 9.0, float("nan"), None]
    edges = [0.0, 1.0, 2.5, 3.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r["n"] for r in P.histogram_on_given_edges(df, "x", edges).orderBy("bin").collect()]
    finite = [v for v in vals if v is not None and not math.isnan(v)]
    want = np.histogram(finite, bins=edges)[0].tolist()
    assert got == want


def test_truncated_and_broken_bodies_are_invalid(spark):
    # made-up broken request bodies for the test
    bodies = ['{"features": [[1]], "x": tru', '{"features": [[1]], "x": "a', '{"features": [[1]]} trailing',
              '{"features": [[1e400]]}', '{"features": [[-0.5, 2E3]]}', '  {"features":[[1]]}  ']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id bigint, body string")
    got = {r["request_id"]: r["error"] for r in Q.unpack(df, F.lit(2)).collect()}
    assert got[0] is not None and got[1] is not None and got[2] is not None
    assert got[4] is None
    ones = {r["request_id"]: r["error"] for r in Q.unpack(df, F.lit(1)).collect()}
    assert ones[5] is None


_values = st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=_values, cur=_values)
def test_guarded_psi_properties(spark, base, cur):
    rows = [("k", "baseline", v) for v in base] + [("k", "current", v) for v in cur]
    df = spark.createDataFrame(rows, "key string, side string, value double")
    psi = P.psi_by_key(df, ["key"], "guarded").first()["psi"]
    assert psi >= -1e-12
    same = [("k", "baseline", v) for v in base] + [("k", "current", v) for v in base]
    self_psi = P.psi_by_key(spark.createDataFrame(same, "key string, side string, value double"), ["key"],
                            "guarded").first()["psi"]
    assert abs(self_psi) < 1e-12


def test_histogram_on_given_edges_per_group_keeps_empty_bins(spark):
    rows = [("a", 0.5), ("a", 2.0), ("b", 2.9), ("b", 3.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["bin"]): r["n"] for r in P.histogram_on_given_edges(df, "x", [0.0, 1.0, 2.5, 3.0], ["g"]).collect()}
    assert got == {("a", 0): 1, ("a", 1): 1, ("a", 2): 0, ("b", 0): 0, ("b", 1): 0, ("b", 2): 2}
    with pytest.raises(ValueError):
        P.histogram_on_given_edges(df, "x", [1.0, 1.0])


def test_round_edges_stay_exact(spark):
    from churnwatch.operators import psi

    rows = [("baseline", 9.55), ("baseline", 108.8), ("baseline", 69.1)]
    df = spark.createDataFrame(rows, "side string, value double").withColumn("slot", F.lit(0))
    assert {r["value"]: r["bin"] for r in psi.binned(df, ["slot"]).collect()}[69.1] == 6


def test_bodies_must_be_one_json_object(spark):
    from churnwatch.operators.requests import check_bodies

    bad = ["{'features': [[1]]}", '{"features": [[1]]} {}', '{"features": [[1]]} x}', '[{"features": [[1]]}]', ""]
    good = ['{"features": [[1]]}', '\n\t{"features": [[1]]}\n', '{ "features" : [ [ 1 ] ] }']
    df = spark.createDataFrame([(b, b in good) for b in bad + good], "body string, good boolean")
    assert all(r["_error"] is None if r["good"] else r["_error"] for r in check_bodies(df, F.lit(1)).collect())


def test_white_space_around_numbers(spark):
    from churnwatch.functions.text import is_blank, parse_number

    df = spark.createDataFrame([("\t12.5",), ("12.5\n",), (" 12.5 ",), ("\t\n",)], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [12.5, 12.5, 12.5, None]
    assert [r[0] for r in df.select(is_blank("t")).collect()] == [False, False, False, True]


def test_only_valid_vectors_of_the_model_are_scored(spark):
    from churnwatch.plans.serving import scored_vectors

    # made-up request bodies for the test
    rows = [(1, "m", '{"features": [[0], [1]]}'), (1, "m", '{"features": [[2]]}'), (2, "m", None), (3, "m", '{"features": []}'),
            (4, "m", '{"features": [[1], null]}'), (5, "m", '{"features": [[1, 2]]}'), (6, "M", '{"features": [[1]]}'),
            (7, None, '{"features": [[1]]}'), (None, "m", '{"features": [[3]]}'), (8, "m", "")]
    df = spark.createDataFrame(rows, "request_id bigint, model_name string, body string").withColumn("received_at", F.lit(None).cast("timestamp"))
    got = scored_vectors(df, R.ServingModel("m", "1", 0.0, (1.0,))).collect()
    assert sorted((r["request_id"] or 0, r["x"]) for r in got) == [(0, [3.0]), (1, [0.0]), (1, [1.0]), (1, [2.0])]
    assert all(r["p"] == pytest.approx(1 / (1 + math.exp(-r["x"][0]))) for r in got)
