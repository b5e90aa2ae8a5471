"""Reference SQL (DuckDB dialect) stating what the report queries return.

Each constant is a self-contained query over views named after the input
tables.  The test suite runs it in DuckDB over the same Parquet files and
compares the result with the Spark query of the same name.  The SQL is written
for clarity, not speed: it is a statement of the result, not the plan.
"""

from __future__ import annotations

from churnwatch.functions.text import NUMBER_PATTERN
from churnwatch.operators.records import CANONICAL_LEVELS, CATEGORICAL

# -- shared fragments ------------------------------------------------------------


def _parse(col: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({col}), '{NUMBER_PATTERN}') THEN TRY_CAST(trim({col}) AS DOUBLE) END)"


def _norm(col: str) -> str:
    return f"lower(trim(CAST({col} AS VARCHAR)))"


def _is_test(col: str = "customer_id") -> str:
    return f"(CAST(('0x' || substr(md5('42:' || {col}), 1, 8)) AS BIGINT) % 10000 < 3000)"


LATEST = (
    "SELECT * FROM subscribers QUALIFY row_number() OVER "
    "(PARTITION BY customer_id, snapshot_date ORDER BY loaded_at DESC) = 1"
)

_ANY_NULL_CATEGORY = " OR ".join(f"{c} IS NULL" for c in CATEGORICAL)
_ALL_CATEGORIES = " AND ".join(f"{c} IS NOT NULL" for c in CATEGORICAL)


def _canonical_exact(c: str) -> str:
    levels = ", ".join("'" + v + "'" for v in CANONICAL_LEVELS[c])
    return f"CAST({c} AS VARCHAR) IN ({levels})"


def _canonical_loose(c: str) -> str:
    levels = ", ".join("'" + v.lower() + "'" for v in CANONICAL_LEVELS[c])
    return f"{_norm(c)} IN ({levels})"


KEPT = f"""
SELECT *, {_parse('total_charges')} AS total FROM ({LATEST})
WHERE snapshot_date = DATE '2024-11-01' AND churn IS NOT NULL AND monthly_charges IS NOT NULL
  AND NOT isnan(monthly_charges) AND {_ALL_CATEGORIES}
  AND {_parse('total_charges')} IS NOT NULL AND NOT isnan({_parse('total_charges')})
"""

_LONG_CATS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_norm(c)} AS level FROM train" for c in CATEGORICAL
)

CATEGORY_INDEX = f"""
WITH kept AS ({KEPT}), train AS (SELECT * FROM kept WHERE NOT {_is_test()}),
long AS ({_LONG_CATS}),
counts AS (SELECT column_name, level, count(*) AS n FROM long GROUP BY ALL)
SELECT column_name AS "column", level, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) - 1 AS DOUBLE) AS "index"
FROM counts
"""

# -- extracts ------------------------------------------------------------------------

EXTRACT_SCAN_SQL = "SELECT * FROM subscribers"

TOTAL_CHARGES_CAST_SQL = f"""
SELECT total_charges, {_parse('total_charges')} AS value, count(*) AS n FROM subscribers GROUP BY total_charges
"""

DROP_MISSING_TOTALS_SQL = f"""
SELECT snapshot_date, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT (t IS NULL OR isnan(t))) AS n_kept,
       count(*) FILTER (WHERE t IS NULL OR isnan(t)) AS n_dropped
FROM (SELECT snapshot_date, {_parse('total_charges')} AS t FROM subscribers) GROUP BY snapshot_date
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT customer_id, CASE WHEN {_is_test()} THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT customer_id FROM subscribers)
"""

_BAD_CATEGORY = " OR ".join(f"{c} IS NULL OR NOT ({_canonical_exact(c)})" for c in CATEGORICAL)

EXTRACT_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM subscribers GROUP BY ALL),
corr AS (SELECT snapshot_date, count(*) FILTER (WHERE loads > 1) AS n_corrected
         FROM (SELECT snapshot_date, customer_id, count(DISTINCT loaded_at) AS loads FROM d GROUP BY ALL)
         GROUP BY snapshot_date),
per AS (
  SELECT snapshot_date, sum(copies) AS n_rows, sum(copies) - count(*) AS n_repeats,
         sum(CASE WHEN total_charges IS NULL OR trim(total_charges) = '' THEN copies ELSE 0 END) AS n_blank_total,
         sum(CASE WHEN NOT (total_charges IS NULL OR trim(total_charges) = '') AND {_parse('total_charges')} IS NULL
                  THEN copies ELSE 0 END) AS n_bad_total,
         sum(CASE WHEN monthly_charges IS NULL THEN copies ELSE 0 END) AS n_null_monthly,
         sum(CASE WHEN {_BAD_CATEGORY} THEN copies ELSE 0 END) AS n_bad_category
  FROM d GROUP BY snapshot_date)
SELECT per.snapshot_date, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_repeats AS BIGINT) AS n_repeats,
       CAST(coalesce(n_corrected, 0) AS BIGINT) AS n_corrected, CAST(n_blank_total AS BIGINT) AS n_blank_total,
       CAST(n_bad_total AS BIGINT) AS n_bad_total, CAST(n_null_monthly AS BIGINT) AS n_null_monthly,
       CAST(n_bad_category AS BIGINT) AS n_bad_category
FROM per LEFT JOIN corr USING (snapshot_date)
"""

_UNKNOWN = " OR ".join(f"({c} IS NOT NULL AND NOT ({_canonical_loose(c)}))" for c in CATEGORICAL)

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT customer_id, snapshot_date, loaded_at, reason FROM (
  SELECT *, CASE WHEN {_ANY_NULL_CATEGORY} THEN 'null_category'
                 WHEN {_UNKNOWN} THEN 'unknown_category'
                 WHEN monthly_charges IS NULL THEN 'null_monthly'
                 WHEN NOT (total_charges IS NULL OR trim(total_charges) = '') AND {_parse('total_charges')} IS NULL
                   THEN 'bad_total' END AS reason
  FROM ({LATEST})) WHERE reason IS NOT NULL
"""

LATE_ROWS_REPORT_SQL = """
SELECT snapshot_date, count(*) AS n_rows, count(*) FILTER (WHERE delay > 10) AS n_late, max(delay) AS max_delay_days
FROM (SELECT snapshot_date,
             (epoch_us(loaded_at) - epoch_us(CAST(date_trunc('month', snapshot_date) + INTERVAL 1 MONTH AS TIMESTAMP)))
               / 86400000000.0 AS delay
      FROM subscribers) GROUP BY snapshot_date
"""

_LONG_REC_CATS = " UNION ALL ".join(
    f"SELECT snapshot_date, '{c}' AS column_name, {_norm(c)} AS level FROM rec" for c in CATEGORICAL
)

CATEGORY_FREQUENCIES_SQL = f"""
WITH rec AS ({LATEST}), long AS ({_LONG_REC_CATS}),
c AS (SELECT snapshot_date, column_name, level, count(*) AS n FROM long GROUP BY ALL)
SELECT snapshot_date, column_name AS "column", level, n,
       n / sum(n) OVER (PARTITION BY snapshot_date, column_name) AS share FROM c
"""

NUMERIC_SUMMARY_SQL = f"""
WITH rec AS (SELECT *, {_parse('total_charges')} AS total FROM ({LATEST})),
long AS (
  SELECT snapshot_date, 'tenure' AS column_name, CAST(tenure AS DOUBLE) AS x FROM rec
  UNION ALL SELECT snapshot_date, 'monthly_charges', monthly_charges FROM rec
  UNION ALL SELECT snapshot_date, 'total', total FROM rec),
v AS (SELECT snapshot_date, column_name, CASE WHEN isnan(x) THEN NULL ELSE x END AS x FROM long)
SELECT snapshot_date, column_name AS "column", count(x) AS n, count(*) - count(x) AS n_missing,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max
FROM v GROUP BY ALL
"""

CHURN_RATE_BY_SEGMENT_SQL = f"""
SELECT {_norm('contract')} AS contract, {_norm('internet_service')} AS internet_service,
       {_norm('payment_method')} AS payment_method, count(*) AS n,
       count(*) FILTER (WHERE {_norm('churn')} = 'yes') AS n_churn,
       count(*) FILTER (WHERE {_norm('churn')} = 'yes') / count(*) AS churn_rate
FROM ({LATEST}) WHERE churn IS NOT NULL GROUP BY ALL
"""

TENURE_COHORT_CHURN_SQL = f"""
SELECT snapshot_date, CAST(least(floor(tenure / 12), 6) AS INTEGER) AS band, count(*) AS n,
       count(*) FILTER (WHERE {_norm('churn')} = 'yes') AS n_churn,
       count(*) FILTER (WHERE {_norm('churn')} = 'yes') / count(*) AS churn_rate
FROM ({LATEST}) WHERE churn IS NOT NULL AND tenure IS NOT NULL GROUP BY ALL
"""

MONTHLY_CHURN_COUNTS_SQL = f"""
WITH rec AS (SELECT *, min(snapshot_date) OVER (PARTITION BY customer_id) AS first_snapshot FROM ({LATEST}))
SELECT snapshot_date, count(*) AS n_customers,
       count(*) FILTER (WHERE snapshot_date = first_snapshot) AS n_new,
       count(*) FILTER (WHERE {_norm('churn')} = 'yes') AS n_churned,
       CASE WHEN count(churn) > 0 THEN count(*) FILTER (WHERE {_norm('churn')} = 'yes') / count(*) END AS churn_rate
FROM rec GROUP BY snapshot_date
"""

CONTRACT_CHANGES_SQL = f"""
WITH rec AS (SELECT customer_id, snapshot_date, {_norm('contract')} AS c FROM ({LATEST}) WHERE contract IS NOT NULL),
l AS (SELECT *, lag(c) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS from_contract FROM rec)
SELECT customer_id, snapshot_date, from_contract, c AS to_contract FROM l
WHERE from_contract IS NOT NULL AND from_contract <> c
"""

SUBSCRIBER_CURRENT_MERGE_SQL = f"""
WITH rec AS ({LATEST}),
agg AS (SELECT customer_id, min(snapshot_date) AS first_snapshot, count(DISTINCT snapshot_date) AS n_extracts
        FROM rec GROUP BY customer_id),
cur AS (SELECT * FROM rec QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1)
SELECT cur.customer_id, snapshot_date, loaded_at, tenure, contract, monthly_charges,
       CASE WHEN {_norm('churn')} = 'yes' THEN 'churned' ELSE 'active' END AS status,
       first_snapshot, CAST(n_extracts AS INTEGER) AS n_extracts
FROM cur JOIN agg USING (customer_id)
"""

# -- encoding state ------------------------------------------------------------------------

LABEL_INDEX_SQL = f"""
WITH kept AS ({KEPT}), c AS (SELECT {_norm('churn')} AS level, count(*) AS n FROM kept GROUP BY ALL)
SELECT level, n, CAST(row_number() OVER (ORDER BY n DESC, level) - 1 AS DOUBLE) AS "index" FROM c
"""

CATEGORY_INDEX_SQL = CATEGORY_INDEX

ONE_HOT_ENCODE_SQL = f"""
WITH ix AS ({CATEGORY_INDEX}),
k AS (SELECT *, count(*) OVER (PARTITION BY "column") AS k FROM ix
      WHERE "column" IN ('payment_method', 'contract', 'internet_service'))
SELECT "column", level, "index",
       CASE WHEN k > 1 THEN list_transform(range(k - 1), lambda i: CASE WHEN i = "index" THEN 1.0 ELSE 0.0 END)
            ELSE CAST([] AS DOUBLE[]) END AS one_hot
FROM k
"""

STANDARD_SCALE_SQL = f"""
WITH kept AS ({KEPT}), train AS (SELECT * FROM kept WHERE NOT {_is_test()})
SELECT 'tenure' AS "column", avg(CAST(tenure AS DOUBLE)) AS mean, stddev_samp(CAST(tenure AS DOUBLE)) AS std FROM train
UNION ALL SELECT 'monthly_charges', avg(monthly_charges), stddev_samp(monthly_charges) FROM train
UNION ALL SELECT 'total', avg(total), stddev_samp(total) FROM train
"""

ASSEMBLE_NUMERIC_SQL = f"""
SELECT customer_id, [CAST(tenure AS DOUBLE), monthly_charges, total] AS numeric FROM ({KEPT})
"""

# -- feature rows ---------------------------------------------------------------------------

EXPLODE_FEATURES_SQL = """
SELECT customer_id, snapshot_date, CAST(s - 1 AS INTEGER) AS slot, features[s] AS value
FROM (SELECT customer_id, snapshot_date, features, unnest(generate_series(1, len(features))) AS s
      FROM feature_rows WHERE features IS NOT NULL)
"""

EXAMPLE_ROWS_SQL = f"""
SELECT customer_id, snapshot_date, features FROM feature_rows
WHERE churn IS NOT NULL AND features IS NOT NULL AND NOT {_is_test()}
ORDER BY customer_id, snapshot_date, features LIMIT 5
"""

# -- drift ------------------------------------------------------------------------------


def _bin(value: str, lo: str, span: str) -> str:
    return "(" + " + ".join(f"CAST({value} >= {lo} + {i}.0 * {span} / 10.0 AS INTEGER)" for i in range(1, 10)) + ")"


def _ranges(values: str, keys: str) -> str:
    """Per-key lo/hi/span over baseline finite values of a CTE ``values(keys, side, value)``."""
    return f"""
    SELECT {keys}, CASE WHEN vmin = vmax THEN vmin - 0.5 ELSE vmin END AS lo,
           CASE WHEN vmin = vmax THEN vmax + 0.5 ELSE vmax END AS hi,
           (CASE WHEN vmin = vmax THEN vmax + 0.5 ELSE vmax END - CASE WHEN vmin = vmax THEN vmin - 0.5 ELSE vmin END) AS span
    FROM (SELECT {keys}, min(value) AS vmin, max(value) AS vmax FROM {values}
          WHERE side = 'baseline' AND isfinite(value) GROUP BY {keys})
    """


def _hist(values: str, keys: str, join_keys: str) -> str:
    """``(keys, side, bin, n_all, n_in)`` with every bin of both sides."""
    return f"""
    WITH r AS ({_ranges(values, keys)}),
    b AS (SELECT v.*, {_bin('v.value', 'r.lo', 'r.span')} AS bin, (v.value >= r.lo AND v.value <= r.hi) AS in_range
          FROM {values} v JOIN r USING ({join_keys}) WHERE isfinite(v.value)),
    c AS (SELECT {keys}, side, bin, count(*) AS n_all, count(*) FILTER (WHERE in_range) AS n_in FROM b GROUP BY ALL),
    g AS (SELECT r.*, s.side, CAST(i AS INTEGER) AS bin, r.lo + i * r.span / 10.0 AS bin_lo,
                 CASE WHEN i = 9 THEN r.hi ELSE r.lo + (i + 1) * r.span / 10.0 END AS bin_hi
          FROM r, (VALUES ('baseline'), ('current')) s(side), range(10) t(i))
    SELECT g.*, coalesce(c.n_all, 0) AS n_all, coalesce(c.n_in, 0) AS n_in
    FROM g LEFT JOIN c USING ({join_keys}, side, bin)
    """


def _psi_guarded(values: str, keys: str, join_keys: str) -> str:
    return f"""
    WITH h AS ({_hist(values, keys, join_keys)}),
    t AS (SELECT *, sum(n_all) OVER (PARTITION BY {keys}, side) AS tot FROM h),
    s AS (SELECT {keys}, bin, max(CASE WHEN side = 'baseline' THEN greatest(n_all / tot, 0.0001) END) AS b,
                 max(CASE WHEN side = 'current' THEN greatest(n_all / tot, 0.0001) END) AS c,
                 max(CASE WHEN side = 'baseline' THEN tot END) AS nb, max(CASE WHEN side = 'current' THEN tot END) AS nc
          FROM t GROUP BY ALL)
    SELECT {keys}, sum((b - c) * ln(b / c)) AS psi, CAST(max(nb) AS BIGINT) AS n_baseline,
           CAST(max(nc) AS BIGINT) AS n_current
    FROM s GROUP BY {keys}
    """


def _psi_raw(values: str, keys: str, join_keys: str) -> str:
    return f"""
    WITH h AS ({_hist(values, keys, join_keys)}),
    t AS (SELECT *, sum(n_in) OVER (PARTITION BY {keys}, side) AS tot FROM h),
    s AS (SELECT {keys}, bin, max(CASE WHEN side = 'baseline' AND tot > 0 THEN n_in / tot END) AS b,
                 max(CASE WHEN side = 'current' AND tot > 0 THEN n_in / tot END) AS c,
                 max(CASE WHEN side = 'baseline' THEN tot END) AS nb, max(CASE WHEN side = 'current' THEN tot END) AS nc
          FROM t GROUP BY ALL),
    terms AS (SELECT *, CASE WHEN b IS NULL OR c IS NULL THEN 'nan' WHEN b = 0 AND c = 0 THEN 'nan'
                             WHEN b = 0 OR c = 0 THEN 'inf' END AS kind,
                        CASE WHEN b > 0 AND c > 0 THEN (b - c) * ln(b / c) END AS term FROM s)
    SELECT {keys}, CASE WHEN bool_or(kind = 'nan') THEN CAST('NaN' AS DOUBLE)
                        WHEN bool_or(kind = 'inf') THEN CAST('Infinity' AS DOUBLE) ELSE sum(term) END AS psi,
           CAST(max(nb) AS BIGINT) AS n_baseline, CAST(max(nc) AS BIGINT) AS n_current
    FROM terms GROUP BY {keys}
    """


_SIDE = "CASE WHEN snapshot_date < DATE '2024-07-01' THEN 'baseline' WHEN snapshot_date = DATE '2024-12-01' THEN 'current' END"

MONTHLY_VALUES = f"""
(SELECT 'monthly_charges' AS column_name, {_SIDE} AS side, monthly_charges AS value FROM subscribers
 WHERE {_SIDE} IS NOT NULL)
"""

BASELINE_HISTOGRAM_SQL = f"""
SELECT bin, bin_lo AS lo, bin_hi AS hi, CAST(n_all AS BIGINT) AS n
FROM ({_hist(MONTHLY_VALUES, 'column_name', 'column_name')}) WHERE side = 'baseline'
"""

HISTOGRAM_ON_EDGES_SQL = f"""
WITH h AS ({_hist(MONTHLY_VALUES, 'column_name', 'column_name')})
SELECT bin, CAST(n_in AS BIGINT) AS n FROM h WHERE side = 'current'
UNION ALL SELECT NULL, CAST(sum(n_all) - sum(n_in) AS BIGINT) FROM h WHERE side = 'current'
"""

BIN_SHARES_SQL = f"""
WITH h AS ({_hist(MONTHLY_VALUES, 'column_name', 'column_name')})
SELECT side, bin, CAST(n_in AS BIGINT) AS n,
       CASE WHEN sum(n_in) OVER (PARTITION BY side) > 0 THEN n_in / sum(n_in) OVER (PARTITION BY side) END AS share
FROM h
"""

PSI_RAW_SQL = f"SELECT psi, n_baseline, n_current FROM ({_psi_raw(MONTHLY_VALUES, 'column_name', 'column_name')})"

PSI_GUARDED_SQL = f"SELECT psi, n_baseline, n_current FROM ({_psi_guarded(MONTHLY_VALUES, 'column_name', 'column_name')})"

RAW_VALUES = f"""
(SELECT 'tenure' AS column_name, {_SIDE} AS side, CAST(tenure AS DOUBLE) AS value FROM subscribers WHERE {_SIDE} IS NOT NULL
 UNION ALL SELECT 'monthly_charges', {_SIDE}, monthly_charges FROM subscribers WHERE {_SIDE} IS NOT NULL
 UNION ALL SELECT 'total', {_SIDE}, {_parse('total_charges')} FROM subscribers WHERE {_SIDE} IS NOT NULL)
"""

RAW_COLUMN_DRIFT_SQL = f"""
SELECT column_name AS "column", psi FROM ({_psi_guarded(RAW_VALUES, 'column_name', 'column_name')})
"""

_SIDE_CATS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, side, {_norm(c)} AS level FROM sided" for c in CATEGORICAL
)

CATEGORY_DRIFT_SQL = f"""
WITH sided AS (SELECT *, {_SIDE} AS side FROM subscribers WHERE {_SIDE} IS NOT NULL),
long AS ({_SIDE_CATS}),
c AS (SELECT column_name, side, level, count(*) AS n FROM long GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY column_name, side) AS share FROM c),
p AS (SELECT column_name, level, greatest(coalesce(max(share) FILTER (WHERE side = 'baseline'), 0), 0.0001) AS b,
             greatest(coalesce(max(share) FILTER (WHERE side = 'current'), 0), 0.0001) AS c
      FROM s GROUP BY column_name, level)
SELECT column_name AS "column", CAST(count(*) AS INTEGER) AS n_levels, sum((b - c) * ln(b / c)) AS psi
FROM p GROUP BY column_name
"""

_RAW_CATS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, side, CAST({c} AS VARCHAR) AS level FROM sided" for c in CATEGORICAL
)

UNSEEN_CATEGORIES_SQL = f"""
WITH sided AS (SELECT *, {_SIDE} AS side FROM subscribers WHERE {_SIDE} IS NOT NULL),
long AS (SELECT * FROM ({_RAW_CATS}) WHERE level IS NOT NULL)
SELECT column_name AS "column", level, count(*) FILTER (WHERE side = 'current') AS n_current
FROM long GROUP BY ALL
HAVING count(*) FILTER (WHERE side = 'current') > 0 AND count(*) FILTER (WHERE side = 'baseline') = 0
"""

SLOT_VALUES = f"""
(SELECT CAST(s - 1 AS INTEGER) AS slot, side, features[s] AS value
 FROM (SELECT {_SIDE} AS side, features, unnest(generate_series(1, len(features))) AS s
       FROM feature_rows WHERE features IS NOT NULL AND {_SIDE} IS NOT NULL))
"""

FEATURE_DRIFT_SQL = f"""
SELECT r.slot, r.psi AS psi_raw, g.psi AS psi_guarded
FROM ({_psi_raw(SLOT_VALUES, 'slot', 'slot')}) r JOIN ({_psi_guarded(SLOT_VALUES, 'slot', 'slot')}) g USING (slot)
"""

_TREND_VALUES = """
(SELECT CAST(s - 1 AS INTEGER) AS slot, m AS month, side, features[s] AS value
 FROM (SELECT m, side, features, unnest(generate_series(1, len(features))) AS s FROM (
         SELECT snapshot_date AS m, 'current' AS side, features FROM feature_rows
         WHERE features IS NOT NULL AND snapshot_date > DATE '2024-01-01'
         UNION ALL
         SELECT months.m, 'baseline', features FROM feature_rows,
                (SELECT DISTINCT snapshot_date AS m FROM feature_rows
                 WHERE features IS NOT NULL AND snapshot_date > DATE '2024-01-01') months
         WHERE features IS NOT NULL AND snapshot_date = DATE '2024-01-01')))
"""

MONTHLY_DRIFT_TREND_SQL = f"""
SELECT slot, month AS snapshot_date, psi, coalesce(NOT isnan(psi) AND psi > 0.2, false) AS alert
FROM ({_psi_guarded(_TREND_VALUES, 'slot, month', 'slot, month')})
"""

# -- run log ---------------------------------------------------------------------------------

FINAL_METRICS = """
SELECT run_id, key, metric_value AS value, step, logged_at, run_name FROM run_log WHERE kind = 'metric'
QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1
"""

LATEST_METRIC_PER_RUN_SQL = f"SELECT run_id, key, value, step, logged_at FROM ({FINAL_METRICS})"

BEST_RUN_PER_EXPERIMENT_SQL = f"""
WITH fm AS ({FINAL_METRICS}), exp AS (SELECT DISTINCT run_id, experiment FROM run_log),
cand AS (SELECT exp.experiment, fm.run_id, fm.run_name, fm.value AS auc FROM fm JOIN exp USING (run_id)
         WHERE fm.key = 'auc' AND NOT isnan(fm.value)),
top AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY auc DESC, run_id) = 1)
SELECT top.experiment, top.run_id, top.run_name, top.auc, pr.value AS pr
FROM top LEFT JOIN (SELECT run_id, value FROM fm WHERE key = 'pr') pr USING (run_id)
"""

LOSS_CURVE_SQL = """
WITH s AS (SELECT run_id, step, metric_value AS loss FROM run_log WHERE kind = 'metric' AND key = 'loss'
           QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC, metric_value DESC) = 1)
SELECT run_id, step, loss, lag(loss) OVER (PARTITION BY run_id ORDER BY step) - loss AS improvement FROM s
"""

DRIFT_DECISION_SQL = """
SELECT run_id, psi, coalesce(psi > 0.2, false) AS retrain
FROM (SELECT run_id, max(CASE WHEN NOT isnan(metric_value) THEN metric_value END) AS psi
      FROM run_log WHERE kind = 'metric' AND key = 'psi' GROUP BY run_id)
"""

PSI_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_log WHERE kind = 'metric' AND key = 'psi'),
r AS (SELECT CAST(date_trunc('month', CAST(epoch_us(logged_at) // 86400000000 AS INTEGER) * INTERVAL 1 DAY
                  + DATE '1970-01-01') AS DATE) AS month, run_id,
             max(CASE WHEN NOT isnan(metric_value) AND metric_value > 0.2 THEN 1 ELSE 0 END) AS crossed,
             min(CASE WHEN isnan(metric_value) THEN 1 ELSE 0 END) AS all_nan,
             max(CASE WHEN isfinite(metric_value) THEN metric_value END) AS max_finite
      FROM d GROUP BY ALL)
SELECT month, count(*) AS n_checks, CAST(sum(crossed) AS BIGINT) AS n_retrain, CAST(sum(all_nan) AS BIGINT) AS n_undefined,
       max(max_finite) AS max_finite_psi
FROM r GROUP BY month
"""

PRODUCTION = """
SELECT * FROM model_registry WHERE tags['stage'] = 'Production'
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY CAST(version AS BIGINT) DESC) = 1
"""

VERSION_METRICS_SQL = f"""
WITH fm AS ({FINAL_METRICS}),
per_run AS (SELECT run_id, max(value) FILTER (WHERE key = 'auc') AS auc, max(value) FILTER (WHERE key = 'pr') AS pr
            FROM fm GROUP BY run_id),
prod AS ({PRODUCTION})
SELECT r.model_name, r.version, r.tags['stage'] AS stage, per_run.auc, per_run.pr,
       coalesce(r.version = prod.version, false) AS serving
FROM model_registry r LEFT JOIN per_run USING (run_id) LEFT JOIN prod ON r.model_name = prod.model_name
"""

# -- registry and request log ------------------------------------------------------------------

PRODUCTION_VERSION_SQL = f"""
SELECT model_name, version, created_at, run_id, weights IS NOT NULL AS has_weights FROM ({PRODUCTION})
"""

STAGE_TAG_ANOMALIES_SQL = """
SELECT model_name, version, tags['stage'] AS stage, 'near_production' AS problem FROM model_registry
WHERE lower(trim(tags['stage'])) = 'production' AND tags['stage'] <> 'Production'
UNION ALL
SELECT model_name, version, tags['stage'], 'missing_weights' FROM model_registry
WHERE tags['stage'] = 'Production' AND weights IS NULL
"""

FIRST_RECEIPTS = """
SELECT request_id, model_name, body, received_at FROM score_requests
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
"""

REQUEST_DEDUP_SQL = f"""
WITH f AS ({FIRST_RECEIPTS}),
a AS (SELECT request_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
             count(*) AS n_deliveries FROM score_requests GROUP BY request_id)
SELECT request_id, model_name, body, first_received_at, last_received_at, n_deliveries FROM f JOIN a USING (request_id)
"""

REQUEST_VOLUME_BY_WINDOW_SQL = f"""
WITH f AS ({FIRST_RECEIPTS}),
a AS (SELECT request_id, count(*) AS n_deliveries FROM score_requests GROUP BY request_id)
SELECT model_name, make_timestamp(epoch_us(received_at) // 3600000000 * 3600000000) AS window_start,
       count(*) AS n_requests, CAST(sum(n_deliveries) AS BIGINT) AS n_deliveries
FROM f JOIN a USING (request_id) GROUP BY ALL
"""

STREAM_REQUEST_COUNTS_SQL = """
SELECT model_name, make_timestamp(epoch_us(received_at) // 600000000 * 600000000) AS window_start,
       count(*) AS n_rows, count(DISTINCT request_id) AS n_distinct_requests
FROM score_requests GROUP BY ALL
"""

STREAM_REQUEST_DEDUP_SQL = "SELECT DISTINCT request_id, model_name, body FROM score_requests"

EVENTS = """
SELECT DISTINCT model_name, version, changed_at, stage FROM stage_changes
"""

TIMELINE = f"""
WITH e AS ({EVENTS}),
iv AS (SELECT model_name, version, changed_at AS start,
              lead(changed_at) OVER (PARTITION BY model_name, version ORDER BY changed_at) AS stop, stage FROM e),
prod AS (SELECT * FROM iv WHERE stage = 'Production'),
pts AS (SELECT DISTINCT model_name, changed_at AS t FROM e),
hits AS (SELECT pts.model_name, pts.t,
                arg_max(prod.version, CAST(prod.version AS BIGINT)) AS serving
         FROM pts LEFT JOIN prod ON pts.model_name = prod.model_name AND prod.start <= pts.t
                               AND (prod.stop IS NULL OR pts.t < prod.stop)
         GROUP BY pts.model_name, pts.t),
ch AS (SELECT *, lag(serving) OVER (PARTITION BY model_name ORDER BY t) AS prev FROM hits),
kept AS (SELECT * FROM ch WHERE serving IS DISTINCT FROM prev)
SELECT model_name, version, valid_from, valid_to FROM (
  SELECT model_name, serving AS version, t AS valid_from, lead(t) OVER (PARTITION BY model_name ORDER BY t) AS valid_to
  FROM kept) WHERE version IS NOT NULL
"""

PRODUCTION_TIMELINE_SQL = TIMELINE

PRODUCTION_VERSION_ASOF_SQL = f"""
WITH f AS ({FIRST_RECEIPTS}), tl AS ({TIMELINE})
SELECT f.request_id, f.model_name, f.received_at, tl.version
FROM f LEFT JOIN tl ON f.model_name = tl.model_name AND tl.valid_from <= f.received_at
                    AND (tl.valid_to IS NULL OR f.received_at < tl.valid_to)
"""

REQUESTS_WITHOUT_MODEL_SQL = f"""
SELECT model_name, count(*) AS n_requests, count(*) FILTER (WHERE version IS NULL) AS n_unserved
FROM ({PRODUCTION_VERSION_ASOF_SQL}) GROUP BY model_name
"""

# -- scores of the production model ---------------------------------------------------------------

SCORED = f"""
SELECT fr.customer_id, fr.snapshot_date, fr.churn,
       p.intercept + list_sum(list_transform(range(1, len(p.weights) + 1), lambda i: fr.features[i] * p.weights[i])) AS m
FROM feature_rows fr, ({PRODUCTION}) p
WHERE p.model_name = 'churn_log_reg' AND fr.features IS NOT NULL AND len(fr.features) = len(p.weights)
  AND list_bool_and(list_transform(fr.features, lambda x: x IS NOT NULL AND isfinite(x)))
"""

LOGREG_PREDICT_SQL = f"""
SELECT customer_id, snapshot_date, [-m, m] AS raw, [1 - 1 / (1 + exp(-m)), 1 / (1 + exp(-m))] AS probability,
       CASE WHEN 1 / (1 + exp(-m)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM ({SCORED})
"""

LABELLED = f"SELECT snapshot_date, 1 / (1 + exp(-m)) AS score, churn AS label FROM ({SCORED}) WHERE churn IS NOT NULL"

CONFUSION_COUNTS_SQL = f"""
SELECT snapshot_date, count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
       count(*) FILTER (WHERE score > 0.5 AND label <> 1) AS fp,
       count(*) FILTER (WHERE score <= 0.5 AND label <> 1) AS tn,
       count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn
FROM ({LABELLED}) GROUP BY snapshot_date
"""

CALIBRATION_BY_BIN_SQL = f"""
SELECT CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_p, avg(label) AS churn_rate
FROM ({LABELLED}) GROUP BY ALL
"""

POINTS = f"""
WITH s AS ({LABELLED}),
g AS (SELECT score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
      FROM s GROUP BY score)
SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM g
"""

ROC_AUC_SQL = f"""
SELECT CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (2 * tp - pos)) / (2.0 * sum(pos) * sum(neg)) END AS auc_roc
FROM ({POINTS})
"""

PR_AUC_SQL = f"""
SELECT CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 THEN sum(pos * (tp / (tp + fp) + CASE WHEN tp - pos + fp - neg = 0 THEN tp / (tp + fp)
                                                          ELSE (tp - pos) / (tp - pos + fp - neg) END) / 2.0) / sum(pos) END AS auc_pr
FROM ({POINTS})
"""

SCORE_DECILES_SQL = f"""
WITH p AS ({POINTS}), n AS (SELECT sum(pos + neg) AS n FROM p)
SELECT CAST(floor(10 * (tp + fp - pos - neg) / n.n) + 1 AS INTEGER) AS decile, CAST(sum(pos + neg) AS BIGINT) AS n,
       CAST(sum(pos) AS BIGINT) AS n_churn, min(score) AS min_p, max(score) AS max_p
FROM p, n GROUP BY ALL
"""

VERSION_BACKTEST_SQL = """
WITH rows AS (SELECT features, churn FROM feature_rows
              WHERE snapshot_date = DATE '2024-11-01' AND churn IS NOT NULL AND features IS NOT NULL
                AND len(features) = 23 AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))),
s AS (SELECT r.model_name, r.version, 1 / (1 + exp(-(r.intercept + list_sum(list_transform(range(1, 24),
             lambda i: rows.features[i] * r.weights[i]))))) AS score, rows.churn AS label
      FROM model_registry r, rows WHERE r.weights IS NOT NULL AND len(r.weights) = 23),
g AS (SELECT model_name, version, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg FROM s GROUP BY ALL),
p AS (SELECT *, sum(pos) OVER (PARTITION BY model_name, version ORDER BY score DESC) AS tp FROM g)
SELECT model_name, version, CAST(sum(pos + neg) AS BIGINT) AS n,
       sum(neg * (2 * tp - pos)) / (2.0 * sum(pos) * sum(neg)) AS auc_roc
FROM p GROUP BY model_name, version
"""


RETRAIN_HISTORY_SQL = """
WITH checks AS (SELECT run_id, max(logged_at) AS checked_at,
                       max(CASE WHEN NOT isnan(metric_value) THEN metric_value END) AS psi
                FROM run_log WHERE kind = 'metric' AND key = 'psi' GROUP BY run_id),
hits AS (SELECT c.*, r.version AS new_version FROM checks c LEFT JOIN model_registry r
         ON r.model_name = 'churn_log_reg' AND r.created_at >= c.checked_at
        AND r.created_at <= c.checked_at + INTERVAL 24 HOUR)
SELECT run_id, checked_at, psi, coalesce(psi > 0.2, false) AS retrain,
       arg_min(new_version, CAST(new_version AS BIGINT)) AS new_version,
       coalesce(psi > 0.2, false) = (arg_min(new_version, CAST(new_version AS BIGINT)) IS NOT NULL) AS consistent
FROM hits GROUP BY run_id, checked_at, psi
"""


# One row per reload of a server; the version held is the latest one loaded.  The bodies are unpacked with a plain
# cast, which also rejects what isn't a number.
_SERVED = """
moments AS (SELECT DISTINCT model_name, changed_at AS t FROM stage_changes),
stages AS (SELECT m.model_name, m.t, c.version, arg_max(coalesce(c.stage, ''), c.changed_at) AS stage
           FROM moments m JOIN stage_changes c ON c.model_name = m.model_name AND c.changed_at <= m.t GROUP BY ALL),
found AS (SELECT model_name, t, max(CASE WHEN stage = 'Production' THEN CAST(version AS BIGINT) END) AS v
          FROM stages GROUP BY ALL),
loads AS (SELECT f.model_name, f.t, r.version, r.intercept, r.weights FROM found f
          JOIN (SELECT DISTINCT model_name, version, intercept, weights FROM model_registry) r
            ON r.model_name = f.model_name AND r.version = CAST(f.v AS VARCHAR) AND r.weights IS NOT NULL),
firsts AS (SELECT request_id, model_name, body, received_at FROM score_requests
           QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
held AS (SELECT q.request_id, q.body, q.received_at, l.* FROM firsts q ASOF JOIN loads l
         ON q.model_name = l.model_name AND q.received_at >= l.t),
parsed AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.features') END AS f FROM held),
arrays AS (SELECT *, CASE WHEN json_type(f) = 'ARRAY' THEN CAST(f AS JSON[]) END AS rows FROM parsed),
valid AS (SELECT * FROM arrays WHERE rows IS NOT NULL AND len(list_filter(rows, lambda r: NOT coalesce(
            json_type(r) = 'ARRAY' AND json_array_length(r) = len(weights)
            AND len(list_filter(json_type(r, '$[*]'), lambda k: k NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'))) = 0, false))) = 0),
vectors AS (SELECT request_id, model_name, version, received_at, intercept, weights,
                   unnest(range(len(rows))) AS position, CAST(unnest(rows) AS DOUBLE[]) AS x FROM valid),
served AS (SELECT request_id, CAST(position AS INTEGER) AS position, model_name, version AS model_version,
                  1 / (1 + exp(-(intercept + list_dot_product(weights, x)))) AS probability, received_at FROM vectors)
"""

SERVED_SCORES_SQL = f"""
WITH {_SERVED}
SELECT request_id, position, model_name, model_version, probability,
       CASE WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction, received_at FROM served
"""

ONLINE_CALIBRATION_SQL = f"""
WITH {_SERVED},
latest AS (SELECT customer_id, snapshot_date, churn FROM subscribers
           QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY loaded_at DESC) = 1)
SELECT model_name, model_version AS version, CAST(least(floor(10 * probability), 9) AS INTEGER) AS bin, count(*) AS n,
       avg(probability) AS mean_p, avg(CASE WHEN churn = 'Yes' THEN 1.0 ELSE 0.0 END) AS churn_rate
FROM served JOIN (SELECT DISTINCT * FROM request_customers) USING (request_id, position)
JOIN latest USING (customer_id)
WHERE churn IS NOT NULL AND snapshot_date = CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE)
GROUP BY ALL
"""

DRIFT_SIMULATION_SQL = """
WITH model AS (SELECT intercept, weights FROM model_registry WHERE model_name = 'churn_log_reg' AND tags['stage'] = 'Production'
               ORDER BY CAST(version AS BIGINT) DESC LIMIT 1),
complete AS MATERIALIZED (SELECT churn, features AS x FROM feature_rows WHERE churn IS NOT NULL AND len(features) = 23
             AND len(list_filter(features, lambda v: v IS NOT NULL AND isfinite(v))) = 23),
usable AS (SELECT *, intercept + list_dot_product(weights, x) AS m FROM complete, model),
slots AS (SELECT unnest([20, 21, 22]) AS slot),
ranges AS (SELECT slot, min(x[slot + 1]) AS a, max(x[slot + 1]) AS z FROM usable, slots GROUP BY slot),
wide AS (SELECT slot, CASE WHEN a = z THEN a - 0.5 ELSE a END AS lo, CASE WHEN a = z THEN z + 0.5 ELSE z END AS hi FROM ranges),
cases AS (SELECT * FROM wide, (SELECT unnest([0.0::DOUBLE, 0.25, 0.5, 1, 2]) AS strength)),
moved AS (SELECT slot, strength, lo, hi, x[slot + 1] AS b, x[slot + 1] + strength AS c, churn, m,
                 m + weights[slot + 1] * strength AS n FROM usable, cases),
binned AS (SELECT *, len(list_filter(range(1, 10), lambda i: b >= lo + i * (hi - lo) / 10)) AS b_bin,
                  len(list_filter(range(1, 10), lambda i: c >= lo + i * (hi - lo) / 10)) AS c_bin FROM moved),
shares AS (SELECT slot, strength, i, greatest(avg((b_bin = i)::INT), 0.0001) AS b, greatest(avg((c_bin = i)::INT), 0.0001) AS c
           FROM binned, (SELECT unnest(range(10)) AS i) GROUP BY ALL),
psi AS (SELECT slot, strength, sum((b - c) * ln(b / c)) AS psi FROM shares GROUP BY ALL),
losses AS (SELECT slot, strength, avg(ln(1 + exp(CASE WHEN churn = 1 THEN -n ELSE n END))) AS log_loss,
                  count(*) FILTER ((m > 0) <> (n > 0)) AS n_flipped FROM moved GROUP BY ALL)
SELECT CAST(slot AS INTEGER) AS slot, strength, psi, psi > 0.2 AS retrain, log_loss, n_flipped FROM psi JOIN losses USING (slot, strength)
"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every constant named ``<QUERY>_SQL`` in this module."""
    return {k[: -len("_SQL")].lower(): v for k, v in globals().items() if k.endswith("_SQL") and isinstance(v, str)}
