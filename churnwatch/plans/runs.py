"""Views over the experiment tracking log: run summaries, best runs, drift checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwatch.functions.timeparts import utc_month
from churnwatch.operators.psi import retrain_decision
from churnwatch.operators.registry import newest_versions, production_versions, stage_tag
from churnwatch.sources.tables import read_table


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def final_metrics(log: DataFrame) -> DataFrame:
    """Per (run, key): the metric row with the greatest (step, logged_at), then largest value."""
    m = log.where(F.col("kind") == "metric")
    best = F.max_by(
        F.struct("metric_value", "step", "logged_at", "run_name"),
        F.struct("step", "logged_at", "metric_value"),  # NaN sorts as the largest value
    ).alias("b")
    return m.groupBy("run_id", "key").agg(best).select(
        "run_id", "key", F.col("b.metric_value").alias("value"), F.col("b.step").alias("step"),
        F.col("b.logged_at").alias("logged_at"), F.col("b.run_name").alias("run_name"),
    )


def latest_metric_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final value of every metric of every run."""
    return final_metrics(run_log(spark, data_dir)).drop("run_name")


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-auc run per experiment (ties to the smallest run_id), with its pr."""
    log = run_log(spark, data_dir)
    fm = final_metrics(log)
    exp = log.select("run_id", "experiment").distinct()
    auc = fm.where((F.col("key") == "auc") & F.col("value").isNotNull() & ~F.isnan("value")).select("run_id", F.col("value").alias("auc"), "run_name")
    pr = fm.where(F.col("key") == "pr").select("run_id", F.col("value").alias("pr"))
    cand = auc.join(exp, "run_id")
    # highest auc, then the smallest run_id; a partial aggregate per experiment
    best = F.min_by(F.struct("run_id", "run_name", "auc"), F.struct(-F.col("auc"), F.col("run_id"))).alias("b")
    top = cand.groupBy("experiment").agg(best).select(
        "experiment", F.col("b.run_id").alias("run_id"), F.col("b.run_name").alias("run_name"), F.col("b.auc").alias("auc")
    )
    return top.join(pr, "run_id", "left").select("experiment", "run_id", "run_name", "auc", "pr")


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-iteration loss of each run and its improvement over the previous step."""
    log = run_log(spark, data_dir).where((F.col("kind") == "metric") & (F.col("key") == "loss"))
    best = F.max_by(F.col("metric_value"), F.struct("logged_at", "metric_value")).alias("loss")
    per_step = log.groupBy("run_id", "step").agg(best)
    prev = F.lag("loss").over(Window.partitionBy("run_id").orderBy("step"))
    return per_step.withColumn("improvement", prev - F.col("loss"))


def drift_rows(log: DataFrame) -> DataFrame:
    return log.where((F.col("kind") == "metric") & (F.col("key") == "psi"))


def drift_decision(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Per run with a PSI report: the largest non-NaN PSI and the retrain decision."""
    d = drift_rows(run_log(spark, data_dir))
    psi = d.groupBy("run_id").agg(F.max(F.when(~F.isnan("metric_value"), F.col("metric_value"))).alias("psi"))
    return psi.withColumn("retrain", retrain_decision(F.col("psi"), threshold))


def psi_history(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Per UTC month of logging: checks run, retrain crossings, undefined results, largest finite PSI."""
    d = drift_rows(run_log(spark, data_dir)).withColumn("month", utc_month("logged_at"))
    v = F.col("metric_value")
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    per_run = d.groupBy("month", "run_id").agg(
        F.max(F.when(~F.isnan(v) & (v > F.lit(threshold)), 1).otherwise(0)).alias("crossed"),
        F.min(F.isnan(v).cast("int")).alias("all_nan"),
        F.max(F.when(finite, v)).alias("max_finite"),
    )
    return per_run.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.sum("crossed").cast("bigint").alias("n_retrain"),
        F.sum("all_nan").cast("bigint").alias("n_undefined"),
        F.max("max_finite").alias("max_finite_psi"),
    )


def version_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered version with its run's final auc and pr and whether it serves."""
    reg = newest_versions(read_table(spark, data_dir, "model_registry"))
    fm = final_metrics(run_log(spark, data_dir))
    per_run = fm.groupBy("run_id").agg(
        F.max(F.when(F.col("key") == "auc", F.col("value"))).alias("auc"),
        F.max(F.when(F.col("key") == "pr", F.col("value"))).alias("pr"),
    )
    serving = production_versions(reg).select("model_name", F.col("version").alias("serving_version"))
    out = reg.select("model_name", "version", stage_tag().alias("stage"), "run_id").join(per_run, "run_id", "left")
    out = out.join(serving, "model_name", "left")
    return out.select(
        "model_name", "version", "stage", "auc", "pr",
        F.coalesce(F.col("version") == F.col("serving_version"), F.lit(False)).alias("serving"),
    )



def retrain_history(spark: SparkSession, data_dir: str, name: str = "churn_log_reg", threshold: float = 0.2,
                    within_hours: int = 24) -> DataFrame:
    """Audit of the retrain loop: did a new model version follow each drift check?

    A drift check is a run with PSI rows in the log; it is due a retrain when
    its largest non-NaN PSI is strictly above the threshold.  The follow-up
    is the lowest version of ``name`` registered within ``within_hours`` after
    the check's last PSI row (an interval join against the registry, which is
    broadcast after a row count).  ``consistent`` is true when a retrain was
    due exactly when a version followed.
    """
    from churnwatch.operators.registry import broadcast_if_small, version_number

    checks = drift_rows(run_log(spark, data_dir)).groupBy("run_id").agg(
        F.max("logged_at").alias("checked_at"),
        F.max(F.when(~F.isnan("metric_value"), F.col("metric_value"))).alias("psi"),
    ).withColumn("retrain", retrain_decision(F.col("psi"), threshold))
    reg = read_table(spark, data_dir, "model_registry").where(F.col("model_name") == F.lit(name)).select(
        F.col("version").alias("new_version"), F.col("created_at").alias("created_at")
    )
    reg = broadcast_if_small(reg)
    window_end = F.col("checked_at") + F.make_dt_interval(F.lit(0), F.lit(within_hours))
    cond = (F.col("created_at") >= F.col("checked_at")) & (F.col("created_at") <= window_end)
    hits = checks.join(reg, cond, "left")
    first = F.min_by(F.col("new_version"), version_number("new_version")).alias("new_version")
    out = hits.groupBy("run_id", "checked_at", "psi", "retrain").agg(first)
    return out.withColumn("consistent", F.col("retrain") == F.col("new_version").isNotNull())
