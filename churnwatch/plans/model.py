"""Training, evaluation and scoring of the churn classifier.

Scoring with a registered model applies its stored coefficients with SQL
higher-order functions (no UDF).  Training uses MLlib's logistic regression;
curve areas use the distributed exact computation in
:mod:`churnwatch.operators.curves`.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import numpy as np
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.scoring import fixed_margin, margin, predicted_class, scorable, sigmoid
from churnwatch.functions.split import is_test
from churnwatch.operators import curves, logreg
from churnwatch.operators.encoding import ArrayToVector
from churnwatch.operators.many_fits import fit_groups
from churnwatch.operators.records import ID, SNAPSHOT, as_date
from churnwatch.operators.registry import (PRODUCTION, MissingWeights, NoServingModel, ServingModel, newest_versions, serving_model,
                                            version_number)
from churnwatch.plans.features import EXTRACT, feature_rows, prepare_features_into
from churnwatch.session import run_dir, store_dir
from churnwatch.sources import store
from churnwatch.sources.runlog import log_run
from churnwatch.sources.tables import SUBSCRIBER_SCHEMA, read_table, table_path

MODEL_NAME = "churn_log_reg"
TRAIN_MAX_ITER = 10
EXPERIMENT = "churn_model"


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")


def production_model(spark: SparkSession, data_dir: str, name: str = MODEL_NAME) -> ServingModel:
    return serving_model(registry(spark, data_dir), name)


def score(rows: DataFrame, model: ServingModel, features: str = "features") -> DataFrame:
    """Rows the model can score, with ``margin`` and ``probability``."""
    m = model.margin(features)
    return rows.where(scorable(features, model.width)).withColumn("margin", m).withColumn(
        "probability", sigmoid(F.col("margin"))
    )


def labelled_scores(spark: SparkSession, data_dir: str, name: str = MODEL_NAME) -> DataFrame:
    """Labelled feature rows scored by the production model: ``score``, ``label``."""
    model = production_model(spark, data_dir, name)
    rows = feature_rows(spark, data_dir).where(F.col("churn").isNotNull())
    return score(rows, model).select(ID, SNAPSHOT, F.col("probability").alias("score"), F.col("churn").alias("label"))


def batch_score(spark: SparkSession, data_dir: str, name: str = MODEL_NAME) -> DataFrame:
    """Encoded rows scored by the production version, stamped with version and stage."""
    model = production_model(spark, data_dir, name)
    s = score(feature_rows(spark, data_dir), model)
    return s.select(
        ID, SNAPSHOT, "probability", predicted_class(F.col("probability")).alias("prediction"),
        F.lit(model.version).alias("model_version"), F.lit("Production").alias("model_stage"),
        F.current_timestamp().alias("scored_at"),
    )


def logreg_predict(spark: SparkSession, data_dir: str, name: str = MODEL_NAME) -> DataFrame:
    """Margins, class probabilities and class per row, as MLlib's model reports them."""
    model = production_model(spark, data_dir, name)
    s = score(feature_rows(spark, data_dir), model)
    m, p = F.col("margin"), F.col("probability")
    return s.select(
        ID, SNAPSHOT, F.array(-m, m).alias("raw"), F.array(F.lit(1.0) - p, p).alias("probability"),
        predicted_class(p).alias("prediction"),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the production model on labelled feature rows."""
    return curves.areas(labelled_scores(spark, data_dir)).select("n_pos", "n_neg", "auc_roc")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trapezoidal precision-recall area of the production model on labelled rows."""
    return curves.areas(labelled_scores(spark, data_dir)).select("n_pos", "n_neg", "auc_pr")


def roc_auc_binned(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """ROC area from at most 1000 score thresholds."""
    return curves.binned_roc_auc(labelled_scores(spark, data_dir), num_bins=num_bins)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives at the 0.5 threshold per extract month."""
    s = labelled_scores(spark, data_dir)
    pred = F.col("score") > F.lit(0.5)
    act = F.col("label") == F.lit(1.0)
    return s.groupBy(SNAPSHOT).agg(
        F.count(F.when(pred & act, 1)).alias("tp"),
        F.count(F.when(pred & ~act, 1)).alias("fp"),
        F.count(F.when(~pred & ~act, 1)).alias("tn"),
        F.count(F.when(~pred & act, 1)).alias("fn"),
    )


def calibration_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed churn rate in ten probability bins."""
    s = labelled_scores(spark, data_dir)
    b = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int")
    return s.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.mean("score").alias("mean_p"), F.mean("label").alias("churn_rate")
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift table: churners per decile of descending probability, ties sharing a rank.

    A row's rank is one plus the rows scored strictly higher, read from the
    running counts of the distributed curve points; only the row count reaches
    the driver.
    """
    s = labelled_scores(spark, data_dir)
    pts = curves.curve_points(s, [], "score", "label")
    n = pts.agg(F.sum(F.col("pos") + F.col("neg")).alias("n")).first()["n"] or 0
    higher = F.col("tp") + F.col("fp") - F.col("pos") - F.col("neg")
    dec = (F.floor(F.lit(10) * higher / F.lit(max(n, 1))) + 1).cast("int")
    return pts.withColumn("decile", dec).groupBy("decile").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"), F.sum("pos").alias("n_churn"),
        F.min("score").alias("min_p"), F.max("score").alias("max_p"),
    )


# -- fitting ---------------------------------------------------------------------

def usable_rows(fr: DataFrame, width: int = 23) -> DataFrame:
    """Labelled rows with a features array of the width, all finite."""
    return fr.where(F.col("churn").isNotNull() & scorable("features", width)).withColumn(
        "label", F.col("churn").cast("double")
    )


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the unregularised fit on train rows before December."""
    rows = usable_rows(feature_rows(spark, data_dir)).where(
        (F.col(SNAPSHOT) < as_date(dt.date(2024, 12, 1))) & ~is_test(ID)
    )
    return logreg.coefficient_rows(spark, logreg.fit(rows))


def fit_and_evaluate(train: DataFrame, test: DataFrame, max_iter: int = TRAIN_MAX_ITER):
    """(fit, metrics row) for one train/test pair; rows with a missing slot are left out."""
    from churnwatch.functions.scoring import all_finite

    delivered = train.count()
    train, test = train.where(all_finite("features")), test.where(all_finite("features"))
    left_out = delivered - train.count()
    if delivered and left_out == delivered:
        raise ValueError("no train row has finite features; look for an infinite total_charges in the extract")
    f = logreg.fit(train, max_iter=max_iter)
    scored = test.withColumn("score", sigmoid(f.margin("features")))
    a = curves.areas(scored, [], "score", "label").first()
    loss = logreg.log_loss(train, f.intercept, f.weights).first()
    return f, {"auc_roc": a["auc_roc"], "auc_pr": a["auc_pr"], "train_log_loss": loss["log_loss"],
               "n_train": loss["n"], "n_left_out": left_out, "n_test": (a["n_pos"] or 0) + (a["n_neg"] or 0)}


def register(spark: SparkSession, f: logreg.Fit, model: PipelineModel, *, name: str, run_id: str,
             encoding_json: str, input_schema: str, example: DataFrame | None, above: int = 0) -> str:
    return store.save_model(
        spark, store_dir(spark, "models"), name, model, encoding_json=encoding_json, input_schema=input_schema,
        output_schema="probability double, prediction double", intercept=f.intercept, weights=list(f.weights),
        run_id=run_id, tags={}, example=example, above=above,
    )


def train_evaluate_rows(spark: SparkSession, fr: DataFrame, name: str = MODEL_NAME) -> DataFrame:
    """Fit on train rows, evaluate on test rows, register the model and log the run."""
    rows = usable_rows(fr)
    train, test = rows.where(~is_test(ID)), rows.where(is_test(ID))
    f, metrics = fit_and_evaluate(train, test)
    run_id = uuid.uuid4().hex
    model = PipelineModel(stages=[ArrayToVector(inputCol="features", outputCol="features_vec"), f.model])
    example = train.orderBy(ID, SNAPSHOT, "features").limit(5).select(ID, SNAPSHOT, "features")
    register(spark, f, model, name=name, run_id=run_id, encoding_json="{}",
             input_schema="features array<double>", example=example)
    log_run(spark, store_dir(spark, "tracking"), run_id, EXPERIMENT, "train_evaluate",
            metrics={"auc": metrics["auc_roc"], "pr": metrics["auc_pr"], "loss": metrics["train_log_loss"]},
            params={"maxIter": TRAIN_MAX_ITER, "regParam": 0.0})
    n_train, n_test = metrics["n_train"], metrics["n_test"]
    return spark.createDataFrame(
        [(n_train, n_test, metrics["auc_roc"], metrics["auc_pr"], metrics["train_log_loss"])],
        "n_train bigint, n_test bigint, auc_roc double, auc_pr double, train_log_loss double",
    )


def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on train feature rows, evaluate on test rows, register the model and log the run."""
    return train_evaluate_rows(spark, feature_rows(spark, data_dir))


def _stored_features(spark: SparkSession, path: str) -> DataFrame:
    try:
        return usable_rows(spark.read.parquet(path))
    except PySparkException as error:
        raise ValueError(f"can't read the stored feature table {path}") from error


def challenge(spark: SparkSession, train_path: str, test_path: str, registry: DataFrame, name: str = MODEL_NAME) -> DataFrame:
    """Fit a challenger on stored train rows and promote it if it ranks the test rows better than the champion.

    The challenger becomes the next version in the model store, above all that the registry knows of the name, and its
    areas go to the run log, promoted or not.  Without a champion in production it is promoted; a champion without weights
    can't be compared and stops the job.  One row per role: ``role, n_test, auc_roc, auc_pr, promote``.
    """
    train, test = _stored_features(spark, train_path), _stored_features(spark, test_path)
    f = logreg.fit(train)
    margins = {"challenger": f.margin("features")}
    try:
        margins["champion"] = serving_model(registry, name).margin("features")
    except MissingWeights:
        raise
    except NoServingModel:
        pass
    both = F.array(*[F.struct(F.lit(role).alias("role"), sigmoid(m).alias("score")) for role, m in margins.items()])
    areas = {r["role"]: r for r in curves.areas(test.select("label", F.inline(both)), ["role"], "score", "label").collect()}
    if not areas:
        raise ValueError(f"the stored feature table {test_path} has no labelled row with finite features")
    new, old = areas["challenger"], areas.get("champion")
    promote = old is None or (new["auc_roc"] or 0.0) > (old["auc_roc"] or 0.0)
    run_id = uuid.uuid4().hex
    model = PipelineModel(stages=[ArrayToVector(inputCol="features", outputCol="features_vec"), f.model])
    version = register(spark, f, model, name=name, run_id=run_id, encoding_json="{}",
                       input_schema=train.select("features").schema.json(), example=None,
                       above=registry.where(F.col("model_name") == name).agg(F.max(version_number())).first()[0] or 0)
    log_run(spark, store_dir(spark, "tracking"), run_id, EXPERIMENT, "challenge",
            metrics={"auc": new["auc_roc"], "pr": new["auc_pr"]}, params={"maxIter": logreg.MAX_ITER, "regParam": 0.0})
    if promote:
        store.set_stage(spark, store_dir(spark, "models"), name, version, PRODUCTION)
    return spark.createDataFrame(
        [(role, r["n_pos"] + r["n_neg"], r["auc_roc"], r["auc_pr"], promote) for role, r in areas.items()],
        "role string, n_test bigint, auc_roc double, auc_pr double, promote boolean")


def challenger_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store train and test feature tables, then let a newly fitted model challenge the one in production."""
    rows, out = usable_rows(feature_rows(spark, data_dir)), run_dir(spark, "challenger")
    paths = [os.path.join(out, part) for part in ("train", "test")]
    for path, chosen in zip(paths, (~is_test(ID), is_test(ID))):
        rows.where(chosen).select(ID, SNAPSHOT, "churn", "features").write.parquet(path)
    return challenge(spark, *paths, registry(spark, data_dir))


def churn_training_run_into(spark: SparkSession, extract_path: str, out_dir: str, snapshot=EXTRACT,
                            name: str = MODEL_NAME) -> tuple[DataFrame, str]:
    """Daily entry point: prepare features, train, evaluate, save one raw-to-prediction pipeline."""
    from churnwatch.operators.encoding import Encoding

    feats = prepare_features_into(spark, extract_path, out_dir, snapshot)
    train, test = feats.where(F.col("split") == "train"), feats.where(F.col("split") == "test")
    f, metrics = fit_and_evaluate(train, test, logreg.MAX_ITER)
    state = Encoding.from_json("\n".join(r["value"] for r in spark.read.text(os.path.join(out_dir, "encoding")).collect()))
    model = PipelineModel(stages=[state.transformer(), ArrayToVector(inputCol="features", outputCol="features_vec"),
                                  f.model])
    run_id = uuid.uuid4().hex
    version = register(spark, f, model, name=name, run_id=run_id, encoding_json=state.to_json(),
                       input_schema=SUBSCRIBER_SCHEMA.json(), example=None)
    sizes = {r["split"]: r["count"] for r in feats.groupBy("split").count().collect()}
    n_train, n_test = sizes.get("train", 0), sizes.get("test", 0)
    log_run(spark, store_dir(spark, "tracking"), run_id, EXPERIMENT, "churn_training_run",
            metrics={"auc": metrics["auc_roc"], "pr": metrics["auc_pr"], "loss": metrics["train_log_loss"],
                     "rows_left_out": float(metrics["n_left_out"])},
            params={"maxIter": logreg.MAX_ITER, "regParam": 0.0, "test_ratio": 0.3, "seed": 42})
    snap = snapshot if isinstance(snapshot, dt.date) else dt.date.fromisoformat(snapshot)
    out = spark.createDataFrame(
        [(snap, n_train, n_test, metrics["auc_roc"], metrics["auc_pr"])],
        "snapshot date, n_train bigint, n_test bigint, auc_roc double, auc_pr double",
    )
    return out, version


def churn_training_run(spark: SparkSession, data_dir: str, snapshot=EXTRACT) -> DataFrame:
    """Preparation and training of one extract in one application, returning the run's metrics."""
    out, _ = churn_training_run_into(spark, table_path(data_dir, "subscribers"), run_dir(spark, "churn_training"),
                                     snapshot)
    return out


def score_raw_with(model: PipelineModel, raw: DataFrame, version: str) -> DataFrame:
    """Apply a saved raw-to-prediction pipeline to the latest encodable records.

    The pipeline does its own cleaning, so it receives the raw columns.  Records
    without a tenure can't be scored and get a null probability.
    """
    from churnwatch.operators.records import latest_records
    from churnwatch.plans.features import encodable

    latest = latest_records(raw)
    latest = latest.where(encodable(latest))
    out = model.transform(latest.where("tenure is not null"))
    p, missing = vector_to_array("probability")[1], F.lit(None).cast("double")
    return out.select(ID, SNAPSHOT, p.alias("probability"), "prediction").union(
        latest.where("tenure is null").select(ID, SNAPSHOT, missing, missing)).withColumn("model_version", F.lit(version))


def batch_score_raw(spark: SparkSession, data_dir: str, current=dt.date(2024, 12, 1)) -> DataFrame:
    """Train on the November extract, reload the saved pipeline and score December raw rows."""
    _, version = churn_training_run_into(spark, table_path(data_dir, "subscribers"),
                                         run_dir(spark, "churn_training"))
    model = store.load_model(spark, store_dir(spark, "models"), MODEL_NAME, version)
    raw = read_table(spark, data_dir, "subscribers").where(F.col(SNAPSHOT) == as_date(current))
    return score_raw_with(model, raw, version)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of a saved model: predictions before saving and after loading, side by side.

    A raw-to-prediction pipeline is trained on the November extract, saved, loaded
    back from the store and applied to the raw rows of its test customers.
    """
    from churnwatch.plans.features import EXTRACT

    out_dir = run_dir(spark, "churn_training")
    _, version = churn_training_run_into(spark, table_path(data_dir, "subscribers"), out_dir)
    root = store_dir(spark, "models")
    loaded = store.load_model(spark, root, MODEL_NAME, version)
    raw = read_table(spark, data_dir, "subscribers").where(F.col(SNAPSHOT) == as_date(EXTRACT))
    again = score_raw_with(loaded, raw, version).select(ID, SNAPSHOT, F.col("probability").alias("loaded_p"))
    feats = spark.read.parquet(os.path.join(out_dir, "features")).where(F.col("split") == "test")
    stored = store.read_versions(spark, root).where(
        (F.col("model_name") == MODEL_NAME) & (F.col("version") == version)
    ).first()
    direct = feats.select(
        ID, SNAPSHOT, sigmoid(fixed_margin("features", stored["weights"], stored["intercept"])).alias("saved_p")
    )
    schema = store.load_schema(spark, root, MODEL_NAME, version)
    return direct.join(again, [ID, SNAPSHOT]).select(
        ID, SNAPSHOT, F.lit(version).alias("version"), F.lit(schema["input"]).alias("input_schema"),
        "saved_p", "loaded_p", (F.abs(F.col("saved_p") - F.col("loaded_p")) < 1e-9).alias("same"),
    )


#: A back-test gives each task about so many scores; with sampled range bounds, some tasks get a quarter more.
SCORES_PER_TASK = 400_000


def version_backtest(spark: SparkSession, data_dir: str, month=dt.date(2024, 11, 1), width: int = 23) -> DataFrame:
    """ROC area of every registered version with weights on one labelled month.

    Every row is scored by every candidate model: a dense product of the row
    batch with the coefficient matrix, done per Arrow batch with NumPy.  The
    matrix is shipped with the task and applied in slices of models, so memory
    stays bounded, and the number of tasks grows with that of the scores; products are accumulated left to right as in the SQL
    scoring, so scores match the single-model path bit for bit.  The curve
    points of all models then come from one distributed aggregate.
    """
    import pandas as pd

    reg = newest_versions(registry(spark, data_dir)).where(F.col("weights").isNotNull() & (F.size("weights") == width))
    models = reg.select("model_name", "version", "intercept", "weights").orderBy("model_name", "version").collect()
    if not models:
        return spark.createDataFrame([], "model_name string, version string, n bigint, auc_roc double")
    weights = np.array([list(m["weights"]) for m in models], dtype=np.float64)
    intercepts = np.array([float(m["intercept"]) for m in models], dtype=np.float64)
    rows = usable_rows(feature_rows(spark, data_dir), width).where(F.col(SNAPSHOT) == as_date(month)).select("features", "label")
    tasks = -(-rows.count() * len(models) // SCORES_PER_TASK)
    if tasks > 1:
        rows = rows.repartition(max(tasks, spark.sparkContext.defaultParallelism))
    many = tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))

    def score_all(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy())
            for first in range(0, len(weights), 200):
                w = weights[first:first + 200]
                acc = x[:, [0]] * w[:, 0]
                for i in range(1, width):
                    acc = acc + x[:, [i]] * w[:, i]
                p = 1.0 / (1.0 + np.exp(-(intercepts[first:first + 200] + acc)))
                n, k = p.shape
                yield pd.DataFrame({"model": np.tile(np.arange(first, first + k, dtype=np.int32), n), "score": p.ravel(),
                                    "label": np.repeat(pdf["label"].to_numpy(), k)})

    scored = rows.mapInPandas(score_all, "model int, score double, label double")
    a = curves.areas(scored, ["model"], "score", "label", partitions=tasks if many else None, few_ties=True)
    names = spark.createDataFrame([(i, m["model_name"], m["version"]) for i, m in enumerate(models)],
                                  "model int, model_name string, version string")
    return a.join(F.broadcast(names), "model").select(
        "model_name", "version", (F.col("n_pos") + F.col("n_neg")).alias("n"), "auc_roc"
    )


def rolling_backtest(spark: SparkSession, data_dir: str, first=dt.date(2024, 2, 1), last=dt.date(2024, 11, 1), width: int = 23) -> DataFrame:
    """For each month, fit on all earlier labelled months and evaluate on that month.

    The fits of all months share their passes over the rows, and so do the scores and areas.  A month before which only
    one class occurs is scored alike throughout.
    """
    path = os.path.join(run_dir(spark, "rolling_backtest"), "rows")
    usable_rows(feature_rows(spark, data_dir), width).select(SNAPSHOT, "features", "label").write.parquet(path)
    rows = spark.read.parquet(path)
    counts = {r[SNAPSHOT]: r["count"] for r in rows.groupBy(SNAPSHOT).count().collect()}  # a row for each month
    every = sorted(counts)
    place = F.array_position(F.array(*map(F.lit, every)), F.col(SNAPSHOT)).cast("int") - 1
    months = [m for m in every if first <= m <= last]
    takes = np.array([[earlier < m for m in months] for earlier in every]).reshape(len(every), len(months))
    fits = fit_groups(rows.withColumn("group", place), takes, width) if months else []
    models = spark.createDataFrame([(m, sum(n for d, n in counts.items() if d < m), *(fit or (0.0, [0.0] * width))) for m, fit in zip(months, fits)],
                                   "month date, n_train bigint, intercept double, weights array<double>")
    scored = rows.join(F.broadcast(models), F.col(SNAPSHOT) == F.col("month")).select(
        "month", "n_train", "label", sigmoid(margin("features", "weights", "intercept")).alias("score"))
    return curves.areas(scored, ["month", "n_train"], "score", "label").select(
        "month", "n_train", (F.col("n_pos") + F.col("n_neg")).alias("n_test"), "auc_roc", "auc_pr")
