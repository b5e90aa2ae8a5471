"""Model registry views: the serving version, its stage history and as-of lookups.

A version serves when its ``stage`` tag is exactly ``Production`` (case and
spaces matter) and it is the highest such version of its model, comparing
version numbers as integers so ``10`` beats ``9``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCTION = "Production"
# Largest table (in rows) that is broadcast to the executors by these operators.
BROADCAST_ROW_LIMIT = 1_000_000


def version_number(c: str = "version") -> Column:
    return F.col(c).try_cast("bigint")


def stage_tag() -> Column:
    return F.try_element_at(F.col("tags"), F.lit("stage"))


def newest_versions(registry: DataFrame) -> DataFrame:
    """One row per (model_name, version): a store appends a row for each change of a version's tags, and the newest counts."""
    others = [c for c in registry.columns if c not in ("model_name", "version")]
    newest = F.max_by(F.struct(*others), "created_at").alias("r")
    return registry.groupBy("model_name", "version").agg(newest).select("model_name", "version", "r.*").select(*registry.columns)


def production_versions(registry: DataFrame) -> DataFrame:
    """Per model_name with a tagged version: the highest version tagged Production."""
    tagged = newest_versions(registry).where(stage_tag() == F.lit(PRODUCTION))
    best = F.max_by(
        F.struct("version", "created_at", "run_id", "intercept", "weights"), version_number()
    ).alias("v")
    return tagged.groupBy("model_name").agg(best).select(
        "model_name",
        F.col("v.version").alias("version"),
        F.col("v.created_at").alias("created_at"),
        F.col("v.run_id").alias("run_id"),
        F.col("v.intercept").alias("intercept"),
        F.col("v.weights").alias("weights"),
    )


@dataclass(frozen=True)
class ServingModel:
    name: str
    version: str
    intercept: float
    weights: tuple[float, ...]

    @property
    def width(self) -> int:
        return len(self.weights)

    def weight_column(self) -> Column:
        return F.array(*[F.lit(float(w)) for w in self.weights])

    def margin(self, features: str | Column = "features") -> Column:
        from churnwatch.functions.scoring import fixed_margin

        return fixed_margin(features, self.weights, self.intercept)


class NoServingModel(RuntimeError):
    """Raised when a model name has no loadable production version."""


class MissingWeights(NoServingModel):
    """Raised when there is a production version, but nothing to score with."""


def serving_model(registry: DataFrame, name: str) -> ServingModel:
    """The production version of one model; raises if there is none or it has no weights.

    Only that one row (a single model's coefficients) is brought to the driver.
    """
    rows = production_versions(registry.where(F.col("model_name") == F.lit(name))).collect()
    if not rows:
        raise NoServingModel(f"model {name!r} has no version tagged stage={PRODUCTION!r}")
    r = rows[0]
    if r["weights"] is None:
        raise MissingWeights(f"model {name!r} version {r['version']} has no stored weights")
    return ServingModel(name, r["version"], float(r["intercept"]), tuple(float(w) for w in r["weights"]))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint only after counting the rows (for small dimension tables)."""
    return F.broadcast(df) if df.count() <= limit else df


def stage_events(stage_changes: DataFrame) -> DataFrame:
    """Distinct tag changes, one per (model, version, time)."""
    return stage_changes.groupBy("model_name", "version", "changed_at").agg(F.max("stage").alias("stage"))


def serving_at_changes(stage_changes: DataFrame) -> DataFrame:
    """``model_name, t, serving``: the highest version that is in Production right after each change, or null.

    The change times of a model are numbered.  A stretch of numbers in which a version is in Production is cut into blocks of
    1, 2, 4 ... numbers, of which a number is in one per size.  So a version is written down once for a block, not for
    every change in it, and a change looks up its own few blocks: the work grows with n log n.
    """
    by_time, whole = Window.partitionBy("model_name").orderBy("changed_at"), Window.partitionBy("model_name")
    events = stage_events(stage_changes).withColumn("place", F.dense_rank().over(by_time) - 1).withColumn("places", F.max("place").over(whole) + 1)
    after = F.lead("place").over(Window.partitionBy("model_name", "version").orderBy("changed_at"))
    held = events.withColumn("end", F.coalesce(after, "places")).where(F.col("stage") == F.lit(PRODUCTION))
    size = F.explode(F.sequence(F.lit(0), F.floor(F.log2(F.col("end"))).cast("int"))).alias("size")
    first, last = F.expr("shiftright(place + shiftleft(1, size) - 1, size)"), F.expr("shiftright(end, size)")
    blocks = held.select("model_name", "version", "place", "end", size).withColumns({"first": first, "last": last}).where("first < last").select(
        "model_name", "version", "size",
        F.explode(F.array_compact(F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("last") % 2 == 1, F.col("last") - 1)))).alias("block"))
    best = blocks.groupBy("model_name", "size", "block").agg(F.max_by("version", version_number()).alias("version"))
    own = F.explode(F.sequence(F.lit(0), F.floor(F.log2(F.col("places"))).cast("int"))).alias("size")
    points = events.select("model_name", F.col("changed_at").alias("t"), "place", "places").distinct().select("model_name", "t", "place", own)
    return points.withColumn("block", F.expr("shiftright(place, size)")).join(best, ["model_name", "size", "block"], "left").groupBy("model_name", "t").agg(
        F.max_by("version", version_number()).alias("serving"))


def serving_timeline(stage_changes: DataFrame) -> DataFrame:
    """Maximal intervals in which one version is the serving production version.

    Consecutive change times with the same serving version are merged.
    """
    hits = serving_at_changes(stage_changes)
    order = Window.partitionBy("model_name").orderBy("t")
    changed = hits.withColumn("prev", F.lag("serving").over(order)).where(
        ~F.col("serving").eqNullSafe(F.col("prev"))
    )
    return (
        changed.withColumn("valid_to", F.lead("t").over(order))
        .where(F.col("serving").isNotNull())
        .select("model_name", F.col("serving").alias("version"), F.col("t").alias("valid_from"), "valid_to")
    )


def server_reloads(stage_changes: DataFrame, registry: DataFrame) -> DataFrame:
    """Every reload of a model's server: ``model_name, t, found, loaded, version, intercept, weights``.

    A server reloads whenever a stage of its model changes.  It takes the version
    ``found`` in production; if there is none, or the registry has no weights for it,
    the reload fails (``loaded`` is false) and the ``version`` held before stays.
    """
    stored = registry.where(F.col("weights").isNotNull()).groupBy("model_name", F.col("version").alias("serving")).agg(
        F.max_by(F.struct(F.col("version"), "intercept", "weights"), "created_at").alias("m"))
    order = Window.partitionBy("model_name").orderBy("t")
    return serving_at_changes(stage_changes).join(stored, ["model_name", "serving"], "left").select(
        "model_name", "t", F.col("serving").alias("found"), F.col("m").isNotNull().alias("loaded"),
        F.last("m", ignorenulls=True).over(order).alias("held"),
    ).select("model_name", "t", "found", "loaded", "held.*")


def held_timeline(reloads: DataFrame) -> DataFrame:
    """Intervals ``[valid_from, valid_to)`` in which a server holds one version, from its first successful load on."""
    order = Window.partitionBy("model_name").orderBy("t")
    changed = reloads.withColumn("before", F.lag("version").over(order)).where(
        F.col("version").isNotNull() & ~F.col("version").eqNullSafe(F.col("before")))
    return changed.select("model_name", "version", "intercept", "weights", F.col("t").alias("valid_from"),
                          F.lead("t").over(order).alias("valid_to"))


def attribute_versions(requests: DataFrame, timeline: DataFrame, at: str = "received_at") -> DataFrame:
    """As-of join: each request gets the version of its model at time ``at``, with the timeline's other columns.

    The timeline has one row per change of serving version, a small table bounded
    by the tag history, so it is broadcast after a row count; the request side is
    never shuffled, which keeps a dominant model name from skewing a task.
    """
    tl = broadcast_if_small(timeline.withColumnRenamed("model_name", "tl_model"))
    cond = (
        (F.col("model_name") == F.col("tl_model"))
        & (F.col("valid_from") <= F.col(at))
        & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    )
    return requests.join(tl, cond, "left").drop("tl_model", "valid_from", "valid_to")


def stage_anomalies(registry: DataFrame) -> DataFrame:
    """Versions whose stage tag is a near miss of Production, or Production without weights."""
    registry, stage = newest_versions(registry), stage_tag()
    near = registry.where(
        (F.lower(F.trim(stage)) == F.lit("production")) & (stage != F.lit(PRODUCTION))
    ).select("model_name", "version", stage.alias("stage"), F.lit("near_production").alias("problem"))
    missing = registry.where((stage == F.lit(PRODUCTION)) & F.col("weights").isNull()).select(
        "model_name", "version", stage.alias("stage"), F.lit("missing_weights").alias("problem")
    )
    return near.unionByName(missing)
