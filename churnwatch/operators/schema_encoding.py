"""Feature encoding whose columns come from the schema of the rows.

An extract may gain columns that no job has seen.  Only the id, the label, the numeric columns, the one-hot columns
and those without meaning for a model are named; every other column, whatever its name or type, is a category.

Levels are kept as a table ``(place, column, level, n, index)``, not as literals in a plan, so a category may have any
number of them.  A category with few levels is looked up in a literal map; rows are joined to the table for the others.

Order of the slots: one-hot blocks of ``k - 1`` slots, the level index of every other category in schema order (``k``
for a level unseen in train), then ``(x - mean) / std`` of the numeric columns.  Levels are numbered by falling train
count, ties by text.

Defined cases: a null number gives a null slot; a numeric column that doesn't vary gives 0.0; names may clash with
those used here; without train rows every level is unseen.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.functions.text import norm_text, parse_number
from churnwatch.operators.numbering import numbered
from churnwatch.operators.registry import broadcast_if_small

#: Categories with more levels are joined to the level table.
FEW_LEVELS = 100
LABEL_PLACE = -1


@dataclass(frozen=True)
class Roles:
    """What each column of an extract is for."""

    id: str
    label: str
    one_hot: tuple[str, ...]
    ordinal: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def categories(self) -> tuple[str, ...]:
        return self.one_hot + self.ordinal


def column_roles(schema: T.StructType, *, id: str, label: str, numeric: tuple[str, ...], one_hot: tuple[str, ...],
                 unused: tuple[str, ...] = ()) -> Roles:
    """Roles of all columns of a schema: those that aren't named are ordinal categories."""
    named = {id, label, *numeric, *one_hot, *unused}
    if lacking := sorted(named - set(schema.names)):
        raise ValueError(f"the extract lacks columns: {', '.join(lacking)}")
    return Roles(id, label, tuple(one_hot), tuple(c for c in schema.names if c not in named), tuple(numeric))


def _named(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def _one_hot(index: Column, size: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(size - 2)), lambda slot: F.coalesce(slot == index, F.lit(False)).cast("double"))


def by_role(rows: DataFrame, roles: Roles) -> DataFrame:
    """``id, label, categories array<string>, numbers array<double>``: from here on no name of the extract matters."""
    kinds = dict(rows.dtypes)
    number = lambda c: parse_number(_named(c)) if kinds[c] == "string" else _named(c).cast("double")
    return rows.select(
        _named(roles.id).alias("id"), norm_text(_named(roles.label).cast("string")).alias("label"),
        F.array(*[norm_text(_named(c).cast("string")) for c in roles.categories]).cast("array<string>").alias("categories"),
        F.array(*map(number, roles.numeric)).cast("array<double>").alias("numbers"))


def _levels(kept: DataFrame, train: DataFrame, roles: Roles) -> DataFrame:
    """Every level with its number, however many a column has: one sort over all columns, split by range."""
    labels = kept.select(F.lit(LABEL_PLACE).alias("place"), F.col("label").alias("level"))
    levels = labels.unionByName(train.select(F.posexplode("categories").alias("place", "level")))
    counts = levels.groupBy("place", "level").agg(F.count("*").alias("n"))
    rows = numbered(counts, [F.col("place"), F.desc("n"), F.col("level")], "at", "levels")
    first = rows.groupBy("place").agg(F.min("at").alias("first"))  # a row for each column
    names = F.array(*map(F.lit, (roles.label, *roles.categories)))
    return rows.join(F.broadcast(first), "place").select(
        "place", F.get(names, F.col("place") + 1).alias("column"), "level", "n", (F.col("at") - F.col("first")).alias("index"))


@dataclass(frozen=True)
class SchemaEncoding:
    """Fitted state.  The level table stays on the shared file system; only sizes and short lists are held here."""

    roles: Roles
    levels: DataFrame
    sizes: tuple[int, ...]
    few: dict[int, dict[str, int]]
    scale: tuple[tuple[float | None, float | None], ...]

    @classmethod
    def fit(cls, kept: DataFrame, train: DataFrame, roles: Roles, folder: str) -> SchemaEncoding:
        """Label levels from all kept rows, everything else from train rows; both as :func:`by_role` gives them.

        The state is saved in ``folder``, where :meth:`load` finds it.
        """
        spark = kept.sparkSession
        _levels(kept, train, roles).write.parquet(os.path.join(folder, "levels"))
        numbers = [F.col("numbers")[i] for i in range(len(roles.numeric))]
        moments = train.agg(F.array(*[F.struct(F.mean(x), F.stddev_samp(x)) for x in numbers]).alias("m")).first()["m"] if numbers else []
        state = json.dumps({"roles": asdict(roles), "scale": [tuple(m) for m in moments]})
        spark.createDataFrame([(state,)], "value string").coalesce(1).write.text(os.path.join(folder, "state"))
        fitted = cls.load(spark, folder)
        fitted.slots().write.parquet(os.path.join(folder, "slots"))
        return fitted

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SchemaEncoding:
        state = json.loads(spark.read.text(os.path.join(folder, "state")).first()["value"])
        roles = Roles(**{k: v if isinstance(v, str) else tuple(v) for k, v in state["roles"].items()})
        levels = spark.read.parquet(os.path.join(folder, "levels"))
        sizes = {r["place"]: r["count"] for r in levels.groupBy("place").count().collect()}
        small = [p for p, n in sizes.items() if n <= FEW_LEVELS]
        few: dict[int, dict[str, int]] = {p: {} for p in small}
        for r in levels.where(F.col("place").isin(small)).collect():  # at most FEW_LEVELS rows for a column
            few[r["place"]][r["level"]] = r["index"]
        return cls(roles, levels, tuple(sizes.get(i, 0) for i in range(len(roles.categories))), few, tuple(map(tuple, state["scale"])))

    def slots(self) -> DataFrame:
        """``slot, source, level, mean, std``: what each slot of the features holds."""
        spark, width = self.levels.sparkSession, sum(max(0, n - 1) for n in self.sizes[:len(self.roles.one_hot)])
        begins = F.array(*[F.lit(sum(max(0, n - 1) for n in self.sizes[:i])) for i in range(len(self.roles.one_hot))]).cast("array<int>")
        blocks = F.array(*map(F.lit, self.sizes[:len(self.roles.one_hot)])).cast("array<int>")
        one_hot = self.levels.where(F.col("place").between(0, len(self.roles.one_hot) - 1) & (F.col("index") < F.get(blocks, F.col("place")) - 1)).select(
            (F.get(begins, F.col("place")) + F.col("index")).cast("int").alias("slot"), F.col("column").alias("source"), "level",
            F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("std"))
        others = [(c, None, None) for c in self.roles.ordinal] + [(c, *s) for c, s in zip(self.roles.numeric, self.scale)]
        return one_hot.unionByName(spark.createDataFrame([(width + i, c, None, m, s) for i, (c, m, s) in enumerate(others)], one_hot.schema))

    def _index(self, rows: DataFrame, place: int, value: Column) -> tuple[DataFrame, Column]:
        """The rows, joined to the level table if need be, and the number of a level in them; null if it is unseen."""
        if place in self.few:
            if not self.few[place]:
                return rows, F.lit(None).cast("long")
            known = F.create_map(*[F.lit(x) for level in self.few[place].items() for x in level])
            return rows, F.try_element_at(known, value).cast("long")
        own, out = self.levels.where(F.col("place") == place), f"index_{place}"
        table = broadcast_if_small(own.select(F.col("level").alias(f"level_{place}"), F.col("index").alias(out)))
        return rows.join(table, value == F.col(f"level_{place}"), "left").drop(f"level_{place}"), F.col(out)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``features`` to rows as :func:`by_role` gives them, and turn ``label`` into its number; other columns stay.

        Columns that such rows bring along must not be named ``index_<number>`` or ``level_<number>``.
        """
        kept = [c for c in rows.columns if c != "label"]
        rows, label = self._index(rows, LABEL_PLACE, F.col("label"))
        parts = []
        for i, size in enumerate(self.sizes):
            rows, index = self._index(rows, i, F.col("categories")[i])
            if i >= len(self.roles.one_hot):
                parts.append(F.array(F.coalesce(index, F.lit(size)).cast("double")))
            elif size > 1:
                parts.append(_one_hot(index, size))
        for i, (mean, std) in enumerate(self.scale):
            parts.append(F.array((F.col("numbers")[i] - mean) / std if std else F.lit(0.0)))
        return rows.select(*kept, label.cast("double").alias("label"), F.concat(*parts).alias("features"))
