"""Encoding of columns taken from the schema, on small rows made up here."""

import pytest
from pyspark.sql import functions as F

from churnwatch.operators import schema_encoding
from churnwatch.operators.schema_encoding import SchemaEncoding, by_role, column_roles

NAMES = dict(id="id", label="label", numeric=("total",), one_hot=("plan",), unused=("loaded",))


@pytest.fixture(scope="module")
def extract(spark):
    """Columns of several types, some named as the encoding names its own."""
    rows = [(f"c{i}", "Yes" if i % 4 == 0 else "no ", ["a", "B ", "c"][i % 3 if i < 9 else 0], str(i) if i else " ", i % 2 == 0, [i % 5], float(i % 7), None)
            for i in range(40)]
    return spark.createDataFrame(rows, "id string, label string, plan string, total string, `index.0` boolean, categories array<int>, features double, loaded string")


def test_every_other_column_is_a_category(extract):
    roles = column_roles(extract.schema, **NAMES)
    assert roles.ordinal == ("index.0", "categories", "features")
    with pytest.raises(ValueError, match="plan"):
        column_roles(extract.drop("plan").schema, **NAMES)


@pytest.mark.parametrize("few", [100, 1])
def test_levels_are_numbered_by_train_count_and_reloaded(spark, extract, tmp_path, few, monkeypatch):
    monkeypatch.setattr(schema_encoding, "FEW_LEVELS", few)
    rows = by_role(extract, column_roles(extract.schema, **NAMES))
    train = rows.where("id != 'c1'")
    SchemaEncoding.fit(rows, train, column_roles(extract.schema, **NAMES), str(tmp_path / "state"))
    fitted = SchemaEncoding.load(spark, str(tmp_path / "state"))
    names = [(r.source, r.level) for r in fitted.slots().orderBy("slot").collect()]
    assert names == [("plan", "a"), ("plan", "c"), ("index.0", None), ("categories", None), ("features", None), ("total", None)]
    new = rows.unionByName(rows.where("id = 'c3'").select(F.lit("new").alias("id"), "label", F.array(*map(F.lit, ["zzz", "true", "[9]", "0.0"])).alias("categories"), "numbers"))
    found = {r.id: (r.label, r.features) for r in fitted.encode(new).collect()}
    scale = train.select(F.mean(F.col("numbers")[0]).alias("m"), F.stddev_samp(F.col("numbers")[0]).alias("s")).first()
    # levels that are equally frequent stand in the order of their text
    assert found["c0"] == (1.0, [1.0, 0.0, 0.0, 0.0, 0.0, None])
    assert found["c5"][1] == pytest.approx([0.0, 1.0, 1.0, 0.0, 5.0, (5 - scale.m) / scale.s])
    assert found["new"] == (0.0, [0.0, 0.0, 0.0, 5.0, 0.0, pytest.approx((3 - scale.m) / scale.s)])


def test_fit_without_train_rows(spark, extract, tmp_path):
    roles = column_roles(extract.schema, **NAMES)
    rows = by_role(extract, roles)
    fitted = SchemaEncoding.fit(rows, rows.limit(0), roles, str(tmp_path / "state"))
    assert {tuple(r.features) for r in fitted.encode(rows).collect()} == {(0.0, 0.0, 0.0, 0.0)}
    assert fitted.encode(rows.limit(0)).count() == 0
