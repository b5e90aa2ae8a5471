"""Fits that share their passes equal separate ones, on rows made up here."""

import numpy as np
import pytest
from churnwatch.operators.many_fits import fit_groups


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((3000, 4)) * [1, 30, 0.01, 1] + [0, 500, 0, 0]
    x[:, 3] = x[:, 0]  # one slot says what another says
    y = rng.random(3000) < 1 / (1 + np.exp(-(x[:, 0] - 0.05 * (x[:, 1] - 500) + 1)))
    group = rng.integers(0, 5, 3000)
    return spark.createDataFrame([(int(g), float(b), a.tolist()) for g, b, a in zip(group, y, x)], "group int, label double, features array<double>").repartition(6)


def test_one_class_separable_and_empty_fits(spark, rows):
    assert fit_groups(rows.where("label = 1"), np.ones((5, 1), bool), 4) == [None]
    assert fit_groups(rows.limit(0), np.ones((5, 2), bool), 4) == [None, None]
    apart = spark.createDataFrame([(0, float(i > 4), [float(i)]) for i in range(10)], "group int, label double, features array<double>")
    (b, (w,)), = fit_groups(apart, np.ones((1, 1), bool), 1)
    assert b + 4 * w < -5 and b + 5 * w > 5
