"""Logistic scoring of ``array<double>`` features with SQL higher-order functions.

Scores stay inside whole-stage code generation: no Python UDF and no vector
conversion is needed to apply stored coefficients.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwatch.functions.text import col_of


def margin(features: str | Column, weights: str | Column, intercept: str | Column) -> Column:
    """m = intercept + sum(weights[i] * features[i]) for per-row weight arrays.

    Higher-order functions are evaluated without code generation; use
    :func:`fixed_margin` when the coefficients are known.
    """
    products = F.zip_with(col_of(features), col_of(weights), lambda x, w: x * w)
    return col_of(intercept) + F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def fixed_margin(features: str | Column, weights, intercept: float) -> Column:
    """m for known coefficients, as plain arithmetic inside whole-stage code generation.

    Products are summed left to right and the intercept added last, the same
    order as :func:`margin`, so both give bit-identical scores.
    """
    f = col_of(features)
    terms = [f[i] * F.lit(float(w)) for i, w in enumerate(weights)]
    if not terms:
        return F.lit(float(intercept))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.lit(float(intercept)) + total


def sigmoid(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def all_finite(features: str | Column) -> Column:
    """Non-null array whose every element is a finite number."""
    f = col_of(features)
    return f.isNotNull() & F.forall(
        f, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )


def scorable(features: str | Column, width: int | Column) -> Column:
    """Features usable by a model of the given width: right length, all finite."""
    f = col_of(features)
    w = width if isinstance(width, Column) else F.lit(width)
    return all_finite(f) & (F.size(f) == w)


def predicted_class(probability: Column) -> Column:
    """1.0 only when the probability is strictly above one half."""
    return F.when(probability > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))
