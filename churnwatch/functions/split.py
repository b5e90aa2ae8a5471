"""Reproducible train/test assignment from a hash of the customer id.

The hash depends only on the seed and the id, so the split does not move when
the data is repartitioned, reordered or extended, and the same customer lands on
the same side in every extract.  No sort or sample is planned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwatch.functions.text import col_of


def split_bucket(customer_id: str | Column, seed: int = 42) -> Column:
    """First 8 hex digits of MD5('<seed>:<id>') as an unsigned integer, mod 10000."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(customer_id)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(10000)


def is_test(customer_id: str | Column, test_ratio: float = 0.3, seed: int = 42) -> Column:
    return split_bucket(customer_id, seed) < F.lit(int(round(test_ratio * 10000)))


def split_label(customer_id: str | Column, test_ratio: float = 0.3, seed: int = 42) -> Column:
    return F.when(is_test(customer_id, test_ratio, seed), F.lit("test")).otherwise(F.lit("train"))


def random_split(df, test_ratio: float = 0.3, seed: int = 42):
    """(train, test) by Spark's seeded ``randomSplit``.

    Sizes are approximate and the assignment depends on partitioning, so a
    rerun on repartitioned data can move rows; prefer :func:`is_test`.
    """
    train, test = df.randomSplit([1.0 - test_ratio, test_ratio], seed)
    return train, test
