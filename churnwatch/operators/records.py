"""Subscriber records: latest load per extract, cleaning and the kept rows of one extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.functions.text import norm_text, parse_number

ID = "customer_id"
SNAPSHOT = "snapshot_date"
LOADED = "loaded_at"
LABEL = "churn"

# Categorical columns in table order; senior_citizen is a 0/1 category.
CATEGORICAL = [
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "contract",
    "paperless_billing",
    "payment_method",
]
# Columns encoded one-hot, in feature-vector order; the rest are ordinal indices.
ONE_HOT = ["payment_method", "contract", "internet_service"]
ORDINAL = [c for c in CATEGORICAL if c not in ONE_HOT]
# Numeric inputs in feature-vector order; "total" is total_charges parsed.
NUMERIC = ["tenure", "monthly_charges", "total"]

# Canonical spelling of every category level, as delivered by the billing system.
CANONICAL_LEVELS = {
    "gender": ["Female", "Male"],
    "senior_citizen": ["0", "1"],
    "partner": ["No", "Yes"],
    "dependents": ["No", "Yes"],
    "phone_service": ["No", "Yes"],
    "multiple_lines": ["No", "Yes", "No phone service"],
    "internet_service": ["Fiber optic", "DSL", "No"],
    "online_security": ["No", "Yes", "No internet service"],
    "online_backup": ["No", "Yes", "No internet service"],
    "device_protection": ["No", "Yes", "No internet service"],
    "tech_support": ["No", "Yes", "No internet service"],
    "streaming_tv": ["No", "Yes", "No internet service"],
    "streaming_movies": ["No", "Yes", "No internet service"],
    "contract": ["Month-to-month", "One year", "Two year"],
    "paperless_billing": ["No", "Yes"],
    "payment_method": [
        "Electronic check",
        "Mailed check",
        "Bank transfer (automatic)",
        "Credit card (automatic)",
        "Digital wallet",
    ],
}


def as_date(d: str | dt.date) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def category_text(c: str) -> Column:
    """The category as text (senior_citizen is stored as a number)."""
    return F.col(c).cast("string")


def latest_records(subscribers: DataFrame) -> DataFrame:
    """One row per (customer_id, snapshot_date): the load with the greatest loaded_at.

    Rows equal in id, snapshot and loaded_at are copies, so any of them will do.
    ``max_by`` over a struct is a partial aggregate: each task reduces its own
    rows before the shuffle, so a customer with many deliveries costs one row
    per task, not one sort.
    """
    cols = [c for c in subscribers.columns if c not in (ID, SNAPSHOT)]
    rec = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(LOADED)).alias("r")
    return subscribers.groupBy(ID, SNAPSHOT).agg(rec).select(ID, SNAPSHOT, *[F.col("r")[c].alias(c) for c in cols])


def with_total(df: DataFrame) -> DataFrame:
    return df.withColumn("total", parse_number("total_charges"))


def is_kept(df: DataFrame) -> Column:
    """Rows the training job can use: label, charges, categories and a usable total."""
    cond = F.col(LABEL).isNotNull() & F.col("monthly_charges").isNotNull() & ~F.isnan("monthly_charges")
    cond = cond & F.col("total").isNotNull() & ~F.isnan("total")
    for c in CATEGORICAL:
        cond = cond & F.col(c).isNotNull()
    return cond


def normalised(df: DataFrame) -> DataFrame:
    """Categories and label trimmed and lower-cased (senior_citizen as text)."""
    return df.withColumns({c: norm_text(category_text(c)) for c in CATEGORICAL + [LABEL]})


def kept_rows(subscribers: DataFrame, snapshot: str | dt.date) -> DataFrame:
    """Latest, cleaned, normalised records of one extract that training can use."""
    rec = latest_records(subscribers.where(F.col(SNAPSHOT) == as_date(snapshot)))
    rec = with_total(rec)
    return normalised(rec.where(is_kept(rec)))
