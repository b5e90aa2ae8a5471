"""The scoring request log: first receipts, body validation and unpacking.

A body is valid when it is a JSON object whose ``features`` value is an array
of arrays of JSON numbers (integers allowed; null, strings and booleans not),
each inner array of the model's width.  Spark's ``from_json`` alone lets nulls
and ragged rows through and cannot tell ``1`` from ``"1"``, so the raw text of
``features`` is also matched against the JSON number grammar.  One bad inner
array fails the whole request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEGACY_MODEL = "churn_lr_legacy"
LEGACY_WIDTH = 20
DEFAULT_WIDTH = 23

_NUM = r"-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?(?:[eE][+-]?[0-9]++)?"
_ROW = rf"\[\s*+(?:{_NUM}(?:\s*+,\s*+{_NUM})*+)?\s*+\]"
FEATURES_PATTERN = rf"^\[\s*+(?:{_ROW}(?:\s*+,\s*+{_ROW})*+)?\s*+\]$"
BODY_SCHEMA = "struct<features: array<array<double>>>"


def first_receipts(requests: DataFrame) -> DataFrame:
    """One row per request_id: name and body of its earliest receipt, first/last time, deliveries.

    A partial aggregate, so retries and repeats of a hot request are merged in
    each task before the shuffle.  A log without bodies gives receipts without
    them, so jobs that only count requests need not read them.
    """
    kept = [c for c in ("model_name", "body") if c in requests.columns]
    return requests.groupBy("request_id").agg(
        F.min_by(F.struct(*kept), F.col("received_at")).alias("f"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_deliveries"),
    ).select(
        "request_id",
        *[F.col(f"f.{c}").alias(c) for c in kept],
        "first_received_at",
        "last_received_at",
        "n_deliveries",
    )


def default_width(model_name: str | Column = "model_name") -> Column:
    m = F.col(model_name) if isinstance(model_name, str) else model_name
    return F.when(m == F.lit(LEGACY_MODEL), F.lit(LEGACY_WIDTH)).otherwise(F.lit(DEFAULT_WIDTH))


def check_bodies(df: DataFrame, width: Column, body: str = "body") -> DataFrame:
    """Add ``_vectors array<array<double>>`` and ``_error string`` (exactly one is null).

    The two parses of the body are staged as columns of their own, so each
    runs once per row; the checks that follow, including the interpreted
    higher-order width check, only read those columns.
    """
    b = F.col(body)
    # parsed as the only item of a list: text behind the object then makes the list invalid or longer
    whole = F.from_json(F.concat(F.lit("["), b, F.lit("]")), f"array<{BODY_SCHEMA}>", {"allowSingleQuotes": "false"})
    staged = df.withColumn("_parsed", F.when(F.size(whole) == 1, whole[0])).withColumn(
        "_raw", F.get_json_object(b, "$.features")
    )
    vectors = F.col("_parsed.features")
    error = (
        F.when(F.col("_parsed").isNull() | ~b.rlike(r"^[ \t\r\n]*\{") | ~b.rlike(r"\}[ \t\r\n]*$"),
               F.lit("body is not a JSON object"))
        .when(F.col("_raw").isNull() | vectors.isNull(), F.lit("features missing or not a list of lists"))
        .when(~F.col("_raw").rlike(FEATURES_PATTERN), F.lit("features hold a value that is not a number"))
        .when(~F.forall(vectors, lambda v: F.size(v) == width), F.lit("feature row of the wrong width"))
    )
    checked = staged.withColumn("_error", error)
    return checked.withColumn("_vectors", F.when(F.col("_error").isNull(), vectors)).drop("_parsed", "_raw")


def unpack(requests: DataFrame, width: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per feature vector of a valid body, or one error row per invalid body.

    Output: ``request_id, *keep, position, features, error``.  One pass: an outer
    explode yields a single null row for an invalid body (kept, with its error)
    and for an empty valid body (dropped).
    """
    w = width if width is not None else default_width()
    chk = check_bodies(requests, w)
    out = chk.select(
        "request_id",
        *keep,
        F.posexplode_outer(F.col("_vectors")).alias("position", "features"),
        F.col("_error").alias("error"),
    )
    return out.where(F.col("error").isNotNull() | F.col("position").isNotNull())
