"""Text normalisation and number parsing as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A total is a signed decimal with an optional exponent, or NaN / Infinity in any
# case.  Spark's own string-to-double cast is looser (it takes "inf", "1.5d",
# hexadecimal and tabs), so the text is gated by this pattern first.
NUMBER_PATTERN = r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff][Ii][Nn][Ii][Tt][Yy])$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(F.trim(col_of(c)))


def trimmed(c: str | Column) -> Column:
    """Text without any white space around it: spaces, tabs and line ends alike."""
    return F.trim(col_of(c), F.lit(" \t\n\r\f\v"))


def parse_number(c: str | Column) -> Column:
    """Parse trimmed text as a double; blank or malformed text gives null.

    Accepts ``12.5``, ``-3``, ``1e3``, ``.5``, ``NaN`` and ``Infinity`` (any
    case, optionally signed).  Thousands separators, ``N/A`` and ``--`` give null.
    """
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_blank(c: str | Column) -> Column:
    """True when the text is null or empty after trimming."""
    t = trimmed(c)
    return t.isNull() | (t == F.lit(""))


def is_finite(c: str | Column) -> Column:
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def sql_literal(value: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
