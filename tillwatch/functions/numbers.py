"""Guards for doubles that may be null, NaN or infinite. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_sql(value: str, default: str = "NULL") -> str:
    """Return SQL for the value if finite, else ``default``. Spark sorts NaN above infinity, so one check covers both."""
    return f"if(abs({value}) < double('inf'), {value}, {default})"


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(finite_sql(value))


def finite_or_zero(value: str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.expr(finite_sql(value, "0D"))


def is_finite(value: str) -> Column:
    """Return whether the value is finite, or null for null input."""
    return F.expr(f"abs({value}) < double('inf')")
