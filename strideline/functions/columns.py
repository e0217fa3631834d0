"""Null-safe arithmetic on columns.

Missing values are NULL throughout: divisions by zero, empty frames and
non-finite inputs give NULL instead of infinities or errors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """Reference a column whose name may hold dots or other special characters."""
    return F.col(f"`{name}`")


def finite_or_null(c: Column) -> Column:
    """NaN and +/- infinity become NULL; other values pass unchanged."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when either side is NULL or den is 0."""
    return F.when(den != 0, num / den)


def row_mean(values: Iterable[Column]) -> Column:
    """Mean of the non-null values of a row, NULL when all are NULL."""
    vals = list(values)
    count = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in vals), F.lit(0))
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vals), F.lit(0.0))
    return F.when(count > 0, total / count)


def band_excess(r: Column, low: float, high: float) -> Column:
    """Distance of r outside [low, high]; 0 inside the band or when r is NULL."""
    return F.coalesce(F.greatest(r - F.lit(high), F.lit(low) - r, F.lit(0.0)), F.lit(0.0))


def slug_column_form(slug: Column) -> Column:
    """A service slug in column form: '%' to 'pct', '<' to '_lt', '+' to 'plus',
    parentheses dropped, runs of '_' made one, no '_' at either end."""
    s = F.replace(slug, F.lit("%"), F.lit("pct"))
    s = F.replace(s, F.lit("<"), F.lit("_lt"))
    s = F.replace(s, F.lit("+"), F.lit("plus"))
    s = F.regexp_replace(s, r"[()]", "")
    s = F.regexp_replace(s, r"_+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")
