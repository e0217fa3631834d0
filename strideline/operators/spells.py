"""Unbroken runs of equal states in a series, such as one stay in rehab or the time that a tag was valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPELL = "_spell"


def number_spells(df: DataFrame, keys: Sequence[str], order: str, state: str) -> DataFrame:
    """``df`` with the number of the unbroken run of equal ``state`` that each row belongs to; null equals null.

    Each series holds at most one row for each value of ``order``.
    """
    series = Window.partitionBy(*keys).orderBy(order)
    same = F.col(state).eqNullSafe(F.lag(state).over(series)) & (F.row_number().over(series) > 1)
    return df.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn(SPELL, F.sum("_new").over(series)).drop("_new")


def following(keys: Sequence[str], value: str) -> Column:
    """``value`` of the next spell of the series, null for the last."""
    return F.lead(value).over(Window.partitionBy(*keys).orderBy(SPELL))
