"""Pearson correlations of many columns at once, in one pass.

For each group, a partition keeps square matrices: for every pair of columns the number
of rows that have both, their means, and their summed squares and products around these.
Such matrices merge exactly as single values do, so neither the rows are multiplied by
the pairs nor does a large group meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups whose matrices a task holds before it passes them on.
HELD = 500


def moments(values: np.ndarray) -> np.ndarray:
    """n, mean, squares, products, least and greatest for each pair (a, b) of columns: of column a, over the rows that have both."""
    there = ~np.isnan(values)
    both = there.T.astype(float) @ there
    low, high = (np.stack([f(np.where(there, values, fill)[there[:, b]], axis=0, initial=fill) for b in range(values.shape[1])], axis=1)
                 for f, fill in ((np.min, np.inf), (np.max, -np.inf)))
    centre = np.where(there.any(axis=0), np.nansum(values, axis=0) / np.maximum(1, there.sum(axis=0)), 0)
    near = np.where(there, values - centre, 0)
    shift = near.T @ there / np.maximum(1, both)
    squares = (near**2).T @ there - both * shift**2
    return np.stack([both, shift + centre[:, None], squares, near.T @ near - both * shift * shift.T, low, high])


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The moments of two sets of rows together."""
    n = one[0] + other[0]
    apart, weight = other[1] - one[1], one[0] * other[0] / np.maximum(1, n)
    mean = np.where(one[0] > 0, one[1] + apart * other[0] / np.maximum(1, n), other[1])
    squares, products = one[2] + other[2] + weight * apart**2, one[3] + other[3] + weight * apart * apart.T
    return np.stack([n, mean, squares, products, np.minimum(one[4], other[4]), np.maximum(one[5], other[5])])


def correlations(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, metric_a, metric_b, n, correlation) for each group of ``key`` and each pair of ``columns``, metric_a the smaller name.

    n counts the rows in which both are non-null; the correlation is over exactly these,
    and null below two rows or where either column has a single value. A null key is a group.
    """
    names, size = sorted(columns), len(columns)
    kind = df.schema[key].dataType.simpleString()

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, np.ndarray] = {}
        rows = lambda: pd.DataFrame({"key": held.keys(), "moments": [m.ravel() for m in held.values()]})
        for batch in batches:
            for group, part in batch.groupby("key", sort=False):
                found = moments(part[names].to_numpy(dtype=float, na_value=np.nan))
                held[group] = merged(held[group], found) if group in held else found
            if len(held) > HELD:
                yield rows()
                held.clear()
        yield rows()

    def whole(parts: pd.DataFrame) -> pd.DataFrame:
        total = None
        for part in parts["moments"]:
            part = np.reshape(part, (6, size, size))
            total = part if total is None else merged(total, part)
        n, _, squares, products, low, high = total
        known = (n > 1) & (low < high) & (low < high).T
        with np.errstate(all="ignore"):
            found = np.where(known, np.clip(products / np.sqrt(squares) / np.sqrt(squares.T), -1, 1), np.nan)
        a, b = np.triu_indices(size, 1)
        return pd.DataFrame({
            "key": parts["key"].iloc[0], "metric_a": np.array(names)[a], "metric_b": np.array(names)[b], "n": n[a, b].astype(int), "r": found[a, b]
        })

    text = F.coalesce(F.col(key).cast("string"), F.lit(""))  # pandas leaves null keys out
    parts = df.select(text.alias("key"), *names).mapInPandas(partial, "key string, moments array<double>")
    found = parts.groupBy("key").applyInPandas(whole, "key string, metric_a string, metric_b string, n bigint, r double")
    group = F.nullif("key", F.lit("")).cast(kind).alias(key)
    return found.select(group, "metric_a", "metric_b", "n", F.when(~F.isnan("r"), F.col("r")).alias("correlation"))
