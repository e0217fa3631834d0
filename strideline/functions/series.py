"""Measures of one dated series, for all of its metrics at once.

``days`` are ascending day numbers. ``x`` has a row for each of them and a column for
each metric; NaN stands for a missing value, here and in what is returned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def ratio(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    """num / den, missing when either side is or den is 0."""
    return np.divide(num, den, out=np.full(np.broadcast_shapes(num.shape, den.shape), np.nan), where=den != 0)


def lagged_ewma(days: np.ndarray, x: np.ndarray, spans: Sequence[int]) -> np.ndarray:
    """Exponentially weighted means of the earlier rows, by row, span and metric; 0 on the first day.

    Missing values leave the mean as it was.
    """
    fade = np.array([[(d - 1) / (d + 1)] for d in spans])
    given = ~np.isnan(x)
    values, gaps = np.where(given, x, 0.0), np.diff(days, prepend=days[:1])
    total, weight = np.zeros((2, len(spans), x.shape[1]))
    mean = np.full(total.shape, np.nan)
    found = np.empty((len(days), *total.shape))
    for row in range(len(days)):
        found[row] = mean
        faded = fade ** gaps[row]
        total = total * faded + values[row]
        weight = weight * faded + given[row]
        np.divide(total, weight, out=mean, where=given[row])
    found[(days == days[0])[:, None, None] & np.isnan(found)] = 0.0
    return found


def trailing(days: np.ndarray, x: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation of the rows dated ``span`` to 1 days before each row.

    Values are taken up one by one, oldest first, so that equal ones deviate by exactly 0.
    """
    first, end = np.searchsorted(days, days - span), np.searchsorted(days, days)
    count, total, centre, squares = np.zeros((4, *x.shape))
    for step in range((end - first).max()):
        at = first + step
        value = np.where((at < end)[:, None], x[np.minimum(at, len(days) - 1)], np.nan)
        given = ~np.isnan(value)
        count += given
        total += np.where(given, value, 0.0)
        apart = np.where(given, value - centre, 0.0)
        moved = apart / np.maximum(count, 1)
        centre += moved
        squares += apart * (apart - moved)
    return ratio(total, count), np.sqrt(ratio(squares, count))


def mean(x: np.ndarray) -> np.ndarray:
    """Each metric's mean over the whole series, missing where it has no value."""
    given = ~np.isnan(x)
    return ratio(np.where(given, x, 0.0).sum(axis=0), given.sum(axis=0))


def sample_deviation(x: np.ndarray) -> np.ndarray:
    """Each metric's sample deviation over the whole series, missing for fewer than two values."""
    given = ~np.isnan(x)
    count = given.sum(axis=0)
    apart = np.where(given, x - x[given.argmax(axis=0), np.arange(x.shape[1])], 0.0)  # equal values deviate by exactly 0
    apart = np.where(given, apart - apart.sum(axis=0) / np.maximum(count, 1), 0.0)
    return np.where(count > 1, np.sqrt((apart * apart).sum(axis=0) / np.maximum(count - 1, 1)), np.nan)
