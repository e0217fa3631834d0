"""Logistic regression whose result is exact to rounding: every pass is one aggregate over all rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic(rows: DataFrame, label: Column, features: Sequence[Column], penalty: float, passes: int = 100) -> np.ndarray:
    """The intercept, then one weight per feature, with the least mean log loss plus ``penalty`` times the squared weights.

    ``label`` is 0 or 1, and both must occur. Newton's method, with steps halved where
    they would overshoot. Each pass reads ``rows``, so give a stored table.
    """
    x = [F.lit(1.0), *features]
    size = len(x)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    ridge = np.array([0.0] + [2 * penalty] * len(features))

    def at(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The loss, its slope and its curvature."""
        z = sum((value * float(b) for value, b in zip(x[1:], beta[1:], strict=True)), F.lit(float(beta[0])))
        scored = rows.select(label.cast("double").alias("y"), z.alias("z"), *[value.alias(f"x{i}") for i, value in enumerate(x)])
        scored = scored.withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
        loss = F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z"))) - F.col("y") * F.col("z")
        slope = [F.avg((F.col("p") - F.col("y")) * F.col(f"x{i}")) for i in range(size)]
        curve = [F.avg(F.col("p") * (1 - F.col("p")) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]
        found = np.array(scored.agg(F.avg(loss), *slope, *curve).first(), dtype=float)
        curvature = np.diag(ridge)
        for (i, j), value in zip(pairs, found[size + 1 :], strict=True):
            curvature[i, j] += value
            curvature[j, i] = curvature[i, j]
        return found[0] + (ridge * beta**2).sum() / 2, found[1 : size + 1] + ridge * beta, curvature

    beta = np.zeros(size)
    loss, slope, curvature = at(beta)
    step = np.linalg.solve(curvature, slope)
    for _ in range(passes):
        if np.abs(step).max() < 1e-10:
            return beta - step
        new = at(beta - step)
        if new[0] <= loss + 1e-12:
            beta, (loss, slope, curvature) = beta - step, new
            step = np.linalg.solve(curvature, slope)
        else:
            step = step / 2
    raise ArithmeticError(f"no minimum found in {passes} passes")
