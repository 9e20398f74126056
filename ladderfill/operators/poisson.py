"""Poisson regression with an exposure, by Newton steps whose sums Spark computes.

Each step is one aggregation of a few dozen numbers, so the rows stay where they are.  Features are
standardised for the steps; estimates and standard errors refer to them as they were given.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class PoissonFit:
    """Intercept first, then the features in order; None throughout without a single finite maximum."""

    n: int
    events: int
    estimates: list[float | None]
    std_errors: list[float | None]


def fit_poisson(rows: DataFrame, features: Sequence[str], events: str, exposure: str, steps: int = 100) -> PoissonFit:
    """Maximum likelihood of ``events`` with mean ``exposure * exp(intercept + coefficients * features)``.

    ``rows`` have no nulls, and exposures above 0.  They are read once per step, so store them first.  Where the
    likelihood grows without end (no events, say, or only in rows that a feature sets apart) the steps do
    not get smaller, and the fit has no estimates.
    """
    k = len(features) + 1
    first = rows.agg(F.count(F.lit(1)), F.sum(events), F.sum(exposure), *[F.avg(f) for f in features],
                     *[F.stddev_pop(f) for f in features]).first()
    n, total = first[0], int(first[1] or 0)
    none = PoissonFit(n, total, [None] * k, [None] * k)
    if n < k or total == 0:
        return none
    mean, spread = np.array(first[3: k + 2], float), np.array(first[k + 2:], float)
    if not np.all(spread > 0):
        return none
    x = [F.lit(1.0), *[(F.col(f) - float(m)) / float(s) for f, m, s in zip(features, mean, spread)]]
    scaled = rows.select(F.col(events).alias("y"), F.col(exposure).alias("e"), *[c.alias(f"x{i}") for i, c in enumerate(x)])
    pairs = [(i, j) for i in range(k) for j in range(i, k)]

    def sums(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log likelihood (but for a constant), its gradient, and the Fisher information at ``beta``."""
        line = sum((F.col(f"x{i}") * float(b) for i, b in enumerate(beta)), F.lit(0.0))
        at = scaled.withColumn("line", line).withColumn("mu", F.col("e") * F.exp("line"))
        found = at.agg(F.sum(F.col("y") * F.col("line") - F.col("mu")),
                       *[F.sum((F.col("y") - F.col("mu")) * F.col(f"x{i}")) for i in range(k)],
                       *[F.sum(F.col("mu") * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).first()
        information = np.zeros((k, k))
        for (i, j), v in zip(pairs, found[k + 1:]):
            information[i, j] = information[j, i] = v
        return found[0], np.array(found[1: k + 1]), information

    beta = np.zeros(k)
    beta[0] = np.log(total / first[2])
    likelihood, gradient, information = sums(beta)
    for _ in range(steps):
        size = np.sqrt(np.diag(information))
        if not np.all(size > 0) or np.linalg.cond(information / np.outer(size, size)) > 1e12:
            return none
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < 1e-10:
            back = np.eye(k)  # from standardised features to the given ones
            back[0, 1:] = -mean / spread
            back[range(1, k), range(1, k)] = 1 / spread
            errors = np.sqrt(np.diag(back @ np.linalg.inv(information) @ back.T))
            return PoissonFit(n, total, (back @ beta).tolist(), errors.tolist())
        while True:
            found = sums(beta + step)
            # Near the maximum the likelihood only changes by rounding.
            if found[0] >= likelihood - 1e-9 * abs(likelihood):
                break
            step = step / 2
        beta, (likelihood, gradient, information) = beta + step, found
    return none
