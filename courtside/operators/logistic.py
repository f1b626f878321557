"""Unpenalised logistic regression fitted by Newton steps over Spark aggregates.

Each Newton (iteratively reweighted least squares) step is one aggregation
over the training rows: the gradient and the Hessian of the log-likelihood are
sums over rows, so they are computed in parallel with a map-side combine, and
only a k-vector and a k-by-k matrix (k = number of features) reach the driver,
where the k-by-k system is solved.  The result is the exact maximum-likelihood
fit, usually within ten steps.  When features are collinear (for example a
column that is 0 on every row), the minimum-norm step is taken, so the
redundant directions get no weight instead of failing the fit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _linear(features: Sequence[str], beta: np.ndarray) -> Column:
    out = F.lit(0.0)
    for name, b in zip(features, beta):
        out = out + F.col(name) * F.lit(float(b))
    return out


def fit_logistic(
    rows: DataFrame, features: Sequence[str], label: str, max_steps: int = 50, tolerance: float = 1e-10
) -> tuple[np.ndarray, int]:
    """Coefficients for ``features`` (include an intercept column yourself) and the row count.

    Fails rather than return coefficients that have not settled within ``max_steps``.
    """
    features = list(features)
    k = len(features)
    beta = np.zeros(k)
    data = rows.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_y"))
    n = None
    for _ in range(max_steps):
        p = 1.0 / (1.0 + F.exp(-_linear(features, beta)))
        w = p * (1.0 - p)
        sums = [F.sum((F.col("_y") - p) * F.col(f)).alias(f"g{i}") for i, f in enumerate(features)]
        for i in range(k):
            for j in range(i, k):
                sums.append(F.sum(w * F.col(features[i]) * F.col(features[j])).alias(f"h{i}_{j}"))
        sums.append(F.count(F.lit(1)).alias("_n"))
        got = data.agg(*sums).first()
        n = got["_n"]
        grad = np.array([got[f"g{i}"] or 0.0 for i in range(k)])
        hess = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                hess[i, j] = hess[j, i] = got[f"h{i}_{j}"] or 0.0
        # The minimum-norm solution equals the plain solve for an invertible
        # Hessian and stays defined when a feature is constant or duplicated.
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        beta = beta + step
        if np.max(np.abs(step)) < tolerance * max(1.0, np.max(np.abs(beta))):
            return beta, int(n or 0)
    raise RuntimeError(f"the coefficients did not settle within {max_steps} steps")


def predict_probability(rows: DataFrame, features: Sequence[str], beta: np.ndarray) -> Column:
    """Fitted probability of the positive label for each row."""
    return 1.0 / (1.0 + F.exp(-_linear(list(features), beta)))
