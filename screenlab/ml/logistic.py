"""L2-regularised logistic regression whose intercept is penalised too.

Minimises ``1/2 (|w|^2 + b^2) + C * sum(log(1 + exp(-y (w.x + b))))`` with
y in {-1, +1}.  The problem is small in parameters (features + 1) and large
in rows, so it is solved by Newton's method: each iteration is one Spark
aggregate that returns the gradient, the Hessian and the objective (a few
dozen sums), and the driver solves a (p+1) x (p+1) system.  Newton converges
quadratically, so the objective reaches machine precision in a few dozen
passes even on unscaled features.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import load_json, save_json


def _softplus(z: F.Column) -> F.Column:
    """log(1 + exp(z)), stable for large |z|."""
    return F.when(z > 0, z + F.log1p(F.exp(-z))).otherwise(F.log1p(F.exp(z)))


class PenalisedLogistic:
    def __init__(self, features: list[str], weights: np.ndarray, intercept: float):
        self.features = list(features)
        self.weights = np.asarray(weights, dtype=float)
        self.intercept = float(intercept)

    def margin(self) -> F.Column:
        m = F.lit(self.intercept)
        for c, w in zip(self.features, self.weights):
            m = m + F.lit(float(w)) * F.col(c).cast("double")
        return m

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        m = self.margin()
        return df.select(*keep, m.alias("margin"), F.when(m > 0, 1).otherwise(0).alias("prediction"))

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, path, "logistic.json", {"features": self.features,
                                                 "weights": self.weights.tolist(),
                                                 "intercept": self.intercept})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PenalisedLogistic":
        s = load_json(spark, path, "logistic.json")
        return cls(s["features"], np.array(s["weights"]), s["intercept"])


def fit_penalised_logistic(df: DataFrame, features: list[str], label: str, c: float = 1.0,
                           penalize_intercept: bool = True, max_iter: int = 100,
                           rel_tol: float = 1e-13) -> PenalisedLogistic:
    """Newton's method with step halving; one aggregate per iteration."""
    p = len(features)
    data = df.select(*[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)],
                     F.when(F.col(label) == 1, 1.0).otherwise(-1.0).alias("y")).where(
        F.col("y").isNotNull()).persist()
    xs = [F.col(f"x{i}") for i in range(p)] + [F.lit(1.0)]
    reg = np.ones(p + 1)
    if not penalize_intercept:
        reg[p] = 0.0

    def objective_and_derivatives(theta: np.ndarray, derivatives: bool):
        m = F.lit(float(theta[p]))
        for i in range(p):
            m = m + F.lit(float(theta[i])) * xs[i]
        z = -F.col("y") * m
        aggs = [F.sum(_softplus(z)).alias("loss")]
        if derivatives:
            s = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))       # sigmoid(-y m)
            r = -F.col("y") * s                             # d loss / d m
            d = s * (F.lit(1.0) - s)                        # d2 loss / d m2
            aggs += [F.sum(r * xs[i]).alias(f"g{i}") for i in range(p + 1)]
            aggs += [F.sum(d * xs[i] * xs[j]).alias(f"h{i}_{j}")
                     for i in range(p + 1) for j in range(i, p + 1)]
        row = data.agg(*aggs).first()
        obj = 0.5 * float(np.sum(reg * theta * theta)) + c * float(row["loss"] or 0.0)
        if not derivatives:
            return obj, None, None
        g = np.array([row[f"g{i}"] or 0.0 for i in range(p + 1)]) * c + reg * theta
        h = np.zeros((p + 1, p + 1))
        for i in range(p + 1):
            for j in range(i, p + 1):
                h[i, j] = h[j, i] = c * (row[f"h{i}_{j}"] or 0.0)
        h += np.diag(reg)
        return obj, g, h

    theta = np.zeros(p + 1)
    try:
        obj, g, h = objective_and_derivatives(theta, True)
        for _ in range(max_iter):
            step = np.linalg.solve(h + 1e-12 * np.eye(p + 1), g)
            t = 1.0
            while True:
                cand = theta - t * step
                cand_obj, cand_g, cand_h = objective_and_derivatives(cand, True)
                if cand_obj <= obj or t < 1e-10:
                    break
                t *= 0.5
            improvement = obj - cand_obj
            if cand_obj <= obj:
                theta, obj, g, h = cand, cand_obj, cand_g, cand_h
            if improvement <= rel_tol * max(abs(obj), 1.0):
                break
    finally:
        data.unpersist()
    return PenalisedLogistic(features, theta[:p], theta[p])
