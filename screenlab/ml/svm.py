"""Kernel support vector classifiers as linear SVMs on explicit feature maps.

Both kernels use ``gamma = 1 / (p * var)``, ``var`` being the population
variance of all training feature cells taken together, C = 1 and hinge loss
with an unpenalised intercept.  Spark's ``LinearSVC`` minimises
``mean(hinge) + regParam/2 |w|^2``, so ``regParam = 1 / (C n)`` gives the
same optimum as ``1/2 |w|^2 + C sum(hinge)``.

* Cubic kernel ``(gamma x.z)^3``: the map is exact -- the 20 degree-3
  monomials of four features, each scaled by ``sqrt(gamma^3 * m)`` with ``m``
  the multinomial coefficient -- and is built from column expressions.
* Sigmoid kernel ``tanh(gamma x.z)``: not positive semi-definite, so it is
  approximated with Nystrom features from a bounded sample of landmark rows
  (eigenvectors of the landmark kernel with positive eigenvalues), computed
  over Arrow batches with NumPy.
"""

from __future__ import annotations

import itertools
import json
import math

import numpy as np
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .common import load_json, population_variance_of_cells, save_json

LANDMARKS = 200


def cubic_terms(n_features: int) -> list[tuple[tuple[int, ...], float]]:
    """Multisets a <= b <= c of feature positions with their multinomial weights."""
    out = []
    for combo in itertools.combinations_with_replacement(range(n_features), 3):
        counts = [combo.count(i) for i in set(combo)]
        m = math.factorial(3) / math.prod(math.factorial(c) for c in counts)
        out.append((combo, m))
    return out


def cubic_features(df: DataFrame, features: list[str], gamma: float, out: str = "features") -> F.Column:
    """The exact feature map of ``(gamma x.z)^3`` as an array column."""
    terms = []
    for combo, m in cubic_terms(len(features)):
        expr = F.lit(math.sqrt(gamma ** 3 * m))
        for i in combo:
            expr = expr * F.col(features[i]).cast("double")
        terms.append(expr)
    return F.array(*terms).alias(out)


def kernel_gamma(df: DataFrame, features: list[str]) -> float:
    var = population_variance_of_cells(df, features)
    return 1.0 / (len(features) * var) if var and var > 0 else 1.0


def _fit_linear_svc(data: DataFrame, label: str, n: int, max_iter: int = 50) -> LinearSVCModel:
    svc = LinearSVC(featuresCol="_vec", labelCol="_label", regParam=1.0 / max(n, 1), standardization=False,
                    fitIntercept=True, maxIter=max_iter, tol=1e-5)
    return svc.fit(data.withColumn("_label", F.col(label).cast("double")))


class CubicKernelSVM:
    def __init__(self, features: list[str], gamma: float, svc: LinearSVCModel):
        self.features, self.gamma, self.svc = features, gamma, svc

    @classmethod
    def fit(cls, df: DataFrame, features: list[str], label: str) -> "CubicKernelSVM":
        gamma = kernel_gamma(df, features)
        data = df.select(label, array_to_vector(cubic_features(df, features, gamma)).alias("_vec")).persist()
        svc = _fit_linear_svc(data, label, data.count())
        data.unpersist()
        return cls(features, gamma, svc)

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        data = df.select(*keep, array_to_vector(cubic_features(df, self.features, self.gamma)).alias("_vec"))
        return self.svc.transform(data).select(*keep, F.col("prediction").cast("int").alias("prediction"))


class SigmoidKernelSVM:
    def __init__(self, features: list[str], gamma: float, landmarks: np.ndarray, projection: np.ndarray,
                 svc: LinearSVCModel | None = None):
        self.features, self.gamma = features, gamma
        self.landmarks, self.projection, self.svc = landmarks, projection, svc

    def _mapped(self, df: DataFrame, keep: list[str]) -> DataFrame:
        ship_package(df.sparkSession)
        feats, gamma = self.features, self.gamma
        lm, proj = self.landmarks.tolist(), self.projection.tolist()
        fields = [df.schema[c] for c in keep]
        schema = T.StructType(fields + [T.StructField("_phi", T.ArrayType(T.DoubleType()))])
        data = df.select(*keep, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(feats)])

        def nystrom(batches):
            L = np.asarray(lm, dtype=float)
            P = np.asarray(proj, dtype=float)
            for pdf in batches:
                x = pdf[[f"_x{i}" for i in range(len(feats))]].to_numpy(dtype=float, na_value=0.0)
                phi = np.tanh(gamma * (x @ L.T)) @ P
                out = pdf[keep].copy()
                out["_phi"] = list(phi)
                yield out

        return data.mapInPandas(nystrom, schema).withColumn("_vec", array_to_vector("_phi")).drop("_phi")

    @classmethod
    def fit(cls, df: DataFrame, features: list[str], label: str, key: str, seed: int = 0,
            n_landmarks: int = LANDMARKS) -> "SigmoidKernelSVM":
        gamma = kernel_gamma(df, features)
        picked = (df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
                  .orderBy("_h", key).limit(n_landmarks)
                  .select(*[F.col(c).cast("double") for c in features]).collect())
        L = np.array([[r[c] for c in features] for r in picked], dtype=float)
        K = np.tanh(gamma * (L @ L.T))
        vals, vecs = np.linalg.eigh(K)
        keep = vals > max(vals.max(), 0) * 1e-10
        proj = vecs[:, keep] / np.sqrt(vals[keep])
        model = cls(features, gamma, L, proj)
        data = model._mapped(df, [label]).persist()
        model.svc = _fit_linear_svc(data, label, data.count())
        data.unpersist()
        return model

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return self.svc.transform(self._mapped(df, keep)).select(
            *keep, F.col("prediction").cast("int").alias("prediction"))
