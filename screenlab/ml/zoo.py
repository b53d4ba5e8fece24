"""Model families by name, fitted from a spec's JSON settings.

Every fitted model offers ``transform(df, keep)`` returning the ``keep``
columns plus an INT ``prediction``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from . import naive_bayes
from .boosting import BoostParams, fit_boosted_trees
from .forest import Forest
from .logistic import fit_penalised_logistic
from .svm import CubicKernelSVM, SigmoidKernelSVM

FAMILIES = ("random_forest", "boosted_trees", "svm_sigmoid", "svm_poly", "complement_nb",
            "gaussian_nb", "logistic_regression")


class _NB:
    def __init__(self, model, features, nonnegative):
        self.model, self.features, self.nonnegative = model, features, nonnegative

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return naive_bayes.predict(self.model, df, self.features, keep, nonnegative_only=self.nonnegative)


class _Logistic:
    def __init__(self, model):
        self.model = model

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return self.model.transform(df, keep).drop("margin")


def fit_family(family: str, params: str | dict | None, train: DataFrame, features: list[str], label: str,
               key: str, seed: int = 0):
    """Fit one model family on ``train``."""
    p = json.loads(params) if isinstance(params, str) else dict(params or {})
    if family == "random_forest":
        return Forest.fit(train, features, label, trees=int(p.get("trees", 100)),
                          impurity=p.get("impurity", "gini"), seed=seed)
    if family == "boosted_trees":
        return fit_boosted_trees(train, features, label, BoostParams.from_spec(p))
    if family == "svm_poly":
        return CubicKernelSVM.fit(train, features, label)
    if family == "svm_sigmoid":
        return SigmoidKernelSVM.fit(train, features, label, key, seed=seed)
    if family == "gaussian_nb":
        return _NB(naive_bayes.fit_gaussian_nb(train, features, label), features, False)
    if family == "complement_nb":
        return _NB(naive_bayes.fit_complement_nb(train, features, label, float(p.get("smoothing", 1.0))),
                   features, True)
    if family == "logistic_regression":
        return _Logistic(fit_penalised_logistic(train, features, label, c=float(p.get("c", 1.0)),
                                                penalize_intercept=bool(p.get("penalize_intercept", True))))
    raise ValueError(f"unknown model family {family!r}")
