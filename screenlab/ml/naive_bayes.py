"""Naive Bayes classifiers on Spark ML.

Gaussian: class priors from frequencies, per-class means and population
variances, each variance increased by ``1e-9`` times the largest feature
variance.  Complement: weights from the other classes' feature totals with
additive smoothing and no prior; features must be non-negative, so rows with
a negative feature are left out of fitting and get a NULL prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pipeline(features: list[str], label: str, model_type: str, smoothing: float) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features_vec", handleInvalid="error")
    nb = NaiveBayes(featuresCol="features_vec", labelCol="_label", modelType=model_type,
                    smoothing=smoothing, predictionCol="_pred", probabilityCol="_prob",
                    rawPredictionCol="_raw")
    return Pipeline(stages=[assembler, nb])


def _prepare(df: DataFrame, features: list[str], label: str) -> DataFrame:
    return df.withColumns({**{c: F.col(c).cast("double") for c in features},
                           "_label": F.col(label).cast("double")})


def fit_gaussian_nb(df: DataFrame, features: list[str], label: str) -> PipelineModel:
    return _pipeline(features, label, "gaussian", 1.0).fit(_prepare(df, features, label))


def _nonnegative(features: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in features:
        cond = cond & (F.col(c) >= 0)
    return cond


def fit_complement_nb(df: DataFrame, features: list[str], label: str,
                      smoothing: float = 1.0) -> PipelineModel:
    data = _prepare(df, features, label).where(_nonnegative(features))
    return _pipeline(features, label, "complement", smoothing).fit(data)


def predict(model: PipelineModel, df: DataFrame, features: list[str], keep: list[str],
            nonnegative_only: bool = False) -> DataFrame:
    """``keep`` columns plus an INT ``prediction``."""
    data = df.withColumns({c: F.col(c).cast("double") for c in features})
    if not nonnegative_only:
        return model.transform(data).select(*keep, F.col("_pred").cast("int").alias("prediction"))
    ok = data.where(_nonnegative(features))
    bad = data.where(~_nonnegative(features) | F.greatest(*[F.col(c).isNull() for c in features]))
    scored = model.transform(ok).select(*keep, F.col("_pred").cast("int").alias("prediction"))
    return scored.unionByName(bad.select(*keep, F.lit(None).cast("int").alias("prediction")))
