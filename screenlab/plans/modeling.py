"""Model jobs on the feature rows: split, fit, predict, evaluate, save."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ml import metrics, naive_bayes
from ..ml.logistic import fit_penalised_logistic
from ..operators.split import split_flag
from ..session import work_path
from .prepare import KEY, feature_rows, load_rules

FEATURES = ["glucose", "insulin", "bmi", "age"]
LABEL = "outcome"


def _rows(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str], str]:
    rules = load_rules(spark, folder)
    return feature_rows(spark, folder), rules.features, rules.label


def train_test_split(spark: SparkSession, folder: str, seed: int = 300,
                     test_fraction: float = 0.2) -> DataFrame:
    """Exactly ``ceil(test_fraction * n)`` test rows, chosen by a seeded hash of the key."""
    rows, _, _ = _rows(spark, folder)
    return split_flag(rows.select(KEY), KEY, seed, test_fraction)


def split_rows(rows: DataFrame, seed: int, test_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Training and test sides of ``rows``, persisted for reuse by several fits."""
    flagged = split_flag(rows, KEY, seed, test_fraction).persist()
    return flagged.where(~F.col("is_test")).drop("is_test"), flagged.where(F.col("is_test")).drop("is_test")


def gaussian_nb_predictions(spark: SparkSession, folder: str) -> DataFrame:
    rows, features, label = _rows(spark, folder)
    rows = rows.persist()
    model = naive_bayes.fit_gaussian_nb(rows, features, label)
    return naive_bayes.predict(model, rows, features, [KEY, label])


def gaussian_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes fitted on all feature rows, predicting each of them."""
    return gaussian_nb_predictions(spark, folder)


def complement_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Complement naive Bayes fitted on all non-negative feature rows."""
    rows, features, label = _rows(spark, folder)
    rows = rows.persist()
    model = naive_bayes.fit_complement_nb(rows, features, label)
    return naive_bayes.predict(model, rows, features, [KEY, label], nonnegative_only=True)


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression with a penalised intercept, on all feature rows."""
    rows, features, label = _rows(spark, folder)
    rows = rows.persist()
    model = fit_penalised_logistic(rows, features, label, c=1.0, penalize_intercept=True)
    return model.transform(rows, [KEY, label])


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of feature rows whose Gaussian naive Bayes prediction is right."""
    return metrics.accuracy(gaussian_nb_predictions(spark, folder), LABEL, "prediction")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the Gaussian naive Bayes predictions."""
    return metrics.classification_report(gaussian_nb_predictions(spark, folder), LABEL, "prediction")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All four (outcome, prediction) cells of the Gaussian naive Bayes predictions."""
    return metrics.confusion_matrix(gaussian_nb_predictions(spark, folder), LABEL, "prediction")


def status_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each prediction named 'Diabetic' or 'Undiabetic'."""
    pred = gaussian_nb_predictions(spark, folder)
    return pred.select(KEY, "prediction", metrics.status_label(F.col("prediction")).alias("status"))


def model_roundtrip(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save, reload and predict again; both predictions side by side."""
    rows, features, label = _rows(spark, folder)
    rows = rows.persist()
    model = naive_bayes.fit_gaussian_nb(rows, features, label)
    path = model_dir or work_path(spark, "models", "gaussian_nb", unique=True)
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = naive_bayes.predict(model, rows, features, [KEY]).withColumnRenamed("prediction", "prediction_before")
    after = naive_bayes.predict(loaded, rows, features, [KEY]).withColumnRenamed("prediction", "prediction_after")
    return before.join(after, KEY)


def boosted_trees(spark: SparkSession, folder: str, seed: int = 300, gamma: float = 0.0,
                  alpha: float = 0.0) -> DataFrame:
    """Gradient-boosted trees fitted on the training side, predicting the test side."""
    from ..ml.boosting import BoostParams, fit_boosted_trees
    rows, features, label = _rows(spark, folder)
    train, test = split_rows(rows, seed)
    model = fit_boosted_trees(train, features, label, BoostParams(gamma=gamma, alpha=alpha))
    return model.transform(test, [KEY, label])


def boosting_first_split(spark: SparkSession, folder: str) -> DataFrame:
    """The exact root split of one regularised boosting step on all feature rows
    (base probability 0.5, eta 0.3, lambda 1, gamma 5, alpha 0.85)."""
    from ..ml.boosting import BoostParams, first_split
    rows, features, label = _rows(spark, folder)
    return first_split(rows, features, label, BoostParams(gamma=5.0, alpha=0.85))


def random_forest(spark: SparkSession, folder: str, seed: int = 300, trees: int = 100,
                  impurity: str = "entropy", forest_seed: int = 7) -> DataFrame:
    """Random forest fitted on the training side, predicting the test side."""
    from ..ml.forest import Forest
    rows, features, label = _rows(spark, folder)
    train, test = split_rows(rows, seed)
    model = Forest.fit(train, features, label, trees=trees, impurity=impurity, seed=forest_seed)
    return model.transform(test, [KEY, label])


def svm_poly(spark: SparkSession, folder: str, seed: int = 300) -> DataFrame:
    """Cubic polynomial-kernel SVM on the training side, predicting the test side."""
    from ..ml.svm import CubicKernelSVM
    rows, features, label = _rows(spark, folder)
    train, test = split_rows(rows, seed)
    return CubicKernelSVM.fit(train, features, label).transform(test, [KEY, label])


def svm_sigmoid(spark: SparkSession, folder: str, seed: int = 300) -> DataFrame:
    """Sigmoid-kernel SVM (Nystrom features) on the training side, predicting the test side."""
    from ..ml.svm import SigmoidKernelSVM
    rows, features, label = _rows(spark, folder)
    train, test = split_rows(rows, seed)
    return SigmoidKernelSVM.fit(train, features, label, KEY, seed=seed).transform(test, [KEY, label])


def poly_kernel_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature row mapped to the 20 weighted cubic monomials of the cubic kernel."""
    from ..ml.svm import cubic_features, kernel_gamma
    rows, features, _ = _rows(spark, folder)
    rows = rows.persist()
    gamma = kernel_gamma(rows, features)
    return rows.select(KEY, cubic_features(rows, features, gamma, "features"))
