"""Shared helpers for models: feature vectors, model folders, JSON state."""

from __future__ import annotations

import json

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_text, work_path, write_text

VECTOR = "features_vec"


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a work table to the shared checkpoint folder and read it back."""
    path = work_path(frame.sparkSession, name, unique=True)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def assemble(df: DataFrame, features: list[str], out: str = VECTOR) -> DataFrame:
    """Pack feature columns into one vector for Spark ML stages."""
    casted = df.withColumns({c: F.col(c).cast("double") for c in features})
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(casted)


def save_json(spark: SparkSession, path: str, name: str, state: dict) -> None:
    write_text(spark, f"{path.rstrip('/')}/{name}", json.dumps(state, sort_keys=True))


def load_json(spark: SparkSession, path: str, name: str) -> dict:
    text = read_text(spark, f"{path.rstrip('/')}/{name}")
    if text is None:
        raise FileNotFoundError(f"{path}/{name}")
    return json.loads(text)


def population_variance_of_cells(df: DataFrame, features: list[str]) -> float:
    """Population variance of all feature cells taken together (one pass)."""
    sums = df.agg(*[F.sum(F.col(c).cast("double")).alias(f"s_{c}") for c in features],
                  *[F.sum(F.col(c).cast("double") ** 2).alias(f"q_{c}") for c in features],
                  *[F.count(F.col(c)).alias(f"n_{c}") for c in features]).first()
    n = sum(sums[f"n_{c}"] for c in features)
    if n == 0:
        return float("nan")
    mean = sum(sums[f"s_{c}"] or 0.0 for c in features) / n
    return sum(sums[f"q_{c}"] or 0.0 for c in features) / n - mean * mean
