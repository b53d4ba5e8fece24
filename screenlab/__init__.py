"""screenlab: tabular screening analytics and binary classification on Spark.

The package turns a raw clinical measurement feed into curated tables, profiles
and repairs them, rebalances training data, trains and compares classifiers and
scores incoming requests in batch or as a stream.  Every step is a DataFrame
transformation or a Spark ML stage, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
