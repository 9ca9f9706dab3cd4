"""Logistic regression trained on all labelled rows, shared by the classifiers that score texts in batches."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from basinrank.llm.frames import text_bytes
from basinrank.sources.scratch import checkpoint_as_table

_ROWS_PER_TASK = 25_000


def select_labelled_texts(examples: DataFrame, label_col: str) -> DataFrame:
    """Select ``text`` and an integer ``label`` from the rows whose label is 0 or 1."""
    return examples.select(
        text_bytes(), col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))


def fit_logistic(
    examples: DataFrame,
    n_features: int,
    l2_penalty: float,
    standardise: bool,
    balance: bool = False,
) -> tuple[np.ndarray, float]:
    """Fit ``label`` on ``features`` vectors of length ``n_features``, and return the weights and intercept.

    ``l2_penalty`` is the precision of a Gaussian prior on the weights, so its effect shrinks with more examples.
    With ``balance``, each class gets half of the total sample weight. If either class is missing, the weights are
    zero and the intercept is the log-odds of the smoothed positive rate.
    """
    examples = checkpoint_as_table(examples)
    n_rows, n_positive = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if n_features == 0 or n_positive in (0, n_rows):
        return np.zeros(n_features), math.log(
            (n_positive + 1) / (n_rows - n_positive + 1)
        )
    estimator = LogisticRegression(
        regParam=l2_penalty / n_rows, standardization=standardise, maxIter=60, tol=1e-4
    )
    if balance:
        class_count = when(col("label") == 1, n_positive).otherwise(n_rows - n_positive)
        examples = examples.withColumn("weight", n_rows / 2 / class_count)
        estimator = estimator.setWeightCol("weight")
    model = estimator.fit(examples.coalesce(math.ceil(n_rows / _ROWS_PER_TASK)))
    return model.coefficients.toArray(), model.intercept
