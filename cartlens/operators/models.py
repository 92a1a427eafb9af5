"""Fit Spark ML linear models on a table's training rows and score the remaining rows.

The table must have a boolean `TRAINING` column. Only the labels of training rows are read.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import double, sum_or_zero
from cartlens.operators.cleaning import convert_columns
from cartlens.operators.skew import as_lookup
from cartlens.sources.scratch import stage

TRAINING = "is_training"

_FOLDS = 5
# Target encoding smoothing: each category gets this many pseudo-rows at the global mean.
_PRIOR_ROWS = 30
# L2 penalties are expressed as equivalent row counts, so they weaken as the data grows. A binary
# label carries far less information than a continuous one and needs stronger regularization.
_LOGISTIC_PENALTY_ROWS = 1000
_LINEAR_PENALTY_ROWS = 100


@dataclass(frozen=True)
class Features:
    """Model features: numeric expressions and categorical column names.

    `row_id` names the column that is hashed to assign training rows to folds.
    """

    row_id: str
    numeric: Mapping[str, Column]
    categorical: Sequence[str] = ()


def predict_probability(rows: DataFrame, label: str, features: Features) -> DataFrame:
    """Return a materialized table's non-training rows with P(label = 1) as `prediction`.

    `baseline` is the positive rate in the training set. If that set has only one class, every
    prediction is that rate with Laplace smoothing.
    """

    def fit_predict(
        train_df: DataFrame, test_df: DataFrame, count: int, mean: float | None
    ) -> DataFrame:
        if mean in (None, 0, 1):
            return test_df.withColumn(
                "prediction", F.lit(((mean or 0) * count + 1) / (count + 2))
            )
        penalty = _LOGISTIC_PENALTY_ROWS * mean * (1 - mean) / count
        estimator = LogisticRegression(labelCol=label, regParam=penalty)
        predictions = estimator.fit(train_df).transform(test_df)
        return predictions.withColumn(
            "prediction", vector_to_array(F.col("probability"))[1]
        )

    return _predict(rows, label, features, fit_predict)


def predict_number(rows: DataFrame, label: str, features: Features) -> DataFrame:
    """Return a materialized table's non-training rows with a linear regression `prediction`.

    `baseline` is the mean training label. Both columns are null if there are no training rows.
    """

    def fit_predict(
        train_df: DataFrame, test_df: DataFrame, count: int, mean: float | None
    ) -> DataFrame:
        if count < 2:
            return test_df.withColumn("prediction", double(mean))
        estimator = LinearRegression(
            labelCol=label, regParam=_LINEAR_PENALTY_ROWS / count
        )
        return estimator.setSolver("normal").fit(train_df).transform(test_df)

    return _predict(rows, label, features, fit_predict)


def _predict(
    rows: DataFrame,
    label: str,
    features: Features,
    fit_predict: Callable[[DataFrame, DataFrame, int, float | None], DataFrame],
) -> DataFrame:
    """Assemble feature vectors using training statistics only, then call `fit_predict`."""
    numeric_columns = {
        f"_{name}": value.cast("double") for name, value in features.numeric.items()
    }
    fold = F.when(
        F.col(TRAINING), F.pmod(F.hash(features.row_id), F.lit(_FOLDS))
    ).otherwise(_FOLDS)
    encoded = convert_columns(
        rows.withColumns(numeric_columns | {"_fold": fold}),
        numeric_columns,
        _finite_or_null,
    )

    train_df = encoded.filter(TRAINING)
    count, mean, *feature_means = train_df.agg(
        F.count("*"), F.avg(label), *map(F.avg, numeric_columns)
    ).first()
    encoded = encoded.fillna(
        {name: value or 0.0 for name, value in zip(numeric_columns, feature_means)}
    )
    residuals = train_df.withColumn("_residual", F.col(label) - double(mean))
    for name in features.categorical:
        encoded = encoded.join(as_lookup(_effects(residuals, name)), name, "left")
        effect = F.coalesce(F.get("_effects", "_fold"), F.lit(0.0))
        encoded = encoded.withColumn(f"_{name}", effect).drop("_effects")

    input_columns = [f"_{name}" for name in (*features.numeric, *features.categorical)]
    vectors = VectorAssembler(inputCols=input_columns, outputCol="features").transform(
        stage(encoded)
    )
    predictions = fit_predict(
        vectors.filter(TRAINING), vectors.filter(~F.col(TRAINING)), count, mean
    )
    return predictions.select(
        *rows.columns, double(mean).alias("baseline"), "prediction"
    )


def _finite_or_null(name: str) -> Column:
    return F.when(F.abs(name) < math.inf, F.col(name))


def _effects(residuals: DataFrame, name: str) -> DataFrame:
    """Target-encode categories as smoothed mean residuals: excluding each fold, then using all.

    Training rows use the out-of-fold value to prevent target leakage. Unlike one-hot encoding,
    this does not require collecting the full list of categories.
    """

    def encode_out_of_fold(fold: int) -> Column:
        residual = F.when(F.col("_fold") != fold, F.col("_residual"))
        return sum_or_zero(residual) / (F.count(residual) + _PRIOR_ROWS)

    return residuals.groupBy(name).agg(
        F.array(*map(encode_out_of_fold, range(_FOLDS + 1))).alias("_effects")
    )
