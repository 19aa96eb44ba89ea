"""A regularised generalised linear model over named feature columns."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from gatehouse.plans.workspace import cached

_FEATURE_PREFIX = "x_"

# Fallback prediction for each model family when the training set is empty.
_DEFAULT_PREDICTIONS = {"binomial": 0.5, "gaussian": 0.0}


def with_features(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Add numeric or Boolean features in the form that :func:`fit` expects. Null becomes 0."""
    return df.withColumns(
        {
            _FEATURE_PREFIX + name: coalesce(value.cast("double"), lit(0.0))
            for name, value in features.items()
        }
    )


def fit(df: DataFrame, label: Column, family: str, penalty: float) -> PipelineModel:
    """Fit a model whose ``transform`` adds ``prediction`` (a probability for ``binomial``).

    Each iteration aggregates one small matrix per task, and a few iterations suffice.
    The ridge ``penalty`` is divided by the row count, so it stabilises the fit on a small
    training set and has little effect on a large one.
    """
    feature_cols = [name for name in df.columns if name.startswith(_FEATURE_PREFIX)]
    with cached(
        df.select(*feature_cols, label.cast("double").alias("label"))
    ) as training_df:
        row_count = training_df.count()
        if row_count == 0:
            fallback_sql = f"SELECT *, double({_DEFAULT_PREDICTIONS[family]}) AS prediction FROM __THIS__"
            return PipelineModel([SQLTransformer(statement=fallback_sql)])
        regression = GeneralizedLinearRegression(
            family=family, regParam=penalty / row_count, tol=1e-3
        )
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        return Pipeline(stages=[assembler, regression]).fit(training_df)
