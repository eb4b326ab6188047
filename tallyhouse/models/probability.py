"""Probability estimation for binary outcomes."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.sources.scratch import materialize

_N_HASHED_FEATURES = 2**12
# Regularisation strength as an equivalent row count, so its effect shrinks as training data grows.
_PENALTY_ROWS = 10


def with_probability(
    df: DataFrame,
    training: DataFrame,
    features: Mapping[str, Column],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on `training` and add the probability of `label_col` to `df`.

    Features may be numeric or strings. They are hashed, so the model has a fixed size and handles
    null and unseen values. If `training` has only one class, every row gets the smoothed base rate.

    Identical examples are aggregated into one weighted row, which gives the same model. Round
    numeric features to benefit: `training` is read once, and the solver iterates over few rows.
    """
    feature_cols = [
        feature.alias(feature_name) for feature_name, feature in features.items()
    ]
    examples = materialize(
        training.groupBy(
            *feature_cols, col(label_col).cast("int").alias("label")
        ).count()
    )
    n_rows, n_positive = (
        examples.selectExpr("sum(count)", "sum(count * label)").fillna(0).first()
    )
    if n_positive in (0, n_rows):
        return df.withColumn(output_col, lit((n_positive + 1) / (n_rows + 2)))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_N_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=_PENALTY_ROWS / n_rows, maxIter=50, tol=1e-5
    )
    model = regression.fit(hasher.transform(examples))
    scored = model.transform(hasher.transform(df.withColumns(dict(features))))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
