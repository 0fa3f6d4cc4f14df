"""Shared MLlib helpers for logistic regression and k-means, with fallbacks for insufficient training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

SEED = 7


def with_probability(
    scoring_df: DataFrame, train_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Add the ``probability`` that the binary ``label`` is 1, from a logistic regression fitted on ``train_df``.

    ``features`` are SQL expressions that must not evaluate to null. If the training data has only one class, every row
    gets the smoothed positive rate.
    """
    num_rows, num_positives = train_df.agg(
        count("*"), count_if(col(label) == 1)
    ).first()
    if num_positives in (0, num_rows):
        return scoring_df.withColumn(
            "probability", lit((num_positives + 1) / (num_rows + 2))
        )

    feature_vector = array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    regression = LogisticRegression(
        labelCol=label, regParam=0.001, maxIter=25, tol=1e-4
    )
    model = regression.fit(train_df.select(label, feature_vector.alias("features")))
    predictions = model.transform(scoring_df.withColumn("features", feature_vector))
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def with_cluster(
    df: DataFrame,
    output_col: str,
    features: Column,
    k: int,
    weight: Column | None = None,
    iterations: int = 30,
) -> DataFrame:
    """Fit k-means on the numeric array ``features`` and add each row's 1-based cluster id as ``output_col``."""
    if df.isEmpty():
        return df.withColumn(output_col, lit(1))
    points = df.withColumns(
        {
            "features": array_to_vector(features),
            "weight": lit(1.0) if weight is None else weight,
        }
    )
    # The default solver fails if there are fewer distinct points than clusters.
    model = KMeans(
        k=k, weightCol="weight", maxIter=iterations, tol=1e-3, solver="row", seed=SEED
    ).fit(points)
    return model.transform(points).select(
        *df.columns, (col("prediction") + 1).alias(output_col)
    )
