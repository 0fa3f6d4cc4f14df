"""Category prediction for uncategorized films, based on their descriptions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, regexp_extract_all, upper

from starloom.operators.aggregates import summarize
from starloom.operators.projection import project
from starloom.plans.scratch import materialize
from starloom.sources.operational import SourceLike, open_source

_NUM_HASH_FEATURES = 2**16


def film_category_suggestion(
    spark: SparkSession, source: SourceLike, hold_out_every: int = 5
) -> DataFrame:
    """Suggest a category for each uncategorized film that has a description, using bag-of-words naive Bayes.

    The model is trained on films with exactly one category. Those whose id is divisible by ``hold_out_every`` are
    held out and scored too, alongside their true ``category_id``, so accuracy can be evaluated on every run.
    """
    tables = open_source(spark, source)
    categories = summarize(
        tables.film_categories,
        ["film_id"],
        category_id=F.min("category_id"),
        last=F.max("category_id"),
    )
    eligible_films = (
        tables.films.filter("description <> ''")
        .join(categories, "film_id", "left")
        .filter("category_id <=> last")
    )
    # Uppercase first, because some letters have two lowercase forms.
    words = regexp_extract_all(
        lower(upper("description")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    films = materialize(project(eligible_films, "film_id", "category_id", words=words))

    is_training = expr(f"category_id IS NOT NULL AND film_id % {hold_out_every} <> 0")
    train_df = films.filter(is_training)
    scoring_df = films.filter(~is_training)
    if train_df.isEmpty():
        return project(
            scoring_df,
            "film_id",
            "category_id",
            suggested_category_id=lit(None).cast("bigint"),
        )

    indexer = StringIndexer(inputCol="category_id", outputCol="label").fit(train_df)
    bag_of_words = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    model = Pipeline(stages=[bag_of_words, NaiveBayes(modelType="complement")]).fit(
        indexer.transform(train_df)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="suggested", labels=indexer.labels
    )
    predictions = label_decoder.transform(model.transform(scoring_df))
    return project(
        predictions,
        "film_id",
        "category_id",
        suggested_category_id=col("suggested").cast("bigint"),
    )
