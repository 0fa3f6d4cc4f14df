"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage and the directory of the corpus tables. All stages
except the last preserve their input columns, regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.language import identify_languages, train_language_model
from starloom.llm.pii import redact_personal_data
from starloom.llm.queries import packing_manifest, read_table
from starloom.plans.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not at least half in a language found in ``lang``.

    A row is not filtered on its own label, which may be null. If no row is labeled, all texts with a letter are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest id in each cluster.

    Documents with no words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the ``benchmark`` table reaches 5% of their words. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type label and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence. Null text yields only the end token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
