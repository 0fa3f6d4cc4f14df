"""Helpers for joining results back to a document table whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from starloom.llm.columns import empty_if_null
from starloom.llm.hash_filter import BloomFilter
from starloom.plans.scratch import materialize

DOCUMENT_KEY_COLUMNS = ("doc_id", "doc_key")
"""The document join key. Rows with the same id and text are the same document; ``doc_key`` is a hash of both."""


def select_keyed_documents(docs: DataFrame, *cols: Column) -> DataFrame:
    """Select only ``DOCUMENT_KEY_COLUMNS``, ``text`` (empty if null) and any additional ``cols``."""
    doc_id = col("doc_id").cast("long")
    text = empty_if_null("text")
    return docs.select(
        doc_id.alias("doc_id"),
        xxhash64(doc_id, text).alias("doc_key"),
        text.alias("text"),
        *cols,
    )


def join_documents(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two DataFrames on ``DOCUMENT_KEY_COLUMNS``, using null-safe equality for ``doc_id``."""
    right = right.withColumnsRenamed({"doc_id": "_doc_id", "doc_key": "_doc_key"})
    return left.join(
        right, expr("doc_key = _doc_key AND doc_id <=> _doc_id"), how
    ).drop("_doc_id", "_doc_key")


def drop_flagged_documents(docs: DataFrame, flagged: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that match ``flagged`` on ``DOCUMENT_KEY_COLUMNS``, preserving all columns.

    Documents flagged with ``keep_one`` set to true are deduplicated to one row instead. Rows ruled out by a Bloom
    filter of the flagged keys skip the shuffle.
    """
    flagged = materialize(flagged.select(*DOCUMENT_KEY_COLUMNS, "keep_one"))
    bloom_filter = BloomFilter.of(flagged, "doc_key")
    keyed_docs = select_keyed_documents(docs, struct("*").alias("row")).drop("text")
    candidates = join_documents(
        bloom_filter.maybe(keyed_docs, "doc_key"), flagged, "left"
    )
    true_negatives = bloom_filter.surely_not(keyed_docs, "doc_key").select("row")
    false_positives = candidates.filter("keep_one IS NULL").select("row")
    deduplicated = (
        candidates.filter("keep_one")
        .dropDuplicates(list(DOCUMENT_KEY_COLUMNS))
        .select("row")
    )
    return true_negatives.union(false_positives).union(deduplicated).select("row.*")
