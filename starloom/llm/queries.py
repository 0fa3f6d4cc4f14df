"""Jobs that each apply one operator to the corpus tables in a directory and return per-document results."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_remove,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    split,
    transform,
)

from starloom.llm.columns import in_fold
from starloom.llm.decontamination import find_contamination
from starloom.llm.documents import join_documents
from starloom.llm.jaccard import SimilarityConfig, near_duplicate_groups
from starloom.llm.language import identify_languages, train_language_model
from starloom.llm.licenses import scan_licenses
from starloom.llm.lm_scoring import score_documents
from starloom.llm.packing import pack_pieces, tokenize_pieces
from starloom.llm.pii import find_personal_data
from starloom.llm.substrings import deduplicate_substrings
from starloom.llm.unigrams import unigram_scores
from starloom.operators.projection import project

# PII types that get their own count column.
BASE_KINDS = ("email", "ip", "card", "phone")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third of the corpus."""
    docs = read_table(spark, data_dir).withColumn(
        "held_out", in_fold(col("doc_id"), 3, 1)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, and the benchmark items it matches."""
    contamination = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return project(
        contamination,
        "doc_id",
        "n_words",
        "n_hit",
        n_items=size("items").cast("long"),
        items_sha256=sha2(array_join("items", ","), 256),
        contaminated=col("contaminated"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, its most restrictive terms, and its notices as ``license:start:end``."""
    return project(
        scan_licenses(read_table(spark, data_dir)),
        "doc_id",
        "terms",
        licenses=array_join("licenses", ","),
        n_notices=size("notices").cast("long"),
        notices=_format_spans(col("notices"), "license"),
        containment=array_min("notices.containment"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir), SimilarityConfig(3, Fraction(9, 10))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a previously seen 20-gram, and hash the remaining words."""
    remaining_text = array_join(
        array_remove(split("text", r"[\x20\x09-\x0D]"), ""), " "
    )
    deduplicated = deduplicate_substrings(read_table(spark, data_dir))
    return project(
        deduplicated,
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256=sha2(remaining_text, 256),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and the unigram baseline.

    Both models are trained without the ``held_out`` seventh of the corpus.
    """
    docs = read_table(spark, data_dir)
    held_out = in_fold(col("doc_id"), 7, 2)
    baseline = unigram_scores(docs, held_out)
    return join_documents(score_documents(docs, held_out), baseline).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return project(
        find_personal_data(read_table(spark, data_dir)),
        "doc_id",
        **{f"n_{kind}": size(filter_spans(kind)).cast("long") for kind in BASE_KINDS},
        base_sha256=sha2(_format_spans(filter_spans(*BASE_KINDS), "kind"), 256),
        spans=_format_spans(col("spans"), "kind"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return the position of each piece."""
    return packing_manifest(read_table(spark, data_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    return pack_pieces(
        tokenize_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def _format_spans(spans: Column, label: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label], span["start"], span["end"])
        ),
        ",",
    )
