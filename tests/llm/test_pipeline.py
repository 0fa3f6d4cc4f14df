"""Per-stage and end-to-end tests for the corpus pipeline. The texts and the email address are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from starloom.llm.queries import read_table
from starloom.plans.scratch import materialize
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df

STORY = " ".join(first + second for first in "abcdefgh" for second in "stuvwxyz")
QUESTION = "Which river runs through the old town and under how many bridges does it pass there"
SAMPLE_DOCUMENTS = [
    (1, STORY),
    (2, f"{STORY} again"),
    (3, f"Quiz: {QUESTION}?"),
    (4, "Mail ann@example.com"),
    (5, "12 34"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    metadata_columns = {
        "lang": when(col("doc_id") != 4, "en"),
        "source": lit(None).cast("string"),
        "n_chars": lit(2**40),
    }
    make_documents_df(spark, [*SAMPLE_DOCUMENTS, *EDGE_CASE_ROWS]).withColumns(
        metadata_columns
    ).write.parquet(str(path / "documents.parquet"))
    make_documents_df(spark, [(1, QUESTION)]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_changes_only_expected_rows_and_preserves_schema(spark, folder):
    docs = read_table(spark, folder)
    expected = [*SAMPLE_DOCUMENTS, *EDGE_CASE_ROWS]
    removed_by_stage = [
        [(5, "12 34"), *EDGE_CASE_ROWS[:3], (None, None)],
        [SAMPLE_DOCUMENTS[1], (-6, "the very same row twice")],
        [SAMPLE_DOCUMENTS[2]],
        [SAMPLE_DOCUMENTS[3]],
    ]
    for (name, stage), removed_rows in zip(corpus_pipeline.STAGES, removed_by_stage):
        input_df = docs
        docs = materialize(stage(spark, docs, folder))
        for row in removed_rows:
            expected.remove(row)
        expected += [(4, "Mail [EMAIL]")] * (name == "personal_data")
        assert docs.dtypes == input_df.dtypes
        assert collect_sorted(docs.select("doc_id", "text")) == sort_rows(expected)
    assert docs.filter(
        "n_chars <> length(text) OR score <> 'extra' OR row <> 'extra'"
    ).isEmpty()

    packed_df = corpus_pipeline.run(spark, folder)
    assert collect_sorted(
        packed_df.filter("piece = 0").select("doc_id")
    ) == collect_sorted(docs.select("doc_id"))


def test_language_filter_keeps_all_texts_with_letters_when_unlabelled(spark, folder):
    docs = make_documents_df(spark, SAMPLE_DOCUMENTS).withColumn("lang", lit(None))
    assert (
        collect_sorted(
            corpus_pipeline.keep_known_languages(spark, docs, folder).select(
                "doc_id", "text"
            )
        )
        == SAMPLE_DOCUMENTS[:4]
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input(spark, folder, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, read_table(spark, folder).filter("doc_id = 99"), folder
    ).isEmpty()
