"""Tests for language identification: held-out accuracy, backoff order and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from starloom.llm.language import identify_languages, train_language_model
from starloom.llm.queries import document_languages, read_table
from tests.comparison import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, get_physical_plan

# Two synthetic languages. The word "kakaka" is spelled like the first but belongs to the second.
LABELLED_TEXTS = [
    ("ka", "kaka kakak akaka kakakak taka " * 9),
    ("lu", "lulu mulu lumu ulum kakaka " * 9),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*LABELLED_TEXTS, (None, "lulu lulu"), ("ka", None), ("no", "123")]
    labelled_df = spark.createDataFrame(rows, "lang string, text string")
    return train_language_model(labelled_df.withColumn("doc_id", lit(None)))


def collect_predictions(spark, model, texts):
    predictions_df = identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    )
    return [
        row[1:]
        for row in collect_sorted(predictions_df.select("doc_id", "lang_pred", "score"))
    ]


def test_known_words_take_precedence_and_unseen_words_back_off(spark, model):
    mixed_text = "lulu " * 50_000 + "kaka " * 60_000
    predictions = collect_predictions(
        spark, model, ["KAKAKA!", "kakakaka", "mumululu", "xxmxx", "t", mixed_text]
    )
    assert [language for language, _ in predictions] == [
        "lu",
        "ka",
        "lu",
        "lu",
        "ka",
        "ka",
    ]
    assert predictions[0][1] > 0.9 > 0.6 > predictions[-1][1] > 0.5


def test_ties_pick_first_language_and_text_without_letters_is_undetermined(
    spark, model
):
    texts = ["жук", None, "", "12 + 3 😀", "\u0301"]
    assert collect_predictions(spark, model, texts) == [
        ("ka", 0.5),
        *[("und", 0.0)] * 4,
    ]


def test_preserves_edge_case_rows_and_columns(spark, model):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    predictions_df = identify_languages(docs, model)
    assert collect_sorted(predictions_df.drop("lang_pred", "score")) == collect_sorted(
        docs.drop("lang_pred", "score")
    )
    assert all(0 <= row.score <= 1 for row in predictions_df.collect())


def test_model_size_is_bounded(spark, samples):
    model = train_language_model(
        read_table(spark, str(samples / "sf0.001")), max_documents=40, max_weights=4_000
    )
    assert (
        len(model.languages) == 4
        and sum(table.size for _, table in model.tables.values()) <= 4_000
    )


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = train_language_model(
        make_documents_df(spark, []).withColumn("lang", lit("en"))
    )
    assert collect_predictions(spark, untrained_model, ["words"]) == [("und", 0.0)]
    assert identify_languages(make_documents_df(spark, []), untrained_model).isEmpty()


def test_held_out_accuracy(spark, samples):
    data_dir = str(samples / "sf0.01")
    predictions_df = document_languages(spark, data_dir)
    assert (
        "Exchange" not in get_physical_plan(predictions_df)
        and get_physical_plan(predictions_df).count("ArrowEvalPython") == 1
    )
    eval_df = predictions_df.filter("held_out AND lang_pred <> 'und'").join(
        read_table(spark, data_dir), "doc_id"
    )
    assert eval_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.99
