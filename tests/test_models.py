"""Tests for model accuracy on held-out data, data leakage, and predictions on edge-case rows."""

from __future__ import annotations

import re
import shutil

import numpy as np
import pandas as pd
import pytest

from starloom.expected_sql import build_expected_sql
from starloom.models.categories import film_category_suggestion
from starloom.models.customers import customer_churn_model, customer_segments
from starloom.models.forecast import store_revenue_forecast
from starloom.models.late_returns import late_return_model
from starloom.models.recommendations import film_recommendations
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted,
    run_reference_sql,
)

# Maps each model to its prediction column and the reference query for its remaining columns.
MODEL_CASES = {
    late_return_model: ("probability", "late_return_cases"),
    customer_churn_model: ("probability", "churn_cases"),
    customer_segments: ("segment", "customer_measures"),
    store_revenue_forecast: ("forecast", "forecast_cases"),
    film_category_suggestion: ("suggested_category_id", "category_cases"),
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, samples):
    return str(samples / request.param)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    ranks = scores.rank()
    return 0.5 + (ranks[labels == 1].mean() - ranks[labels == 0].mean()) / len(ranks)


def copy_with_replaced_table(source, target_dir, table: str, sql: str) -> str:
    """Copy the operational tables, replacing `table` with the result of a SQL query."""
    connection = connect_duckdb(source)
    for (name,) in connection.execute("SHOW TABLES").fetchall():
        shutil.copyfile(f"{source}/{name}.parquet", target_dir / f"{name}.parquet")
    connection.sql(sql).write_parquet(str(target_dir / f"{table}.parquet"))
    return str(target_dir)


@pytest.mark.parametrize("model", MODEL_CASES, ids=lambda model: model.__name__)
def test_every_edge_case_row_gets_a_prediction(spark, odd_source, model):
    prediction_col, query_name = MODEL_CASES[model]
    result = model(spark, odd_source)
    assert_matches_sql(
        result.drop(prediction_col), build_expected_sql(query_name), odd_source
    )
    values = result.select(prediction_col).toPandas()[prediction_col]
    assert len(values) > 0 and np.isfinite(values).all() and (values >= 0).all()


@pytest.mark.parametrize(
    ("model", "table", "hidden"),
    [
        (
            customer_churn_model,
            "rentals",
            "FROM rentals WHERE rental_date < '2026-07-01'",
        ),
        (
            film_recommendations,
            "rentals",
            "FROM rentals WHERE rental_date < '2026-07-01'",
        ),
        (
            store_revenue_forecast,
            "payments",
            "FROM payments WHERE payment_date < '2026-12-01'",
        ),
        (
            film_category_suggestion,
            "films",
            "SELECT * REPLACE (upper(description) AS description) FROM films",
        ),
        (
            film_category_suggestion,
            "film_categories",
            "SELECT film_id, category_id + (film_id % 5 = 0)::INT AS category_id FROM film_categories",
        ),
    ],
    ids=[
        "churn",
        "recommendations",
        "forecast",
        "case of descriptions",
        "held-out labels",
    ],
)
def test_predictions_have_no_data_leakage(
    spark, samples, tmp_path, model, table, hidden
):
    def get_predictions(source: str) -> pd.DataFrame:
        result = (
            model(spark, source).drop("churned", "revenue", "category_id").toPandas()
        )
        return result.sort_values(list(result.columns[:-1]), ignore_index=True)

    source = str(samples / "sf0.01")
    pd.testing.assert_frame_equal(
        get_predictions(copy_with_replaced_table(source, tmp_path, table, hidden)),
        get_predictions(source),
    )


def test_late_return_probability_ignores_own_return_date(spark, samples, tmp_path):
    source = str(samples / "sf0.01")
    date_filter = "rental_date::DATE = '2026-10-10'"
    early_return_expr = f"if({date_filter} AND return_date IS NOT NULL, rental_date - INTERVAL 400 DAYS, return_date) AS return_date"
    rental_ids = [
        rental_id
        for (rental_id,) in connect_duckdb(source)
        .execute(f"SELECT rental_id FROM rentals WHERE {date_filter}")
        .fetchall()
    ]

    def get_probabilities(source_dir: str) -> dict[int, float]:
        scored_rows = late_return_model(spark, source_dir).collect()
        return {
            row.rental_id: row.probability
            for row in scored_rows
            if row.rental_id in rental_ids
        }

    expected = get_probabilities(source)
    modified_source = copy_with_replaced_table(
        source,
        tmp_path,
        "rentals",
        f"SELECT * REPLACE ({early_return_expr}) FROM rentals",
    )
    assert len(expected) > 10 and get_probabilities(modified_source) == pytest.approx(
        expected
    )


def test_late_return_model_meets_auc_and_calibration_thresholds(spark, sample):
    predictions = late_return_model(spark, sample).toPandas()
    assert area_under_curve(predictions.is_late_return, predictions.probability) >= 0.77
    assert (
        abs(predictions.probability.mean() - predictions.is_late_return.mean()) <= 0.02
    )


def test_churn_model_meets_auc_threshold(spark, sample):
    predictions = customer_churn_model(spark, sample).toPandas()
    assert area_under_curve(predictions.churned, predictions.probability) >= 0.74


def test_segments_are_compact(spark, sample):
    customers = customer_segments(spark, sample).toPandas()
    features = np.log1p(
        customers[["recency_days", "rental_count", "spent"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == customers.segment).mean() >= 0.98
    assert (
        distances[customers.index, customers.segment - 1].sum() <= 0.3 * features.size
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    forecasts = (
        store_revenue_forecast(spark, sample).toPandas().astype({"revenue": float})
    )
    last_week_revenue = {
        (store, weekday): revenue
        for store, weekday, revenue in run_reference_sql("last_week_revenue", sample)
    }
    baseline = [
        last_week_revenue.get((store, day.isoweekday()), 0)
        for store, day in zip(forecasts.store_id, forecasts.forecast_day)
    ]
    assert (forecasts.forecast - forecasts.revenue).abs().sum() <= 0.95 * (
        baseline - forecasts.revenue
    ).abs().sum()
    assert forecasts.forecast.sum() == pytest.approx(forecasts.revenue.sum(), rel=0.2)


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.3), ("sf0.1", 0.65)])
def test_category_model_meets_held_out_accuracy_threshold(
    spark, samples, scale, accuracy
):
    held_out = film_category_suggestion(spark, str(samples / scale)).dropna().toPandas()
    assert (held_out.category_id == held_out.suggested_category_id).mean() >= accuracy


def films_rented(source: str, in_history: bool) -> pd.DataFrame:
    rows = [
        row[:2]
        for row in run_reference_sql("films_rented", source)
        if row[2] == in_history
    ]
    return pd.DataFrame(rows, columns=["customer_id", "film_id"])


def films_by_customer(df: pd.DataFrame) -> dict[int, set[int]]:
    return df.groupby("customer_id").film_id.agg(set).to_dict()


def assert_complete_lists(recommendations: pd.DataFrame, history: pd.DataFrame) -> None:
    catalogue = set(history.film_id)
    recommended_films = films_by_customer(recommendations)
    for customer, seen_films in films_by_customer(history).items():
        assert recommended_films.get(customer, set()) <= catalogue - seen_films
        assert len(recommended_films.get(customer, ())) == min(
            10, len(catalogue - seen_films)
        )
    ranked = recommendations.sort_values(
        ["customer_id", "score", "film_id"], ascending=[True, False, True]
    )
    assert (
        ranked.groupby("customer_id").cumcount() + 1 == ranked.place
    ).all() and np.isfinite(recommendations.score).all()


@pytest.mark.usefixtures("tiny_limits")
def test_recommendations_are_complete_on_edge_case_data(spark, odd_source):
    assert_complete_lists(
        film_recommendations(spark, odd_source).toPandas(),
        films_rented(odd_source, in_history=True),
    )


def test_recommendations_beat_popularity_baseline(spark, sample):
    recommendations = film_recommendations(spark, sample).toPandas()
    history = films_rented(sample, in_history=True)
    assert_complete_lists(recommendations, history)

    seen_films = films_by_customer(history)
    recommended_films = films_by_customer(recommendations)
    held_out_films = films_by_customer(films_rented(sample, in_history=False))
    popular_films = (
        history.groupby("film_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index.to_numpy()
    )
    returning_customers = seen_films.keys() & held_out_films.keys()
    hits = sum(
        bool(recommended_films.get(customer, set()) & held_out_films[customer])
        for customer in returning_customers
    )
    baseline = {
        customer: set(
            popular_films[~np.isin(popular_films, list(seen_films[customer]))][:10]
        )
        for customer in returning_customers
    }
    assert hits >= 1.1 * sum(
        bool(baseline[customer] & held_out_films[customer])
        for customer in returning_customers
    )


def test_candidate_pruning_matches_exhaustive_scoring(spark, samples):
    source = str(samples / "sf0.01")
    (film_count,) = (
        connect_duckdb(source).execute("SELECT count(*) FROM films").fetchone()
    )
    exhaustive_df = film_recommendations(spark, source, count=film_count).where(
        "place <= 10"
    )
    assert_same_rows(
        collect_sorted(film_recommendations(spark, source)),
        collect_sorted(exhaustive_df),
    )


def test_candidate_shuffle_is_sized_by_row_count_before_aggregation(
    spark, samples, monkeypatch, capsys
):
    monkeypatch.setattr("starloom.operators.slices.MAX_ROWS_PER_SLICE", 200)
    recommendations_df = film_recommendations(spark, str(samples / "sf0.001"))
    recommendations_df.explain()
    agg_after_shuffle_pattern = r"partial_max\(score.*\n.*Exchange hashpartitioning\(customer_id\S+ film_id\S+ (\d+)\)"
    (num_partitions,) = re.findall(agg_after_shuffle_pattern, capsys.readouterr().out)
    assert int(num_partitions) * 200 >= 2 * len(recommendations_df.collect()) > 0


def test_recommendations_are_independent_of_partitioning(spark, samples, monkeypatch):
    source = str(samples / "sf0.01")
    expected = collect_sorted(film_recommendations(spark, source))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "5")
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    other_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("starloom.operators.slices.MIN_ROWS_PER_SLICE", 3)
    assert collect_sorted(film_recommendations(other_session, source)) == expected
