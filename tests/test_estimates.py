"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from starloom.reports import estimates
from tests.comparison import collect_sorted, run_reference_sql


@pytest.fixture(params=["sf0.1", "odd"])
def source(request, samples, odd_source):
    return odd_source if request.param == "odd" else str(samples / request.param)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_active_customers(spark, source):
    expected = {
        row[:3]: row[3:] for row in run_reference_sql("exact_active_customers", source)
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted(estimates.approx_active_customers(spark, source))
    }
    assert actual.keys() == expected.keys()
    assert all(
        actual[key][0] == rentals and is_within_tolerance(actual[key][1], customers)
        for key, (rentals, customers) in expected.items()
    )


def test_rental_hours_quantiles(spark, source):
    hours = dict(run_reference_sql("sorted_rental_hours", source))
    actual = collect_sorted(estimates.approx_rental_hours_quantiles(spark, source))
    assert {row[:2] for row in actual} == {
        (store, percentile) for store in hours for percentile in (50, 90, 99)
    }
    for store, percentile, count, estimate in actual:
        lower_rank = bisect_left(hours[store], estimate - 1e-11)
        upper_rank = bisect_right(hours[store], estimate + 1e-11)
        assert count == len(hours[store]) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile / 100 + 0.005) * count
            and upper_rank >= (percentile / 100 - 0.005) * count
        )


def test_dominant_ids(spark, source):
    exact_counts = {
        (name, value): count
        for name, value, count in run_reference_sql("rentals_by_id", source)
    }
    total = sum(
        count for (name, _), count in exact_counts.items() if name == "customer_id"
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(estimates.approx_dominant_ids(spark, source))
    }
    assert actual.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    }
    for key, (estimate, reported_total) in actual.items():
        assert reported_total == total and exact_counts[key] >= 0.005 * total >= abs(
            estimate - exact_counts[key]
        )
