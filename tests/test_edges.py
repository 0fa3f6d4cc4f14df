"""Boundary condition tests for reports and audits, with hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from starloom.jobs import JOBS
from tests.comparison import collect_sorted
from tests.tables import SAMPLE_TABLES, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](
        spark, write_tables(tmp_path / "source", {**SAMPLE_TABLES, **tables})
    )


def rentals(*entries):
    """Build rental rows for one customer from (inventory ID, checkout time, return time) tuples."""
    return [
        (rental_id, start, inventory_id, 10, end, 5, start)
        for rental_id, (inventory_id, start, end) in enumerate(entries, start=1)
    ]


def payments(*entries):
    """Build payment rows for one customer from (rental ID, amount, payment time) tuples."""
    return [
        (payment_id, 10, 5, rental_id, amount, paid_at, paid_at)
        for payment_id, (rental_id, amount, paid_at) in enumerate(entries, start=1)
    ]


def test_payment_exactly_sixty_seconds_later_is_duplicate(run):
    times = ["10:00:00", "10:01:00", "10:02:00.000001", "10:02:59.999999"]
    duplicates_df = run(
        "duplicate_payments",
        payments=payments(*((None, "1.00", f"2026-01-01 {time}") for time in times)),
    )
    assert collect_sorted(
        duplicates_df.select("payment_id", "previous_payment_id", "gap_seconds")
    ) == [(2, 1, 60), (4, 3, 59)]


def test_gap_of_exactly_thirty_days_continues_activity_spell(run):
    times = ["2026-03-01 10:00:00", "2026-03-31 10:00:00", "2026-04-30 10:00:00.000001"]
    spells_df = run(
        "customer_activity_spells",
        rentals=rentals(*((1, time, None) for time in times)),
    )
    assert collect_sorted(
        spells_df.select("spell_number", "rental_count", "days_away")
    ) == [(1, 2, None), (2, 1, 30)]


def test_adjacent_stockout_intervals_are_merged(run):
    intervals = [
        ("10:00:00", "11:00:00"),
        ("11:00:00", "12:00:00"),
        ("12:00:00.000001", "13:00:00.000001"),
    ]
    rental_rows = rentals(
        *((1, f"2026-05-01 {start}", f"2026-05-01 {end}") for start, end in intervals)
    )
    assert collect_sorted(run("shelf_stockouts", rentals=rental_rows)) == [
        (100, 7, 1, 1, pytest.approx(3), 2),
        (200, 8, 1, 0, 0, 0),
    ]


def test_copy_returned_at_midnight_counts_as_checked_out_on_previous_day(run):
    rental_rows = rentals(
        (1, "2026-05-01 09:00:00", "2026-05-02"),
        (1, "2026-05-01 09:00:00", "2026-05-01 23:59:59.999999"),
    )
    active_days_df = run("copies_out_daily", rentals=rental_rows).filter(
        "checkout_count + return_count + out_count > 0"
    )
    assert collect_sorted(active_days_df) == [
        (7, date(2026, 5, 1), 2, 1, 1),
        (7, date(2026, 5, 2), 0, 1, 0),
    ]


def test_rebalancing_breaks_remainder_ties_by_lowest_store_id(run):
    inventory = [(1, 100, 7), (2, 100, 8), (3, 100, 8)]
    one_rental_per_store = rentals((1, "2026-05-01", None), (2, "2026-05-01", None))
    rebalancing_df = run(
        "stock_rebalancing", inventory=inventory, rentals=one_rental_per_store
    )
    assert collect_sorted(rebalancing_df) == [
        (100, 7, 1, 1, 2, 1),
        (100, 8, 2, 1, 1, -1),
    ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        (("8.00", "2.00"), [(100, 0.8, "A"), (200, 1.0, "B")]),
        (("9.50", "0.50"), [(100, 0.95, "A"), (200, 1.0, "C")]),
        (("5.00", "-5.00"), [(100, None, "C"), (200, None, "C")]),
        (("-5.00", "-6.00"), [(100, None, "C"), (200, None, "C")]),
    ],
    ids=["exactly 80%", "exactly 95%", "total of zero", "negative total"],
)
def test_revenue_tiers_at_thresholds_and_with_non_positive_total(
    run, amounts, expected
):
    payment_rows = payments(
        (11, amounts[0], "2026-05-01"), (13, amounts[1], "2026-05-01")
    )
    tiers_df = run("film_revenue_concentration", payments=payment_rows)
    assert (
        collect_sorted(tiers_df.select("film_id", "cumulative_share", "tier"))
        == expected
    )


def test_star_reports_include_boundary_dates_and_deduplicate_categories(run):
    days = [
        "2026-03-31 23:59:59",
        "2026-04-01",
        "2026-09-30 23:59:59",
        "2026-10-01",
        "2025-09-30",
    ]
    tables = {
        "film_categories": [(100, 4), (100, 4), (100, 5), (200, 5)],
        "rentals": rentals(
            *((1, day, "2026-10-02" if day == days[1] else None) for day in days)
        ),
        "payments": payments(
            *((1, f"{2**i}.00", day) for i, day in enumerate(days)),
            (None, "0.50", days[1]),
        ),
    }
    assert collect_sorted(
        run("star_store_report", **tables).drop("manager_name", "city")
    ) == [
        (None, 0, 0, 0, None, 0.5, 0, 0),
        (7, 2, 1, 1, 1.0, 6, 1, 16),
        (8, 0, 0, 0, None, 0, 0, 0),
    ]
    assert collect_sorted(run("star_film_report", **tables).drop("title")) == [
        (100, "Action", 2, 1, 1, 184.0, 6, 1),
        (100, "Drama", 2, 1, 1, 184.0, 6, 1),
        (200, "Drama", 0, 0, 0, None, 0, 2),
    ]
