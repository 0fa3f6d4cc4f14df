"""Small random tables that satisfy only the source's guaranteed constraints. All text is synthetic test data.

Values come from short lists of edge cases, so ties, adjacent intervals, duplicates and orphan foreign keys are common.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.tables import Rows

_MISSING_ID = 777
_MICROSECOND = timedelta(microseconds=1)

# IDs that lose precision as floats, overflow 32-bit integers or collide with sentinel values.
_EDGE_CASE_IDS = (
    -(2**62),
    -5,
    -1,
    0,
    256,
    65_536,
    2**31,
    2**53 + 1,
    2**53 + 2,
    2**63 - 1,
)

# Calendar, report and batch boundaries, plus hours skipped or repeated by DST transitions.
_TIMESTAMPS = tuple(
    datetime.fromisoformat(text)
    for text in (
        "2000-01-01 00:30",
        "2005-01-01",
        "2024-01-01",
        "2024-02-29 23:00",
        "2025-03-09 02:30",
        "2025-06-15 12:00",
        "2025-12-01",
        "2026-01-01",
        "2026-03-08 02:30",
        "2026-06-01",
        "2026-07-01",
        "2026-11-01 01:30",
        "2026-12-01",
        "2027-01-01",
    )
)
_DURATIONS = tuple(
    timedelta(seconds=seconds)
    for seconds in (0, 0, 60, 3_600, 86_400, 4 * 86_400, 30 * 86_400)
)

_NAMES = (
    "Ana",
    "ANA",
    " ana ",
    "Bo",
    "Émile",
    "ÉMILE",
    "李",
    "Cy",
    "Dee",
    "Eli",
    "",
    "  ",
    None,
    "n" * 46,
    "😀" * 45,
)
_AMOUNTS = ("0.99", "0.99", "0.99", "2.99", "-0.99", "0.00", "999.99", "-999.99")


def generate_edge_case_tables(seed: int) -> Rows:
    """Generate rows for all operational tables from the given seed."""
    rng = _RandomDataGenerator(seed)
    lookups = _make_lookups()
    city_names = ("Port", "Port", "Vale", "Ford", "c" * 51)
    cities = [
        (city_id, rng.choice(city_names), rng.one(1, 1, 1, 1, 2, 2, 3, 4))
        for city_id in range(8)
    ]
    addresses = [
        (
            address_id,
            rng.one('1, "Elm" St', "2 Oak St"),
            rng.one("North", "West", "", None),
            rng.link(cities),
        )
        for address_id in rng.ids(14)
    ]
    store_ids, staff_ids = rng.ids(4), rng.ids(8)
    stores = [
        (store_id, rng.one(None, _MISSING_ID, *staff_ids), rng.link(addresses))
        for store_id in store_ids
    ]
    staff = [
        (staff_id, rng.link(stores), *rng.person(addresses)) for staff_id in staff_ids
    ]
    customers = [(customer_id, *rng.person(addresses)) for customer_id in rng.ids(40)]
    films = [_make_film(rng, film_id) for film_id in rng.ids(16)]
    inventory = [
        (inventory_id, rng.link(films), rng.link(stores))
        for inventory_id in rng.ids(45)
    ]
    rentals = _rentals(rng, inventory, customers, staff)
    return {
        "lookup_names": lookups,
        "cities": cities,
        "addresses": addresses,
        "stores": stores,
        "staff": staff,
        "customers": customers,
        "customer_changes": _make_customer_changes(rng, customers, addresses),
        "films": films,
        "film_categories": [
            (rng.link(films), rng.one(1, 7, 7, 8, 9, _MISSING_ID)) for _ in range(20)
        ],
        "inventory": inventory,
        "rentals": rentals,
        "payments": _make_payments(rng, rentals, customers, staff),
    }


class _RandomDataGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def ids(self, count: int) -> list[int]:
        edge_case_ids = self.sample(
            _EDGE_CASE_IDS, min(count // 2, len(_EDGE_CASE_IDS))
        )
        return self.sample(
            [*edge_case_ids, *range(1_001, 1_001 + count - len(edge_case_ids))], count
        )

    def link(self, rows: list[tuple]) -> int:
        """Return a foreign key into ``rows``, skewed toward the first row and occasionally orphaned."""
        return self.choices(
            [rows[0][0], self.choice(rows)[0], _MISSING_ID + self.randrange(3)],
            [30, 63, 7],
        )[0]

    def span(self) -> timedelta:
        return self.choice(_DURATIONS) + self.one(0, 0, 0, 1, -1) * _MICROSECOND

    def time(self) -> datetime:
        return self.choice(_TIMESTAMPS) + self.one(1, 1, -1) * self.span()

    def person(self, addresses: list[tuple]) -> tuple:
        email = self.one(
            None,
            "",
            " ",
            *(
                f"{name}{self.randrange(9)}@example.com"
                for name in ("a", "A", " a", "é")
            ),
        )
        return (
            self.choice(_NAMES),
            self.choice(_NAMES[:4]),
            email,
            self.one(1, 1, 0, 2, None),
            self.link(addresses),
        )


def _make_lookups() -> list[tuple]:
    return [
        (1, "country", "Canada"),
        (2, "country", " Peru "),
        (3, "country", None),
        (4, "language", "\N{NO-BREAK SPACE}\x1c English\N{IDEOGRAPHIC SPACE}\x85\n"),
        (5, "language", "\N{ZERO WIDTH SPACE}Finnish"),
        (6, "language", None),
        (7, "category", "Action"),
        (8, "category", "Unknown"),
        (9, "category", None),
        (10, "currency", "Sol"),
    ]


def _make_film(rng: _RandomDataGenerator, film_id: int) -> tuple:
    return (
        film_id,
        rng.one("Alpha", "Beta", "", "t" * 128),
        rng.one(
            None,
            "",
            "Dark ship",
            'A "bright"\nisland',
            "?!",
            "dark ISLAND",
            "é" * 32_768,
        ),
        rng.one(None, 0, 1901, 2006, 2006, 2155, 1900),
        rng.one(4, 4, 4, 4, 5, 5, 5, 6, 1),
        rng.one(0, 1, 3, 3, 3, 29, 256, -2),
        rng.one("0.99", "1.98", "0.00"),
        rng.one(None, 0, 90, 90, 65_535),
        rng.one("9.99", "0.00"),
        rng.one(None, "", "G", "pg", "PG "),
    )


def _make_customer_changes(
    rng: _RandomDataGenerator, customers: list[tuple], addresses: list[tuple]
) -> list[tuple]:
    states = [customers[0][1:], (None,) * 5, *(rng.person(addresses) for _ in range(3))]
    changes = []
    for change_id in rng.ids(110):
        customer_id = (
            rng.link(customers) if rng.random() < 0.75 else rng.randrange(2_000, 2_012)
        )
        op = rng.one("I", "U", "U", "D", "D", "d")
        state = (None,) * 5 if op == "D" and rng.random() < 0.8 else rng.choice(states)
        changes += [
            (change_id, customer_id, op, rng.time(), rng.time(), *state)
        ] * rng.one(1, 1, 1, 2)
    return changes


def _rentals(
    rng: _RandomDataGenerator,
    inventory: list[tuple],
    customers: list[tuple],
    staff: list[tuple],
) -> list[tuple]:
    rentals, checkout = [], None
    for rental_id in rng.ids(330):
        if checkout is None or rng.random() < 0.3:
            checkout = rng.time(), rng.link(customers), rng.link(staff)
        rented_at, customer_id, staff_id = checkout
        returned_at = (
            None
            if rng.random() < 0.04
            else rented_at + rng.one(1, 1, 1, 1, 1, -1) * rng.span()
        )
        rentals.append(
            (
                rental_id,
                rented_at,
                rng.link(inventory),
                customer_id,
                returned_at,
                staff_id,
                rng.time(),
            )
        )
    return rentals


def _make_payments(
    rng: _RandomDataGenerator,
    rentals: list[tuple],
    customers: list[tuple],
    staff: list[tuple],
) -> list[tuple]:
    payments = []
    for payment_id in rng.ids(420):
        rental_id, rented_at, _, customer_id, _, staff_id, _ = rng.one(
            rentals[0], *rng.sample(rentals, 3)
        )
        if rng.random() < 0.25:
            rental_id = rng.one(None, None, _MISSING_ID, rental_id)
            customer_id = rng.link(customers)
            staff_id = rng.link(staff)
        paid_at = rented_at + rng.one(1, 1, 1, -1) * rng.span()
        payments.append(
            (
                payment_id,
                customer_id,
                staff_id,
                rental_id,
                rng.choice(_AMOUNTS),
                paid_at,
                rng.time(),
            )
        )
    return payments
