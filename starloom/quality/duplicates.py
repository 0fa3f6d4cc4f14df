"""Identity resolution for duplicate customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from starloom.functions.text import normalize_match_key
from starloom.functions.values import sum_money
from starloom.operators.aggregates import summarize, with_group_aggregates
from starloom.operators.graphs import connected_components
from starloom.operators.joins import enrich
from starloom.operators.projection import project
from starloom.sources.operational import SourceLike, open_source


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Map each ``customer_id`` to a ``person`` label shared by all accounts of the same person.

    Two accounts match if they have the same email, or the same name and address, ignoring case and leading or
    trailing spaces. Each connected component of the match graph is one person. An account is linked only to the
    minimum ID for each match key, so the edge count stays linear even if millions of accounts share an email.
    """
    email_keys = project(customers, "customer_id", email=normalize_match_key("email"))
    name_address_keys = project(
        customers,
        "customer_id",
        "address_id",
        first_name=normalize_match_key("first_name"),
        last_name=normalize_match_key("last_name"),
    )
    edges = _link_to_min_id(email_keys).union(_link_to_min_id(name_address_keys))
    customer_components = enrich(
        customers.select("customer_id"),
        connected_components(edges),
        {"customer_id": "node"},
        "component",
    )
    return project(
        customer_components, "customer_id", person=coalesce("component", "customer_id")
    )


def _link_to_min_id(accounts: DataFrame) -> DataFrame:
    """Pair each ``customer_id`` with the minimum ID that matches on all other columns, dropping rows with nulls."""
    with_min_id = with_group_aggregates(
        accounts.dropna(), accounts.columns[1:], lowest=F.min("customer_id")
    )
    return with_min_id.select("customer_id", "lowest")


def duplicate_customer_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each account with the resolved person's minimum ``customer_id``, account count and total revenue."""
    tables = open_source(spark, source)
    customer_spend = summarize(tables.payments, ["customer_id"], spent=F.sum("amount"))
    accounts = with_group_aggregates(
        enrich(
            resolve_customer_identities(tables.customers),
            customer_spend,
            "customer_id",
            "spent",
        ),
        ["person"],
        person_id=F.min("customer_id"),
        account_count=count("*"),
        person_revenue=sum_money("spent"),
    )
    return accounts.select(
        "customer_id", "person_id", "account_count", "person_revenue"
    )
