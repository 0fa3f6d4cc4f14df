"""Registry of jobs that can be run by name. Each job takes a SparkSession and a source and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starloom.incremental import calendar, history
from starloom.incremental import customers as customer_merges
from starloom.incremental import drills as incremental_drills
from starloom.incremental import payments as payment_merges
from starloom.models import categories, forecast, late_returns, recommendations
from starloom.models import customers as customer_models
from starloom.quality import (
    arrivals,
    audits,
    constraints,
    duplicates,
    rejections,
    source_keys,
    transactions,
)
from starloom.reports import (
    baskets,
    customers,
    estimates,
    films,
    returns,
    revenue,
    star,
    stock,
    stores,
)
from starloom.sources import extract
from starloom.warehouse import corrections, drills, loading, refresh, steps, update

Job = Callable[..., DataFrame]

_MODULES = (
    *(extract, refresh, update, corrections, loading, drills, steps),
    *(constraints, audits, source_keys, transactions, duplicates, arrivals, rejections),
    *(calendar, customer_merges, history, payment_merges, incremental_drills),
    *(revenue, star, stores, films, stock, returns, customers, baskets, estimates),
    *(late_returns, customer_models, recommendations, forecast, categories),
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    def is_job(member: object) -> bool:
        if not inspect.isfunction(member) or member.__module__ != module.__name__:
            return False
        signature = inspect.signature(member)
        return (
            list(signature.parameters)[:2] == ["spark", "source"]
            and signature.return_annotation == "DataFrame"
        )

    return {name: member for name, member in vars(module).items() if is_job(member)}


JOBS = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
