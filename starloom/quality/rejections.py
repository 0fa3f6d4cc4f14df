"""Reports on rows rejected during a refresh, used to plan fixes to the source data.

Each job reads the warehouse at the path ``warehouse``, or first builds one from the source if no path is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, size, split, substring_index

from starloom.functions.values import to_money, zero_if_null
from starloom.operators.aggregates import summarize
from starloom.operators.constraints import VIOLATIONS_COLUMN
from starloom.operators.projection import project, union_by_name, union_with_label
from starloom.operators.spec import TableSpec
from starloom.sources.operational import SourceLike
from starloom.warehouse.dimensions import MEMBER_DIMENSIONS
from starloom.warehouse.publishing import Load
from starloom.warehouse.refresh import published_or_refreshed
from starloom.warehouse.schema import FACTS

_ROW_ID_COLUMNS = ("table_name", "row_key", "source_id")


def _union_rejected_rows(load: Load, specs: Sequence[TableSpec]) -> DataFrame:
    reasons = split(VIOLATIONS_COLUMN, ",")
    rejected_by_table = {
        spec.name: project(
            load.rejected(spec),
            row_key=spec.primary_key,
            source_id=spec.business_key,
            reasons=reasons,
        )
        for spec in specs
    }
    return union_with_label("table_name", rejected_by_table)


def rejected_rows(
    spark: SparkSession, source: SourceLike, warehouse: str | None = None
) -> DataFrame:
    """List each rule ('null', 'domain' or 'orphan') violated by each rejected row, with the row's source ID."""
    rejected = _union_rejected_rows(
        published_or_refreshed(spark, source, warehouse), (*MEMBER_DIMENSIONS, *FACTS)
    )
    return project(
        rejected.withColumn("reason", explode("reasons")),
        *_ROW_ID_COLUMNS,
        rule=substring_index("reason", ":", 1),
        column_name=substring_index("reason", ":", -1),
    )


def rejection_impact(
    spark: SparkSession, source: SourceLike, warehouse: str | None = None
) -> DataFrame:
    """Summarize the fact rows and revenue lost with each rejected dimension row, to help prioritize fixes.

    A fact row that references two rejected dimension rows counts toward both.
    """
    load = published_or_refreshed(spark, source, warehouse)

    def unpivot_foreign_keys(fact_spec: TableSpec) -> DataFrame:
        foreign_keys = [
            field
            for field in fact_spec.foreign_keys
            if field.parent in MEMBER_DIMENSIONS
        ]
        stack_args = ", ".join(
            f"'{key.parent.name}', {key.name}" for key in foreign_keys
        )
        return load.rejected(fact_spec).selectExpr(
            "*", f"stack({len(foreign_keys)}, {stack_args}) AS (table_name, row_key)"
        )

    impact = summarize(
        union_by_name(map(unpivot_foreign_keys, FACTS)),
        ["table_name", "row_key"],
        rentals=count("rental_id"),
        payments=count("payment_id"),
        revenue=F.sum("amount"),
    )
    return project(
        _union_rejected_rows(load, MEMBER_DIMENSIONS).join(
            impact, ["table_name", "row_key"], "left"
        ),
        *_ROW_ID_COLUMNS,
        broken_rules=size("reasons"),
        lost_rentals=zero_if_null("rentals"),
        lost_payments=zero_if_null("payments"),
        lost_revenue=to_money("revenue"),
    )
