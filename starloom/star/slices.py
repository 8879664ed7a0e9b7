"""Analytical queries against the published star schema."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.measures import build_sales_aggregates
from starloom.functions.sql import UNKNOWN_TEXT, day_literal, exprs
from starloom.model.star import FCT_SALES, SKEWED_TABLES
from starloom.model.table import Table
from starloom.operators.joins import Salt, lookup
from starloom.sources.warehouse import Warehouse


def read_sales_between(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Read the facts in an inclusive date range. Other months are pruned before file listing."""
    month_indexes = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    months = [
        date(index // 12, index % 12 + 1, 1).isoformat() for index in month_indexes
    ]
    facts = warehouse.read_partitions(FCT_SALES, months)
    return facts.filter(
        f"sales_dt BETWEEN {day_literal(start_date)} AND {day_literal(end_date)}"
    )


def aggregate_by_attributes(
    warehouse: Warehouse, facts: DataFrame, attributes: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Aggregate the sales, cost and profit in ``facts`` by string dimension attributes.

    Rows with no matching dimension member are grouped under 'n.a.'.
    """
    join_keys = (dimension.key for dimension in attributes)
    facts = facts.select(FCT_SALES.key, "sales_amount", "cost", *join_keys)
    for dimension, columns in attributes.items():
        salt = Salt(by=FCT_SALES.key) if dimension in SKEWED_TABLES else None
        facts = lookup(
            facts,
            warehouse.read(dimension),
            [dimension.key],
            columns,
            UNKNOWN_TEXT,
            salt,
        )
    grouped = facts.groupBy(
        *(name for columns in attributes.values() for name in columns)
    )
    return grouped.agg(*exprs(**build_sales_aggregates()))
