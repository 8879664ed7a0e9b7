"""Monthly partitions of the sales fact table.

Spark creates each partition on first write, so none need to be created in advance. These
functions report which partitions a load affects and which are still empty.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.calendar import is_known_day, month_of
from starloom.functions.sql import day_literal, exprs, project
from starloom.model.star import FCT_SALES
from starloom.operators.joins import lookup
from starloom.sources.scratch import checkpoint
from starloom.sources.warehouse import Warehouse


def fact_months(
    warehouse: Warehouse, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return the bounds and names of the monthly partitions that cover an inclusive date range.

    ``month_end`` is exclusive. Raises ``ValueError`` if a bound is None or the range is reversed.
    """
    job = "ensure_fact_months"
    with warehouse.log.errors_of(job):
        if start_date is None or end_date is None:
            raise ValueError("both bounds of the range must be given")
        if start_date > end_date:
            raise ValueError(f"the range {start_date} to {end_date} is reversed")
    month_count = (
        12 * (end_date.year - start_date.year) + end_date.month - start_date.month + 1
    )
    warehouse.log.loaded(
        job, month_count, f"{month_count} months cover {start_date} to {end_date}"
    )
    return _generate_months(warehouse.spark, start_date, month_count)


def months_of_sales(warehouse: Warehouse, sales_df: DataFrame) -> DataFrame:
    """Return the months spanned by a batch of core sales, with the sale count for each."""
    dated_df = sales_df.filter(is_known_day("order_dt"))
    monthly_counts_df = checkpoint(
        _aggregate_by_month(dated_df, "order_dt", sale_count="count(*)")
    )
    start_date, end_date = _get_date_range(monthly_counts_df)
    if start_date is None:
        warehouse.log.info("ensure_fact_months", "the batch has no dated sales")
    months_df = _fact_months_or_empty(warehouse, start_date, end_date)
    return lookup(
        months_df, monthly_counts_df, ["month_start"], ["sale_count"], otherwise="0"
    )


def months_of_calendar(warehouse: Warehouse, dates_df: DataFrame) -> DataFrame:
    """Return the months spanned by the date dimension, with a date count and sales flag for each.

    ``dates_df`` has one row per ``full_date`` with a boolean ``has_sales``.
    """
    job = "bootstrap_fact_months"
    known_dates_df = dates_df.filter(is_known_day("full_date"))
    monthly_stats_df = checkpoint(
        _aggregate_by_month(
            known_dates_df,
            "full_date",
            date_count="count(*)",
            has_sales="bool_or(has_sales)",
        )
    )
    start_date, end_date = _get_date_range(monthly_stats_df)
    if start_date is None:
        warehouse.log.error(job, "the date dimension has no real dates")
    else:
        warehouse.log.info(job, f"the date dimension spans {start_date} to {end_date}")
    return project(
        _fact_months_or_empty(warehouse, start_date, end_date).join(
            monthly_stats_df, "month_start", "left"
        ),
        "month_start",
        "partition_name",
        date_count="coalesce(date_count, 0)",
        has_sales="has_sales IS TRUE",
    )


def _aggregate_by_month(df: DataFrame, date_col: str, **agg_exprs: str) -> DataFrame:
    grouped = df.groupBy(*exprs(month_start=month_of(date_col)))
    return grouped.agg(
        *exprs(first_day=f"min({date_col})", last_day=f"max({date_col})", **agg_exprs)
    )


def _get_date_range(months_df: DataFrame) -> tuple[date | None, date | None]:
    return tuple(months_df.agg(*exprs("min(first_day)", "max(last_day)")).first())


def _fact_months_or_empty(
    warehouse: Warehouse, start_date: date | None, end_date: date | None
) -> DataFrame:
    if start_date is None:
        return _generate_months(warehouse.spark, warehouse.run_at.date(), 0)
    return fact_months(warehouse, start_date, end_date)


def _generate_months(
    spark: SparkSession, start_date: date, month_count: int
) -> DataFrame:
    start_expr = f"add_months({month_of(day_literal(start_date))}, CAST(id AS INT))"
    return project(
        spark.range(month_count, numPartitions=1),
        month_start=start_expr,
        month_end=f"add_months({start_expr}, 1)",
        partition_name=f"concat('{FCT_SALES.name}_', date_format({start_expr}, 'yyyyMM'))",
    )
