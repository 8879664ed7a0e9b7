"""Entry points that run the reports on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model.core import CUSTOMERS, SALES
from starloom.model.feeds import STAGED_ONLINE, STAGED_RESELLER
from starloom.model.star import (
    DIM_CUSTOMERS,
    DIM_EMPLOYEES,
    DIM_GEOGRAPHY,
    DIM_PRODUCTS,
    DIM_RESELLERS,
)
from starloom.reports import customers, sales, sales_force
from starloom.sources.exports import read_table, read_tables


def report_sales_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, cost and profit by year, quarter, country and product category."""
    return sales.sales_profit(
        *read_tables(spark, data_dir, SALES, DIM_GEOGRAPHY, DIM_PRODUCTS)
    )


def report_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, cost and profit by city, state and country, with a grand total."""
    return sales.region_totals(*read_tables(spark, data_dir, SALES, DIM_GEOGRAPHY))


def report_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales per channel with year-to-date totals and year-over-year growth."""
    return sales.monthly_growth(read_table(spark, data_dir, SALES))


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most profitable products per category and year."""
    return sales.top_products(*read_tables(spark, data_dir, SALES, DIM_PRODUCTS))


def report_season_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report online sales and profit per product category in each region's selling seasons."""
    return sales.season_sales(read_table(spark, data_dir, STAGED_ONLINE))


def report_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, changed and cumulative customer counts by month."""
    return customers.versions_by_month(read_table(spark, data_dir, DIM_CUSTOMERS))


def report_customer_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's sales and profit across all versions, ranked by profit."""
    return customers.customer_profit(*read_tables(spark, data_dir, SALES, CUSTOMERS))


def report_customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by occupation and education, using both load-time and current values."""
    return customers.demographics(*read_tables(spark, data_dir, SALES, CUSTOMERS))


def sales_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the customer version valid on its order date."""
    return customers.customer_as_of_sale(
        *read_tables(spark, data_dir, SALES, CUSTOMERS)
    )


def report_actual_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly reseller sales against the planned targets."""
    return sales_force.actual_vs_target(read_table(spark, data_dir, STAGED_RESELLER))


def report_employee_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople by individual target attainment for each month."""
    return sales_force.employee_attainment(read_table(spark, data_dir, STAGED_RESELLER))


def report_reseller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reseller's yearly volume, profit, main salesperson and rank in its country."""
    table_dfs = read_tables(
        spark, data_dir, SALES, DIM_RESELLERS, DIM_GEOGRAPHY, DIM_EMPLOYEES
    )
    return sales_force.reseller_performance(*table_dfs)
