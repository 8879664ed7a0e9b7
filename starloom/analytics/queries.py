"""Analytics queries that run on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import categories, forecast, networks, segments, sketches
from starloom.model.core import CUSTOMERS, SALES
from starloom.model.feeds import ONLINE, RESELLER, STAGED_ONLINE, STAGED_RESELLER
from starloom.model.star import DIM_GEOGRAPHY, DIM_PRODUCTS, DIM_STORES
from starloom.operators.joins import union
from starloom.sources.exports import read_export, read_table, read_tables

_DIMENSION_KEY_FIELDS = {
    ONLINE: ("customerlabel", "productdescription"),
    RESELLER: ("reseller_key", "product_key"),
}


def store_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and profit through the hierarchy of stores, hubs and head offices."""
    return networks.roll_up_store_hierarchy(
        *read_tables(spark, data_dir, DIM_STORES, SALES)
    )


def employee_territory_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group salespeople who are connected through shared territories."""
    return networks.group_employees_by_territory(
        read_table(spark, data_dir, STAGED_RESELLER)
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct online buyers per country and month."""
    return sketches.estimate_distinct_buyers(read_table(spark, data_dir, STAGED_ONLINE))


def approx_sale_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts per channel and product category."""
    return sketches.estimate_amount_quantiles(
        *read_tables(spark, data_dir, SALES, DIM_PRODUCTS)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, products and resellers account for at least 1% of a feed's rows."""
    return union(
        sketches.estimate_frequent_values(
            read_export(spark, data_dir, feed.archive), fields
        )
        for feed, fields in _DIMENSION_KEY_FIELDS.items()
    )


def sales_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly sales per channel and country for the next three months."""
    return forecast.forecast_sales_trend(
        *read_tables(spark, data_dir, SALES, DIM_GEOGRAPHY)
    )


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each unlabelled or held-out product."""
    return categories.predict_categories(read_table(spark, data_dir, DIM_PRODUCTS))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment, sales and profit of each customer with a purchase."""
    return segments.segment_customers(*read_tables(spark, data_dir, SALES, CUSTOMERS))


def report_segment_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, average demographics, sales and profit of each customer segment."""
    return segments.summarize_segments(customer_segments(spark, data_dir))
