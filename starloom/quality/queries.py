"""Entry points that run the data quality checks on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model import core, star
from starloom.model.feeds import FEEDS, ONLINE, STAGED_ONLINE, STAGED_RESELLER
from starloom.operators.joins import union
from starloom.quality import feeds, history, keys, layers, rules
from starloom.sources.exports import (
    read_export,
    read_existing_tables,
    read_table,
    read_tables,
)


def check_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank, padded and malformed values per feed, delivery and field."""
    return union(
        feeds.field_profile(read_export(spark, data_dir, feed.archive), feed)
        for feed in FEEDS
    )


def check_text_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed values that exceed their field's declared maximum length."""
    return union(
        feeds.overlong_text(read_export(spark, data_dir, feed.archive), feed)
        for feed in FEEDS
    )


def check_online_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate online sale keys across the feed and staging."""
    raw_df = read_export(spark, data_dir, ONLINE.archive)
    return feeds.find_duplicate_online_keys(
        raw_df, read_table(spark, data_dir, STAGED_ONLINE)
    )


def check_reseller_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order-line keys in reseller staging, most frequent first."""
    duplicates_df = keys.find_duplicate_order_lines(
        read_table(spark, data_dir, STAGED_RESELLER)
    )
    return duplicates_df.orderBy("cnt_rank", "sales_order_number", "product_key")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that business keys in the staging, core and star layers are non-null and unique."""
    return union(
        keys.profile_key(read_table(spark, data_dir, table), table, key)
        for table, key in keys.BUSINESS_KEYS
    )


def check_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees, resellers, stores and subcategories with conflicting staged attributes."""
    return keys.find_attribute_conflicts(
        *read_tables(spark, data_dir, STAGED_RESELLER, STAGED_ONLINE)
    )


def check_staging_against_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with core sales per channel and month."""
    table_dfs = read_tables(spark, data_dir, STAGED_RESELLER, STAGED_ONLINE, core.SALES)
    return layers.reconcile_staging_with_core(*table_dfs)


def check_core_against_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and amounts between core sales and the sales fact table."""
    return layers.reconcile_core_with_star(
        *read_tables(spark, data_dir, core.SALES, star.FCT_SALES)
    )


def check_sales_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales whose foreign keys are unknown, resolved or orphaned in the star schema."""
    dimension_dfs = {
        name: read_table(spark, data_dir, table)
        for name, table in star.SALE_DIMENSIONS.items()
    }
    return layers.check_sales_foreign_keys(
        read_table(spark, data_dir, core.SALES), dimension_dfs
    )


def check_unpublished_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer versions referenced by sales but missing from the customer dimension."""
    table_dfs = read_tables(
        spark, data_dir, core.SALES, core.CUSTOMERS, star.DIM_CUSTOMERS
    )
    return layers.find_unpublished_customers(*table_dfs)


def check_customer_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer versions with invalid flags, inverted intervals, overlaps or gaps."""
    return history.find_interval_violations(read_table(spark, data_dir, core.CUSTOMERS))


def check_table_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find not-null, length, flag, uniqueness and foreign key violations in core and star."""
    tables = (*core.ENTITIES.values(), *star.DIMENSIONS, *star.FACTS)
    return rules.find_rule_violations(read_existing_tables(spark, data_dir, *tables))
