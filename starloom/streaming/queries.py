"""Streaming jobs that run to completion on a replay of exported tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.core.customers import RECENCY_COLUMNS
from starloom.functions.sql import project, time_literal
from starloom.model import core, star, streams
from starloom.model.feeds import ONLINE, RESELLER, STAGED_ONLINE, Feed
from starloom.sources.exports import (
    export_path,
    read_export,
    read_table,
    create_sandbox,
)
from starloom.star.publishing import publish_sales
from starloom.streaming import deliveries, facts, members
from starloom.streaming.replay import (
    NUM_REPLAY_BATCHES,
    replay_deliveries,
    replay_loads,
)


def stream_stage_online(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay the online files and return the sales added to staging."""
    return _run_staging_stream(spark, data_dir, ONLINE, num_batches)


def stream_stage_reseller(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay the reseller files and return the order lines added to staging."""
    return _run_staging_stream(spark, data_dir, RESELLER, num_batches)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay the online files and return the daily totals per country."""
    warehouse = create_sandbox(spark, data_dir)
    start_query = partial(deliveries.stream_daily_totals, warehouse)
    replay_deliveries(
        read_export(spark, data_dir, ONLINE.archive), start_query, num_batches
    )
    return warehouse.read(streams.DAILY_SALES)


def stream_customer_history(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay the staging loads and return all customer versions."""
    warehouse = create_sandbox(spark, data_dir)
    online = _read_online_sales(
        spark, data_dir, "customer_label", *core.CUSTOMER_ATTRIBUTES
    )
    replay_loads(
        online,
        "ta_insert_dt",
        partial(members.stream_customers, warehouse),
        num_batches,
    )
    return warehouse.read(streams.CUSTOMER_HISTORY).drop(*streams.LAST_SALE_COLUMNS)


def stream_product_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay the staged sales and return each product's latest attributes and prices."""
    warehouse = create_sandbox(spark, data_dir)
    online = _read_online_sales(
        spark, data_dir, *streams.PRODUCT_TEXT_COLUMNS, *streams.PRICE_COLUMNS
    )
    replay_loads(
        online, "ta_insert_dt", partial(members.stream_products, warehouse), num_batches
    )
    products = warehouse.read(streams.CURRENT_PRODUCTS)
    return products.drop("product_surr_id", "last_sale_key", "insert_dt", "update_dt")


def stream_fact_sales(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay the core sales and return the sales fact table."""
    dimensions = star.SALE_DIMENSIONS.values()
    warehouse = create_sandbox(spark, data_dir, *dimensions)
    start_query = partial(facts.stream_sales_fact, warehouse)
    replay_loads(
        read_table(spark, data_dir, core.SALES), "insert_dt", start_query, num_batches
    )
    keys = (dimension.key for dimension in dimensions)
    return warehouse.read(star.FCT_SALES).select(
        "sales_order_id", "sales_dt", *keys, "sales_amount", "cost", "profit"
    )


def fact_sales_handover_run(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = NUM_REPLAY_BATCHES,
    handover_at: datetime = datetime(2022, 1, 1),
) -> DataFrame:
    """Return the exported fact table after a handover from batch to streaming.

    Core sales inserted before ``handover_at`` are batch loaded, then all core sales are streamed.
    """
    fact = star.FCT_SALES
    warehouse = create_sandbox(spark, data_dir, fact, *star.DIMENSIONS)
    is_before_handover = f"insert_dt < {time_literal(handover_at)}"
    warehouse.attach(core.SALES, export_path(data_dir, core.SALES), is_before_handover)
    is_existing = f"{fact.key} <= {warehouse.last_key(fact)}"
    has_existing_date = f"date_surr_id <= {warehouse.last_key(star.DIM_DATES)}"

    publish_sales(warehouse)
    is_streamed = f"{fact.key} > {warehouse.last_key(fact)}"
    start_query = partial(facts.stream_sales_fact, warehouse)
    replay_loads(
        read_table(spark, data_dir, core.SALES), "insert_dt", start_query, num_batches
    )
    return project(
        warehouse.read(fact),
        *(fact.key, f"IF({is_existing}, {fact.key}, 0) AS old_id", "sales_order_id"),
        f"IF({is_existing}, 'stored', IF({is_streamed}, 'stream', 'batch')) AS loaded_by",
        *("sales_dt", "date_surr_id"),
        f"IF({is_existing} OR {has_existing_date}, date_surr_id, 0) AS old_date_id",
        *(dimension.key for dimension in star.SALE_DIMENSIONS.values()),
        *("sales_amount", "cost", "profit"),
    )


def _read_online_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, STAGED_ONLINE).select(
        "ta_insert_dt", *RECENCY_COLUMNS, *columns
    )


def _run_staging_stream(
    spark: SparkSession, data_dir: str, feed: Feed, num_batches: int
) -> DataFrame:
    warehouse = create_sandbox(spark, data_dir, feed.staged)
    start_query = partial(deliveries.stream_staging, warehouse, feed)
    replay_deliveries(
        read_export(spark, data_dir, feed.archive), start_query, num_batches
    )
    return warehouse.written(feed.staged).selectExpr(*feed.accepted.columns)
