"""Staging jobs that run against a folder of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model.feeds import FEEDS, ONLINE, RESELLER, Feed
from starloom.operators.joins import union
from starloom.sources.exports import read_export, read_table, create_sandbox
from starloom.staging import glance
from starloom.staging.load import stage_files
from starloom.staging.quarantine import split_feed
from starloom.staging.replay import redelivered


def stage_reseller_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reseller staging after a full load of all valid deliveries."""
    return _run_full_load(spark, data_dir, RESELLER)


def stage_online_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online staging after a full load of all valid deliveries, with one row per key."""
    return _run_full_load(spark, data_dir, ONLINE)


def stage_reseller_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that an incremental load adds to the exported reseller staging."""
    return _run_incremental_load(spark, data_dir, RESELLER)


def stage_online_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that an incremental load adds to the exported online staging."""
    return _run_incremental_load(spark, data_dir, ONLINE)


def stage_load_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both feeds and return the logged outcome of each delivery, ranked newest first."""
    warehouse = create_sandbox(spark, data_dir, *(feed.staged for feed in FEEDS))
    with redelivered(spark, data_dir, *FEEDS) as files:
        stage_files(warehouse, files)
    return glance.delivery_outcomes(warehouse.log.read())


def reseller_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined reseller rows with their rejection reasons."""
    return _run_quarantine(
        spark, data_dir, RESELLER, "sales_order_number", "sales_order_date"
    )


def online_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined online rows with their rejection reasons."""
    return _run_quarantine(
        spark, data_dir, ONLINE, "onlinesaleskey", "salesordernumber"
    )


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten raw rows from each feed."""
    return union(
        glance.preview(read_export(spark, data_dir, feed.archive), feed)
        for feed in FEEDS
    )


def staged_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent sales from each staging table."""
    return union(
        glance.latest_sales(read_table(spark, data_dir, feed.staged), feed)
        for feed in FEEDS
    )


def _run_full_load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_sandbox(spark, data_dir)
    with redelivered(spark, data_dir, feed) as files:
        stage_files(warehouse, files, full=True)
    return warehouse.read(feed.staged).selectExpr(*feed.typed_columns)


def _run_incremental_load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_sandbox(spark, data_dir, feed.staged)
    with redelivered(spark, data_dir, feed) as files:
        stage_files(warehouse, files)
    return warehouse.written(feed.staged).selectExpr(*feed.accepted.columns)


def _run_quarantine(
    spark: SparkSession, data_dir: str, feed: Feed, *id_cols: str
) -> DataFrame:
    warehouse = create_sandbox(spark, data_dir)
    split_feed(warehouse, feed, read_export(spark, data_dir, feed.archive))
    rejected_df = warehouse.read(feed.quarantine)
    return rejected_df.select(
        "delivery_dt", *id_cols, "reason", "field_name", "raw_value"
    )
