"""End-to-end runs on a folder of exported tables. Results are read back from the star schema."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.measures import build_sales_aggregates
from starloom.functions.sql import UNKNOWN_KEY, day_literal, exprs, extend, project
from starloom.model import core, star
from starloom.model.feeds import FEEDS, STAGED_ONLINE, STAGED_RESELLER
from starloom.operators.joins import Salt, lookup
from starloom.plans.readback import join_parent_columns
from starloom.runs.drill import run_until_failure
from starloom.runs.load import WAREHOUSE_LOAD, load_warehouse, migrate_warehouse
from starloom.sources.exports import read_export, create_sandbox
from starloom.staging.replay import redelivered

_CHANNEL = "IF(startswith(sales_order_id, 'AW|'), 'reseller', 'online')"


def warehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of both feeds and return totals by month, channel and country."""
    warehouse = create_sandbox(spark, data_dir)
    with redelivered(spark, data_dir, *FEEDS) as files:
        load_warehouse(spark, warehouse.folder, files, warehouse.run_at, full=True)
    sales = join_parent_columns(
        warehouse, warehouse.read(star.FCT_SALES), star.DIM_GEOGRAPHY, "country"
    )
    grouped = sales.groupBy("sales_month", *exprs(channel=_CHANNEL), "country")
    return grouped.agg(*exprs(**build_sales_aggregates()))


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Run an initial and an incremental load, then return each fact with its customer version."""
    warehouse = create_sandbox(spark, data_dir)
    first_run_filter = f"delivery_dt < {day_literal(first_run_at.date())}"
    for run_at, date_filter in (
        (first_run_at, first_run_filter),
        (warehouse.run_at, f"NOT ({first_run_filter})"),
    ):
        with redelivered(spark, data_dir, *FEEDS, days=date_filter) as files:
            load_warehouse(spark, warehouse.folder, files, run_at)
    sales = lookup(
        warehouse.read(star.FCT_SALES),
        warehouse.read(star.DIM_CUSTOMERS),
        on=["customer_surr_id"],
        take=["customer_label", "occupation", "start_dt"],
        salt=Salt(by="sales_order_surr_id"),
    )
    return project(
        sales,
        "sales_order_id",
        "sales_amount",
        "CAST(insert_dt AS DATE) AS load_dt",
        "customer_label",
        "occupation",
        customer_start_dt="start_dt",
    )


def warehouse_takeover_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate and update the exported warehouse, then return facts with dimension attributes."""
    warehouse = create_sandbox(spark, data_dir)
    fact = star.FCT_SALES
    migrate_warehouse(spark, data_dir, warehouse.folder, warehouse.run_at)
    # New surrogate keys exceed all existing ones, so no join is needed to tell them apart.
    exported_sales = read_export(spark, data_dir, fact)
    (max_exported_key,) = exported_sales.agg(
        *exprs(f"greatest(max({fact.key}), 0)")
    ).first()
    sales = extend(
        warehouse.read(fact),
        old_id=f"IF({fact.key} <= {max_exported_key}L, {fact.key}, 0)",
    )
    dimension_columns = {
        star.DIM_CUSTOMERS: ["customer_label"],
        star.DIM_PRODUCTS: {"product_ref": "source_id"},
        star.DIM_EMPLOYEES: {"employee_ref": "source_id"},
        star.DIM_RESELLERS: {"reseller_ref": "source_id"},
        star.DIM_STORES: {"store_ref": "source_id"},
        star.DIM_GEOGRAPHY: ["city", "state", "country"],
    }
    # Run the joins that may shuffle first, ending with the one that adds the longest strings.
    large_dimensions = (star.DIM_RESELLERS, star.DIM_CUSTOMERS, star.DIM_PRODUCTS)
    for dimension in dict.fromkeys([*large_dimensions, *dimension_columns]):
        dimension_df = warehouse.read(dimension).filter(
            f"{dimension.key} <> {UNKNOWN_KEY}"
        )
        salt = Salt(by=fact.key) if dimension in star.SKEWED_TABLES else None
        sales = lookup(
            sales,
            dimension_df,
            [dimension.key],
            dimension_columns[dimension],
            salt=salt,
        )
    attribute_cols = (
        name for columns in dimension_columns.values() for name in columns
    )
    return sales.select(
        fact.key,
        "old_id",
        "sales_order_id",
        "sales_dt",
        "sales_amount",
        *attribute_cols,
    )


def warehouse_restart_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by month and channel after recovering from two injected load failures."""
    warehouse = create_sandbox(spark, data_dir, STAGED_RESELLER, STAGED_ONLINE)
    run_until_failure(warehouse, core.SALES, midway=False)
    run_until_failure(warehouse, star.FCT_SALES)
    WAREHOUSE_LOAD.run(warehouse.reopened(warehouse.run_at))
    count_exprs = {
        "sale_count": "count(*)",
        "id_count": "count(DISTINCT sales_order_surr_id)",
    }
    grouped = warehouse.read(star.FCT_SALES).groupBy(
        "sales_month", *exprs(channel=_CHANNEL)
    )
    return grouped.agg(*exprs(**count_exprs | build_sales_aggregates()))
