"""Star schema jobs that run on a folder of exported tables.

Each merge job first loads its core entity from the exported staging tables. It returns the full
dimension, with ``old_id`` set to 0 on inserted rows.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.core.entities import get_distinct_dates
from starloom.core.load import CORE_LOAD
from starloom.functions.measures import build_sales_aggregates, total
from starloom.functions.sql import UNKNOWN_KEY, exprs, project
from starloom.model import core, star
from starloom.model.feeds import STAGED_ONLINE, STAGED_RESELLER
from starloom.model.table import TOTAL, VALIDITY_COLUMNS, Table
from starloom.operators.joins import lookup, union
from starloom.plans.defaults import load_default_members
from starloom.plans.plan import Plan
from starloom.plans.readback import (
    join_parent_columns,
    read_non_default_members,
    run_and_compare,
)
from starloom.sources.exports import (
    read_table,
    read_tables,
    create_sandbox,
    iter_two_runs,
)
from starloom.sources.warehouse import Warehouse
from starloom.star.compaction import compact_sales
from starloom.star.load import STAR_LOAD
from starloom.star.months import months_of_calendar, months_of_sales
from starloom.star.publishing import publish_sales
from starloom.star.repairs import relink_late_members, restate_sales
from starloom.star.slices import read_sales_between, aggregate_by_attributes

_FACT_AMOUNTS = {star.FCT_SALES: "sales_amount", star.FCT_TARGETS: "target_amount"}


def star_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star table's row count after a load from staging, and the rows a rerun adds."""
    warehouse = create_sandbox(spark, data_dir, STAGED_RESELLER, STAGED_ONLINE)
    CORE_LOAD.run(warehouse)
    STAR_LOAD.run(warehouse)
    rerun = STAR_LOAD.run(warehouse)

    def summarize(table: Table) -> DataFrame:
        amount_column = _FACT_AMOUNTS.get(table)
        measures = exprs(
            table_name=f"'{table.name}'",
            row_count="count(*)",
            amount=total(amount_column) if amount_column else f"CAST(NULL AS {TOTAL})",
            rerun_rows=f"{rerun[table].added}L",
        )
        return warehouse.read(table).agg(*measures)

    return union(summarize(table) for table in STAR_LOAD.tables)


def default_members_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing default members and report which tables needed one, with final row counts."""
    tables = (core.CUSTOMERS, *star.SALE_DIMENSIONS.values())
    warehouse = create_sandbox(spark, data_dir, *tables)
    seeded_tables = load_default_members(warehouse, tables)

    def summarize(table: Table) -> DataFrame:
        measures = exprs(
            table_name=f"'{table.name}'",
            inserted=str(int(table in seeded_tables)),
            row_count="count(*)",
            source_id=f"max(IF({table.key} = {UNKNOWN_KEY}, source_id, NULL))",
        )
        return warehouse.read(table).agg(*measures)

    return union(summarize(table) for table in tables)


def dim_geography_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged locations and territories into the geography dimension."""
    warehouse = create_sandbox(
        spark, data_dir, STAGED_RESELLER, STAGED_ONLINE, star.DIM_GEOGRAPHY
    )
    return _run_dimension_merge(
        warehouse, star.DIM_GEOGRAPHY, *core.GEOGRAPHY_COLUMNS, "source_id"
    )


def dim_products_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the staged products and merge them into the product dimension."""
    warehouse = create_sandbox(
        spark, data_dir, STAGED_RESELLER, STAGED_ONLINE, star.DIM_PRODUCTS
    )
    columns = ("source_id", *core.PRODUCT_ATTRIBUTES, *star.PRODUCT_HIERARCHY)
    return _run_dimension_merge(warehouse, star.DIM_PRODUCTS, *columns)


def dim_resellers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged resellers into the reseller dimension."""
    warehouse = create_sandbox(
        spark, data_dir, STAGED_RESELLER, star.DIM_RESELLERS, star.DIM_GEOGRAPHY
    )
    columns = ("source_id", *core.RESELLER_ATTRIBUTES, "geography_surr_id")
    return _run_dimension_merge(warehouse, star.DIM_RESELLERS, *columns)


def dim_employees_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged salespeople into the employee dimension."""
    warehouse = create_sandbox(spark, data_dir, STAGED_RESELLER, star.DIM_EMPLOYEES)
    return _run_dimension_merge(
        warehouse, star.DIM_EMPLOYEES, "source_id", *core.EMPLOYEE_ATTRIBUTES
    )


def dim_stores_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged stores into the store dimension."""
    warehouse = create_sandbox(spark, data_dir, STAGED_ONLINE, star.DIM_STORES)
    return _run_dimension_merge(
        warehouse, star.DIM_STORES, "source_id", *core.STORE_ATTRIBUTES
    )


def dim_dates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after an initial and an incremental load from staging."""
    warehouse = _load_twice(
        spark, data_dir, star.DIM_DATES, STAGED_RESELLER, STAGED_ONLINE
    )
    dates = lookup(
        read_non_default_members(warehouse, star.DIM_DATES),
        warehouse.read(core.SEASONS),
        {"season_3nf_id": "season_surr_id"},
        core.SEASON_NAMES,
    )
    return dates.select(
        "date_surr_id",
        "full_date",
        "quarter",
        *core.SEASON_NAMES,
        "insert_dt",
        "update_dt",
    )


def dim_customers_scd2_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the active core versions to the SCD2 customer dimension and return it."""
    warehouse = create_sandbox(spark, data_dir, core.CUSTOMERS, star.DIM_CUSTOMERS)
    versions = run_and_compare(warehouse, STAR_LOAD.step_for(star.DIM_CUSTOMERS))
    id_columns = ("customer_surr_id", "old_id", "customer_3nf_id", "customer_label")
    return versions.select(*id_columns, *core.CUSTOMER_ATTRIBUTES, *VALIDITY_COLUMNS)


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the core sales to the sales fact table and return it."""
    warehouse = create_sandbox(
        spark, data_dir, core.SALES, *star.SALE_DIMENSIONS.values()
    )
    publish_sales(warehouse)
    return warehouse.read(star.FCT_SALES).select(
        *("sales_order_surr_id", "sales_order_id", "sales_dt", "sales_month"),
        *(dimension.key for dimension in star.SALE_DIMENSIONS.values()),
        *("sales_amount", "cost", "profit", "quantity", "unit_price", "source_id"),
    )


def fact_sales_incremental_load(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2021, 7, 1)
) -> DataFrame:
    """Summarize by month the sales facts added by an initial and an incremental load."""
    warehouse = _publish_twice(spark, data_dir, first_run_at)
    measures = exprs(
        rows_before=f"count_if(insert_dt < {warehouse.stamp})",
        rows_appended=f"count_if(insert_dt = {warehouse.stamp})",
        profit=total("profit"),
        unknown_products=f"count_if(product_surr_id = {UNKNOWN_KEY})",
    )
    return warehouse.read(star.FCT_SALES).groupBy("sales_month").agg(*measures)


def fact_sales_compaction(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2021, 7, 1)
) -> DataFrame:
    """Count the loads in each monthly fact partition before and after compaction."""
    warehouse = _publish_twice(spark, data_dir, first_run_at)

    def aggregate_by_month(**measures: str) -> DataFrame:
        load_id_expr = "regexp_extract(input_file_name(), 'load_id=([^/]+)/[^/]+$')"
        facts = project(
            warehouse.read(star.FCT_SALES), "sales_month", "profit", load=load_id_expr
        )
        return facts.groupBy("sales_month").agg(*exprs(**measures))

    load_count_expr = "count(DISTINCT load)"
    before = aggregate_by_month(loads_before=load_count_expr)
    compact_sales(warehouse)
    after = aggregate_by_month(
        loads_after=load_count_expr, sale_count="count(*)", profit=total("profit")
    )
    return before.join(after, "sales_month", "full")


def fact_targets_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets fact table after an initial and an incremental load from staging."""
    warehouse = _load_twice(spark, data_dir, star.FCT_TARGETS, STAGED_RESELLER)
    targets = warehouse.read(star.FCT_TARGETS)
    date_columns = ("full_date", "quarter")
    targets = join_parent_columns(warehouse, targets, star.DIM_DATES, *date_columns)
    return targets.select(
        "target_surr_id", "source_id", *date_columns, "target_amount", "insert_dt"
    )


def fact_months_ensure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly partitions that the core sales span, including empty ones."""
    return months_of_sales(
        create_sandbox(spark, data_dir), read_table(spark, data_dir, core.SALES)
    )


def fact_months_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that the staged dates span, showing which have no dates or sales."""
    dates = get_distinct_dates(
        *read_tables(spark, data_dir, STAGED_RESELLER, STAGED_ONLINE)
    )
    return months_of_calendar(create_sandbox(spark, data_dir), dates)


def fact_date_window_read(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2021, 3, 15),
    last: date = date(2021, 6, 14),
) -> DataFrame:
    """Return daily totals for a date range, reading only the fact partitions that it covers."""
    warehouse = create_sandbox(spark, data_dir, core.SALES)
    publish_sales(warehouse)
    sales_in_range = read_sales_between(warehouse, first, last)
    return sales_in_range.groupBy("sales_dt").agg(*exprs(**build_sales_aggregates()))


def fact_sales_by_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the published sales by country, product class and customer occupation."""
    attributes = {
        star.DIM_GEOGRAPHY: ["country"],
        star.DIM_PRODUCTS: ["class_name"],
        star.DIM_CUSTOMERS: ["occupation"],
    }
    warehouse = create_sandbox(spark, data_dir, core.SALES, *attributes)
    publish_sales(warehouse)
    return aggregate_by_attributes(
        warehouse, warehouse.read(star.FCT_SALES), attributes
    )


def fact_late_members_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported facts with unknown (-1) keys repaired and a repair count per row."""
    fact = star.FCT_SALES
    warehouse = create_sandbox(spark, data_dir, fact, core.SALES, *star.DIMENSIONS)
    before = warehouse.read(fact)
    relink_late_members(warehouse)
    old_keys = {f"old_{name}": name for name in fact.links}
    repair_count_expr = " + ".join(
        f"int({name} <> {old})" for old, name in old_keys.items()
    )
    return project(
        lookup(warehouse.read(fact), before, [fact.key], old_keys),
        *(
            fact.key,
            "sales_order_id",
            "sales_dt",
            "sales_month",
            *fact.links,
            "sales_amount",
        ),
        *(f"{repair_count_expr} AS links_repaired", "insert_dt", "update_dt"),
    )


def fact_sales_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported facts with core amounts applied and deleted or duplicate sales removed."""
    warehouse = create_sandbox(spark, data_dir, star.FCT_SALES, core.SALES)
    restate_sales(warehouse)
    return warehouse.read(star.FCT_SALES).select(
        *("sales_order_surr_id", "sales_order_id", "sales_dt", "sales_month"),
        *(
            "sales_amount",
            "cost",
            "profit",
            "quantity",
            "unit_price",
            "insert_dt",
            "update_dt",
        ),
    )


def _run_dimension_merge(
    warehouse: Warehouse, dimension: Table, *columns: str
) -> DataFrame:
    merge_step = STAR_LOAD.step_for(dimension)
    CORE_LOAD.needed_for(*merge_step.inputs).run(warehouse)
    merged = run_and_compare(warehouse, merge_step)
    return merged.select(dimension.key, "old_id", *columns, "insert_dt", "update_dt")


def _publish_twice(
    spark: SparkSession, data_dir: str, first_run_at: datetime
) -> Warehouse:
    warehouse = create_sandbox(spark, data_dir, *star.SALE_DIMENSIONS.values())
    runs = iter_two_runs(
        warehouse, data_dir, core.SALES, stamp="insert_dt", first_run_at=first_run_at
    )
    for run in runs:
        publish_sales(run)
    return warehouse


def _load_twice(
    spark: SparkSession, data_dir: str, table: Table, *staging_tables: Table
) -> Warehouse:
    warehouse = create_sandbox(spark, data_dir)
    plan = Plan(STAR_LOAD.job, CORE_LOAD.steps + STAR_LOAD.steps).needed_for(table)
    for run in iter_two_runs(warehouse, data_dir, *staging_tables):
        plan.run(run)
    return warehouse
