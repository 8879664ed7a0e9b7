"""Core layer jobs that run against a directory of exported tables.

Each load job writes an entity and its parent tables, then returns the written rows with foreign
keys resolved to parent attributes.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.core.customers import build_history_by_sale_date
from starloom.core.load import CORE_LOAD
from starloom.core.sales import assign_consecutive_sale_keys
from starloom.functions.sql import UNKNOWN_KEY, exprs
from starloom.model import core
from starloom.model.feeds import STAGED_ONLINE, STAGED_RESELLER
from starloom.model.star import SKEWED_TABLES
from starloom.model.table import VALIDITY_COLUMNS, Table
from starloom.operators.joins import Salt, lookup, union
from starloom.plans.readback import (
    join_parent_columns,
    read_non_default_members,
    run_and_compare,
)
from starloom.sources.exports import read_table, create_sandbox
from starloom.sources.warehouse import Warehouse


def core_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the core layer twice and return each entity's row counts and rerun change count."""
    warehouse = create_sandbox(spark, data_dir, STAGED_RESELLER, STAGED_ONLINE)
    CORE_LOAD.run(warehouse)
    rerun = CORE_LOAD.run(warehouse)

    def summarize_entity(entity: str, table: Table) -> DataFrame:
        is_default = f"{table.key} = {UNKNOWN_KEY}" if table.key else "false"
        agg_exprs = exprs(
            entity=f"'{entity}'",
            row_count=f"count_if(NOT ({is_default}))",
            default_rows=f"count_if({is_default})",
            rerun_rows=f"{rerun[table].added + rerun[table].changed}L",
        )
        return warehouse.read(table).agg(*agg_exprs)

    return union(
        summarize_entity(entity, table) for entity, table in core.ENTITIES.items()
    )


def core_seasons_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct combinations of regional seasons."""
    warehouse = _run_trial_load(spark, data_dir, core.SEASONS, STAGED_ONLINE)
    seasons = read_non_default_members(warehouse, core.SEASONS)
    return seasons.select("season_surr_id", *core.SEASON_NAMES, "source_id")


def core_dates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order, target and online sale dates with their quarters and seasons."""
    warehouse = _run_trial_load(
        spark, data_dir, core.DATES, STAGED_RESELLER, STAGED_ONLINE
    )
    dates = read_non_default_members(warehouse, core.DATES)
    dates = join_parent_columns(warehouse, dates, core.SEASONS, *core.SEASON_NAMES)
    return dates.select(
        "date_surr_id", "full_date", "quarter", *core.SEASON_NAMES, "source_id"
    )


def core_geography_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load buyer locations, reseller cities and sales territories into the geography table."""
    warehouse = _run_trial_load(
        spark, data_dir, core.GEOGRAPHY, STAGED_RESELLER, STAGED_ONLINE
    )
    locations = read_non_default_members(warehouse, core.GEOGRAPHY)
    return locations.select(
        "geography_surr_id", *core.GEOGRAPHY_COLUMNS, "source_system", "source_id"
    )


def core_product_categories_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct product categories."""
    table = core.PRODUCT_CATEGORIES
    categories = read_non_default_members(
        _run_trial_load(spark, data_dir, table, STAGED_ONLINE), table
    )
    return categories.select(table.key, "product_category_description", "source_id")


def core_product_subcategories_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one subcategory per label and return each with its category."""
    table = core.PRODUCT_SUBCATEGORIES
    category_col = "product_category_description"
    warehouse = _run_trial_load(spark, data_dir, table, STAGED_ONLINE)
    subcategories = read_non_default_members(warehouse, table)
    return join_parent_columns(
        warehouse, subcategories, core.PRODUCT_CATEGORIES, category_col
    ).select(
        table.key,
        *table.natural_key,
        "product_subcategory_description",
        category_col,
        "source_id",
    )


def core_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products from both channels and return them with their subcategories."""
    warehouse = _run_trial_load(
        spark, data_dir, core.PRODUCTS, STAGED_RESELLER, STAGED_ONLINE
    )
    products = read_non_default_members(warehouse, core.PRODUCTS)
    label_col = "product_subcategory_label"
    products = join_parent_columns(
        warehouse, products, core.PRODUCT_SUBCATEGORIES, label_col
    )
    return products.select(
        "product_surr_id", "source_id", *core.PRODUCT_ATTRIBUTES, label_col
    )


def core_employees_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one salesperson per employee ID."""
    warehouse = _run_trial_load(spark, data_dir, core.EMPLOYEES, STAGED_RESELLER)
    employees = read_non_default_members(warehouse, core.EMPLOYEES)
    return employees.select("employee_surr_id", *core.EMPLOYEE_ATTRIBUTES, "source_id")


def core_employee_territory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bridge table between salespeople and their sales territories."""
    warehouse = _run_trial_load(
        spark, data_dir, core.EMPLOYEE_TERRITORY, STAGED_RESELLER
    )
    bridge = warehouse.read(core.EMPLOYEE_TERRITORY)
    bridge = join_parent_columns(
        warehouse, bridge, core.EMPLOYEES, "employee_business_id"
    )
    bridge = join_parent_columns(warehouse, bridge, core.GEOGRAPHY, "state", "country")
    return bridge.selectExpr(
        "employee_business_id", "state AS region", "country", "source_id"
    )


def core_resellers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one reseller per key and return each with its location."""
    warehouse = _run_trial_load(spark, data_dir, core.RESELLERS, STAGED_RESELLER)
    resellers = read_non_default_members(warehouse, core.RESELLERS)
    geo_cols = ("city", "state", "country")
    resellers = join_parent_columns(warehouse, resellers, core.GEOGRAPHY, *geo_cols)
    return resellers.select(
        "reseller_surr_id", "source_id", *core.RESELLER_ATTRIBUTES, *geo_cols
    )


def core_stores_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one store per entity key."""
    stores = read_non_default_members(
        _run_trial_load(spark, data_dir, core.STORES, STAGED_ONLINE), core.STORES
    )
    return stores.select("store_surr_id", *core.STORE_ATTRIBUTES, "source_id")


def core_customers_scd2_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged customers into the exported SCD2 customer history and return the result."""
    warehouse = create_sandbox(spark, data_dir, STAGED_ONLINE, core.CUSTOMERS)
    CORE_LOAD.step_for(core.CUSTOMER_OBSERVATIONS).run(warehouse)
    versions = run_and_compare(warehouse, CORE_LOAD.step_for(core.CUSTOMERS))
    return versions.select(
        "customer_surr_id",
        "old_id",
        "customer_label",
        *core.CUSTOMER_ATTRIBUTES,
        *VALIDITY_COLUMNS,
    )


def core_sales_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged sales missing from the core export and return them with parent source IDs."""
    warehouse = _run_trial_load(
        spark, data_dir, core.SALES, STAGED_RESELLER, STAGED_ONLINE, core.SALES
    )
    sales = warehouse.written(core.SALES)
    geo_cols = ("city", "state", "country")
    entity_names = ("product", "customer", "store", "employee", "reseller")
    lookup_cols = {name: {f"{name}_ref": "source_id"} for name in entity_names} | {
        "geography": geo_cols
    }
    for name, columns in lookup_cols.items():
        parent = core.SALES.links[f"{name}_3nf_id"]
        join_keys = {f"{name}_3nf_id": parent.key}
        salt = Salt(by="sales_surr_id") if parent in SKEWED_TABLES else None
        sales = lookup(sales, warehouse.read(parent), join_keys, columns, salt=salt)
    measure_cols = ("sales_amount", "cost", "quantity", "unit_price")
    ref_cols = (f"{name}_ref" for name in entity_names)
    return sales.select(
        "sales_surr_id",
        "sales_order_id",
        "order_dt",
        *measure_cols,
        *ref_cols,
        *geo_cols,
    )


def core_targets_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct sales targets and return them with their dates."""
    warehouse = _run_trial_load(spark, data_dir, core.TARGETS, STAGED_RESELLER)
    targets = join_parent_columns(
        warehouse, warehouse.read(core.TARGETS), core.DATES, "full_date"
    )
    return targets.selectExpr(
        "target_surr_id", "full_date AS target_date", "target", "source_id"
    )


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to new online sales, after the last core sales key."""
    warehouse = create_sandbox(spark, data_dir, STAGED_ONLINE, core.SALES)
    return assign_consecutive_sale_keys(
        warehouse.read(STAGED_ONLINE),
        warehouse.read(core.SALES),
        warehouse.last_key(core.SALES),
    )


def customer_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild customer history by sale date from all staged rows."""
    return build_history_by_sale_date(read_table(spark, data_dir, STAGED_ONLINE))


def _run_trial_load(
    spark: SparkSession, data_dir: str, table: Table, *input_tables: Table
) -> Warehouse:
    warehouse = create_sandbox(spark, data_dir, *input_tables)
    CORE_LOAD.needed_for(table).run(warehouse)
    return warehouse
