"""Legacy model jobs that run against a directory of exported tables.

Each job writes an entity and its parent tables, then returns the written rows with foreign keys
resolved to natural keys.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import exprs
from starloom.legacy.load import LEGACY_LOAD
from starloom.model import core, legacy
from starloom.model.feeds import STAGED_ONLINE, STAGED_RESELLER
from starloom.model.table import Table
from starloom.operators.joins import union
from starloom.plans.readback import join_parent_columns
from starloom.sources.exports import export_path, create_sandbox, iter_two_runs
from starloom.sources.warehouse import Warehouse

_BOTH_SOURCES = (STAGED_RESELLER, STAGED_ONLINE)


def layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full legacy model and return each entity's row count and distinct key count."""
    warehouse = create_sandbox(spark, data_dir, *_BOTH_SOURCES)
    LEGACY_LOAD.run(warehouse)

    def summarize_entity(table: Table) -> DataFrame:
        agg_exprs = exprs(
            table_name=f"'{table.name}'",
            row_count="count(*)",
            key_count=f"count(DISTINCT {table.key})",
        )
        return warehouse.read(table).agg(*agg_exprs)

    return union(summarize_entity(table) for table in LEGACY_LOAD.tables if table.key)


def countries_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load countries and their continents from both channels, using a case-insensitive key."""
    return _load(create_sandbox(spark, data_dir, *_BOTH_SOURCES), legacy.COUNTRIES)


def geographies_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load locations using a case-insensitive key and return them with their countries."""
    locations = _load(
        create_sandbox(spark, data_dir, *_BOTH_SOURCES),
        legacy.GEOGRAPHIES,
        legacy.COUNTRIES,
    )
    return locations.select(
        "geography_nk",
        "country_nk",
        "state_province_name",
        "city_name",
        "geography_type_name",
    )


def sales_territories_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one sales territory per key and return each with its country."""
    return _load(
        create_sandbox(spark, data_dir, *_BOTH_SOURCES),
        legacy.TERRITORIES,
        legacy.COUNTRIES,
    )


def calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every staged date with its weekday, month name and year."""
    return _load(create_sandbox(spark, data_dir, *_BOTH_SOURCES), legacy.CALENDAR)


def flat_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load denormalised products from both channels, including prices and category names."""
    return _load(create_sandbox(spark, data_dir, *_BOTH_SOURCES), legacy.PRODUCTS)


def employees_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one salesperson per employee ID."""
    return _load(create_sandbox(spark, data_dir, STAGED_RESELLER), legacy.EMPLOYEES)


def resellers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one reseller per key and return each with its location."""
    return _load(
        create_sandbox(spark, data_dir, STAGED_RESELLER),
        legacy.RESELLERS,
        legacy.GEOGRAPHIES,
    )


def stores_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one store per entity key and return each with its location."""
    return _load(
        create_sandbox(spark, data_dir, STAGED_ONLINE),
        legacy.STORES,
        legacy.GEOGRAPHIES,
    )


def customers_scd2_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 customer history in two runs: first on earlier staged rows, then on all rows."""
    warehouse = create_sandbox(spark, data_dir)
    for run_warehouse in iter_two_runs(warehouse, data_dir, STAGED_ONLINE):
        LEGACY_LOAD.needed_for(legacy.CUSTOMERS).run(run_warehouse)
    return _select_output_columns(warehouse, legacy.CUSTOMERS, legacy.GEOGRAPHIES)


def sales_targets_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales targets by date, salesperson and territory."""
    return _load(create_sandbox(spark, data_dir, STAGED_RESELLER), legacy.TARGETS)


def sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales from both channels, joined to active versions of the exported core customers."""
    warehouse = create_sandbox(spark, data_dir, *_BOTH_SOURCES)
    warehouse.attach(legacy.CUSTOMERS, export_path(data_dir, core.CUSTOMERS))
    LEGACY_LOAD.without(legacy.CUSTOMERS).needed_for(legacy.SALES).run(warehouse)
    return warehouse.read(legacy.SALES).selectExpr(
        *("sales_nk", "order_nk", "event_dt", "customer_surr_id AS customer_id"),
        *("customer_start_dt", "store_nk", "territory_nk"),
        *("quantity", "unit_price", "sales_amt", "cost_amt"),
    )


def _load(warehouse: Warehouse, table: Table, parent: Table | None = None) -> DataFrame:
    LEGACY_LOAD.needed_for(table).run(warehouse)
    return _select_output_columns(warehouse, table, parent)


def _select_output_columns(
    warehouse: Warehouse, table: Table, parent: Table | None
) -> DataFrame:
    df = warehouse.read(table)
    columns = legacy.get_attribute_columns(table)
    if parent:
        df = join_parent_columns(warehouse, df, parent, *parent.natural_key)
        columns += parent.natural_key
    return df.selectExpr(*columns)
