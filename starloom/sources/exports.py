"""Read a folder of ``<table name>.parquet`` exports and set up sandbox runs on it.

Each package's ``queries`` module runs its jobs on an export folder. Jobs that write use a sandbox:
a new warehouse in shared scratch storage with the exports attached. Jobs that only read loaded
tables also accept a warehouse folder.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import time_literal
from starloom.model.table import Table, to_ddl
from starloom.sources.files import Folder
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.warehouse import Warehouse

# Sandbox run times are fixed so that the same exports always produce the same timestamps.
RUN_AT = datetime(2025, 1, 15)
EARLIER_RUN_AT = datetime(2023, 1, 1)


def read_export(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an exported table with its declared schema. Missing columns are null."""
    return spark.read.schema(to_ddl(table.columns)).parquet(
        export_path(data_dir, table)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables from an export folder or a warehouse. Never-loaded warehouse tables are empty."""
    warehouse = Warehouse(spark, str(data_dir))
    if warehouse.log.exists() or any(
        warehouse.latest(table).version for table in tables
    ):
        return [warehouse.read(table) for table in tables]
    return [read_export(spark, data_dir, table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a single table from an export folder or a warehouse."""
    return read_tables(spark, data_dir, table)[0]


def read_existing_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    """Read the subset of ``tables`` that exist in ``data_dir``."""
    exists = Folder(spark, str(data_dir)).exists
    existing_tables = [
        table
        for table in tables
        if exists(table.name) or exists(f"{table.name}.parquet")
    ]
    if not existing_tables:
        raise FileNotFoundError(f"{data_dir} holds none of the tables")
    return dict(
        zip(
            existing_tables, read_tables(spark, data_dir, *existing_tables), strict=True
        )
    )


def list_exported_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> list[Table]:
    """Return the subset of ``tables`` that have an export in ``data_dir``."""
    exists = Folder(spark, str(data_dir)).exists
    if not (
        exported_tables := [
            table for table in tables if exists(f"{table.name}.parquet")
        ]
    ):
        raise FileNotFoundError(f"{data_dir} holds no exported table")
    return exported_tables


def export_path(data_dir: str, table: Table) -> str:
    """Return the path of the table's Parquet export."""
    return f"{data_dir}/{table.name}.parquet"


def create_sandbox(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    """Create a temporary warehouse with only the exports of ``tables`` attached."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"), RUN_AT)
    for table in tables:
        warehouse.attach(table, export_path(data_dir, table))
    return warehouse


def iter_two_runs(
    warehouse: Warehouse,
    data_dir: str,
    *tables: Table,
    stamp: str = "ta_insert_dt",
    first_run_at: datetime = EARLIER_RUN_AT,
) -> Iterator[Warehouse]:
    """Yield the sandbox twice: with the exported rows before ``first_run_at``, then with all."""
    first_run_filter = f"{stamp} < {time_literal(first_run_at)}"
    for run_warehouse, row_filter in (
        (warehouse.reopened(first_run_at), first_run_filter),
        (warehouse, f"NOT ({first_run_filter})"),
    ):
        for table in tables:
            run_warehouse.attach(table, export_path(data_dir, table), row_filter)
        yield run_warehouse
