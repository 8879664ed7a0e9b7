"""Helpers for building small test inputs and inspecting results."""

import csv
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.model.feeds import Feed
from starloom.model.table import Table
from starloom.sources.warehouse import Warehouse


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], /, **columns: str
) -> DataFrame:
    """Create a DataFrame with the given column types. Dates and decimals may be strings."""
    schema = pa.schema((name, pa.string()) for name in columns)
    records = [
        {
            name: str(value)
            for name, value in zip(columns, row, strict=True)
            if value is not None
        }
        for row in rows
    ]
    string_df = spark.createDataFrame(pa.Table.from_pylist(records, schema))
    return string_df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
    )


def create_table_df(spark: SparkSession, table: Table, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted columns with null."""
    assert all(row.keys() <= table.columns.keys() for row in rows)
    values = ([row.get(name) for name in table.columns] for row in rows)
    return create_df(spark, values, **table.columns)


def store(
    warehouse: Warehouse, table: Table, *rows: Mapping, replace: bool = False
) -> None:
    """Write rows to the table. In staging tables, ``ta_insert_dt`` defaults to the run time."""
    audit_values = (
        {"ta_insert_dt": warehouse.run_at} if "ta_insert_dt" in table.columns else {}
    )
    df = create_table_df(
        warehouse.spark, table, *({**audit_values, **row} for row in rows)
    )
    warehouse.write(table, df.coalesce(1), replace=replace)


def count_row_occurrences(rows: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, selecting the SQL expressions in ``columns`` if given.

    Keys are scalars for a single column and tuples otherwise.
    """
    collected_rows = (rows.selectExpr(*columns) if columns else rows).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in collected_rows)


def get_log_entries(warehouse: Warehouse, job: str) -> list[tuple[str, int, str]]:
    """Return (status, rows_affected, message) for each of a job's log entries, oldest first."""
    entries = warehouse.log.read().filter(f"job = '{job}'").collect()
    return [
        (entry.status, entry.rows_affected, entry.message)
        for entry in reversed(entries)
    ]


def write_extract(path: Path, feed: Feed, *rows: Mapping, line_end: str = "\n") -> str:
    """Write a CSV extract as a source system would, leaving omitted fields empty."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, feed.headers, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against a directory of Parquet exports and return the result."""
    with duckdb.connect() as connection:
        for export_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {export_path.stem} AS FROM '{export_path}'")
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@contextmanager
def plans_written(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the optimized logical plan of each DataFrame written within the context."""

    def record_plan(rows: DataFrame):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return original_write.fget(rows)

    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write
    with patch.object(df_class, "write", property(record_plan)):
        yield plans


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
