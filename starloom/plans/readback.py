"""Helpers for reading loaded tables for manual inspection."""

from pyspark.sql import DataFrame

from starloom.functions.sql import UNKNOWN_KEY, extend
from starloom.model.table import Table
from starloom.operators.joins import lookup
from starloom.plans.steps import Step
from starloom.sources.warehouse import Warehouse


def read_non_default_members(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the table, excluding its default member."""
    return warehouse.read(table).filter(f"{table.key} <> {UNKNOWN_KEY}")


def join_parent_columns(
    warehouse: Warehouse, df: DataFrame, parent: Table, *columns: str
) -> DataFrame:
    """Left join ``columns`` from ``parent`` on its key. Unmatched rows get nulls."""
    return lookup(df, warehouse.read(parent), [parent.key], columns)


def run_and_compare(warehouse: Warehouse, step: Step) -> DataFrame:
    """Run a step and return its table with ``old_id``: an existing row's key, or 0 if it is new."""
    key_col = step.table.key
    prev_max_key = warehouse.last_key(step.table)
    step.run(warehouse)
    return extend(
        warehouse.read(step.table),
        old_id=f"IF({key_col} > {prev_max_key}, 0, {key_col})",
    )
