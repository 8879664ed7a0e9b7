"""Default members: the rows with key -1 that unresolved foreign keys reference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.sql import UNKNOWN_KEY, UNKNOWN_TEXT, project
from starloom.model.table import ID, TEXT, TIMESTAMP, Table
from starloom.operators.joins import union
from starloom.plans.threads import run_concurrently
from starloom.sources.literals import single_row_df
from starloom.sources.warehouse import Warehouse

_JOB = "load_default_members"
_LINEAGE = {
    "source_system": "'MANUAL'",
    "source_entity": "'MANUAL'",
    "source_id": "'-1'",
}


def default_member(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the table's default member as a single-row DataFrame."""
    type_defaults = {ID: UNKNOWN_KEY, TEXT: UNKNOWN_TEXT, TIMESTAMP: warehouse.stamp}
    values = {
        name: type_defaults[dtype]
        for name, dtype in table.columns.items()
        if dtype in type_defaults
    }
    return single_row_df(
        warehouse.spark, table.columns, **values | _LINEAGE | table.default_member
    )


def load_default_members(warehouse: Warehouse, tables: Sequence[Table]) -> list[Table]:
    """Insert the default member into each table that lacks one, and return those tables."""
    with warehouse.log.errors_of(_JOB):
        seeded_names = _find_tables_with_default(warehouse, tables)
        unseeded_tables = [table for table in tables if table.name not in seeded_names]
        run_concurrently(
            warehouse.spark,
            lambda table: warehouse.write(table, default_member(warehouse, table)),
            unseeded_tables,
        )
    table_names = ", ".join(table.name for table in unseeded_tables) or "no table"
    warehouse.log.loaded(
        _JOB, len(unseeded_tables), f"default member added to {table_names}"
    )
    return unseeded_tables


def _find_tables_with_default(
    warehouse: Warehouse, tables: Sequence[Table]
) -> set[str]:
    default_dfs = [
        project(
            warehouse.read(table).filter(f"{table.key} = {UNKNOWN_KEY}"),
            name=f"'{table.name}'",
        )
        for table in tables
        if warehouse.latest(table).loads
    ]
    return {row.name for row in union(default_dfs).collect()} if default_dfs else set()
