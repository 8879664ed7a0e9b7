"""Fault injection for recovery testing: make a run fail at a given table."""

from contextlib import suppress

from pyspark.sql import DataFrame

from starloom.model.table import Table
from starloom.runs.load import WAREHOUSE_LOAD
from starloom.sources.commits import Commit
from starloom.sources.warehouse import Warehouse


class InjectedFailure(Exception):
    """Raised to simulate a crash during a recovery test."""


class _FailingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, failing_table: Table, midway: bool):
        super().__init__(warehouse.spark, warehouse.folder, warehouse.run_at)
        self._failing = failing_table
        self._midway = midway

    def write(self, table: Table, rows: DataFrame, **options) -> Commit:
        if table is not self._failing:
            return super().write(table, rows, **options)
        if not self._midway:
            raise InjectedFailure(f"the run stopped before writing {table.name}")
        return super().write(table, rows, audits=[self._fail])

    def _fail(self, _written_df: DataFrame) -> None:
        raise InjectedFailure(f"the run stopped while writing {self._failing.name}")


def run_until_failure(warehouse: Warehouse, table: Table, midway: bool = True) -> None:
    """Run the core and star loads, leaving the warehouse and log as a crash at ``table`` would.

    If ``midway`` is true, the failure occurs after the table's files are written but before they
    are committed. Otherwise it occurs before the write.
    """
    with suppress(InjectedFailure):
        WAREHOUSE_LOAD.run(_FailingWarehouse(warehouse, table, midway))
