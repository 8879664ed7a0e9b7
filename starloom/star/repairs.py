"""Repair existing rows in the sales fact table.

A repair first finds the rows to change, then rewrites only their monthly partitions in a single
commit. Other partitions are untouched, and the repair is atomic for readers.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from starloom.functions.sql import UNKNOWN_KEY, exprs, extend, project, struct
from starloom.model import core
from starloom.model.star import DIMENSIONS, FCT_SALES, SALE_DIMENSIONS, core_id
from starloom.operators.history import upsert
from starloom.operators.joins import lookup, not_among
from starloom.sources.scratch import working_tables
from starloom.sources.warehouse import Warehouse
from starloom.star.facts import PROFIT, first_sales, sales_facts

_MEASURES = ("sales_amount", "cost", "quantity", "unit_price", "profit")


class RepairResult(NamedTuple):
    """Counts of the fact rows that a repair updated and removed."""

    updated: int = 0
    removed: int = 0

    @property
    def message(self) -> str:
        """The counts formatted for the run log."""
        return f"updated={self.updated}, removed={self.removed}"


def relink_late_members(warehouse: Warehouse) -> RepairResult:
    """Replace unknown (-1) foreign keys whose dimension members arrived after the fact load.

    Other keys are unchanged. A row whose date key is resolved moves from the 1900-01-01 partition
    to the partition for its month.
    """
    return _apply_repair(warehouse, "relink_fact_sales", _find_late_arriving_keys)


def restate_sales(warehouse: Warehouse) -> RepairResult:
    """Update each fact row with the current measures of its core sale.

    Rows for sales no longer in the core are deleted, and duplicates are removed, keeping the
    lowest surrogate key. Keys and dates are unchanged, and missing sales are not inserted.
    """
    return _apply_repair(warehouse, "restate_fact_sales", _find_restatements)


def _find_late_arriving_keys(warehouse: Warehouse) -> DataFrame:
    sales = first_sales(warehouse.read(core.SALES))
    key_exprs = {
        table.key: f"IF({core_id(table)} <> {UNKNOWN_KEY}, {table.key}, {UNKNOWN_KEY})"
        for table in SALE_DIMENSIONS.values()
    }
    resolved = extend(sales_facts(sales, *map(warehouse.read, DIMENSIONS)), **key_exprs)
    foreign_keys = list(FCT_SALES.links)
    lookup_columns = {"now": struct(["sales_dt", *foreign_keys])}
    facts = lookup(
        warehouse.read(FCT_SALES), resolved, ["sales_order_id"], lookup_columns
    )
    is_late = {
        key: f"{key} = {UNKNOWN_KEY} AND now.{key} <> {UNKNOWN_KEY}"
        for key in foreign_keys
    }
    return project(
        facts.filter(" OR ".join(is_late.values())),
        *(FCT_SALES.key, "sales_month"),
        **{key: f"IF({is_late[key]}, now.{key}, {key})" for key in foreign_keys},
        sales_dt=f"IF({is_late['date_surr_id']}, now.sales_dt, sales_dt)",
        removed="false",
    )


def _find_restatements(warehouse: Warehouse) -> DataFrame:
    sales = extend(warehouse.read(core.SALES), profit=PROFIT)
    sales = first_sales(
        sales.select("sales_order_id", "insert_dt", "sales_surr_id", *_MEASURES)
    )
    facts = warehouse.read(FCT_SALES)
    min_keys = facts.groupBy("sales_order_id").agg(
        *exprs(first_key=f"min({FCT_SALES.key})")
    )
    compared = extend(
        lookup(
            lookup(facts, min_keys, ["sales_order_id"], ["first_key"]),
            sales,
            ["sales_order_id"],
            {"now": struct(_MEASURES)},
        ),
        removed=f"now IS NULL OR {FCT_SALES.key} <> first_key",
    )
    changes = compared.filter(f"removed OR now <> {struct(_MEASURES)}")
    return changes.select(FCT_SALES.key, "sales_month", "removed", "now.*")


def _apply_repair(
    warehouse: Warehouse, job: str, find_changes: Callable[[Warehouse], DataFrame]
) -> RepairResult:
    """Apply the updates and deletes returned by ``find_changes``.

    Each change has the fact row's key, its current month, a ``removed`` flag and the new values.
    """
    with warehouse.log.errors_of(job), working_tables(
        warehouse.spark, job
    ) as materialize:
        changes = materialize(find_changes(warehouse))
        summary_exprs = exprs(
            "collect_set(string(sales_month))", "count_if(NOT removed)", "count(*)"
        )
        months, updated_count, affected_count = changes.agg(*summary_exprs).first()
        if months:
            existing = warehouse.read_partitions(FCT_SALES, months)
            key = [FCT_SALES.key]
            retained = not_among(existing, changes.filter("removed"), key)
            merged = upsert(retained, changes.filter("NOT removed"), key).stored
            timestamped = extend(
                merged, update_dt=f"IF(changed, {warehouse.stamp}, update_dt)"
            )
            warehouse.write(FCT_SALES, timestamped, replace_partitions=months)
    result = RepairResult(updated_count, affected_count - updated_count)
    warehouse.log.loaded(job, affected_count, result.message)
    return result
