"""The warehouse's main entry points."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from starloom.core.load import CORE_LOAD
from starloom.model.feeds import FEEDS
from starloom.model.table import Table
from starloom.plans.plan import Plan
from starloom.plans.steps import LoadResult
from starloom.sources.exports import export_path, list_exported_tables
from starloom.sources.warehouse import Warehouse
from starloom.staging.load import Delivery, FeedFiles, stage_files
from starloom.star.load import STAR_LOAD

# Run both layers as one plan so each dimension is merged as soon as its core entity is loaded.
WAREHOUSE_LOAD = Plan(
    "load_warehouse", CORE_LOAD.steps + STAR_LOAD.steps
).verifying_links()


@dataclass(frozen=True)
class RunReport:
    """Per-delivery and per-table results of a run."""

    deliveries: list[Delivery]
    tables: dict[Table, LoadResult]

    @property
    def refused(self) -> list[Delivery]:
        """The deliveries that were rejected with an error and loaded no rows."""
        return [delivery for delivery in self.deliveries if delivery.error]


def load_warehouse(
    spark: SparkSession,
    folder: str,
    files: FeedFiles,
    run_at: datetime | None = None,
    full: bool = False,
) -> RunReport:
    """Stage the extract files, then update the core layer and the star schema.

    Handles initial loads, incremental loads and resuming an interrupted run. ``full`` overwrites
    staging but preserves existing data in downstream layers. A table is committed only if its
    foreign keys resolve; sales and targets must also have unique IDs.
    """
    warehouse = Warehouse(spark, folder, run_at)
    deliveries = stage_files(warehouse, files, full)
    return RunReport(deliveries, WAREHOUSE_LOAD.run(warehouse))


def migrate_warehouse(
    spark: SparkSession, export_dir: str, folder: str, run_at: datetime | None = None
) -> dict[Table, LoadResult]:
    """Migrate a warehouse from its exported tables, then update the core layer and star schema.

    The staging, core and star tables in ``export_dir`` are attached without copying. Tables that
    already exist are skipped, so the call is idempotent. A core entity that was not exported is
    seeded with the members and core IDs of its dimension, and existing sales keep their dimension
    references.
    """
    warehouse = Warehouse(spark, folder, run_at)
    tables = [*(feed.staged for feed in FEEDS), *WAREHOUSE_LOAD.tables]
    for table in list_exported_tables(spark, export_dir, tables):
        if warehouse.latest(table).version:
            warehouse.log.info(
                "take_over", f"{table.name} exists, and its export is not attached"
            )
        else:
            warehouse.attach(table, export_path(export_dir, table))
    return WAREHOUSE_LOAD.run(warehouse)
