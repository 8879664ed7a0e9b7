"""Registry of the library's tables and queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import queries as analytics
from starloom.core import queries as core
from starloom.core.load import CORE_LOAD
from starloom.legacy import queries as legacy
from starloom.legacy.load import LEGACY_LOAD
from starloom.model.feeds import FEEDS
from starloom.model.streams import STREAM_TABLES
from starloom.quality import queries as quality
from starloom.reports import queries as reports
from starloom.runs import queries as runs
from starloom.sources.warehouse import Warehouse
from starloom.staging import queries as staging
from starloom.star import queries as star
from starloom.star.load import STAR_LOAD
from starloom.streaming import queries as streaming

LAYERS = {"core": CORE_LOAD, "star": STAR_LOAD, "legacy": LEGACY_LOAD}

TABLES = {
    table.name: table
    for tables in (
        *((feed.quarantine, feed.accepted, feed.staged) for feed in FEEDS),
        *(plan.tables for plan in LAYERS.values()),
        STREAM_TABLES,
    )
    for table in tables
}

# The public functions of each package's ``queries`` module, keyed by 'package.function'.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f"{module.__name__.split('.')[1]}.{name}": query
    for module in (
        staging,
        core,
        star,
        runs,
        legacy,
        streaming,
        quality,
        reports,
        analytics,
    )
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def create_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of every table, plus ``run_log``, as temporary views."""
    for name, table in TABLES.items():
        warehouse.read(table).createOrReplaceTempView(name)
    warehouse.log.read().createOrReplaceTempView("run_log")
