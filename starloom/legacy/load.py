"""Legacy model load plan. ``LEGACY_LOAD.run(warehouse)`` loads new data from staging."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.core.customers import latest_states
from starloom.legacy import entities, sales
from starloom.model import legacy
from starloom.model.feeds import STAGED_ONLINE, STAGED_RESELLER
from starloom.model.table import Table
from starloom.plans.plan import Plan
from starloom.plans.steps import Insert, MergeScd2, IncrementalAggregate


def _insert(
    table: Table, transform: Callable[..., DataFrame], *staging_tables: Table
) -> Insert:
    """Build an insert step that reads new staged rows and the parent tables of ``table``."""
    return Insert(
        table, transform, new=staging_tables, whole=tuple(table.links.values())
    )


LEGACY_LOAD = Plan(
    "load_legacy",
    [
        _insert(legacy.COUNTRIES, entities.countries, STAGED_RESELLER, STAGED_ONLINE),
        _insert(
            legacy.GEOGRAPHIES, entities.geographies, STAGED_RESELLER, STAGED_ONLINE
        ),
        _insert(legacy.TERRITORIES, entities.territories, STAGED_RESELLER),
        _insert(legacy.CALENDAR, entities.calendar, STAGED_RESELLER, STAGED_ONLINE),
        _insert(legacy.PRODUCTS, entities.products, STAGED_RESELLER, STAGED_ONLINE),
        _insert(legacy.EMPLOYEES, entities.employees, STAGED_RESELLER),
        _insert(legacy.RESELLERS, entities.resellers, STAGED_RESELLER),
        _insert(legacy.STORES, entities.stores, STAGED_ONLINE),
        IncrementalAggregate(
            legacy.SEEN_CUSTOMERS,
            entities.located_states,
            new=(STAGED_ONLINE,),
            reduce=latest_states,
        ),
        MergeScd2(
            legacy.CUSTOMERS,
            entities.customers,
            new=(legacy.SEEN_CUSTOMERS,),
            whole=(legacy.GEOGRAPHIES,),
            tracked=entities.TRACKED,
        ),
        _insert(legacy.TARGETS, entities.targets, STAGED_RESELLER),
        _insert(legacy.SALES, sales.linked_sales, STAGED_RESELLER, STAGED_ONLINE),
    ],
)
