"""Core layer load plan. ``CORE_LOAD.run(warehouse)`` loads new data from staging."""

from starloom.core import customers, entities, sales
from starloom.model import core
from starloom.model.feeds import STAGED_ONLINE, STAGED_RESELLER
from starloom.plans.plan import Plan
from starloom.plans.steps import Insert, MergeScd2, IncrementalAggregate

_ONLINE = (STAGED_ONLINE,)
_RESELLER = (STAGED_RESELLER,)
_BOTH_SOURCES = (STAGED_RESELLER, STAGED_ONLINE)

CORE_LOAD = Plan(
    "load_core",
    [
        Insert(core.SEASONS, entities.seasons, new=_ONLINE),
        Insert(core.DATES, entities.dates, new=_BOTH_SOURCES, whole=(core.SEASONS,)),
        Insert(core.GEOGRAPHY, entities.geography, new=_BOTH_SOURCES),
        Insert(core.PRODUCT_CATEGORIES, entities.product_categories, new=_ONLINE),
        Insert(
            core.PRODUCT_SUBCATEGORIES,
            entities.product_subcategories,
            new=_ONLINE,
            whole=(core.PRODUCT_CATEGORIES,),
        ),
        Insert(
            core.PRODUCTS,
            entities.products,
            new=_BOTH_SOURCES,
            whole=(core.PRODUCT_SUBCATEGORIES,),
        ),
        Insert(core.EMPLOYEES, entities.employees, new=_RESELLER),
        IncrementalAggregate(
            core.OBSERVED_ASSIGNMENTS,
            entities.assignments,
            new=_RESELLER,
            reduce=lambda assignments: assignments.distinct(),
        ),
        Insert(
            core.EMPLOYEE_TERRITORY,
            entities.employee_territories,
            whole=(core.OBSERVED_ASSIGNMENTS, core.EMPLOYEES, core.GEOGRAPHY),
        ),
        Insert(
            core.RESELLERS, entities.resellers, new=_RESELLER, whole=(core.GEOGRAPHY,)
        ),
        Insert(core.STORES, entities.stores, new=_ONLINE),
        IncrementalAggregate(
            core.CUSTOMER_OBSERVATIONS,
            customers.customer_states,
            new=_ONLINE,
            reduce=customers.latest_states,
        ),
        MergeScd2(
            core.CUSTOMERS,
            customers.current_customers,
            new=(core.CUSTOMER_OBSERVATIONS,),
            tracked=customers.TRACKED_ATTRIBUTES,
        ),
        Insert(
            core.SALES,
            sales.linked_sales,
            new=_BOTH_SOURCES,
            whole=tuple(core.SALES.links.values()),
            verify_unique=True,
        ),
        Insert(
            core.TARGETS,
            entities.targets,
            new=_RESELLER,
            whole=(core.DATES,),
            verify_unique=True,
        ),
    ],
)
