"""Star schema load plan. ``STAR_LOAD.run(warehouse)`` updates its tables from the core layer."""

from starloom.functions.sql import UNKNOWN_KEY
from starloom.model import core, star
from starloom.plans.plan import Plan
from starloom.plans.steps import Insert, MergeScd2, Merge
from starloom.star import dimensions, facts
from starloom.star.publishing import PUBLISH_SALES

STAR_LOAD = Plan(
    "load_star",
    [
        Merge(star.DIM_GEOGRAPHY, dimensions.geography, whole=(core.GEOGRAPHY,)),
        Merge(star.DIM_DATES, dimensions.dates, whole=(core.DATES,)),
        Merge(
            star.DIM_PRODUCTS,
            dimensions.products,
            whole=(core.PRODUCTS, core.PRODUCT_SUBCATEGORIES, core.PRODUCT_CATEGORIES),
        ),
        Merge(
            star.DIM_RESELLERS,
            dimensions.resellers,
            whole=(core.RESELLERS, core.GEOGRAPHY, star.DIM_GEOGRAPHY),
        ),
        Merge(star.DIM_EMPLOYEES, dimensions.employees, whole=(core.EMPLOYEES,)),
        Merge(star.DIM_STORES, dimensions.stores, whole=(core.STORES,)),
        MergeScd2(
            star.DIM_CUSTOMERS,
            dimensions.active_customers,
            new=(core.CUSTOMERS,),
            tracked=dimensions.TRACKED_COLUMNS,
            closes_days_before=0,
            exempt=f"customer_surr_id = {UNKNOWN_KEY}",
        ),
        PUBLISH_SALES,
        Insert(
            star.FCT_TARGETS,
            facts.target_facts,
            new=(core.TARGETS,),
            whole=(star.DIM_DATES,),
            verify_links=True,
        ),
    ],
)
