"""Graph analytics: store hierarchy rollups and salespeople connected by shared territories."""

from pyspark.sql import DataFrame

from starloom.functions.measures import build_sales_aggregates
from starloom.functions.sql import UNKNOWN_KEY, UNKNOWN_TEXT, exprs, project
from starloom.functions.text import split_list_items
from starloom.operators.components import connected_components
from starloom.operators.hierarchies import subtree_totals
from starloom.operators.joins import lookup
from starloom.reports.members import select_by_core_id
from starloom.sources.scratch import checkpoint


def roll_up_store_hierarchy(dim_stores: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each store's own sales and the total sales and profit of its subtree.

    Stores reference their parent by description. Sales are aggregated per store before the rollup.
    """
    known_stores = dim_stores.filter(f"store_3nf_id <> {UNKNOWN_KEY}")
    stores = select_by_core_id(
        known_stores, "store", "entity_description", "store_parent_entity"
    )
    by_description = stores.filter(f"entity_description <> {UNKNOWN_TEXT}").groupBy(
        "entity_description"
    )
    parents = by_description.agg(*exprs(parent="min(store_3nf_id)"))
    tree = lookup(
        stores, parents, {"store_parent_entity": "entity_description"}, ["parent"]
    )

    store_sales = sales.groupBy("store_3nf_id").agg(*exprs(**build_sales_aggregates()))
    stores_with_sales = checkpoint(
        lookup(tree, store_sales, ["store_3nf_id"], ["sales", "profit"], otherwise="0")
    )
    nodes = project(
        stores_with_sales,
        "parent",
        "sales",
        "profit",
        node="store_3nf_id",
        members="1L",
    )
    totals = project(
        subtree_totals(nodes, ["members", "sales", "profit"]),
        store_3nf_id="node",
        member_count="members",
        levels_below="height",
        total_sales="sales",
        total_profit="profit",
    )
    return stores_with_sales.join(totals, "store_3nf_id").selectExpr(
        *("store_3nf_id", "entity_description", "member_count", "levels_below"),
        *("sales AS own_sales", "total_sales", "total_profit"),
    )


def group_employees_by_territory(reseller: DataFrame) -> DataFrame:
    """Group salespeople into connected components linked by shared territories."""
    territory_lists = project(
        reseller.filter("employee_id IS NOT NULL"),
        "assigned_sales_territory",
        employee_id="trim(employee_id)",
    )
    territory = f"explode_outer({split_list_items('assigned_sales_territory')})"
    pairs = checkpoint(
        project(
            territory_lists.distinct(), "employee_id", territory=territory
        ).distinct()
    )

    # Link each employee to the territory's lowest employee id to avoid generating all pairs.
    assignments = pairs.filter("territory IS NOT NULL")
    min_ids = assignments.groupBy("territory").agg(*exprs(other="min(employee_id)"))
    edges = project(
        lookup(assignments, min_ids, ["territory"], ["other"]),
        "other",
        node="employee_id",
    )
    memberships = lookup(
        pairs,
        connected_components(edges),
        {"employee_id": "node"},
        {"group_id": "component"},
        otherwise="employee_id",
    )
    group_size_aggs = {
        "group_employees": "count(DISTINCT employee_id)",
        "group_territories": "count(DISTINCT territory)",
    }
    return lookup(
        memberships.groupBy("employee_id", "group_id").agg(
            *exprs(territory_count="count(territory)")
        ),
        memberships.groupBy("group_id").agg(*exprs(**group_size_aggs)),
        ["group_id"],
        list(group_size_aggs),
    )
