"""Checks that business keys are non-null, unique and have consistent attributes."""

from pyspark.sql import DataFrame

from starloom.functions.sql import exprs, extend, project
from starloom.functions.text import tidy
from starloom.model import core, star
from starloom.model.feeds import ONLINE, RESELLER, STAGED_ONLINE
from starloom.model.table import Table
from starloom.operators.constraints import repeated_keys
from starloom.operators.joins import lookup, union
from starloom.sources.scratch import checkpoint

# Columns that must uniquely identify a row after a load (an active row, in SCD Type 2 tables).
BUSINESS_KEYS = (
    (STAGED_ONLINE, "online_sales_key"),
    (core.SALES, "sales_order_id"),
    (core.SALES, "source_id"),
    (core.CUSTOMERS, "customer_label"),
    (star.DIM_CUSTOMERS, "customer_label"),
    (star.DIM_PRODUCTS, "source_id"),
    (star.DIM_RESELLERS, "source_id"),
    (star.DIM_EMPLOYEES, "source_id"),
    (star.DIM_STORES, "source_id"),
)

# Maps each entity to its feed, staging key column and staging attribute columns.
_ENTITY_ATTRIBUTES = {
    "employee": (
        RESELLER,
        "employee_id",
        ("salesperson_fullname", "salesperson_title", "email_address"),
    ),
    "reseller": (
        RESELLER,
        "reseller_key",
        (
            "reseller_name",
            "reseller_business_type",
            "reseller_city",
            "reseller_state",
            "reseller_country",
        ),
    ),
    "store": (
        ONLINE,
        "entity_key",
        (
            "status_store",
            "parent_entity_label",
            "entity_description",
            "entity_type",
            "status_entity",
        ),
    ),
    "subcategory": (
        ONLINE,
        "product_subcategory_label",
        ("product_subcategory_description", "product_category_description"),
    ),
}


def profile_key(df: DataFrame, table: Table, key: str) -> DataFrame:
    """Return a single-row summary of null and duplicate values in the ``key`` column."""
    current_df = df.filter("is_active = 'Y'") if "is_active" in table.columns else df
    is_duplicate = f"{key} IS NOT NULL AND count > 1"
    agg_exprs = exprs(
        table_name=f"'{table.name}'",
        key_name=f"'{key}'",
        row_count="coalesce(sum(count), 0)",
        null_keys=f"coalesce(sum(count) FILTER (WHERE {key} IS NULL), 0)",
        repeated_keys=f"count_if({is_duplicate})",
        extra_rows=f"coalesce(sum(count - 1) FILTER (WHERE {is_duplicate}), 0)",
    )
    summary_df = current_df.groupBy(key).count().agg(*agg_exprs)
    return extend(summary_df, passed="null_keys = 0 AND repeated_keys = 0")


def find_duplicate_order_lines(reseller_df: DataFrame) -> DataFrame:
    """Return duplicate order-line keys in staging, ranked by row count.

    Ranking runs in a single task, but only over distinct counts: fewer than sqrt(2n) for n rows.
    """
    duplicates_df = checkpoint(repeated_keys(reseller_df, list(RESELLER.identity)))
    counts_df = duplicates_df.select("cnt").distinct()
    return lookup(
        duplicates_df,
        counts_df,
        ["cnt"],
        {"cnt_rank": "dense_rank() OVER (ORDER BY cnt DESC)"},
    )


def find_attribute_conflicts(reseller_df: DataFrame, online_df: DataFrame) -> DataFrame:
    """Return business keys with conflicting staged attributes. A load keeps only one variant."""
    staged_dfs = {RESELLER: reseller_df, ONLINE: online_df}

    def count_rows_per_variant(entity: str) -> DataFrame:
        feed, key, attributes = _ENTITY_ATTRIBUTES[entity]
        keyed_df = staged_dfs[feed].filter(f"{key} IS NOT NULL")
        counts_df = keyed_df.groupBy(
            *exprs(*map(tidy, attributes), business_key=tidy(key))
        ).count()
        return project(counts_df, "business_key", "count", entity=f"'{entity}'")

    by_key = union(map(count_rows_per_variant, _ENTITY_ATTRIBUTES)).groupBy(
        "entity", "business_key"
    )
    agg_exprs = exprs(
        variants="count(*)", row_count="sum(count)", top_variant_rows="max(count)"
    )
    return by_key.agg(*agg_exprs).filter("variants > 1")
