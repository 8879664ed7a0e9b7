"""Reconciliation checks between the staging, core and star layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starloom.core.staged import ONLINE_SALE_ID, RESELLER_SALE_ID
from starloom.functions.calendar import month_of, or_unknown_day
from starloom.functions.measures import total
from starloom.functions.sql import UNKNOWN_KEY, exprs, project
from starloom.operators.joins import lookup, not_among, union


def reconcile_staging_with_core(
    reseller_df: DataFrame, online_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Count loaded, pending, undated and duplicate staged rows per channel and month."""
    staged_dfs = [
        project(
            reseller_df,
            id=RESELLER_SALE_ID,
            sold_online="false",
            day="sales_order_date",
        ),
        project(online_df, id=ONLINE_SALE_ID, sold_online="true", day="full_date"),
    ]
    # An ID determines its channel and date, so one shuffle both deduplicates and matches the rows.
    by_id = union(
        [*staged_dfs, project(sales_df, id="sales_order_id", in_core="true")]
    ).groupBy("id")
    per_id_df = by_id.agg(
        *exprs(
            lines="count(sold_online)",
            sold_online="max(sold_online)",
            day="max(day)",
            loaded="count(in_core) > 0",
        )
    )
    group_exprs = exprs(
        channel="IF(sold_online, 'online', 'reseller')",
        sales_month=month_of(or_unknown_day("day")),
    )
    agg_exprs = exprs(
        staged_rows="sum(lines)",
        undated_rows="sum(IF(day IS NULL, lines, 0))",
        collapsed_rows="sum(IF(day IS NULL, 0, lines - 1))",
        loaded_sales="count_if(day IS NOT NULL AND loaded)",
        pending_sales="count_if(day IS NOT NULL AND NOT loaded)",
    )
    return per_id_df.filter("lines > 0").groupBy(*group_exprs).agg(*agg_exprs)


def reconcile_core_with_star(sales_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Compare core and fact row counts and amounts per month, and count mismatched sales.

    Sales are compared individually to detect errors that cancel out in the monthly total.
    """
    sides = {
        "core": (sales_df, or_unknown_day("order_dt")),
        "fact": (facts_df, "sales_dt"),
    }
    combined_df = union(
        project(
            df,
            "sales_order_id",
            "sales_amount",
            side=f"'{side}'",
            sales_month=month_of(date_expr),
        )
        for side, (df, date_expr) in sides.items()
    )
    count_exprs = {f"{side}_count": f"count_if(side = '{side}')" for side in sides}
    sum_exprs = {
        f"{side}_sum": total(f"IF(side = '{side}', sales_amount, 0)") for side in sides
    }
    per_sale_df = combined_df.groupBy("sales_month", "sales_order_id").agg(
        *exprs(**count_exprs, **sum_exprs)
    )
    is_match = "(core_count = fact_count AND core_sum = fact_sum)"
    return per_sale_df.groupBy("sales_month").agg(
        *exprs(
            core_rows="sum(core_count)",
            fact_rows="sum(fact_count)",
            row_difference="sum(core_count - fact_count)",
            core_amount=total("core_sum"),
            fact_amount=total("fact_sum"),
            amount_difference=total("core_sum - fact_sum"),
            missing_ids="count_if(fact_count = 0)",
            extra_ids="count_if(core_count = 0)",
            differing_ids=f"count_if(core_count > 0 AND fact_count > 0 AND NOT {is_match})",
            reconciled=f"bool_and({is_match})",
        )
    )


def check_sales_foreign_keys(
    sales_df: DataFrame, dimension_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count sales with unknown, resolved or orphaned references per source system and foreign key.

    ``dimension_dfs`` holds the star dimensions, keyed by link name. Sales are scanned once and
    pre-aggregated by ID, so the heavily used unknown key (-1) does not skew the join.
    """
    stack_args = ", ".join(
        f"'{name}', coalesce({name}_3nf_id, {UNKNOWN_KEY})" for name in dimension_dfs
    )
    foreign_keys_df = sales_df.selectExpr(
        "source_system",
        "sales_amount",
        f"stack({len(dimension_dfs)}, {stack_args}) AS (link_name, id)",
    )
    per_key_df = foreign_keys_df.groupBy("source_system", "link_name", "id").agg(
        *exprs(cnt="count(*)", amount="sum(sales_amount)")
    )
    dimension_keys_df = union(
        project(dimension_df, link_name=f"'{name}'", id=f"{name}_3nf_id")
        for name, dimension_df in dimension_dfs.items()
    )
    joined_df = lookup(
        per_key_df,
        dimension_keys_df.distinct(),
        ["link_name", "id"],
        {"found": "true"},
        "false",
    )
    is_orphan = f"id <> {UNKNOWN_KEY} AND NOT found"
    return joined_df.groupBy("source_system", "link_name").agg(
        *exprs(
            default_rows=f"sum(IF(id = {UNKNOWN_KEY}, cnt, 0))",
            resolved_rows=f"sum(IF(id <> {UNKNOWN_KEY} AND found, cnt, 0))",
            orphan_rows=f"sum(IF({is_orphan}, cnt, 0))",
            orphan_ids=f"count_if({is_orphan})",
            orphan_amount=total(f"IF({is_orphan}, amount, NULL)"),
        )
    )


def find_unpublished_customers(
    sales_df: DataFrame, core_customers_df: DataFrame, dim_customers_df: DataFrame
) -> DataFrame:
    """Return customer versions that have sales but are missing from the customer dimension.

    Active versions are 'pending'. Closed versions are 'lost', as only active ones are published.
    """
    customer_sales_df = sales_df.filter(f"customer_3nf_id <> {UNKNOWN_KEY}")
    totals_df = customer_sales_df.groupBy("customer_3nf_id").agg(
        *exprs(sale_count="count(*)", sales=total("sales_amount"))
    )
    unpublished_df = not_among(totals_df, dim_customers_df, ["customer_3nf_id"])
    versions_df = project(
        core_customers_df,
        "customer_surr_id",
        "customer_label",
        status="IF(is_active = 'Y', 'pending', 'lost')",
    ).join(
        unpublished_df.withColumnRenamed("customer_3nf_id", "customer_surr_id"),
        "customer_surr_id",
    )
    labels_df = dim_customers_df.select("customer_label").distinct()
    return lookup(
        versions_df, labels_df, ["customer_label"], {"label_in_star": "true"}, "false"
    )
