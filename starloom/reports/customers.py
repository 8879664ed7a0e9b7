"""Customer reports built on SCD Type 2 version history."""

from pyspark.sql import DataFrame

from starloom.core.customers import get_latest_versions
from starloom.functions.calendar import month_of
from starloom.functions.measures import (
    TOTALS,
    build_rollup_aggregates,
    build_sales_aggregates,
)
from starloom.functions.sql import UNKNOWN_KEY, exprs, extend, project
from starloom.functions.text import or_unknown
from starloom.operators.intervals import lookup_version_as_of
from starloom.operators.joins import lookup
from starloom.operators.numbering import with_rank


def versions_by_month(dim_customers_df: DataFrame) -> DataFrame:
    """Count new, changed and cumulative customers for each month in which a version starts."""
    versions_df = dim_customers_df.filter(f"customer_surr_id <> {UNKNOWN_KEY}")
    opened_df = versions_df.groupBy(
        "customer_label", *exprs(month_start=month_of("start_dt"))
    ).count()
    opened_df = extend(
        opened_df,
        arrives="month_start = min(month_start) OVER (PARTITION BY customer_label)",
    )
    monthly_df = opened_df.groupBy("month_start").agg(
        *exprs(
            versions_opened="sum(count)",
            new_customers="count_if(arrives)",
            changed_customers="count_if(count > 1 OR NOT arrives)",
        )
    )
    closed_by_month = versions_df.filter("is_active <> 'Y'").groupBy(
        *exprs(month_start=month_of("end_dt"))
    )
    return extend(
        lookup(
            monthly_df,
            closed_by_month.count(),
            ["month_start"],
            {"versions_closed": "count"},
            "0",
        ),
        customers_to_date="sum(new_customers) OVER (ORDER BY month_start)",
    )


def _totals_per_version(sales_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return totals for each core customer version with sales, aggregating before the join."""
    customer_sales_df = sales_df.filter(f"customer_3nf_id <> {UNKNOWN_KEY}")
    totals_df = customer_sales_df.groupBy(
        *exprs(customer_surr_id="customer_3nf_id")
    ).agg(
        *exprs(
            **build_sales_aggregates(),
            first_sale_dt="min(order_dt)",
            last_sale_dt="max(order_dt)",
        )
    )
    return totals_df.join(customers_df, "customer_surr_id")


def customer_totals(
    sales_df: DataFrame, customers_df: DataFrame, *attributes: str
) -> DataFrame:
    """Return totals across versions and the latest ``attributes`` for each customer with sales."""
    agg_exprs = exprs(
        **build_rollup_aggregates(),
        versions_used="count(*)",
        first_sale_dt="min(first_sale_dt)",
        last_sale_dt="max(last_sale_dt)",
    )
    totals_df = (
        _totals_per_version(sales_df, customers_df)
        .groupBy("customer_label")
        .agg(*agg_exprs)
    )
    latest_df = get_latest_versions(customers_df, *attributes).select(
        "customer_label", *attributes
    )
    return latest_df.join(totals_df, "customer_label")


def customer_profit(sales_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return each customer's totals and overall rank by profit."""
    totals_df = customer_totals(sales_df, customers_df, "customer_name")
    return with_rank(
        totals_df, "profit_rank", by="profit", unique_by=["customer_label"]
    )


def demographics(sales_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Aggregate sales by occupation and education, using both load-time and current values."""
    attributes = ("occupation", "education")
    versions_df = lookup(
        _totals_per_version(sales_df, customers_df),
        get_latest_versions(customers_df, *attributes),
        ["customer_label"],
        {f"current_{column}": column for column in attributes},
    )
    unpivoted_df = versions_df.selectExpr(
        "customer_label",
        *TOTALS,
        "stack(2, 'as_sold', occupation, education,"
        " 'current', current_occupation, current_education) AS (basis, occupation, education)",
    )
    by_segment = unpivoted_df.groupBy(
        "basis", *exprs(**{column: or_unknown(column) for column in attributes})
    )
    return by_segment.agg(
        *exprs(customers="count(DISTINCT customer_label)", **build_rollup_aggregates())
    )


def customer_as_of_sale(sales_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return each sale with its assigned customer version and the version as of its order date.

    A load assigns the version active at load time, which can be too recent for late-arriving sales.
    """
    customer_sales_df = sales_df.filter(f"customer_3nf_id <> {UNKNOWN_KEY}")
    sale_keys_df = project(
        customer_sales_df, "sales_order_id", "order_dt", loaded_id="customer_3nf_id"
    )
    labels_df = project(customers_df, "customer_label", loaded_id="customer_surr_id")
    labelled_sales_df = sale_keys_df.join(labels_df, "loaded_id")
    # Deduplicate first: a guest customer's repeated dates compress too well to be detected as skew.
    order_dates_df = (
        sale_keys_df.drop("sales_order_id").distinct().join(labels_df, "loaded_id")
    )
    as_of_df = lookup_version_as_of(
        order_dates_df, customers_df, "customer_label", "order_dt", "customer_surr_id"
    )
    resolved_df = lookup(
        labelled_sales_df,
        as_of_df,
        ["customer_label", "order_dt"],
        ["customer_surr_id"],
    )
    return project(
        lookup(
            resolved_df,
            customers_df,
            ["customer_surr_id"],
            ["occupation", "yearly_income"],
        ),
        *("sales_order_id", "customer_label", "loaded_id"),
        f"coalesce(customer_surr_id, {UNKNOWN_KEY}) AS as_of_id",
        *("occupation", "yearly_income"),
        changed="as_of_id <> loaded_id",
    )
