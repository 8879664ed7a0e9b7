"""Sales, cost and profit reports by period, geography and product."""

from pyspark.sql import DataFrame

from starloom.core.staged import filter_online_sales
from starloom.functions.calendar import (
    is_known_day,
    month_of,
    months_spanning,
    or_unknown_day,
    quarter_of,
)
from starloom.functions.measures import (
    TOTALS,
    build_rollup_aggregates,
    safe_divide,
    build_sales_aggregates,
)
from starloom.functions.sql import UNKNOWN_KEY, exprs, extend, project
from starloom.functions.text import tidy_columns
from starloom.model.core import SEASON_NAMES
from starloom.operators.joins import lookup
from starloom.reports.members import select_by_core_id, join_dimension_attributes
from starloom.sources.scratch import checkpoint


def sales_profit(
    sales: DataFrame, geography: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales from both channels by year, quarter, country and product category."""
    sales = join_dimension_attributes(sales, geography, "geography", "country")
    sales = join_dimension_attributes(
        sales, products, "product", category="product_category_description"
    )
    period_cols = exprs(
        sales_year=f"year({or_unknown_day('order_dt')})", quarter=quarter_of("order_dt")
    )
    return sales.groupBy(*period_cols, "country", "category").agg(
        *exprs(**build_sales_aggregates())
    )


def region_totals(sales: DataFrame, geography: DataFrame) -> DataFrame:
    """Roll up totals and margin by city, with state and country subtotals and a grand total."""
    region_cols = ("country", "state", "city")
    geography_totals = sales.groupBy("geography_3nf_id").agg(
        *exprs(**build_sales_aggregates())
    )
    region_rollup = join_dimension_attributes(
        geography_totals, geography, "geography", *region_cols
    ).rollup(*region_cols)
    level_expr = "array('city', 'state', 'country', 'total')[bit_count(grouping_id())]"
    return project(
        region_rollup.agg(*exprs(region_level=level_expr, **build_rollup_aggregates())),
        "region_level",
        *(f"coalesce({name}, '') AS {name}" for name in region_cols),
        *TOTALS,
        margin=safe_divide("profit", "sales"),
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute gap-filled monthly totals, YTD sales and year-over-year growth per source system."""
    dated_sales = sales.filter(is_known_day("order_dt"))
    monthly_totals = dated_sales.groupBy(
        "source_system", *exprs(sold_in=month_of("order_dt"))
    ).agg(*exprs(**build_sales_aggregates()))
    # Fill gaps: each month with sales also generates the empty months before the next one.
    next_sales_month = (
        "lead(sold_in) OVER (PARTITION BY source_system ORDER BY sold_in)"
    )
    month_ranges = extend(
        monthly_totals, until=f"coalesce(add_months({next_sales_month}, -1), sold_in)"
    )
    all_months = project(
        extend(
            month_ranges, month_start=f"explode({months_spanning('sold_in', 'until')})"
        ),
        "source_system",
        "month_start",
        **{name: f"IF(month_start = sold_in, {name}, 0)" for name in TOTALS},
    )
    order_by = "ORDER BY month_start"
    all_months = extend(
        all_months,
        ytd_sales=f"sum(sales) OVER (PARTITION BY source_system, year(month_start) {order_by})",
        prior_year_sales=f"lag(sales, 12) OVER (PARTITION BY source_system {order_by})",
    )
    return extend(all_months, growth=f"{safe_divide('sales', 'prior_year_sales')} - 1")


def top_products(sales: DataFrame, products: DataFrame, places: int = 10) -> DataFrame:
    """Return the top products by profit per year and category, with their category sales share."""
    valid_sales = sales.filter(
        f"order_dt IS NOT NULL AND product_3nf_id <> {UNKNOWN_KEY}"
    )
    yearly_totals = valid_sales.groupBy(
        "product_3nf_id", *exprs(sales_year="year(order_dt)")
    ).agg(*exprs(**build_sales_aggregates()))
    product_attributes = select_by_core_id(
        products,
        "product",
        "product_description",
        category="product_category_description",
    )
    totals = checkpoint(yearly_totals.join(product_attributes, "product_3nf_id"))
    group_cols = ["sales_year", "category"]

    # Spark applies the rank limit within each task before the window shuffle.
    window_spec = (
        f"PARTITION BY {', '.join(group_cols)} ORDER BY profit DESC, product_3nf_id"
    )
    ranked = extend(totals, profit_rank=f"row_number() OVER ({window_spec})")
    category_totals = totals.groupBy(*group_cols).agg(
        *exprs(category_sales="sum(sales)")
    )
    return project(
        lookup(
            ranked.filter(f"profit_rank <= {places}"),
            category_totals,
            group_cols,
            ["category_sales"],
        ),
        *group_cols,
        "profit_rank",
        "product_3nf_id",
        "product_description",
        *TOTALS,
        sales_share=safe_divide("sales", "category_sales"),
    )


def season_sales(staged_online: DataFrame) -> DataFrame:
    """Aggregate online sales by regional calendar, selling season and product category."""
    grain = exprs(
        "full_date",
        **tidy_columns(*SEASON_NAMES, category="product_category_description"),
    )
    daily_totals = (
        filter_online_sales(staged_online)
        .groupBy(*grain)
        .agg(*exprs(**build_sales_aggregates(cost="unit_cost")))
    )
    stack_args = ", ".join(
        f"'{name.removesuffix('_season')}', {name}" for name in SEASON_NAMES
    )
    unpivoted = daily_totals.selectExpr(
        "*", f"stack({len(SEASON_NAMES)}, {stack_args}) AS (calendar_name, season)"
    )
    count_exprs = {
        "sale_count": "sum(sale_count)",
        "selling_days": "count(DISTINCT full_date)",
    }
    return unpivoted.groupBy("calendar_name", "season", "category").agg(
        *exprs(**count_exprs | build_rollup_aggregates())
    )
