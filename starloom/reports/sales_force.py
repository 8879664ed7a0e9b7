"""Target attainment and ranking reports for resellers and salespeople."""

from pyspark.sql import DataFrame

from starloom.core import staged
from starloom.functions.calendar import month_of
from starloom.functions.measures import (
    TOTALS,
    build_rollup_aggregates,
    safe_divide,
    build_sales_aggregates,
    total,
)
from starloom.functions.sql import UNKNOWN_KEY, UNKNOWN_TEXT, exprs, extend, project
from starloom.functions.text import tidy
from starloom.model.core import RESELLER_ATTRIBUTES
from starloom.model.table import TOTAL
from starloom.operators.joins import lookup, union
from starloom.operators.numbering import with_rank
from starloom.reports.members import select_by_core_id, join_dimension_attributes

_TARGET_METRICS = {
    "variance": "actual - target",
    "attainment": safe_divide("actual", "target"),
}


def actual_vs_target(staged_reseller: DataFrame) -> DataFrame:
    """Compare each month's reseller sales with the sum of its distinct targets."""
    sales = staged.deduplicate_reseller_sales(staged_reseller, through="total_sales")
    sales_and_targets = [
        project(sales, "total_sales", month_start=month_of("sales_order_date")),
        project(
            staged.get_distinct_targets(staged_reseller),
            "target",
            month_start=month_of("target_date"),
        ),
    ]
    measures = exprs(actual=total("total_sales"), target=total("target"))
    return extend(
        union(sales_and_targets).groupBy("month_start").agg(*measures),
        **_TARGET_METRICS,
    )


def employee_attainment(staged_reseller: DataFrame) -> DataFrame:
    """Compare each salesperson's monthly sales with their highest target and rank by variance.

    The ranking window has one row per salesperson and month, so it does not grow with sales volume.
    """
    sales = staged.deduplicate_reseller_sales(staged_reseller, through="employee_id")
    targets = staged_reseller.filter(staged.HAS_TARGET)
    sales_and_targets = [
        project(sales, "employee_id", "total_sales", day="sales_order_date"),
        project(targets, "employee_id", "target", day="target_date"),
    ]
    grain = exprs(employee_id=tidy("employee_id"), month_start=month_of("day"))
    measures = exprs(
        actual=total("total_sales"), target=f"CAST(max(target) AS {TOTAL})"
    )
    monthly_totals = extend(
        union(sales_and_targets).groupBy(*grain).agg(*measures), **_TARGET_METRICS
    )
    rank_expr = (
        "rank() OVER (PARTITION BY month_start ORDER BY variance DESC NULLS LAST)"
    )
    return extend(
        monthly_totals, variance_rank=f"IF(variance IS NULL, NULL, {rank_expr})"
    )


def reseller_performance(
    sales: DataFrame, resellers: DataFrame, geography: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return each reseller's yearly totals and main salesperson, ranked by profit per country."""
    valid_sales = sales.filter(
        f"order_dt IS NOT NULL AND reseller_3nf_id <> {UNKNOWN_KEY}"
    )
    grain = exprs(
        sales_year="year(order_dt)",
        employee=f"coalesce(employee_3nf_id, {UNKNOWN_KEY})",
    )
    employee_totals = valid_sales.groupBy("reseller_3nf_id", *grain).agg(
        *exprs(**build_sales_aggregates(), units="sum(quantity)")
    )
    yearly_totals = employee_totals.groupBy("sales_year", "reseller_3nf_id").agg(
        *exprs(
            **build_rollup_aggregates(),
            units="coalesce(sum(units), 0)",
            employee_3nf_id="min_by(employee, struct(-sale_count, employee))",
        )
    )
    reseller_details = select_by_core_id(
        resellers, "reseller", *RESELLER_ATTRIBUTES, "geography_surr_id"
    )
    reseller_details = lookup(
        reseller_details, geography, ["geography_surr_id"], ["country"], UNKNOWN_TEXT
    )
    report = join_dimension_attributes(
        yearly_totals.join(reseller_details, "reseller_3nf_id"),
        employees,
        "employee",
        main_employee="name",
    ).select(
        *("sales_year", "reseller_3nf_id", *RESELLER_ATTRIBUTES, "country"),
        *(*TOTALS, "units", "main_employee"),
    )
    ranked = with_rank(
        report,
        "country_rank",
        "profit",
        ["reseller_3nf_id"],
        within=["sales_year", "country"],
    )
    return extend(ranked, country_rank="CAST(country_rank AS INT)")
