"""Linear trend forecast of monthly sales, used as a basis for sales targets."""

from pyspark.sql import DataFrame

from starloom.functions.calendar import is_known_day
from starloom.functions.measures import safe_divide, total
from starloom.functions.sql import exprs, extend, project
from starloom.reports.members import join_dimension_attributes


def forecast_sales_trend(
    sales: DataFrame, geography: DataFrame, months_ahead: int = 3
) -> DataFrame:
    """Fit a linear trend to monthly sales per source system and country, and extrapolate it.

    All series cover the same date range, with missing months treated as zero. Those months add
    nothing to the two sums needed for least squares, so each series is aggregated to one row in
    exact decimal arithmetic without gap filling.
    """
    dated_sales = sales.filter(is_known_day("order_dt"))
    month_index = exprs(month_no="12 * year(order_dt) + month(order_dt) - 1")
    monthly_sales = dated_sales.groupBy(
        "source_system", "geography_3nf_id", *month_index
    ).agg(*exprs(amount="sum(sales_amount)"))
    sales_with_country = join_dimension_attributes(
        monthly_sales, geography, "geography", "country"
    )
    series = sales_with_country.groupBy("source_system", "country").agg(
        *exprs(
            volume=total("amount"),
            moment=total("month_no * amount"),
            earliest="min(month_no)",
            latest="max(month_no)",
        )
    )
    series = extend(
        series, earliest="min(earliest) OVER ()", latest="max(latest) OVER ()"
    )
    series = extend(series, n="CAST(latest - earliest + 1 AS DOUBLE)")
    # For n consecutive months, the sum of squared deviations from the mean is n * (n^2 - 1) / 12.
    slope = safe_divide(
        "2 * moment - (earliest + latest) * volume", "n * (n * n - 1) / 6"
    )
    future_months = extend(
        series,
        slope=f"coalesce({slope}, 0)",
        month_no=f"explode(sequence(latest + 1, latest + {months_ahead}))",
    )
    return project(
        future_months,
        "source_system",
        "country",
        "make_date(CAST(month_no DIV 12 AS INT), month_no % 12 + 1, 1) AS month_start",
        "slope",
        forecast=f"{safe_divide('volume', 'n')} + slope * (month_no - (earliest + latest) / 2)",
    )
