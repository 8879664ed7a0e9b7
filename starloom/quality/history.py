"""Checks that customer SCD Type 2 validity intervals have no gaps or overlaps."""

from pyspark.sql import DataFrame

from starloom.functions.sql import OPEN_END_DATE, exprs, extend
from starloom.operators.joins import lookup

_IS_VALID_INTERVAL = "start_dt <= end_dt"

# When versions share a start date, every version after the first overlaps the first.
_VIOLATION_CONDITIONS = {
    "bad_flag": "is_active NOT IN ('Y', 'N')",
    "inverted": f"NOT {_IS_VALID_INTERVAL}",
    "flag_mismatch": f"(is_active = 'Y') <> (end_dt = {OPEN_END_DATE})",
    "several_active": "is_active = 'Y' AND active_rows > 1",
    "overlap": f"{_IS_VALID_INTERVAL} AND (customer_surr_id > first_of_day OR start_dt <= covered_until)",
    "gap": "customer_surr_id = first_of_day AND datediff(start_dt, covered_until) > 1",
}


def find_interval_violations(customers_df: DataFrame) -> DataFrame:
    """Return one row per core customer version and SCD Type 2 rule that it violates.

    Windows run over one pre-aggregated row per customer label and start date, so their size is
    bounded by the number of dates, regardless of how many versions a customer has.
    """
    daily_df = customers_df.groupBy("customer_label", "start_dt").agg(
        *exprs(
            active="count_if(is_active = 'Y')",
            first_of_day=f"min(IF({_IS_VALID_INTERVAL}, customer_surr_id, NULL))",
            reach=f"max(IF({_IS_VALID_INTERVAL}, end_dt, NULL))",
        )
    )
    preceding_frame = (
        "ORDER BY start_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    daily_df = extend(
        daily_df,
        active_rows="sum(active) OVER (PARTITION BY customer_label)",
        covered_until=f"max(reach) OVER (PARTITION BY customer_label {preceding_frame})",
    )
    lookup_columns = ["active_rows", "first_of_day", "covered_until"]
    versions_df = lookup(
        customers_df, daily_df, ["customer_label", "start_dt"], lookup_columns
    )
    checks_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in _VIOLATION_CONDITIONS.items()
    )
    violations_df = versions_df.selectExpr(
        "customer_surr_id",
        f"explode(array({checks_sql})) AS problem",
        "customer_label",
        "start_dt",
        "end_dt",
    )
    return violations_df.filter("problem IS NOT NULL")
