"""Approximate aggregations that scan once and shuffle mergeable sketches instead of rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from starloom.functions.calendar import month_of
from starloom.functions.sql import exprs, project
from starloom.functions.text import tidy
from starloom.model.table import AMOUNT, TOTAL
from starloom.operators.joins import lookup
from starloom.reports.members import join_dimension_attributes
from starloom.sources.scratch import checkpoint

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
_HLL_PRECISION = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_RANK_ACCURACY = 1_000

# Number of quantile steps used to rank amounts that share their first 15 significant digits.
_FINE_STEPS = 200

# Tracking this many values bounds the frequency error at 0.1% of all rows.
_MAX_TRACKED_VALUES = 3_000

# Merge per-partition sketches in this many groups first to avoid a single-task bottleneck.
_MERGE_GROUPS = 512


def estimate_distinct_buyers(online: DataFrame) -> DataFrame:
    """Estimate distinct buyers per country, by month and overall (period 'all')."""
    sales = online.filter("full_date IS NOT NULL AND customer_label IS NOT NULL")
    # Hash the labels because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(trim(customer_label)), {_HLL_PRECISION})"
    monthly = sales.groupBy(
        *exprs(country=tidy("region_country_name"), month=month_of("full_date"))
    ).agg(*exprs(sale_count="count(*)", buyers=sketch_expr))
    periods = project(
        monthly, "*", period="explode(array(date_format(month, 'yyyy-MM'), 'all'))"
    )
    return periods.groupBy("country", "period").agg(
        *exprs(
            sale_count="sum(sale_count)",
            customers="hll_sketch_estimate(hll_union_agg(buyers))",
        )
    )


def estimate_amount_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts per source system and category.

    Each estimate is an amount that occurs in the group. A sketch keeps only 15 significant digits,
    so the first pass finds the amounts that round to the quantile, and a second pass ranks them by
    their residuals.
    """
    group_keys = ["source_system", "category"]
    valid_sales = sales.filter("sales_amount IS NOT NULL")
    valid_sales = join_dimension_attributes(
        valid_sales, products, "product", category="product_category_description"
    )
    amounts = project(
        valid_sales, *group_keys, "sales_amount", rounded="DOUBLE(sales_amount)"
    )
    probabilities = f"array({', '.join(f'{p}D' for p in _QUANTILES.values())})"
    quantiles_expr = f"percentile_approx(rounded, {probabilities}, {_RANK_ACCURACY})"
    coarse_quantiles = checkpoint(
        amounts.groupBy(*group_keys).agg(*exprs(estimates=quantiles_expr))
    )

    amounts_with_estimates = project(
        lookup(amounts, coarse_quantiles, group_keys, ["estimates"]),
        *(
            *group_keys,
            "sales_amount",
            "rounded",
            "posexplode(estimates) AS (place, estimate)",
        ),
    )
    residual = f"IF(rounded = estimate, DOUBLE(sales_amount - CAST(estimate AS {TOTAL})), NULL)"
    steps = ", ".join(f"{step / _FINE_STEPS}D" for step in range(_FINE_STEPS + 1))
    residual_stats = amounts_with_estimates.groupBy(
        *group_keys, "place", "estimate"
    ).agg(
        *exprs(
            sale_count="count(*)",
            below="count_if(rounded < estimate)",
            tied="count_if(rounded = estimate)",
            rests=f"percentile_approx({residual}, array({steps}), {_RANK_ACCURACY})",
        )
    )
    rank_in_ties = (
        f"least(greatest(({probabilities}[place] * sale_count - below) / tied, 0), 1)"
    )
    selected_residual = (
        f"CAST(rests[int(round({rank_in_ties} * {_FINE_STEPS}))] AS {AMOUNT})"
    )
    amount = f"CAST(CAST(estimate AS {TOTAL}) + {selected_residual} AS {AMOUNT})"
    pivot_aggs = {
        name: f"max(IF(place = {i}, {amount}, NULL))"
        for i, name in enumerate(_QUANTILES)
    }
    return residual_stats.groupBy(*group_keys, "sale_count").agg(*exprs(**pivot_aggs))


def estimate_frequent_values(
    raw_df: DataFrame, fields: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return the frequent trimmed values (heavy hitters) of each field, with estimated counts.

    A value is frequent if its relative frequency is at least ``min_support``. The filter threshold
    is 25% lower so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_support
    stack_args = ", ".join(f"{i}, trim({field})" for i, field in enumerate(fields))
    values = raw_df.selectExpr(
        f"stack({len(fields)}, {stack_args}) AS (field_no, value)",
        f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
    ).filter("value <> ''")
    partial_sketches = values.groupBy("field_no", "merge_group").agg(
        *exprs(
            sketch=f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES})",
            counted="count(*)",
        )
    )
    merged_sketches = partial_sketches.groupBy("field_no").agg(
        *exprs(
            sketch=f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})",
            total_rows="sum(counted)",
        )
    )
    top_values = merged_sketches.selectExpr(
        f"array({', '.join(map(repr, fields))})[field_no] AS field_name",
        f"inline(approx_top_k_estimate(sketch, {ceil(1 / threshold)})) AS (key_value, estimated_rows)",
        "total_rows",
    )
    return top_values.filter(f"estimated_rows >= {threshold} * total_rows")
