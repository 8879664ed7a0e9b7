"""Deduplicate rows by key.

Aggregates are used instead of ranking windows to handle skew: partial aggregation leaves one row
per key in each task before the shuffle, so a hot key costs no more than any other. Ties are broken
by the remaining columns, which keeps the result deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.sql import exprs, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the first row per key in ascending ``order_by`` order, with nulls sorted last.

    ``extra_aggs`` are additional SQL aggregates computed over all rows of each key.
    """
    sort_exprs = [expr for column in order_by for expr in (f"{column} IS NULL", column)]
    return _select_row_per_key(df, keys, "min", sort_exprs, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in ascending ``order_by`` order, with nulls sorted first."""
    return _select_row_per_key(df, keys, "max", order_by, {})


def most_frequent_per_key(
    counts_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``count`` per key, or the first by ``order_by`` on a tie."""
    ranked_df = counts_df.selectExpr("*", "-count AS _rarity")
    return first_per_key(ranked_df, keys, ["_rarity", *order_by]).drop(
        "count", "_rarity"
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    sort_exprs: Sequence[str],
    extra_aggs: dict[str, str],
) -> DataFrame:
    other_cols = [column for column in df.columns if column not in {*keys, *sort_exprs}]
    row_expr = f"{agg_func}({struct([*sort_exprs, *other_cols])})"
    aggregated_df = df.groupBy(*keys).agg(*exprs(_row=row_expr, **extra_aggs))
    output_cols = [
        column if column in keys else f"_row.{column}" for column in df.columns
    ]
    return aggregated_df.selectExpr(*output_cols, *extra_aggs)
