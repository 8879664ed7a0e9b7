"""Validate, cast and deduplicate raw feed rows for staging."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.parsing import is_missing_key, is_malformed, parse_field
from starloom.functions.sql import alias_exprs, exprs, extend, project
from starloom.model.feeds import Feed
from starloom.operators.dedupe import first_per_key
from starloom.operators.joins import semi_join, union, unseen
from starloom.operators.sieve import get_candidate_keys, split_possible_duplicates
from starloom.sources.deliveries import MALFORMED_COLUMN


def with_rejection_reason(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``reason`` column explaining why a row cannot be staged, or null if it is valid.

    In order of precedence, the reasons are 'malformed' (wrong number of fields), 'keyless' (missing
    sale key) and 'unreadable' (unparseable number or date). ``field_name`` and ``raw_value``
    identify the first unparseable field. For a malformed row, ``raw_value`` is the entire record.
    """
    record_expr = MALFORMED_COLUMN if MALFORMED_COLUMN in raw_df.columns else "NULL"
    typed_fields = [field for field in feed.fields if not field.is_text]
    error_cases = " ".join(
        f"WHEN {is_malformed(field)} THEN '{field.header}'" for field in typed_fields
    )
    value_cases = " ".join(
        f"WHEN '{field.header}' THEN {field.header}" for field in typed_fields
    )
    # Use a generator so Catalyst does not inline these checks into every filter on the column.
    validated_df = project(
        extend(raw_df, _flaw=f"explode(array(CASE {error_cases} END))"),
        "*",
        reason=f"CASE WHEN {record_expr} IS NOT NULL THEN 'malformed'"
        f" WHEN {is_missing_key(feed)} THEN 'keyless' WHEN _flaw IS NOT NULL THEN 'unreadable' END",
        field_name="IF(reason = 'unreadable', _flaw, NULL)",
        raw_value=f"CASE field_name {value_cases} ELSE {record_expr} END",
    )
    return validated_df.drop("_flaw")


def cast_to_staging_schema(valid_df: DataFrame, feed: Feed) -> DataFrame:
    """Rename and cast the fields of rows that passed validation, keeping ``delivery_dt``."""
    column_exprs = {field.name: parse_field(feed, field) for field in feed.fields}
    return project(valid_df, **column_exprs, delivery_dt="delivery_dt")


def accepted_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows, cast to the staging schema."""
    return cast_to_staging_schema(
        with_rejection_reason(raw_df, feed).filter("reason IS NULL"), feed
    )


def rejected_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid rows with their raw values and rejection reasons."""
    return with_rejection_reason(raw_df, feed).filter("reason IS NOT NULL")


def distinct_sales(typed_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate typed rows, keeping the earliest delivery date.

    For feeds with one row per key, keep the row from the earliest delivery and break ties by the
    remaining columns in ascending order. For other feeds, remove only exact duplicates.
    """
    if feed.one_row_per_key:
        tiebreakers = [
            name
            for name in typed_df.columns
            if name not in {*feed.identity, "delivery_dt"}
        ]
        return first_per_key(
            typed_df, list(feed.identity), ["delivery_dt", *tiebreakers]
        )
    return typed_df.groupBy(*feed.typed_columns).agg(
        *exprs(delivery_dt="min(delivery_dt)")
    )


def get_unstaged_sales(
    typed_df: DataFrame, staged_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the distinct rows from the earliest delivery of each key not in ``staged_df``.

    These are the rows that loading the deliveries in ``typed_df`` sequentially would append.
    """
    return _exclude_staged_keys(
        typed_df,
        get_candidate_keys(staged_df, typed_df, alias_exprs(**_key_exprs(feed))),
        feed,
    )


def get_sales_to_stage(
    typed_df: DataFrame, staged_df: DataFrame | None, feed: Feed
) -> DataFrame:
    """Return the deduplicated sales to stage, optimized for Parquet-backed input.

    Equivalent to ``get_unstaged_sales``, or to ``distinct_sales`` if ``staged_df`` is None.
    Most sales are unique and new, so they pass straight from the scan to the write. Only possible
    duplicates are shuffled and compared, at the cost of rescanning the input.
    """
    key_exprs = _key_exprs(feed)
    if staged_df is None:
        unique_df, possible_duplicates_df = split_possible_duplicates(
            typed_df, key_exprs
        )
        return union([unique_df, distinct_sales(possible_duplicates_df, feed)])
    staged_keys_df = get_candidate_keys(staged_df, typed_df, alias_exprs(**key_exprs))
    unique_df, possible_duplicates_df = split_possible_duplicates(
        typed_df, key_exprs, staged_keys_df
    )
    return union(
        [unique_df, _exclude_staged_keys(possible_duplicates_df, staged_keys_df, feed)]
    )


def _key_exprs(feed: Feed) -> dict[str, str]:
    return {
        name: f"coalesce({name}, {null_default})" if null_default else name
        for name, null_default in feed.identity.items()
    }


def _exclude_staged_keys(
    typed_df: DataFrame, staged_keys_df: DataFrame, feed: Feed
) -> DataFrame:
    sales_df = distinct_sales(typed_df, feed)
    key_exprs = _key_exprs(feed)
    if feed.one_row_per_key:
        return unseen(sales_df, staged_keys_df, list(key_exprs))

    # Aggregate keys only, so the many distinct rows of a skewed key are never grouped together.
    all_keys_df = union(
        [
            project(sales_df, "delivery_dt", **key_exprs),
            extend(staged_keys_df, is_staged="true"),
        ]
    )
    first_deliveries_df = all_keys_df.groupBy(*key_exprs).agg(
        *exprs(delivery_dt="IF(count(is_staged) = 0, min(delivery_dt), NULL)")
    )
    join_keys = {expr: name for name, expr in key_exprs.items()} | {
        "delivery_dt": "delivery_dt"
    }
    return semi_join(
        sales_df, first_deliveries_df.filter("delivery_dt IS NOT NULL"), join_keys
    )


def count_rows_per_delivery(df: DataFrame) -> Counter[date]:
    """Count the rows in each delivery. Collects one count per delivery date."""
    return Counter(dict(df.groupBy("delivery_dt").count().collect()))
