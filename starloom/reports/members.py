"""Enrich core sales with attributes from the star schema dimensions."""

from pyspark.sql import DataFrame

from starloom.functions.sql import UNKNOWN_KEY, UNKNOWN_TEXT, project
from starloom.operators.dedupe import last_per_key
from starloom.operators.joins import lookup


def select_by_core_id(
    dimension_df: DataFrame, name: str, *columns: str, **aliases: str
) -> DataFrame:
    """Select dimension columns, deduplicated on ``<name>_3nf_id`` to prevent join fan-out."""
    core_id = f"{name}_3nf_id"
    surrogate_key = f"{name}_surr_id"
    members_df = project(dimension_df, core_id, surrogate_key, *columns, **aliases)
    return last_per_key(members_df, [core_id], [surrogate_key]).drop(surrogate_key)


def join_dimension_attributes(
    df: DataFrame, dimension_df: DataFrame, name: str, /, *columns: str, **aliases: str
) -> DataFrame:
    """Join a dimension's text attributes on ``<name>_3nf_id``, using 'n.a.' for unmatched rows."""
    core_id = f"{name}_3nf_id"
    return lookup(
        df,
        select_by_core_id(dimension_df, name, *columns, **aliases),
        {f"coalesce({core_id}, {UNKNOWN_KEY})": core_id},
        [*columns, *aliases],
        otherwise=UNKNOWN_TEXT,
    )
