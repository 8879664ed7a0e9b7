"""Uniqueness and foreign key checks, implemented as queries that return the violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.functions.sql import exprs, project
from starloom.operators.joins import lookup, union


class ConstraintViolation(Exception):
    """Raised when rows violate a constraint enforced by a load."""


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row count as ``cnt``."""
    return df.groupBy(*keys).agg(*exprs(cnt="count(*)")).filter("cnt > 1")


def find_orphaned_foreign_keys(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``link, id`` pairs that have no parent row, with their row count as ``cnt``.

    ``parents`` maps each foreign key column to a single-column DataFrame of valid keys. All foreign
    keys are checked in one scan of ``df``, which is aggregated to distinct ids before the join.
    """
    stack_args = ", ".join(f"'{column}', {column}" for column in parents)
    foreign_keys = df.selectExpr(f"stack({len(parents)}, {stack_args}) AS (link, id)")
    key_counts = foreign_keys.groupBy("link", "id").agg(*exprs(cnt="count(*)"))
    parent_keys = union(
        project(keys.toDF("id"), "id", link=f"'{column}'")
        for column, keys in parents.items()
    )
    # Avoid an anti-join: Catalyst would push it below the aggregate and join every input row.
    joined_df = lookup(key_counts, parent_keys, ["link", "id"], {"found": "true"})
    return joined_df.filter("found IS NULL").drop("found")


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintViolation``, with a few examples, unless ``violations`` is empty."""
    # Sort first: a plain take scans a few partitions at a time, and usually has to scan them all.
    if examples := violations.orderBy(*violations.columns).take(3):
        raise ConstraintViolation(
            f"{message}, such as {[row.asDict() for row in examples]}"
        )
