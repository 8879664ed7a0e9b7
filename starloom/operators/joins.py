"""Lookups, anti-joins and unions.

No broadcast hints are used, because customers, products and resellers grow with sales volume.
Spark automatically broadcasts a side that is small enough and shuffles otherwise. Known hot keys
are salted, and adaptive query execution (AQE) splits any other skewed partitions.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import UNKNOWN_KEY, extend, project

# Column names shared by both sides, or a mapping from left-side to right-side expressions.
JoinKeys = Sequence[str] | Mapping[str, str]


class Salt(NamedTuple):
    """Salting options that spread one ``hot`` value of a single-column join key across tasks.

    Attributes:
        by: The column hashed to compute the salt. It should vary among the hot key's rows.
        hot: The skewed key value, as SQL. Its lookup row is replicated once per salt bucket.
        ways: The number of salt buckets.
    """

    by: str
    hot: str = UNKNOWN_KEY
    ways: int = 1024


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    take: JoinKeys,
    otherwise: str = "NULL",
    salt: Salt | None = None,
) -> DataFrame:
    """Left join columns from ``lookup_df``, which must have one row per key, onto ``rows``.

    Args:
        on: Join keys, mapping SQL expressions over ``rows`` to expressions over ``lookup_df``.
        take: New column names, mapped to SQL expressions over ``lookup_df``.
        otherwise: The SQL default for the new columns when there is no match.
    """
    if salt:
        lookup_df, on = _apply_salt(lookup_df, on, salt)
    column_mapping = _to_column_mapping(take)
    value_exprs = {f"_take_{name}": expr for name, expr in column_mapping.items()}
    joined_df = _null_safe_join(
        rows.alias("_rows"), lookup_df, on, "left", **value_exprs
    )
    output_exprs = {
        name: f"coalesce(_take_{name}, {otherwise})" for name in column_mapping
    }
    return project(joined_df, "_rows.*", **output_exprs)


def link(
    rows: DataFrame, lookup_df: DataFrame, on: JoinKeys, key_col: str, alias: str = ""
) -> DataFrame:
    """Look up ``key_col`` as a foreign key, named ``alias`` if given. Unmatched rows get -1."""
    return lookup(
        rows, lookup_df, on, {alias or key_col: key_col}, otherwise=UNKNOWN_KEY
    )


def semi_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows with a match in ``other``. Any number of ``rows`` may share a key."""
    return _null_safe_join(rows, other, on, "left_semi")


def not_among(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` with ``other``. Both sides may have any number of duplicate keys."""
    return _null_safe_join(rows, other.select(*on).distinct(), on, "left_anti")


def unseen(rows: DataFrame, existing_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Like ``not_among`` with fewer shuffles; keys must be non-null and unique on both sides."""
    return rows.join(existing_df.select(*on), list(on), "left_anti")


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _to_column_mapping(columns: JoinKeys) -> Mapping[str, str]:
    return columns if isinstance(columns, Mapping) else {name: name for name in columns}


def _apply_salt(
    lookup_df: DataFrame, on: JoinKeys, salt: Salt
) -> tuple[DataFrame, JoinKeys]:
    ((left_key, right_key),) = _to_column_mapping(on).items()
    right_salt = (
        f"explode(sequence(0, IF(({right_key}) = {salt.hot}, {salt.ways - 1}, 0)))"
    )
    left_salt = f"IF(({left_key}) = {salt.hot}, pmod(hash({salt.by}), {salt.ways}), 0)"
    return extend(lookup_df, _way=right_salt), {left_key: right_key, left_salt: "_way"}


def _null_safe_join(
    rows: DataFrame, other: DataFrame, on: JoinKeys, how: str, **value_exprs: str
) -> DataFrame:
    """Join on null-safe equality.

    Besides matching nulls, null-safe keys force a separate shuffle on each side, even if one is
    already partitioned by an aggregate on the same columns. AQE skew join handling only applies
    to plans of that shape.
    """
    key_pairs = list(_to_column_mapping(on).items())
    right_keys = {f"_on_{i}": right_key for i, (_, right_key) in enumerate(key_pairs)}
    condition = " AND ".join(
        f"({left_key}) <=> _on_{i}" for i, (left_key, _) in enumerate(key_pairs)
    )
    return rows.join(
        project(other, **right_keys, **value_exprs), F.expr(condition), how
    )
