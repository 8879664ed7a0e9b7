"""Slowly changing dimensions: overwrite a member (SCD type 1) or keep its versions (SCD type 2)."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from starloom.functions.sql import OPEN_END_DATE, exprs, extend, struct
from starloom.operators.joins import lookup, not_among

# Maps each change-tracked column to the SQL value that replaces null in comparisons.
TrackedColumns = Mapping[str, str]


class Changes(NamedTuple):
    """A table's next state, before surrogate keys and audit timestamps are assigned.

    Attributes:
        stored: All existing rows, with a boolean ``changed`` column marking the updated ones.
        added: The rows to insert.
    """

    stored: DataFrame
    added: DataFrame


def _tracked_struct(tracked: TrackedColumns, prefix: str = "") -> str:
    return struct(
        f"coalesce({prefix}{name}, {default}) AS {name}"
        for name, default in tracked.items()
    )


def _join_incoming(
    target_df: DataFrame, source_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    value_cols = [column for column in source_df.columns if column not in on]
    return lookup(target_df, source_df, on, {"incoming": struct(value_cols)})


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    on: Sequence[str],
    when: str = "true",
    keep: Sequence[str] = (),
) -> Changes:
    """Update target rows from the matching source row and insert the unmatched source rows.

    ``source_df`` must have one row per key. Columns it lacks and columns in ``keep`` are preserved.
    ``when`` is the update condition, which can reference the source row as ``incoming``.
    """
    joined_df = extend(
        _join_incoming(target_df, source_df, on),
        changed=f"incoming IS NOT NULL AND ({when})",
    )
    update_exprs = {
        column: f"IF(changed, incoming.{column}, {column})"
        for column in source_df.columns
        if column in target_df.columns and column not in (*on, *keep)
    }
    return Changes(
        extend(joined_df, **update_exprs).drop("incoming"),
        not_among(source_df, target_df, on),
    )


def apply_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    on: Sequence[str],
    tracked: TrackedColumns,
    end_offset_days: int = 1,
    exclude_condition: str = "false",
) -> Changes:
    """Expire the active versions that differ from the snapshot and insert new versions.

    Args:
        history: Versions with ``start_dt``, ``end_dt`` and ``is_active``. Members missing from
            the snapshot are left unchanged.
        snapshot: One row per member, with the ``start_dt`` and ``end_dt`` of a new version.
        end_offset_days: How many days before the next version's start an expired version ends.
        exclude_condition: A SQL predicate for existing rows to exclude from the comparison.

    The ``reopened`` flag on each added row is true if it replaces a version expired by this call.
    """
    active_condition = f"is_active = 'Y' AND NOT ({exclude_condition})"
    change_condition = (
        f"{_tracked_struct(tracked)} <> {_tracked_struct(tracked, 'incoming.')}"
    )
    compared_df = extend(
        _join_incoming(history, snapshot, on),
        changed=f"{active_condition} AND incoming IS NOT NULL AND {change_condition}",
    )
    updated_history = extend(
        compared_df,
        end_dt=f"IF(changed, date_sub(incoming.start_dt, {end_offset_days}), end_dt)",
        is_active="IF(changed, 'N', is_active)",
    )
    active_members = (
        compared_df.filter(active_condition)
        .groupBy(*on)
        .agg(*exprs(reopened="bool_and(changed)"))
    )
    new_versions = snapshot.join(active_members, list(on), "left").filter(
        "reopened IS NOT FALSE"
    )
    return Changes(
        updated_history.drop("incoming"),
        extend(new_versions, is_active="'Y'", reopened="reopened IS TRUE"),
    )


def versions_from_states(
    states: DataFrame, on: Sequence[str], tracked: TrackedColumns
) -> DataFrame:
    """Build SCD type 2 versions from dated states, starting one whenever a tracked column changes.

    ``states`` has one row per member and ``start_dt``, so the number of dates bounds each window.
    """
    window = f"OVER (PARTITION BY {', '.join(on)} ORDER BY start_dt)"
    state_expr = _tracked_struct(tracked)
    version_starts = extend(
        states, _opens=f"NOT ({state_expr} <=> lag({state_expr}) {window})"
    ).filter("_opens")
    return extend(
        version_starts.drop("_opens"),
        end_dt=f"coalesce(date_sub(lead(start_dt) {window}, 1), {OPEN_END_DATE})",
        is_active=f"IF(lead(start_dt) {window} IS NULL, 'Y', 'N')",
    )
