"""Data quality checks that run before commit. A load that fails a check never becomes visible."""

from pyspark.sql import DataFrame

from starloom.functions.sql import exprs, project
from starloom.model.star import core_id
from starloom.model.table import Table
from starloom.operators.constraints import (
    find_orphaned_foreign_keys,
    require_no_violations,
)
from starloom.operators.joins import semi_join, not_among, union
from starloom.plans.adoption import resolve_core_ids
from starloom.sources.warehouse import Warehouse


def require_unique_keys(
    table: Table, written_df: DataFrame, *existing_keys: DataFrame
) -> None:
    """Raise if a natural key in ``written_df`` is duplicated or already in ``existing_keys``."""
    keys = union(
        [project(written_df, *table.natural_key, is_new="true"), *existing_keys]
    )
    key_counts = keys.groupBy(*table.natural_key).agg(
        *exprs(cnt="count(*)", new="count(is_new)")
    )
    require_no_violations(
        key_counts.filter("cnt > 1 AND new > 0"), f"{table.name} would hold a key twice"
    )


def require_resolved_links(
    warehouse: Warehouse, table: Table, written_df: DataFrame
) -> None:
    """Raise if a row inserted or updated by this run has an orphaned foreign key."""
    parents = {
        column: warehouse.read(parent).select(parent.key)
        for column, parent in table.links.items()
    }
    changed_df = written_df.filter(f"update_dt = {warehouse.stamp}")
    require_no_violations(
        find_orphaned_foreign_keys(changed_df, parents),
        f"{table.name} would link to missing members",
    )


def require_stable_core_ids(
    dimension: Table, existing_df: DataFrame, incoming_df: DataFrame
) -> None:
    """Raise if an incoming member changes its core id or reuses that of another member.

    Existing sales reference members by core id, so either would point them at the wrong member.
    """
    natural_key_cols = list(dimension.natural_key)
    core_id_cols = [core_id(dimension)]
    existing_mappings = resolve_core_ids(
        dimension, existing_df.select(dimension.key, *natural_key_cols, *core_id_cols)
    )
    new_mappings = not_among(
        incoming_df.select(*natural_key_cols, *core_id_cols),
        existing_mappings,
        natural_key_cols + core_id_cols,
    )
    conflicts = union(
        semi_join(new_mappings, existing_mappings, on)
        for on in (natural_key_cols, core_id_cols)
    )
    require_no_violations(
        conflicts, f"{dimension.name} would change or repeat a core id"
    )
