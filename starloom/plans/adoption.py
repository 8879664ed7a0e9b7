"""Keep the keys in attached rows consistent with the legacy system that exported them.

Attached sales and dimensions reference members by legacy keys. Each table therefore reserves the
keys that attached rows already use for it, and a core entity *adopts* the members of its attached
dimension under their core ids. An adopted member is a placeholder with unresolved foreign keys. It
is not published, and its attributes are updated once it appears in staging.
"""

from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.sql import UNKNOWN_KEY, exprs, extend, project
from starloom.model import core, star
from starloom.model.table import Table
from starloom.operators.dedupe import last_per_key
from starloom.operators.joins import not_among, union
from starloom.plans.threads import run_concurrently
from starloom.sources.warehouse import Warehouse

_ADOPTED_SOURCE_SYSTEM = "'BL_DM'"
IS_ADOPTED = f"source_system <=> {_ADOPTED_SOURCE_SYSTEM}"

# Two dimensions identify members by a source id, from which the entity's natural key is derived by
# replacing a prefix. Values are (source id prefix, natural key prefix).
_PREFIXES = {core.EMPLOYEES: ("EMP|", ""), core.STORES: ("STORE|", "CT|")}


def adopt_attached_tables(warehouse: Warehouse, tables: list[Table]) -> None:
    """Adopt members and reserve the keys that attached rows reference, once per attachment."""
    pending_tables = [
        table for table in tables if _find_newly_attached_tables(warehouse, table)
    ]
    run_concurrently(warehouse.spark, partial(_adopt_table, warehouse), pending_tables)


def has_adopted_members(warehouse: Warehouse, table: Table) -> bool:
    """Return whether the table is an entity that has adopted the members of a dimension."""
    return (
        _can_adopt(table)
        and _attachment_marker(star.DIMENSION_BY_ENTITY[table])
        in warehouse.latest(table).progress
    )


def resolve_core_ids(dimension: Table, df: DataFrame) -> DataFrame:
    """Return the dimension row that sales resolve to for each non-default core id."""
    core_id_col = star.core_id(dimension)
    return last_per_key(
        df.filter(f"{core_id_col} <> {UNKNOWN_KEY}"), [core_id_col], [dimension.key]
    )


def _can_adopt(table: Table) -> bool:
    # Customer versions are not adopted. Staging creates a new version that supersedes them.
    return table in star.DIMENSION_BY_ENTITY and table is not core.CUSTOMERS


def _attachment_marker(child_table: Table) -> str:
    return f"keys in attached {child_table.name}"


def _find_newly_attached_tables(warehouse: Warehouse, table: Table) -> dict[Table, str]:
    """Map each table with newly attached rows referencing ``table`` to its foreign key column."""
    foreign_keys = {
        child_table: column
        for child_table in (*core.ENTITIES.values(), *star.DIMENSIONS, *star.FACTS)
        for column, parent in child_table.links.items()
        if parent is table
    }
    if table in star.DIMENSION_BY_ENTITY:
        foreign_keys[star.DIMENSION_BY_ENTITY[table]] = star.core_id(table)
    progress = warehouse.latest(table).progress

    def has_new_attachment(child_table: Table) -> bool:
        new_loads = warehouse.latest(child_table).loads_after(
            progress.get(_attachment_marker(child_table), 0)
        )
        return any(load.path for load in new_loads)

    return {
        child_table: column
        for child_table, column in foreign_keys.items()
        if has_new_attachment(child_table)
    }


def _adopt_table(warehouse: Warehouse, table: Table) -> None:
    job = f"take_over_{table.name}"
    foreign_keys = _find_newly_attached_tables(warehouse, table)
    adopted_count = 0
    progress = {
        _attachment_marker(child_table): warehouse.latest(child_table).version
        for child_table in foreign_keys
    }
    with warehouse.log.errors_of(job):
        if _can_adopt(table) and star.DIMENSION_BY_ENTITY[table] in foreign_keys:
            adopted_count = warehouse.write(
                table, _find_members_to_adopt(warehouse, table)
            ).counts["rows"]
        used_keys = union(
            project(warehouse.read(child_table), id=column)
            for child_table, column in foreign_keys.items()
        )
        (max_key,) = used_keys.agg(*exprs("coalesce(max(id), 0)")).first()
        warehouse.reserve_keys(table, max_key, progress)
    warehouse.log.loaded(
        job, adopted_count, f"adopted={adopted_count}, keys in use up to {max_key}"
    )


def _find_members_to_adopt(warehouse: Warehouse, entity: Table) -> DataFrame:
    """Return the dimension members whose natural key and core id are both new to the entity."""
    dimension = star.DIMENSION_BY_ENTITY[entity]
    existing_df = warehouse.read(entity)
    resolved_df = resolve_core_ids(dimension, warehouse.read(dimension))
    members = extend(
        last_per_key(resolved_df, dimension.natural_key, [dimension.key]),
        **{entity.key: star.core_id(entity)},
        **dict.fromkeys(entity.links, UNKNOWN_KEY),
        source_system=_ADOPTED_SOURCE_SYSTEM,
        source_entity=f"'{dimension.name.upper()}'",
    )
    if entity in _PREFIXES:
        (key_col,), (old_prefix, new_prefix) = entity.natural_key, _PREFIXES[entity]
        key_expr = (
            f"concat('{new_prefix}', substring(source_id, {len(old_prefix) + 1}))"
        )
        members = extend(
            members.filter(f"startswith(source_id, '{old_prefix}')"),
            **{key_col: key_expr},
        )
    return not_among(
        not_among(members, existing_df, entity.natural_key), existing_df, [entity.key]
    )
