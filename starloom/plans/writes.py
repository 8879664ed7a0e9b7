"""Write helpers shared by batch steps and streaming jobs."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.functions.sql import extend
from starloom.model.table import Table, bucket_expr
from starloom.operators.history import Changes
from starloom.operators.joins import union
from starloom.sources.commits import Commit
from starloom.sources.warehouse import Audit, Warehouse


def prepare_new_rows(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Add both audit timestamps and drop the surrogate key, which is assigned on write."""
    unkeyed_df = df.drop(table.key) if table.key else df
    return extend(unkeyed_df, insert_dt=warehouse.stamp, update_dt=warehouse.stamp)


def get_affected_buckets(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> list[str]:
    """Return the buckets that must be read and overwritten to load ``df``."""
    if not warehouse.latest(table).loads:
        return []
    buckets_df = df.selectExpr(bucket_expr(*table.natural_key)).distinct()
    return [str(bucket) for (bucket,) in buckets_df.collect()]


def write_changes(
    warehouse: Warehouse,
    table: Table,
    changes: Changes,
    *,
    buckets: Collection[str] | None = None,
    count: Mapping[str, str] | None = None,
    progress: Mapping[str, int] | None = None,
    audits: Sequence[Audit] = (),
) -> Commit:
    """Overwrite the table, or only the given ``buckets``, counting inserted and updated rows."""
    existing_df = extend(
        changes.stored, update_dt=f"IF(changed, {warehouse.stamp}, update_dt)"
    )
    merged_df = union([existing_df, prepare_new_rows(warehouse, table, changes.added)])
    return warehouse.write(
        table,
        # Rebalance so that the few rows inserted by each run do not accumulate as small files.
        merged_df.hint("rebalance", *table.natural_key),
        replace=buckets is None,
        replace_partitions=buckets or (),
        count={"added": "changed IS NULL", "changed": "changed", **(count or {})},
        progress=progress,
        audits=audits,
    )
