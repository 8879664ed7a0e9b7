"""Table metadata used by loads and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

ID = "bigint"
TEXT = "string"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
AMOUNT = "decimal(19,4)"
WEIGHT = "decimal(18,4)"
TOTAL = "decimal(38,4)"

# Trailing columns of every core and star table: write timestamps and source lineage.
AUDIT_COLUMNS = {
    "insert_dt": TIMESTAMP,
    "update_dt": TIMESTAMP,
    "source_system": TEXT,
    "source_entity": TEXT,
    "source_id": TEXT,
}

# SCD Type 2 validity period, plus a 'Y'/'N' flag marking the current version.
VALIDITY_COLUMNS = {"start_dt": DATE, "end_dt": DATE, "is_active": TEXT}

# Tables with row-level updates are bucketed by key, so a small load rewrites only affected buckets.
NUM_BUCKETS = 16


def bucket_expr(key: str) -> str:
    """Return a SQL expression for the hash bucket that holds a natural key's current row."""
    return f"pmod(xxhash64({key}), {NUM_BUCKETS})"


def bucket_partitioning(key: str) -> dict[str, str]:
    """Return table options that partition rows by the hash bucket of their natural key."""
    return {"partition_by": "bucket", "partition_value": bucket_expr(key)}


def active_version_partitioning(key: str) -> dict[str, str]:
    """Return table options that bucket active versions. Expired ones go to an append-only partition."""
    return bucket_partitioning(key) | {
        "partition_value": f"IF(is_active = 'Y', {bucket_expr(key)}, -1)"
    }


def texts(*names: str) -> dict[str, str]:
    """Return string column definitions for the given names."""
    return dict.fromkeys(names, TEXT)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column definitions as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition.

    Attributes:
        name: Table name, also used as its directory name.
        columns: Spark SQL types by column name, in table order.
        key: Surrogate key column, if the table has one.
        natural_key: Columns used to match incoming rows to existing rows.
        links: Maps each foreign key column to the table whose surrogate key it references.
        default_member: For tables with an unknown member (key -1), SQL expressions that override
            its default values (-1 for IDs, 'n.a.' for strings, null otherwise).
        partition_by: Partition column. Visible to readers only if it is listed in ``columns``.
        partition_value: SQL expression for the partition value, if derived from other columns.
        sort_by: Sort order used to write and number rows within a task, defaulting to the natural
            key. Enables row group skipping on read.
    """

    name: str
    columns: Mapping[str, str] = field(repr=False)
    key: str | None = None
    natural_key: tuple[str, ...] = ()
    links: Mapping[str, Table] = field(default_factory=dict, repr=False)
    default_member: Mapping[str, str] | None = field(default=None, repr=False)
    partition_by: str | None = None
    partition_value: str | None = None
    sort_by: tuple[str, ...] = ()
