"""A warehouse of Parquet tables in one folder, with atomic writes.

Each write puts its files under a new ``load_id=`` folder and then publishes a versioned commit
that lists the table's loads. Readers use the latest commit, so they never see files from failed
or in-progress writes, and they list only the partitions they need. Files are never overwritten
or deleted::

    core_products/load_id=000002-5f1c09aa/part-*.parquet
    fct_sales_orders/sales_month=2024-03-01/load_id=000001-77b0e3d2/part-*.parquet
    fct_sales_orders/_commits/000001.json
"""

import dataclasses
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from starloom.functions.sql import exprs, extend, time_literal
from starloom.model.table import TEXT, Table, to_ddl
from starloom.operators.joins import union
from starloom.operators.numbering import with_surrogate_keys
from starloom.sources.commits import Commit, CommitLog, Load
from starloom.sources.files import Folder
from starloom.sources.literals import empty_df
from starloom.sources.run_log import RunLog

# Validates written rows before they are published, and raises to abort the commit.
Audit = Callable[[DataFrame], None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """A warehouse folder opened for one run. Each table supports one writer at a time.

    Args:
        run_at: The timestamp recorded on rows written by this run. Defaults to now, in UTC.
    """

    def __init__(
        self, spark: SparkSession, folder: str, run_at: datetime | None = None
    ):
        if not folder or not folder.strip():
            raise ValueError("the warehouse folder must not be blank")
        root = Folder(spark, folder)
        self.spark = spark
        self.folder = root.path
        self.run_at = run_at or datetime.now(UTC).replace(tzinfo=None)
        self.log = RunLog(spark, root, self.run_at)
        self._commits = CommitLog(root)
        self._held: dict[Table, Commit] = {}
        self._scanned_keys: dict[tuple[Table, int], int] = {}

    @property
    def stamp(self) -> str:
        """The run timestamp as a SQL literal."""
        return time_literal(self.run_at)

    def reopened(self, run_at: datetime | None = None) -> "Warehouse":
        """Open the same warehouse for a new run."""
        return Warehouse(self.spark, self.folder, run_at)

    def latest(self, table: Table) -> Commit:
        """Return the table's latest commit, or the one pinned by ``holding``."""
        return self._held.get(table) or self._commits.latest(table)

    @contextmanager
    def holding(self, tables: Iterable[Table]) -> Iterator[None]:
        """Pin ``tables`` to their current snapshots within the block, ignoring later writes."""
        previous_snapshots = self._held
        self._held = previous_snapshots | {
            table: self.latest(table) for table in tables
        }
        try:
            yield
        finally:
            self._held = previous_snapshots

    def read(self, table: Table, after: int = 0) -> DataFrame:
        """Read the table, or only the rows added after version ``after``."""
        return self._read_loads(table, self.latest(table).loads_after(after))

    def read_partitions(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the partitions with the given string values, without listing any others."""
        return self._read_loads(table, self.latest(table).loads, partitions)

    def written(self, table: Table) -> DataFrame:
        """Read the table, excluding attached external data."""
        return self._read_loads(
            table, [load for load in self.latest(table).loads if load.id]
        )

    def last_key(self, table: Table) -> int:
        """Return the highest allocated surrogate key, or 0. Only attached data requires a scan."""
        commit = self.latest(table)
        if commit.last_key is not None:
            return commit.last_key
        if (table, commit.version) not in self._scanned_keys:
            max_key_df = self.read(table).agg(*exprs(f"greatest(max({table.key}), 0)"))
            self._scanned_keys[table, commit.version] = max_key_df.first()[0]
        return self._scanned_keys[table, commit.version]

    def reserve_keys(
        self, table: Table, max_key: int, progress: Mapping[str, int]
    ) -> None:
        """Reserve all surrogate keys up to and including ``max_key``, and record ``progress``."""
        previous = self.latest(table)
        commit = dataclasses.replace(
            previous,
            version=previous.version + 1,
            last_key=max(self.last_key(table), max_key),
            progress={**previous.progress, **progress},
            counts={},
        )
        self._commits.publish(table, commit)

    def attach(self, table: Table, path: str, condition: str | None = None) -> None:
        """Register the Parquet data at ``path`` in place, optionally filtered by ``condition``.

        Used to migrate exports from a legacy system without copying them. The files are never
        written to and must not change. Missing columns are read as null.
        """
        previous = self.latest(table)
        load = Load(
            previous.version + 1, None, Folder(self.spark, path).full_path, condition
        )
        # Fail fast on an invalid path or condition, rather than on every later read.
        self._read_attached(table, load)
        commit = dataclasses.replace(
            previous,
            version=load.version,
            loads=(*previous.loads, load),
            last_key=None if table.key else 0,
            counts={},
        )
        self._commits.publish(table, commit)

    def write(
        self,
        table: Table,
        rows: DataFrame,
        *,
        replace: bool = False,
        replace_partitions: Collection[str] = (),
        count: Mapping[str, str] | None = None,
        progress: Mapping[str, int] | None = None,
        audits: Sequence[Audit] = (),
    ) -> Commit:
        """Append rows to the table, or overwrite it if ``replace`` is set, in a single commit.

        Rows without a surrogate key are assigned one above all previously allocated keys.

        Args:
            replace_partitions: Partitions to overwrite. New rows that belong to other partitions
                are appended to them.
            count: Named predicates whose matching rows are counted during the write.
            progress: Source offsets to store in the same commit as the rows.
            audits: Checks that the rows must pass before they are committed.
        """
        previous = self.latest(table)
        last_key = self.last_key(table)
        version = previous.version + 1
        load = Load(version, id=f"{version:06d}-{uuid4().hex[:8]}")
        metrics = self._write_load(
            table, _apply_write_layout(rows, table, last_key), load, count or {}
        )
        load = dataclasses.replace(
            load, partitions=metrics.pop("partitions", "").split()
        )
        new_loads = (load,) if metrics["rows"] else ()
        if audits and new_loads:
            written_df = self._read_loads(table, new_loads)
            for audit in audits:
                audit(written_df)
        commit = Commit(
            version=version,
            loads=(
                new_loads
                if replace
                else (
                    *_exclude_partitions(previous.loads, replace_partitions),
                    *new_loads,
                )
            ),
            replaced_at=version if replace else previous.replaced_at,
            last_key=max(last_key, metrics.pop("last_key") or 0),
            progress={**previous.progress, **(progress or {})},
            counts=metrics,
        )
        self._commits.publish(table, commit)
        return commit

    def _write_load(
        self, table: Table, rows: DataFrame, load: Load, count: Mapping[str, str]
    ) -> dict:
        observation = Observation()
        metric_exprs = {
            name: f"count_if({condition})" for name, condition in count.items()
        }
        metric_exprs |= {"rows": "count(*)", "last_key": f"max({table.key or 0})"}
        if table.partition_by:
            metric_exprs["partitions"] = (
                f"array_join(collect_set({_partition_name_expr(table)}), ' ')"
            )
        rows = rows.observe(observation, *exprs(**metric_exprs))
        casts = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ]
        folder = f"{self.folder}/{table.name}"
        if table.partition_by:
            hidden_cols = {table.partition_by} - table.columns.keys()
            writer = rows.selectExpr(
                *casts, *hidden_cols, f"'{load.id}' AS load_id"
            ).write
            writer = writer.mode("append").partitionBy(table.partition_by, "load_id")
        else:
            writer = rows.selectExpr(*casts).write
            folder = f"{folder}/load_id={load.id}"
        # The commit marks the load as complete, so no _SUCCESS file is needed.
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(folder)
        return dict(observation.get)

    def _read_loads(
        self,
        table: Table,
        loads: Sequence[Load],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        dfs = [
            self._read_attached(table, load, partitions) for load in loads if load.path
        ]
        written_loads = (load for load in loads if load.id)
        if folders := [
            name
            for load in written_loads
            for name in _get_load_folders(table, load, partitions)
        ]:
            dfs.append(self._read_written(table, folders))
        return union(dfs) if dfs else empty_df(self.spark, table.columns)

    def _read_attached(
        self, table: Table, load: Load, partitions: Collection[str] | None = None
    ) -> DataFrame:
        df = _with_partition(
            self.spark.read.schema(to_ddl(table.columns)).parquet(load.path), table
        )
        if load.condition:
            df = df.filter(load.condition)
        if load.superseded:
            df = df.filter(f"NOT {_partition_filter(table, load.superseded)}")
        if partitions is not None:
            df = df.filter(_partition_filter(table, partitions))
        return df.selectExpr(*table.columns)

    def _read_written(self, table: Table, folders: list[str]) -> DataFrame:
        root = f"{self.folder}/{table.name}"
        paths = [f"{root}/{folder}" for folder in folders]
        if not table.partition_by:
            return self.spark.read.schema(to_ddl(table.columns)).parquet(*paths)
        columns = {table.partition_by: TEXT, **table.columns, "load_id": TEXT}
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", root)
        return reader.parquet(*paths).selectExpr(*table.columns)


def _with_partition(rows: DataFrame, table: Table) -> DataFrame:
    if not table.partition_value:
        return rows
    return extend(rows, **{table.partition_by: table.partition_value})


def _partition_name_expr(table: Table) -> str:
    return f"coalesce(string({table.partition_by}), '{_NULL_PARTITION}')"


def _partition_filter(table: Table, partitions: Collection[str]) -> str:
    literals = ", ".join(map(repr, partitions))
    return f"{_partition_name_expr(table)} IN ({literals})" if partitions else "false"


def _get_load_folders(
    table: Table, load: Load, partitions: Collection[str] | None
) -> list[str]:
    """Return the active folders of a written load, relative to the table's folder."""
    if not table.partition_by:
        return [f"load_id={load.id}"]
    if not load.partitions:
        raise ValueError(
            f"{table.name} was written in an earlier layout, and must be rebuilt"
        )
    active = set(load.partitions).difference(load.superseded)
    selected = active if partitions is None else active.intersection(partitions)
    return [
        f"{table.partition_by}={name}/load_id={load.id}" for name in sorted(selected)
    ]


def _exclude_partitions(
    loads: Sequence[Load], partitions: Collection[str]
) -> Iterator[Load]:
    """Yield the loads with ``partitions`` marked as superseded, dropping fully superseded ones."""
    for load in loads:
        superseded = {*load.superseded, *partitions}
        if load.id:
            superseded.intersection_update(load.partitions)
        if not load.partitions or len(superseded) < len(load.partitions):
            yield dataclasses.replace(load, superseded=sorted(superseded))


def _apply_write_layout(rows: DataFrame, table: Table, last_key: int) -> DataFrame:
    """Rebalance by partition, then sort and assign surrogate keys, as the table requires."""
    sort_cols = table.sort_by or table.natural_key
    if table.partition_by:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rows = _with_partition(rows, table).hint("rebalance", table.partition_by)
        sort_cols = list(dict.fromkeys([table.partition_by, *sort_cols]))
    return (
        with_surrogate_keys(rows, table.key, sort_cols, last_key) if table.key else rows
    )
