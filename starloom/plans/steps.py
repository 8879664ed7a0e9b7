"""Load strategies that write rows to a table.

A step pairs a target table with a pure function that derives its rows from other tables. It adds
what all loads share: audit timestamps, one atomic write and a log entry. The write also records
the input versions processed, so the next run reads incrementally and any step is safe to rerun.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import KW_ONLY, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from starloom.functions.sql import OPEN_END_DATE, day_literal, extend
from starloom.model.star import core_id
from starloom.model.table import Table
from starloom.operators.history import Changes, TrackedColumns, apply_snapshot, upsert
from starloom.operators.joins import not_among, union, unseen
from starloom.operators.sieve import get_candidate_keys
from starloom.plans.adoption import IS_ADOPTED, has_adopted_members
from starloom.plans.audits import (
    require_resolved_links,
    require_stable_core_ids,
    require_unique_keys,
)
from starloom.plans.writes import prepare_new_rows, get_affected_buckets, write_changes
from starloom.sources.warehouse import Audit, Warehouse


class StepInput(NamedTuple):
    """The data to load in one run of a step.

    Attributes:
        rows: The output of the step's ``build`` function.
        unread: The unprocessed rows of the ``new`` inputs from which ``rows`` was derived.
        progress: The last version read from each input, keyed by table name.
    """

    rows: DataFrame
    unread: list[DataFrame]
    progress: Mapping[str, int]


class LoadResult(NamedTuple):
    """The number of rows that a step inserted and updated."""

    added: int = 0
    changed: int = 0
    message: str = "no new source rows"


@dataclass(frozen=True)
class Step(ABC):
    """Base class for a step that loads one table.

    Attributes:
        table: The target table.
        build: Derives the incoming rows. Receives the ``new`` inputs, then the ``whole`` inputs.
        new: Inputs that are read incrementally.
        whole: Inputs that are read in full.
        verify_links: Whether to validate the foreign keys of the written rows before the commit.
    """

    table: Table
    build: Callable[..., DataFrame]
    _: KW_ONLY
    new: tuple[Table, ...] = ()
    whole: tuple[Table, ...] = ()
    verify_links: bool = False

    @property
    def inputs(self) -> tuple[Table, ...]:
        """All the tables that the step reads."""
        return self.new + self.whole

    def run(self, warehouse: Warehouse) -> LoadResult:
        """Load the table and log the affected row count, or the error on failure."""
        job_name = f"load_{self.table.name}"
        with warehouse.log.errors_of(job_name):
            result = LoadResult()
            if self._is_due(warehouse):
                result = self._load(warehouse, self._incoming(warehouse))
        warehouse.log.loaded(job_name, result.added + result.changed, result.message)
        return result

    def _read_up_to(self, warehouse: Warehouse, source: Table) -> int:
        return warehouse.latest(self.table).progress.get(source.name, 0)

    def _is_due(self, warehouse: Warehouse) -> bool:
        return any(
            warehouse.latest(source).loads_after(self._read_up_to(warehouse, source))
            for source in self.new or self.whole
        )

    def _incoming(self, warehouse: Warehouse) -> StepInput:
        progress = {
            source.name: warehouse.latest(source).version for source in self.inputs
        }
        unread_dfs = [
            warehouse.read(source, after=self._read_up_to(warehouse, source))
            for source in self.new
        ]
        prepared_dfs = self._prepared(warehouse, *unread_dfs)
        return StepInput(
            self.build(*prepared_dfs, *map(warehouse.read, self.whole)),
            unread_dfs,
            progress,
        )

    def _prepared(
        self, warehouse: Warehouse, *unread_dfs: DataFrame
    ) -> tuple[DataFrame, ...]:
        """Preprocess the unread rows for ``build``. Runs before the ``whole`` inputs are read."""
        return unread_dfs

    def _write(
        self, warehouse: Warehouse, step_input: StepInput, changes: Changes, **options
    ) -> Mapping[str, int]:
        options |= {"progress": step_input.progress, "audits": self._audits(warehouse)}
        return write_changes(warehouse, self.table, changes, **options).counts

    def _audits(self, warehouse: Warehouse) -> list[Audit]:
        return (
            [partial(require_resolved_links, warehouse, self.table)]
            if self.verify_links
            else []
        )

    @abstractmethod
    def _load(self, warehouse: Warehouse, step_input: StepInput) -> LoadResult:
        """Write the incoming rows."""


@dataclass(frozen=True, kw_only=True)
class Insert(Step):
    """Append rows whose natural key is not yet in the table, leaving existing rows unchanged.

    The exception is a member adopted from an attached dimension, which takes its first staged
    attributes. If the rows have a boolean ``conflicting`` column, the log counts flagged new keys.

    Attributes:
        verify_unique: Whether to check that the written keys are unique before the commit.
    """

    verify_unique: bool = False

    def _load(self, warehouse: Warehouse, step_input: StepInput) -> LoadResult:
        table, incoming_df = self.table, step_input.rows
        if has_adopted_members(warehouse, table):
            changes = upsert(
                warehouse.read(table), incoming_df, table.natural_key, when=IS_ADOPTED
            )
            return _to_merge_result(self._write(warehouse, step_input, changes))

        existing_keys_df = get_candidate_keys(
            warehouse.read(table), incoming_df, table.natural_key, step_input.unread
        )
        anti_join = not_among if self._keys_may_repeat(warehouse) else unseen
        audits = self._audits(warehouse)
        if self.verify_unique:
            audits.append(
                lambda written_df: require_unique_keys(
                    table, written_df, existing_keys_df
                )
            )
        to_insert = step_input._replace(
            rows=anti_join(incoming_df, existing_keys_df, table.natural_key)
        )
        return self._insert(warehouse, to_insert, audits)

    def _insert(
        self, warehouse: Warehouse, step_input: StepInput, audits: list[Audit]
    ) -> LoadResult:
        """Append rows whose keys are known to be absent from the table."""
        table, incoming_df = self.table, step_input.rows
        counts = warehouse.write(
            table,
            prepare_new_rows(warehouse, table, incoming_df),
            count=(
                {"conflicts": "conflicting"}
                if "conflicting" in incoming_df.columns
                else None
            ),
            progress=step_input.progress,
            audits=audits,
        ).counts
        message = f"inserted={counts['rows']}"
        if "conflicts" in counts:
            message += f", keys with conflicting values={counts['conflicts']}"
        return LoadResult(counts["rows"], 0, message)

    def _keys_may_repeat(self, warehouse: Warehouse) -> bool:
        """Return whether any keys come from attached rows, which no step has deduplicated."""
        return any(
            load.path
            for table in (self.table, *self.new)
            if table.natural_key == self.table.natural_key
            for load in warehouse.latest(table).loads
        )


@dataclass(frozen=True, kw_only=True)
class Merge(Step):
    """Upsert dimension members on the natural key (SCD Type 1).

    The merge always runs, so ``update_dt`` records when a member was last confirmed. Existing keys
    and core IDs never change, and a merge that conflicts with an existing core ID is rejected.
    """

    def _is_due(self, warehouse: Warehouse) -> bool:
        return True

    def _load(self, warehouse: Warehouse, step_input: StepInput) -> LoadResult:
        table = self.table
        existing_df = warehouse.read(self.table)
        is_attached = any(load.path for load in warehouse.latest(table).loads)
        if is_attached or (warehouse.last_key(table) and super()._is_due(warehouse)):
            require_stable_core_ids(table, existing_df, step_input.rows)
        changes = upsert(
            existing_df, step_input.rows, table.natural_key, keep=[core_id(table)]
        )
        return _to_merge_result(self._write(warehouse, step_input, changes))


def _to_merge_result(counts: Mapping[str, int]) -> LoadResult:
    inserted = counts["added"]
    updated = counts["changed"]
    return LoadResult(inserted, updated, f"inserted={inserted}, updated={updated}")


@dataclass(frozen=True, kw_only=True)
class MergeScd2(Step):
    """Close versions that differ from the incoming rows and insert new versions (SCD Type 2).

    Incoming rows without a validity interval take effect on the run date. Only active versions in
    the affected buckets are read and rewritten. See ``apply_snapshot`` for the attributes.
    """

    tracked: TrackedColumns
    closes_days_before: int = 1
    exempt: str = "false"

    def _load(self, warehouse: Warehouse, step_input: StepInput) -> LoadResult:
        incoming_df = step_input.rows
        if "start_dt" not in incoming_df.columns:
            incoming_df = extend(
                incoming_df,
                start_dt=day_literal(warehouse.run_at.date()),
                end_dt=OPEN_END_DATE,
            )
        buckets = get_affected_buckets(warehouse, self.table, incoming_df)
        changes = apply_snapshot(
            warehouse.read_partitions(self.table, buckets),
            incoming_df,
            self.table.natural_key,
            self.tracked,
            self.closes_days_before,
            self.exempt,
        )
        counts = self._write(
            warehouse,
            step_input,
            changes,
            buckets=buckets,
            count={"reopened": "reopened"},
        )
        inserted = counts["added"]
        closed = counts["changed"]
        reopened = counts["reopened"]
        message = f"new={inserted - reopened}, closed={closed}, reopened={reopened}"
        return LoadResult(inserted, closed, message)


@dataclass(frozen=True, kw_only=True)
class IncrementalAggregate(Step):
    """Incrementally maintain an aggregate of one ``new`` table to avoid rescanning it.

    The aggregate is rebuilt when the source table is replaced. Otherwise, if it is bucketed,
    only the buckets affected by the incoming rows are rewritten.

    Attributes:
        reduce: Aggregates the union of the incoming rows and its own previous result.
    """

    reduce: Callable[[DataFrame], DataFrame]

    def _load(self, warehouse: Warehouse, step_input: StepInput) -> LoadResult:
        (source,), table, incoming_df = self.new, self.table, step_input.rows
        write = partial(warehouse.write, table, progress=step_input.progress)
        if warehouse.latest(source).replaced_at > self._read_up_to(warehouse, source):
            commit = write(self.reduce(incoming_df), replace=True)
        elif table.partition_by:
            buckets = get_affected_buckets(warehouse, table, incoming_df)
            existing_df = warehouse.read_partitions(table, buckets)
            commit = write(
                self.reduce(union([incoming_df, existing_df])),
                replace_partitions=buckets,
            )
        else:
            commit = write(
                self.reduce(union([incoming_df, warehouse.read(table)])), replace=True
            )
        return LoadResult(
            commit.counts["rows"], 0, f"summarised in {commit.counts['rows']} rows"
        )
