"""Orchestrate the load of a warehouse layer."""

from dataclasses import dataclass, replace
from itertools import groupby

from starloom.model.table import Table
from starloom.plans.adoption import adopt_attached_tables
from starloom.plans.defaults import load_default_members
from starloom.plans.steps import LoadResult, Step
from starloom.plans.threads import run_concurrently
from starloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Plan:
    """Load steps, listed in dependency order and run under the name ``job``."""

    job: str
    steps: list[Step]

    @property
    def tables(self) -> list[Table]:
        """The tables that the plan loads, in dependency order."""
        return [step.table for step in self.steps]

    def step_for(self, table: Table) -> Step:
        """Return the step that loads ``table``. Running it directly adds no default member."""
        return self.steps[self.tables.index(table)]

    def needed_for(self, *tables: Table) -> "Plan":
        """Return a plan that loads only ``tables`` and their upstream dependencies."""
        required_tables = set(tables)
        for step in reversed(self.steps):
            if step.table in required_tables:
                required_tables.update(step.inputs)
        return Plan(
            self.job, [step for step in self.steps if step.table in required_tables]
        )

    def without(self, *tables: Table) -> "Plan":
        """Return a plan that skips ``tables``."""
        return Plan(self.job, [step for step in self.steps if step.table not in tables])

    def verifying_links(self) -> "Plan":
        """Return a plan that checks referential integrity for every table with foreign keys."""
        steps = [
            replace(step, verify_links=bool(step.table.links)) for step in self.steps
        ]
        return Plan(self.job, steps)

    def phases(self) -> list[list[Table]]:
        """Group the tables by dependency depth. Tables in the same phase can load concurrently."""
        depth: dict[Table, int] = {}
        for step in self.steps:
            depth[step.table] = 1 + max(depth.get(source, 0) for source in step.inputs)
        return [
            list(phase) for _, phase in groupby(sorted(depth, key=depth.get), depth.get)
        ]

    def run(self, warehouse: Warehouse) -> dict[Table, LoadResult]:
        """Insert missing default members, adopt attached rows, and run the phases in order.

        All steps read the same source snapshot, so a sale staged by a concurrent stream cannot load
        before the members it references. Errors are logged and abort the run. Completed steps stay
        committed, so rerunning the plan finishes the load.
        """

        def load_table(table: Table) -> LoadResult:
            return self.step_for(table).run(warehouse)

        warehouse.log.info(self.job, "started")
        sources = {source for step in self.steps for source in step.inputs} - set(
            self.tables
        )
        results = {}
        with warehouse.log.errors_of(self.job), warehouse.holding(sources):
            if tables := [
                table for table in self.tables if table.default_member is not None
            ]:
                load_default_members(warehouse, tables)
            adopt_attached_tables(warehouse, self.tables)
            for phase in self.phases():
                results.update(
                    zip(
                        phase,
                        run_concurrently(warehouse.spark, load_table, phase),
                        strict=True,
                    )
                )
        warehouse.log.info(self.job, "finished")
        return results
