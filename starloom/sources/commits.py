"""Commit log: versioned metadata files that list the loads in each table."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from starloom.model.table import Table
from starloom.sources.files import Folder


@dataclass(frozen=True)
class Load:
    """A batch of rows added to a table.

    Attributes:
        version: The commit version that added the rows.
        id: The ``load_id`` the warehouse wrote the rows under; None for attached rows.
        path: The external location of attached rows.
        condition: The filter that selects the attached rows at ``path``.
        partitions: The partitions this load wrote to.
        superseded: The partitions that later loads have overwritten.
    """

    version: int
    id: str | None = None
    path: str | None = None
    condition: str | None = None
    partitions: Sequence[str] = ()
    superseded: Sequence[str] = ()


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table's state after a change.

    Attributes:
        version: The number of commits so far.
        loads: The loads visible to readers.
        replaced_at: The version of the last full overwrite, or 0.
        last_key: The surrogate key high-water mark; None if unknown because of attached rows.
        progress: The incremental read position for each source.
        counts: Write metrics; ``rows`` is the number of rows written.
    """

    version: int = 0
    loads: tuple[Load, ...] = ()
    replaced_at: int = 0
    last_key: int | None = 0
    progress: dict[str, int] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)

    def loads_after(self, version: int) -> list[Load]:
        """Return the visible loads that were added after ``version``."""
        return [load for load in self.loads if load.version > version]


class CommitLog:
    """Reads and publishes commits for all tables in a warehouse folder."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._seen: dict[Table, Commit] = {}

    def latest(self, table: Table) -> Commit:
        """Return the table's latest commit, using exponential search over version numbers."""
        cached_commit = self._seen.get(table, Commit())
        version, step = cached_commit.version, 1
        while step:
            if self._folder.exists(_commit_path(table, version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > cached_commit.version:
            fields = json.loads(self._folder.read(_commit_path(table, version)))
            loads = tuple(Load(**load) for load in fields.pop("loads"))
            cached_commit = self._seen[table] = Commit(loads=loads, **fields)
        return cached_commit

    def publish(self, table: Table, commit: Commit) -> None:
        """Make a commit visible to readers. Fails if another run already published that version."""
        self._folder.create(
            _commit_path(table, commit.version), json.dumps(asdict(commit))
        )
        self._seen[table] = commit


def _commit_path(table: Table, version: int) -> str:
    return f"{table.name}/_commits/{version:06d}.json"
