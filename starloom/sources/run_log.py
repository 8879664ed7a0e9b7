"""The run log: an append-only JSON Lines table stored alongside the other warehouse tables."""

import json
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from starloom.model.table import DATE, TEXT, TIMESTAMP, to_ddl
from starloom.sources.files import Folder
from starloom.sources.literals import empty_df

_TABLE = "run_log"
_COLUMNS = {
    "log_id": "bigint",
    "logged_at": TIMESTAMP,
    "run_at": TIMESTAMP,
    "job": TEXT,
    "status": TEXT,
    "rows_affected": "bigint",
    "message": TEXT,
    "delivery_dt": DATE,
}


@dataclass(frozen=True)
class LogEntry:
    """A single run log record.

    ``status`` is 'info', 'loaded' or 'error'. ``delivery_dt`` is set on the entry that records
    the outcome of loading a delivery.
    """

    job: str
    status: str
    rows_affected: int
    message: str
    delivery_dt: date | None = None


class RunLog:
    """Writes entries immediately and separately from table data, so they survive a failed load."""

    def __init__(self, spark: SparkSession, folder: Folder, run_at: datetime):
        self._spark = spark
        self._folder = folder
        self._run_at = run_at

    def append(self, entries: Iterable[LogEntry]) -> None:
        """Append entries in order."""
        first_id = time.time_ns()
        timestamps = {
            "logged_at": datetime.now(UTC).replace(tzinfo=None),
            "run_at": self._run_at,
        }
        lines = [
            json.dumps({"log_id": log_id, **timestamps, **asdict(entry)}, default=str)
            for log_id, entry in enumerate(entries, first_id)
        ]
        if lines:
            self._folder.create(
                f"{_TABLE}/{first_id}-{uuid4().hex[:8]}.json", "\n".join(lines)
            )

    def info(self, job: str, message: str) -> None:
        """Log an informational message with no rows affected."""
        self.append([LogEntry(job, "info", 0, message)])

    def loaded(self, job: str, row_count: int, message: str) -> None:
        """Log a completed step and the number of rows it wrote."""
        self.append([LogEntry(job, "loaded", row_count, message)])

    def error(self, job: str, message: str) -> None:
        """Log a failed step."""
        self.append([LogEntry(job, "error", 0, message)])

    @contextmanager
    def errors_of(self, job: str) -> Iterator[None]:
        """Log any exception raised in the block under ``job`` and re-raise it."""
        try:
            yield
        except Exception as exc:
            self.error(job, f"{type(exc).__name__}: {exc}")
            raise

    def exists(self) -> bool:
        """Return whether the log exists, meaning a job has run in this folder."""
        return self._folder.exists(_TABLE)

    def read(self) -> DataFrame:
        """Read the entries from all runs, newest first."""
        if not self.exists():
            return empty_df(self._spark, _COLUMNS)
        entries = self._spark.read.schema(to_ddl(_COLUMNS)).json(
            f"{self._folder.path}/{_TABLE}"
        )
        return entries.orderBy(desc("log_id"))
