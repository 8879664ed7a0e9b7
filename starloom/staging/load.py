"""Load extract files into staging.

Each feed's files are parsed once, regardless of the number of deliveries. One pass over the rows
validates the deliveries, and a second loads all valid ones in a single commit.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.functions.parsing import is_missing_key
from starloom.functions.sql import extend
from starloom.model.feeds import FEEDS, Feed
from starloom.plans.audits import require_unique_keys
from starloom.plans.threads import run_concurrently
from starloom.sources.commits import Commit
from starloom.sources.deliveries import parsed_once, read_deliveries
from starloom.sources.run_log import LogEntry
from starloom.sources.warehouse import Warehouse
from starloom.staging.rows import (
    count_rows_per_delivery,
    get_sales_to_stage,
    cast_to_staging_schema,
    with_rejection_reason,
)

JOB_PREFIX = "stage_"

# The files, folders or globs to load for each feed.
FeedFiles = Mapping[Feed, str | Sequence[str]]


@dataclass(frozen=True)
class Delivery:
    """The load result for one feed and delivery date. ``error`` holds any rejection reason."""

    feed: Feed
    day: date
    rows_read: int
    keyless_rows: int
    error: str | None
    rows_loaded: int = 0

    def log_entry(self) -> LogEntry:
        """Build the run log entry that records this delivery's outcome."""
        job = JOB_PREFIX + self.feed.name
        if self.error:
            return LogEntry(job, "error", 0, f"refused: {self.error}", self.day)
        message = f"read={self.rows_read}, keyless={self.keyless_rows}, loaded={self.rows_loaded}"
        return LogEntry(job, "loaded", self.rows_loaded, message, self.day)


def stage_files(
    warehouse: Warehouse, files: FeedFiles, full: bool = False
) -> list[Delivery]:
    """Stage the deliveries in ``files`` and return their results in load order.

    Rows with a missing key are dropped. A delivery with an unparseable field or a malformed record
    is rejected entirely, without blocking the others. Only unstaged sales are appended, so
    reloading a file is idempotent. A ``full`` load overwrites the table instead, even with no
    rows, unless there are deliveries and all of them are rejected.
    """
    deliveries: list[Delivery] = []

    def stage(feed: Feed) -> None:
        deliveries.extend(_stage_feed(warehouse, feed, files[feed], full))

    try:
        run_concurrently(warehouse.spark, stage, files)
    finally:
        deliveries.sort(key=lambda delivery: (delivery.day, FEEDS.index(delivery.feed)))
        warehouse.log.append(delivery.log_entry() for delivery in deliveries)
    return deliveries


def stage_rows(
    warehouse: Warehouse, feed: Feed, typed_df: DataFrame, full: bool = False
) -> Commit:
    """Deduplicate ``typed_df`` and append its unstaged sales, or overwrite staging if ``full``."""
    table = feed.staged
    sales_df = get_sales_to_stage(
        typed_df, None if full else warehouse.read(table), feed
    )
    return warehouse.write(
        table,
        extend(sales_df, **feed.constants, ta_insert_dt=warehouse.stamp),
        replace=full,
        audits=[partial(require_unique_keys, table)] if feed.one_row_per_key else [],
    )


def _stage_feed(
    warehouse: Warehouse, feed: Feed, paths: str | Sequence[str], full: bool
) -> list[Delivery]:
    job = JOB_PREFIX + feed.name
    with warehouse.log.errors_of(job):
        warehouse.log.info(job, f"started: files={paths}, full={full}")
        with parsed_once(read_deliveries(warehouse.spark, feed, paths)) as raw_df:
            deliveries = _validate_deliveries(raw_df, feed)
            rejected_dates = [delivery.day for delivery in deliveries if delivery.error]
            if rejected_dates and len(rejected_dates) == len(deliveries):
                return deliveries
            accepted_df = raw_df.filter(~col("delivery_dt").isin(rejected_dates))
            sales_df = cast_to_staging_schema(
                accepted_df.filter(f"NOT ({is_missing_key(feed)})"), feed
            )
            commit = stage_rows(warehouse, feed, sales_df, full)
        if full:
            warehouse.log.info(job, "emptied: earlier staged rows are replaced")
        if not deliveries:
            warehouse.log.loaded(job, 0, "the files hold no rows")
        loaded_counts = count_rows_per_delivery(
            warehouse.read(feed.staged, after=commit.version - 1)
        )
    return [
        replace(delivery, rows_loaded=loaded_counts[delivery.day])
        for delivery in deliveries
    ]


def _validate_deliveries(raw_df: DataFrame, feed: Feed) -> list[Delivery]:
    """Validate each delivery. Collects at most one count per delivery, reason and field."""
    reason_counts_df = (
        with_rejection_reason(raw_df, feed)
        .groupBy("delivery_dt", "reason", "field_name")
        .count()
    )
    counts_by_day: dict[date, dict[str, int]] = defaultdict(dict)
    for day, reason, field_name, row_count in reason_counts_df.collect():
        counts_by_day[day][
            " ".join(filter(None, [reason, field_name])) or "readable"
        ] = row_count

    deliveries = []
    for day, counts in counts_by_day.items():
        failures = sorted(counts.keys() - {"readable", "keyless"})
        error = (
            ", ".join(f"{failure} ({counts[failure]})" for failure in failures) or None
        )
        deliveries.append(
            Delivery(feed, day, sum(counts.values()), counts.get("keyless", 0), error)
        )
    return deliveries
