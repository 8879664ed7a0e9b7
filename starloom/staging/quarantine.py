"""Quarantine invalid rows so that a few bad values don't block an entire delivery."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.functions.sql import exprs, extend
from starloom.model.feeds import Feed
from starloom.model.table import Table
from starloom.plans.threads import run_concurrently
from starloom.sources.deliveries import parsed_once
from starloom.sources.run_log import LogEntry
from starloom.sources.warehouse import Warehouse
from starloom.staging.rows import accepted_rows, rejected_rows, count_rows_per_delivery


def split_feed(warehouse: Warehouse, feed: Feed, raw_df: DataFrame) -> None:
    """Write invalid rows to the feed's quarantine table and typed valid rows to its accepted table.

    Each commit records a fingerprint of the name, delivery date and content of every file it
    processed. Reruns are therefore idempotent, but still pick up new files for the same date.
    Use ``stage_rows`` to stage the accepted rows.
    """
    job = f"quarantine_{feed.name}"
    transforms = {feed.accepted: accepted_rows, feed.quarantine: rejected_rows}
    tagged_df = extend(raw_df, file="xxhash64(input_file_name(), delivery_dt)")
    with warehouse.log.errors_of(job), parsed_once(tagged_df) as parsed_df:
        file_ids = _compute_file_fingerprints(parsed_df, feed)

        def append_new_files(table: Table) -> Counter:
            new_fingerprints = file_ids.keys() - warehouse.latest(table).progress.keys()
            new_df = parsed_df.filter(
                col("file").isin([file_ids[key] for key in new_fingerprints])
            )
            progress = dict.fromkeys(new_fingerprints, 1)
            commit = warehouse.write(
                table, transforms[table](new_df, feed), progress=progress
            )
            return count_rows_per_delivery(
                warehouse.read(table, after=commit.version - 1)
            )

        accepted, rejected = run_concurrently(
            warehouse.spark, append_new_files, transforms
        )
    warehouse.log.append(
        LogEntry(
            job,
            "loaded",
            row_count,
            f"accepted={accepted[day]}, rejected={rejected[day]}",
            day,
        )
        for day, row_count in sorted((accepted + rejected).items())
    )


def _compute_file_fingerprints(df: DataFrame, feed: Feed) -> dict[str, int]:
    """Map each file's fingerprint (ID and content) to its ``file`` ID. Collects one row per file."""
    checksum_expr = f"sum(hash(to_json(array({', '.join(feed.headers)}))))"
    fingerprints_df = df.groupBy("file").agg(
        *exprs(f"hex(xxhash64(file, count(*), {checksum_expr}))")
    )
    return {
        f"file {fingerprint}": file_id
        for file_id, fingerprint in fingerprints_df.collect()
    }
