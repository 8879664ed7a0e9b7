"""Replay archived feeds to rebuild a warehouse or to test a load against real files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starloom.model.feeds import Feed
from starloom.plans.threads import run_concurrently
from starloom.sources.deliveries import write_deliveries
from starloom.sources.exports import read_export
from starloom.sources.scratch import temporary_folder
from starloom.staging.load import FeedFiles

# A task falls back to sorting by delivery only when it writes more delivery partitions than this.
_MAX_OPEN_FILES = 64


@contextmanager
def redelivered(
    spark: SparkSession, data_dir: str, *feeds: Feed, days: str = "true"
) -> Iterator[FeedFiles]:
    """Write the exported feeds to temporary extract files, which are deleted on exit.

    ``days`` is a predicate on ``delivery_dt`` that selects the deliveries for one run.
    """
    with temporary_folder(spark, "deliveries") as folder:
        files = {feed: f"{folder}/{feed.name}" for feed in feeds}
        session = _concurrent_writer_session(spark)

        def replay_feed(feed: Feed) -> None:
            write_deliveries(
                read_export(session, data_dir, feed.archive).filter(days), files[feed]
            )

        run_concurrently(spark, replay_feed, feeds)
        yield files


def _concurrent_writer_session(spark: SparkSession) -> SparkSession:
    """Clone the session with concurrent writers, so tasks keep a file open per output partition."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES)
    return session
