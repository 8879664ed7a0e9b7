"""Test replaying archived feeds."""

from unittest.mock import patch

from starloom.model.feeds import ONLINE
from starloom.sources.deliveries import (
    MALFORMED_COLUMN,
    read_deliveries,
    write_deliveries,
)
from starloom.sources.exports import read_export
from starloom.staging.replay import redelivered
from tests.support import count_row_occurrences, configured

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_replay_avoids_sort_and_preserves_caller_session_conf(spark, data_dirs):
    archived_df = read_export(spark, data_dirs["awkward"], ONLINE.archive)
    column_exprs = [
        *(f"nullif({header}, '')" for header in ONLINE.headers),
        "delivery_dt",
    ]
    with (
        configured(spark, {MAX_PARTITION_BYTES_KEY: "4m"}),
        patch(
            "starloom.staging.replay.write_deliveries", wraps=write_deliveries
        ) as write_spy,
        redelivered(spark, data_dirs["awkward"], ONLINE) as feed_paths,
    ):
        replayed_df = read_deliveries(spark, ONLINE, feed_paths[ONLINE]).drop(
            MALFORMED_COLUMN
        )
        assert count_row_occurrences(
            replayed_df, *column_exprs
        ) == count_row_occurrences(archived_df, *column_exprs)
    writer_conf = write_spy.call_args.args[0].sparkSession.conf
    assert int(writer_conf.get(MAX_FILE_WRITERS_KEY)) >= len(
        count_row_occurrences(archived_df, "delivery_dt")
    )
    assert writer_conf.get(MAX_PARTITION_BYTES_KEY) == "4m"
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
