"""Replay stored rows through a stream in date order to simulate their arrival.

The rows are written in batches of whole days. The stream stops after each batch and resumes from
its checkpoint, as it would under a scheduler.
"""

from collections.abc import Callable, Iterator
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.sql import day_literal
from starloom.sources.deliveries import write_deliveries
from starloom.sources.scratch import temporary_folder

NUM_REPLAY_BATCHES = 2


def replay_deliveries(
    archive_df: DataFrame,
    start_query: Callable[[str], StreamingQuery],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay archived feed rows as extract files; ``start_query`` streams from their folder."""
    with temporary_folder(archive_df.sparkSession, "inbox") as inbox:
        for batch_df in _split_into_batches(archive_df, "delivery_dt", num_batches):
            write_deliveries(batch_df, inbox)
            start_query(inbox).awaitTermination()


def replay_loads(
    df: DataFrame,
    timestamp_column: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay a table's rows by the date of ``timestamp_column``; ``start_query`` streams them."""
    spark = df.sparkSession
    with temporary_folder(spark, "inbox") as inbox:
        for batch_df in _split_into_batches(
            df, f"CAST({timestamp_column} AS DATE)", num_batches
        ):
            batch_df.write.mode("append").parquet(inbox)
            start_query(
                spark.readStream.schema(df.schema).parquet(inbox)
            ).awaitTermination()


def _split_into_batches(
    df: DataFrame, date_expr: str, num_batches: int
) -> Iterator[DataFrame]:
    dates = sorted(value for (value,) in df.selectExpr(date_expr).distinct().collect())
    for batch_dates in batched(dates, ceil(len(dates) / num_batches) or 1):
        yield df.filter(
            f"{date_expr} BETWEEN {day_literal(batch_dates[0])} AND {day_literal(batch_dates[-1])}"
        )
