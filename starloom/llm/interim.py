"""Checkpoint the intermediate results of multi-step operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import extend
from starloom.llm.corpus import get_shuffle_partitions
from starloom.sources.scratch import CheckpointFn, checkpoint, working_tables

# Shuffle partitions are sized for the full corpus. Intermediate results are much smaller, so
# writing one file per shuffle partition would produce many small files.
_PARTITIONS_PER_FILE = 8


class Materializer:
    """Writes DataFrames to shared scratch storage and reads them back to avoid recomputation."""

    def __init__(self, checkpoint_fn: CheckpointFn):
        self._save = checkpoint_fn

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the rows until the operator finishes."""
        return self._save(_repartition_for_write(rows))

    def numbered(self, rows: DataFrame, id_col: str) -> DataFrame:
        """Checkpoint the rows with unique ids, assigned last so that retries can't change them."""
        return self._save(
            extend(
                _repartition_for_write(rows),
                **{id_col: "monotonically_increasing_id()"}
            )
        )

    def result(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the rows for as long as they remain in use."""
        return checkpoint(_repartition_for_write(rows))


@contextmanager
def interim_results(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a ``Materializer`` with scratch storage scoped to one operator run."""
    with working_tables(spark, purpose) as checkpoint_fn:
        yield Materializer(checkpoint_fn)


def _repartition_for_write(rows: DataFrame) -> DataFrame:
    return rows.repartition(ceil(get_shuffle_partitions(rows) / _PARTITIONS_PER_FILE))
