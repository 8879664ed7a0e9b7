"""Run a load on each micro-batch, with exactly-once writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.model.table import Table
from starloom.sources.commits import Commit
from starloom.sources.warehouse import Warehouse

# Loads one batch into the warehouse and returns the number of rows affected.
BatchLoad = Callable[[Warehouse, DataFrame], int]


class BatchWarehouse(Warehouse):
    """A warehouse scoped to one micro-batch, which may write to each table once.

    The batch id is committed with the rows, making writes idempotent. When Spark replays a batch
    after a restart, writes that were already committed are skipped and the rest are applied.
    """

    def __init__(self, warehouse: Warehouse, stream_id: str, batch_id: int):
        super().__init__(warehouse.spark, warehouse.folder)
        self._source = f"stream {stream_id}"
        self._batch_id = batch_id

    def write(self, table: Table, rows: DataFrame, **options) -> Commit:
        """Write the rows unless this batch has already written to the table."""
        latest_commit = self.latest(table)
        if latest_commit.progress.get(self._source, -1) >= self._batch_id:
            return latest_commit
        return super().write(
            table, rows, **options | {"progress": {self._source: self._batch_id}}
        )


def start_stream(
    warehouse: Warehouse,
    job: str,
    source: DataFrame,
    load_batch: BatchLoad,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume ``job``, whose checkpoint is stored in the warehouse folder.

    ``every`` is the trigger interval, such as '1 minute'. If set, the query keeps running.
    Otherwise it processes the available data and stops.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids are scoped to the query id, which changes if the checkpoint is reset.
        stream_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_warehouse = BatchWarehouse(warehouse, stream_id, batch_id)
        with batch_warehouse.log.errors_of(job):
            affected_count = load_batch(batch_warehouse, batch_df)
        batch_warehouse.log.loaded(job, affected_count, f"batch {batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = source.writeStream.foreachBatch(run_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{warehouse.folder}/_streams/{job}"
    ).start()
