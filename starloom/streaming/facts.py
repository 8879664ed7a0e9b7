"""A stream that publishes core sales to the sales fact table as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.warehouse import Warehouse
from starloom.star.publishing import PUBLISH_SALES, prepare_dimensions
from starloom.streaming.batches import start_stream


def stream_sales_fact(
    warehouse: Warehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each streamed core sale to its monthly partition, using the current dimension keys.

    Sales already in the fact table are skipped, so the stream can take over from batch loads.
    """
    prepare_dimensions(warehouse)
    return start_stream(warehouse, "stream_fact_sales", sales, _append_facts, every)


def _append_facts(batch_warehouse: Warehouse, sales: DataFrame) -> int:
    return PUBLISH_SALES.append(batch_warehouse, sales).added
