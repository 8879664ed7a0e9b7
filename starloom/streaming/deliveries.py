"""Streams that ingest extract files from a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.measures import build_rollup_aggregates, build_sales_aggregates
from starloom.functions.sql import exprs
from starloom.functions.text import tidy
from starloom.model.feeds import ONLINE, Feed
from starloom.model.streams import COUNTED_SALES_COLUMNS, COUNTED_SALES, DAILY_SALES
from starloom.operators.joins import union
from starloom.sources.deliveries import parsed_once, read_batch_deliveries, watch_files
from starloom.sources.warehouse import Warehouse
from starloom.staging.load import stage_rows
from starloom.staging.rows import accepted_rows, rejected_rows, get_unstaged_sales
from starloom.streaming.batches import start_stream

# A sale is late if it arrives more than this many days after its sale date.
LATE_AFTER_DAYS = 35


def stream_staging(
    warehouse: Warehouse, feed: Feed, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Stage new sales from the files in ``inbox``. Invalid rows are quarantined individually."""

    def load_batch(batch_warehouse: Warehouse, new_files: DataFrame) -> int:
        with parsed_once(
            read_batch_deliveries(batch_warehouse.spark, feed, new_files)
        ) as raw:
            batch_warehouse.write(feed.quarantine, rejected_rows(raw, feed))
            return stage_rows(batch_warehouse, feed, accepted_rows(raw, feed)).counts[
                "rows"
            ]

    files = watch_files(warehouse.spark, inbox)
    return start_stream(
        warehouse, f"stream_stage_{feed.name}", files, load_batch, every
    )


def stream_daily_totals(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Maintain online totals by sale date and country, counting each sale once."""
    files = watch_files(warehouse.spark, inbox)
    return start_stream(warehouse, "stream_daily_sales", files, _count_new_sales, every)


def _count_new_sales(batch_warehouse: Warehouse, new_files: DataFrame) -> int:
    with parsed_once(
        read_batch_deliveries(batch_warehouse.spark, ONLINE, new_files)
    ) as raw:
        sales = accepted_rows(raw, ONLINE).select(
            *ONLINE.columns_through(*COUNTED_SALES_COLUMNS), "delivery_dt"
        )
        new_sales = get_unstaged_sales(
            sales, batch_warehouse.read(COUNTED_SALES), ONLINE
        )
        commit = batch_warehouse.write(COUNTED_SALES, new_sales)
    dated_sales = batch_warehouse.read(COUNTED_SALES, after=commit.version - 1).filter(
        "full_date IS NOT NULL"
    )
    late_count_expr = f"count_if(datediff(delivery_dt, full_date) > {LATE_AFTER_DAYS})"
    batch_totals = dated_sales.groupBy(
        *exprs(sales_dt="full_date", country=tidy("region_country_name"))
    ).agg(
        *exprs(**build_sales_aggregates(cost="unit_cost"), late_count=late_count_expr)
    )
    grouped = union([batch_warehouse.read(DAILY_SALES), batch_totals]).groupBy(
        *DAILY_SALES.natural_key
    )
    totals = grouped.agg(
        *exprs(**build_rollup_aggregates(), late_count="sum(late_count)")
    )
    batch_warehouse.write(DAILY_SALES, totals, replace=True)
    return commit.counts["rows"]
