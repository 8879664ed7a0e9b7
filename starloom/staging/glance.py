"""Previews of raw deliveries, staged sales and load outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from starloom.functions.sql import project
from starloom.model.feeds import ONLINE, RESELLER, Feed
from starloom.staging.load import JOB_PREFIX

# Each feed's source fields for order number, sale date and amount.
_PREVIEW_FIELDS = {
    RESELLER: ("sales_order_number", "sales_order_date", "total_sales"),
    ONLINE: ("salesordernumber", "fulldatelabel", "salesamount"),
}


def preview(raw_df: DataFrame, feed: Feed, rows: int = 10) -> DataFrame:
    """Return the unparsed order number, date and amount for up to ``rows`` rows of the feed."""
    order_col, date_col, amount_col = _PREVIEW_FIELDS[feed]
    preview_df = project(
        raw_df, order_number=order_col, sale_date=date_col, amount=amount_col
    ).limit(rows)
    return _number_preview_rows(preview_df, feed, "order_number, sale_date, amount")


def latest_sales(staged_df: DataFrame, feed: Feed, rows: int = 10) -> DataFrame:
    """Return the most recent sales in the feed's staging table, with null dates last."""
    order_col, date_col, amount_col = (
        feed.field(header).name for header in _PREVIEW_FIELDS[feed]
    )
    sales_df = project(
        staged_df, sale_dt=date_col, order_number=order_col, amount=amount_col
    )
    sorted_df = sales_df.orderBy(
        desc_nulls_last("sale_dt"),
        asc_nulls_last("order_number"),
        asc_nulls_last("amount"),
    )
    order_by = "sale_dt DESC NULLS LAST, order_number NULLS LAST, amount NULLS LAST"
    return _number_preview_rows(sorted_df.limit(rows), feed, order_by)


def delivery_outcomes(log_df: DataFrame) -> DataFrame:
    """Return the final log entry of each staged or rejected delivery, ranked newest first."""
    outcomes_df = log_df.filter(
        f"startswith(job, '{JOB_PREFIX}') AND delivery_dt IS NOT NULL"
    )
    return project(
        outcomes_df,
        f"substring(job, {len(JOB_PREFIX) + 1}) AS feed",
        "delivery_dt",
        "status",
        "rows_affected",
        recency="row_number() OVER (ORDER BY log_id DESC)",
        log_message="message",
    )


def _number_preview_rows(preview_df: DataFrame, feed: Feed, order_by: str) -> DataFrame:
    row_no = f"row_number() OVER (ORDER BY {order_by})"
    return preview_df.selectExpr(f"'{feed.name}' AS feed", f"{row_no} AS row_no", "*")
