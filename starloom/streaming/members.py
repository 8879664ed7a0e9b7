"""Streams that keep customers and products up to date from staged online rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.core.customers import RECENCY_COLUMNS, TRACKED_ATTRIBUTES, customer_states
from starloom.functions.sql import extend, project, struct
from starloom.functions.text import tidy_columns
from starloom.model.streams import (
    CURRENT_PRODUCTS,
    CUSTOMER_HISTORY,
    LAST_SALE_COLUMNS,
    PRICE_COLUMNS,
    PRODUCT_TEXT_COLUMNS,
)
from starloom.operators.dedupe import last_per_key
from starloom.operators.history import upsert, versions_from_states
from starloom.operators.joins import union
from starloom.plans.writes import get_affected_buckets, write_changes
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import start_stream

_RECENCY_TO_LAST_SALE = dict(zip(RECENCY_COLUMNS, LAST_SALE_COLUMNS, strict=True))


def stream_products(
    warehouse: Warehouse, online: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each product's latest attributes and prices, even if sales arrive out of order."""
    return start_stream(
        warehouse, "stream_product_upsert", online, _upsert_products, every
    )


def _upsert_products(batch_warehouse: Warehouse, online: DataFrame) -> int:
    product_sales = online.filter("product_description IS NOT NULL").withColumnsRenamed(
        _RECENCY_TO_LAST_SALE
    )
    states = project(
        product_sales,
        *LAST_SALE_COLUMNS,
        *PRICE_COLUMNS,
        **tidy_columns(*PRODUCT_TEXT_COLUMNS),
    )
    key = CURRENT_PRODUCTS.natural_key
    is_newer = f"{struct(f'incoming.{name}' for name in LAST_SALE_COLUMNS)} > {struct(LAST_SALE_COLUMNS)}"
    buckets = get_affected_buckets(batch_warehouse, CURRENT_PRODUCTS, states)
    existing = batch_warehouse.read_partitions(CURRENT_PRODUCTS, buckets)
    changes = upsert(
        existing, last_per_key(states, key, list(LAST_SALE_COLUMNS)), key, is_newer
    )
    counts = write_changes(
        batch_warehouse, CURRENT_PRODUCTS, changes, buckets=buckets
    ).counts
    return counts["added"] + counts["changed"]


def stream_customers(
    warehouse: Warehouse, online: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain SCD2 customer history by load date. Load dates must arrive complete and in order."""
    return start_stream(
        warehouse, "stream_customer_history", online, _extend_history, every
    )


def _extend_history(batch_warehouse: Warehouse, online: DataFrame) -> int:
    """Apply the batch's states to the open customer versions. A batch may span many load dates."""
    states = customer_states(online, start_dt="CAST(ta_insert_dt AS DATE)")
    states = states.withColumnsRenamed(_RECENCY_TO_LAST_SALE)
    buckets = get_affected_buckets(batch_warehouse, CUSTOMER_HISTORY, states)
    existing = batch_warehouse.read_partitions(CUSTOMER_HISTORY, buckets)
    existing_states = project(existing, *states.columns, was_open="true")
    daily_states = last_per_key(
        union([existing_states, states]),
        ["customer_label", "start_dt"],
        list(LAST_SALE_COLUMNS),
    )

    versions = versions_from_states(
        _drop_late_states(daily_states), ["customer_label"], TRACKED_ATTRIBUTES
    )
    commit = batch_warehouse.write(
        CUSTOMER_HISTORY,
        versions,
        replace_partitions=buckets,
        count={"new": "was_open IS NULL"},
    )
    return commit.counts["new"]


def _drop_late_states(daily_states: DataFrame) -> DataFrame:
    """Drop states whose sale is older than one from an earlier load date for the same customer.

    Each remaining state records the customer's latest sale as a high-water mark for the next batch.
    """
    sale_recency = struct(LAST_SALE_COLUMNS)
    with_max_recency = extend(
        daily_states,
        so_far=f"max({sale_recency}) OVER (PARTITION BY customer_label ORDER BY start_dt)",
        latest=f"max({sale_recency}) OVER (PARTITION BY customer_label)",
    )
    in_order_states = with_max_recency.filter(f"{sale_recency} = so_far")
    return extend(
        in_order_states, **{name: f"latest.{name}" for name in LAST_SALE_COLUMNS}
    )
