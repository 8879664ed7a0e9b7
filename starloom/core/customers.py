"""Derive current customer records and their version history from online sales."""

from pyspark.sql import DataFrame

from starloom.functions.sql import UNKNOWN_BUSINESS_KEY, UNKNOWN_DAY, extend, project
from starloom.functions.text import business_key, tidy
from starloom.model.core import CUSTOMER_ATTRIBUTES
from starloom.model.feeds import ONLINE
from starloom.model.table import DATE, TEXT
from starloom.operators.dedupe import last_per_key
from starloom.operators.history import versions_from_states

# Per-type defaults substituted for nulls when comparing customer states for change detection.
_NULL_DEFAULTS = {TEXT: "''", DATE: UNKNOWN_DAY, "decimal(18,2)": "0", "int": "-1"}
TRACKED_ATTRIBUTES = {
    name: _NULL_DEFAULTS[dtype] for name, dtype in CUSTOMER_ATTRIBUTES.items()
}

# Sort order for a customer's sales. The latest sale determines the customer's attributes.
RECENCY_COLUMNS = ("full_date", "online_sales_key")


def customer_states(online: DataFrame, **extra_columns: str) -> DataFrame:
    """Select the customer attributes, recency columns and ``extra_columns`` of each online sale.

    Income is rounded to the stored scale (cents). Otherwise, higher-precision amounts would be
    detected as a change on every load.
    """
    attributes = {
        name: tidy(name) if dtype == TEXT else f"CAST({name} AS {dtype})"
        for name, dtype in CUSTOMER_ATTRIBUTES.items()
    }
    customer_sales = online.filter("customer_label IS NOT NULL")
    return project(
        customer_sales,
        *RECENCY_COLUMNS,
        customer_label=tidy("customer_label"),
        **attributes,
        **extra_columns,
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return each customer's state as of their latest sale, regardless of arrival order."""
    return last_per_key(states, ["customer_label"], RECENCY_COLUMNS)


def current_customers(latest: DataFrame) -> DataFrame:
    """Return the latest customer states with lineage columns, excluding the default member."""
    return extend(
        latest.filter(f"customer_label <> {UNKNOWN_BUSINESS_KEY}").drop(
            *RECENCY_COLUMNS
        ),
        source_system=ONLINE.lineage["source_system"],
        source_entity="'SRC_ONLINE_SALES'",
        source_id=business_key("customer_label", prefix="CUST"),
    )


def get_active_versions(customers: DataFrame) -> DataFrame:
    """Return the surrogate key and start date of each customer's active version.

    If several versions are active, the one with the highest surrogate key is used.
    """
    active_df = customers.filter("is_active = 'Y'")
    versions = active_df.select("customer_label", "customer_surr_id", "start_dt")
    return last_per_key(versions, ["customer_label"], ["customer_surr_id"])


def get_latest_versions(customers: DataFrame, *columns: str) -> DataFrame:
    """Return each customer's latest version by start date, then surrogate key, with ``columns``."""
    order_by = ["start_dt", "customer_surr_id"]
    versions = customers.selectExpr("customer_label", *order_by, *columns)
    return last_per_key(versions, ["customer_label"], order_by)


def build_history_by_sale_date(online: DataFrame) -> DataFrame:
    """Build SCD Type 2 customer history, effective-dated by sale date rather than load date.

    A load captures only a customer's latest state, so it misses intermediate changes since the
    previous load. A customer's state on a given day comes from their last sale that day.
    """
    states = customer_states(online.filter("full_date IS NOT NULL"))
    daily_states = last_per_key(
        states, ["customer_label", "full_date"], ["online_sales_key"]
    )
    versions = versions_from_states(
        daily_states.withColumnRenamed("full_date", "start_dt"),
        ["customer_label"],
        TRACKED_ATTRIBUTES,
    )
    return versions.selectExpr(
        "customer_label", "start_dt", "end_dt", "is_active", *CUSTOMER_ATTRIBUTES
    )
