"""Build fact rows from core sales and targets by resolving their dimension keys."""

from pyspark.sql import DataFrame

from starloom.functions.calendar import is_known_day, month_of, or_unknown_day
from starloom.functions.sql import UNKNOWN_KEY, exprs, extend, project
from starloom.functions.text import business_key
from starloom.model import core
from starloom.model.star import SKEWED_TABLES, SALE_DIMENSIONS, core_id
from starloom.operators.dedupe import first_per_key
from starloom.operators.joins import Salt, link, lookup
from starloom.star.dimensions import core_lineage

PROFIT = "coalesce(sales_amount, 0) - coalesce(cost, 0)"


def first_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate core sales by order ID, keeping the earliest insert and then the lowest key."""
    return first_per_key(sales, ["sales_order_id"], ["insert_dt", "sales_surr_id"])


def sales_facts(
    sales: DataFrame, dates: DataFrame, *dimensions: DataFrame
) -> DataFrame:
    """Build one fact row per core sale. Pass ``dimensions`` in ``SALE_DIMENSIONS`` order.

    Null dates default to 1900-01-01 and unmatched dimension keys to -1. If a dimension has
    duplicate core IDs or dates, the highest surrogate key is used to prevent join fan-out.
    """
    facts_df = extend(
        sales, sales_3nf_id="sales_surr_id", sales_dt=or_unknown_day("order_dt")
    )
    date_keys = dates.filter(is_known_day("full_date")).groupBy("full_date")
    date_keys = date_keys.agg(*exprs(date_surr_id="max(date_surr_id)"))
    facts_df = link(facts_df, date_keys, {"sales_dt": "full_date"}, "date_surr_id")
    for table, dim_df in zip(SALE_DIMENSIONS.values(), dimensions, strict=True):
        dim_keys = dim_df.groupBy(core_id(table)).agg(
            *exprs(**{table.key: f"max({table.key})"})
        )
        join_keys = {f"coalesce({core_id(table)}, {UNKNOWN_KEY})": core_id(table)}
        salt = Salt(by="sales_3nf_id") if table in SKEWED_TABLES else None
        facts_df = lookup(facts_df, dim_keys, join_keys, [table.key], UNKNOWN_KEY, salt)
    return extend(
        facts_df,
        sales_month=month_of("sales_dt"),
        profit=PROFIT,
        **core_lineage(core.SALES, fallback_id="sales_order_id"),
    )


def target_facts(targets: DataFrame, dates: DataFrame) -> DataFrame:
    """Build one fact row per core target."""
    facts_df = project(
        targets,
        target_3nf_id="target_surr_id",
        date_3nf_id="date_surr_id",
        target_amount="target",
        **core_lineage(core.TARGETS, business_key("target_surr_id", prefix="TGT")),
    )
    return link(facts_df, dates, ["date_3nf_id"], "date_surr_id")
