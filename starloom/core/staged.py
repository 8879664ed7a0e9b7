"""Extract entity members and sales from the staging tables.

Every sale repeats its product, store or reseller attributes, and the values can change over time.
Each entity keeps the first values received.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starloom.functions.sql import extend, project
from starloom.functions.text import business_key, tidy_columns, tidy
from starloom.model.feeds import ARRIVAL_COLUMNS, ONLINE, RESELLER
from starloom.operators.dedupe import first_per_key

RESELLER_SALE_ID = business_key(
    "sales_order_number", "sales_order_date", "product_key", prefix="AW"
)
ONLINE_SALE_ID = business_key("sales_order_number", "online_sales_key", prefix="CT")

# Predicates that select the reseller rows with data for each entity.
HAS_PRODUCT = "product_key IS NOT NULL OR product_name IS NOT NULL"
HAS_RESELLER = "reseller_key IS NOT NULL OR reseller_name IS NOT NULL"
HAS_EMPLOYEE = "employee_id IS NOT NULL OR salesperson_fullname IS NOT NULL"
HAS_TARGET = "target_date IS NOT NULL AND target IS NOT NULL"

# Column mappings from the three staged location types to the geography entity.
BUYER_GEOGRAPHY = tidy_columns(
    city="city_name",
    state="state_province_name",
    country="region_country_name",
    geography_type="geography_type",
)
RESELLER_GEOGRAPHY = tidy_columns(
    city="reseller_city",
    state="reseller_state",
    country="reseller_country",
    geography_type="'City'",
)
TERRITORY_GEOGRAPHY = tidy_columns(
    city="NULL",
    state="sales_territory_region",
    country="sales_territory_country",
    geography_type="'SalesTerritory'",
)

# Lineage aggregates over rows with a boolean ``from_reseller`` column. The reseller feed takes
# precedence when a value appears in both feeds.
COMBINED_LINEAGE = {
    name: f"IF(bool_or(from_reseller), {RESELLER.lineage[name]}, {ONLINE.lineage[name]})"
    for name in RESELLER.lineage
}


def extract_online_members(
    online: DataFrame, key: str, attributes: Mapping[str, str]
) -> DataFrame:
    """Return the ``attributes`` of the first online sale for each ``key``.

    ``key`` must be one of the attributes. Sales are ordered by arrival, then by online sales key.
    The result includes the feed's lineage columns and a ``conflicting`` flag, which is true if
    another sale has different attribute values for the same ``key``.
    """
    order_by = [*ARRIVAL_COLUMNS, "online_sales_key"]
    members = _get_first_per_key(
        project(online, *order_by, **attributes), key, order_by, attributes
    )
    return extend(members, **ONLINE.lineage)


def extract_reseller_members(
    reseller: DataFrame, key: str, attributes: Mapping[str, str]
) -> DataFrame:
    """Return the ``attributes`` of the first reseller order line for each ``key``.

    Works like ``extract_online_members``, but orders by arrival, order number, then attributes.
    """
    df = project(
        reseller, *ARRIVAL_COLUMNS, _order=tidy("sales_order_number"), **attributes
    )
    order_by = [
        *ARRIVAL_COLUMNS,
        "_order",
        *(name for name in attributes if name != key),
    ]
    return extend(_get_first_per_key(df, key, order_by, attributes), **RESELLER.lineage)


def _get_first_per_key(
    df: DataFrame, key: str, order_by: list[str], attributes: Mapping[str, str]
) -> DataFrame:
    row_hash = f"xxhash64({', '.join(attributes)})"
    deduped = first_per_key(
        df, [key], order_by, conflicting=f"min({row_hash}) <> max({row_hash})"
    )
    return deduped.selectExpr(*attributes, "conflicting")


def filter_online_sales(online: DataFrame) -> DataFrame:
    """Return the staged online rows that have a date. Undated rows do not count as sales."""
    return online.filter("full_date IS NOT NULL")


def deduplicate_reseller_sales(reseller: DataFrame, through: str) -> DataFrame:
    """Deduplicate reseller order lines by order number, date and product.

    Keeps the earliest arrival, breaking ties by the staged column values in ascending order.
    Only the columns up to ``through`` are read, shuffled and returned.
    """
    columns = RESELLER.columns_through("product_key", through)
    order_lines = project(
        reseller, *ARRIVAL_COLUMNS, *columns, _order="trim(sales_order_number)"
    )
    key_cols = ["_order", "sales_order_date", "product_key"]
    order_by = [*ARRIVAL_COLUMNS, *(name for name in columns if name not in key_cols)]
    return first_per_key(order_lines, key_cols, order_by).selectExpr(*columns)


def get_distinct_targets(reseller: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``target_date`` and ``target``."""
    return reseller.filter(HAS_TARGET).select("target_date", "target").distinct()
