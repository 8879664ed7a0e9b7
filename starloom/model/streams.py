"""Tables maintained only by the streaming jobs. They also hold all streaming state."""

from starloom.model.core import CUSTOMER_ATTRIBUTES
from starloom.model.feeds import ONLINE
from starloom.model.table import (
    AMOUNT,
    DATE,
    ID,
    TEXT,
    TIMESTAMP,
    TOTAL,
    VALIDITY_COLUMNS,
    Table,
    bucket_partitioning,
    active_version_partitioning,
    texts,
)

# High-water mark: the latest sale seen for a dimension member. Only newer rows can update it.
LAST_SALE_COLUMNS = {"last_sale_dt": DATE, "last_sale_key": "bigint"}

PRODUCT_TEXT_COLUMNS = texts(
    "product_description",
    "manufacturer",
    "brand_name",
    "class_name",
    "status_product",
    "product_subcategory_label",
    "product_category_description",
)
PRICE_COLUMNS = {"unit_cost": AMOUNT, "unit_price": AMOUNT}

CURRENT_PRODUCTS = Table(
    "current_products",
    {
        "product_surr_id": ID,
        **PRODUCT_TEXT_COLUMNS,
        **PRICE_COLUMNS,
        **LAST_SALE_COLUMNS,
        "insert_dt": TIMESTAMP,
        "update_dt": TIMESTAMP,
    },
    key="product_surr_id",
    natural_key=("product_description",),
    **bucket_partitioning("product_description"),
)

CUSTOMER_HISTORY = Table(
    "customer_history",
    {
        "customer_label": TEXT,
        **VALIDITY_COLUMNS,
        **CUSTOMER_ATTRIBUTES,
        **LAST_SALE_COLUMNS,
    },
    natural_key=("customer_label",),
    **active_version_partitioning("customer_label"),
)

COUNTED_SALES_COLUMNS = (
    "online_sales_key",
    "full_date",
    "region_country_name",
    "sales_amount",
    "unit_cost",
)

# Sales already included in the daily totals, used to deduplicate redelivered records.
COUNTED_SALES = Table(
    "counted_online_sales",
    {
        **{name: ONLINE.typed_columns[name] for name in COUNTED_SALES_COLUMNS},
        "delivery_dt": DATE,
    },
    natural_key=("online_sales_key",),
)

DAILY_SALES = Table(
    "daily_online_sales",
    {
        "sales_dt": DATE,
        "country": TEXT,
        "sale_count": "bigint",
        **dict.fromkeys(("sales", "cost", "profit"), TOTAL),
        "late_count": "bigint",
    },
    natural_key=("sales_dt", "country"),
)

STREAM_TABLES = (CURRENT_PRODUCTS, CUSTOMER_HISTORY, COUNTED_SALES, DAILY_SALES)
