"""The star schema: seven dimensions and two fact tables.

``*_surr_id`` columns are star schema surrogate keys. ``*_3nf_id`` columns hold core layer keys.
"""

from starloom.functions.calendar import month_of
from starloom.model import core
from starloom.model.table import (
    AMOUNT,
    AUDIT_COLUMNS,
    DATE,
    ID,
    TEXT,
    VALIDITY_COLUMNS,
    Table,
    active_version_partitioning,
    texts,
)

PRODUCT_HIERARCHY = (
    "product_subcategory_label",
    "product_subcategory_description",
    "product_category_description",
)


def core_id(table: Table) -> str:
    """Return the name of the star schema column that holds a dimension's or entity's core key."""
    return table.key.replace("_surr_", "_3nf_")


DIM_GEOGRAPHY = Table(
    "dim_geography",
    {
        "geography_surr_id": ID,
        "geography_3nf_id": ID,
        **texts(*core.GEOGRAPHY_COLUMNS),
        **AUDIT_COLUMNS,
    },
    key="geography_surr_id",
    natural_key=core.GEOGRAPHY_COLUMNS,
    default_member=core.GEOGRAPHY.default_member,
)

DIM_DATES = Table(
    "dim_dates",
    {
        "date_surr_id": ID,
        "date_3nf_id": ID,
        "full_date": DATE,
        "quarter": TEXT,
        "season_3nf_id": ID,
        **AUDIT_COLUMNS,
    },
    key="date_surr_id",
    natural_key=("full_date",),
    links={"season_3nf_id": core.SEASONS},
    default_member=core.DATES.default_member,
)

DIM_PRODUCTS = Table(
    "dim_products",
    {
        "product_surr_id": ID,
        "product_3nf_id": ID,
        **core.PRODUCT_ATTRIBUTES,
        **texts(*PRODUCT_HIERARCHY),
        **AUDIT_COLUMNS,
    },
    key="product_surr_id",
    natural_key=("source_id",),
    default_member=core.PRODUCTS.default_member,
)

DIM_RESELLERS = Table(
    "dim_resellers",
    {
        "reseller_surr_id": ID,
        "reseller_3nf_id": ID,
        **core.RESELLER_ATTRIBUTES,
        "geography_surr_id": ID,
        **AUDIT_COLUMNS,
    },
    key="reseller_surr_id",
    natural_key=("source_id",),
    links={"geography_surr_id": DIM_GEOGRAPHY},
    default_member=core.RESELLERS.default_member,
)

DIM_EMPLOYEES = Table(
    "dim_employees",
    {
        "employee_surr_id": ID,
        "employee_3nf_id": ID,
        **core.EMPLOYEE_ATTRIBUTES,
        **AUDIT_COLUMNS,
    },
    key="employee_surr_id",
    natural_key=("source_id",),
    default_member=core.EMPLOYEES.default_member,
)

DIM_STORES = Table(
    "dim_stores",
    {"store_surr_id": ID, "store_3nf_id": ID, **core.STORE_ATTRIBUTES, **AUDIT_COLUMNS},
    key="store_surr_id",
    natural_key=("source_id",),
    default_member=core.STORES.default_member,
)

DIM_CUSTOMERS = Table(
    "dim_customers",
    {
        "customer_surr_id": ID,
        "customer_3nf_id": ID,
        "customer_label": TEXT,
        **core.CUSTOMER_ATTRIBUTES,
        **VALIDITY_COLUMNS,
        **AUDIT_COLUMNS,
    },
    key="customer_surr_id",
    natural_key=("customer_label",),
    default_member=core.CUSTOMERS.default_member,
    **active_version_partitioning("customer_label"),
)

# Dimensions that core sales reference by core ID, keyed by the prefix of their two ID columns.
SALE_DIMENSIONS = {
    "customer": DIM_CUSTOMERS,
    "product": DIM_PRODUCTS,
    "employee": DIM_EMPLOYEES,
    "geography": DIM_GEOGRAPHY,
    "reseller": DIM_RESELLERS,
    "store": DIM_STORES,
}
DIMENSIONS = (DIM_DATES, *SALE_DIMENSIONS.values())

# Maps each core entity to the dimension it is published to.
DIMENSION_BY_ENTITY = {
    core.DATES: DIM_DATES,
    **{core.SALES.links[core_id(table)]: table for table in SALE_DIMENSIONS.values()},
}

# These grow too large to broadcast, and joins are skewed: all sales from one channel use key -1.
SKEWED_TABLES = (core.CUSTOMERS, core.RESELLERS, DIM_CUSTOMERS, DIM_RESELLERS)

FCT_SALES = Table(
    "fct_sales_orders",
    {
        "sales_order_surr_id": ID,
        "sales_3nf_id": ID,
        "sales_order_id": TEXT,
        "sales_dt": DATE,
        "sales_month": DATE,
        **{dimension.key: ID for dimension in DIMENSIONS},
        "sales_amount": AMOUNT,
        "cost": AMOUNT,
        "profit": "decimal(20,4)",
        "quantity": "int",
        "unit_price": AMOUNT,
        **AUDIT_COLUMNS,
    },
    key="sales_order_surr_id",
    natural_key=("sales_order_id",),
    links={dimension.key: dimension for dimension in DIMENSIONS},
    partition_by="sales_month",
    partition_value=month_of("sales_dt"),
    sort_by=("sales_month", "sales_dt", "sales_order_id"),
)

FCT_TARGETS = Table(
    "fct_targets",
    {
        "target_surr_id": ID,
        "target_3nf_id": ID,
        "date_surr_id": ID,
        "target_amount": AMOUNT,
        **AUDIT_COLUMNS,
    },
    key="target_surr_id",
    natural_key=("source_id",),
    links={"date_surr_id": DIM_DATES},
)

FACTS = (FCT_SALES, FCT_TARGETS)
