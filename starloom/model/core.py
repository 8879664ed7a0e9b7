"""The core layer: thirteen normalised entities that integrate both sales channels."""

from starloom.functions.sql import OPEN_END_DATE, UNKNOWN_BUSINESS_KEY, UNKNOWN_DAY
from starloom.model.table import (
    AMOUNT,
    AUDIT_COLUMNS,
    DATE,
    ID,
    TEXT,
    VALIDITY_COLUMNS,
    WEIGHT,
    Table,
    bucket_partitioning,
    active_version_partitioning,
    texts,
)

SEASON_NAMES = ("europe_season", "north_america_season", "asia_season")
GEOGRAPHY_COLUMNS = ("city", "state", "country", "geography_type")

PRODUCT_ATTRIBUTES = {
    **texts(
        "product_description", "manufacturer", "brand_name", "class_name", "style_name"
    ),
    "size": TEXT,
    "weight": WEIGHT,
    **texts("stock_type", "status_product"),
}
EMPLOYEE_ATTRIBUTES = texts("employee_business_id", "name", "title", "email")
RESELLER_ATTRIBUTES = texts("reseller_name", "reseller_business_type")
STORE_ATTRIBUTES = {
    **texts("store_key", "store_status", "store_parent_entity"),
    **texts("entity_description", "entity_type", "entity_status"),
}

# SCD Type 2 tracked attributes: a change to any of them creates a new customer version.
CUSTOMER_ATTRIBUTES = {
    "customer_name": TEXT,
    "birth_date": DATE,
    **texts("gender", "education", "occupation"),
    "yearly_income": "decimal(18,2)",
    "total_children": "int",
    "number_children_at_home": "int",
    "house_owner_flag": TEXT,
    "number_cars_owned": "int",
}

SEASONS = Table(
    "core_seasons",
    {"season_surr_id": ID, **texts(*SEASON_NAMES), **AUDIT_COLUMNS},
    key="season_surr_id",
    natural_key=SEASON_NAMES,
    default_member={},
)

DATES = Table(
    "core_dates",
    {
        "date_surr_id": ID,
        "full_date": DATE,
        "quarter": TEXT,
        "season_surr_id": ID,
        **AUDIT_COLUMNS,
    },
    key="date_surr_id",
    natural_key=("full_date",),
    links={"season_surr_id": SEASONS},
    default_member={"full_date": UNKNOWN_DAY},
)

GEOGRAPHY = Table(
    "core_geography",
    {"geography_surr_id": ID, **texts(*GEOGRAPHY_COLUMNS), **AUDIT_COLUMNS},
    key="geography_surr_id",
    natural_key=GEOGRAPHY_COLUMNS,
    default_member={},
)

PRODUCT_CATEGORIES = Table(
    "core_product_categories",
    {
        "product_category_surr_id": ID,
        "product_category_description": TEXT,
        **AUDIT_COLUMNS,
    },
    key="product_category_surr_id",
    natural_key=("product_category_description",),
    default_member={},
)

PRODUCT_SUBCATEGORIES = Table(
    "core_product_subcategories",
    {
        "product_subcategory_surr_id": ID,
        **texts("product_subcategory_label", "product_subcategory_description"),
        "product_category_surr_id": ID,
        **AUDIT_COLUMNS,
    },
    key="product_subcategory_surr_id",
    natural_key=("product_subcategory_label",),
    links={"product_category_surr_id": PRODUCT_CATEGORIES},
    default_member={},
)

PRODUCTS = Table(
    "core_products",
    {
        "product_surr_id": ID,
        **PRODUCT_ATTRIBUTES,
        "product_subcategory_surr_id": ID,
        **AUDIT_COLUMNS,
    },
    key="product_surr_id",
    natural_key=("source_id",),
    links={"product_subcategory_surr_id": PRODUCT_SUBCATEGORIES},
    default_member={},
)

EMPLOYEES = Table(
    "core_employees",
    {"employee_surr_id": ID, **EMPLOYEE_ATTRIBUTES, **AUDIT_COLUMNS},
    key="employee_surr_id",
    natural_key=("employee_business_id",),
    default_member={"employee_business_id": UNKNOWN_BUSINESS_KEY},
)

EMPLOYEE_TERRITORY = Table(
    "core_employee_territory",
    {"employee_surr_id": ID, "geography_surr_id": ID, **AUDIT_COLUMNS},
    natural_key=("employee_surr_id", "geography_surr_id"),
    links={"employee_surr_id": EMPLOYEES, "geography_surr_id": GEOGRAPHY},
)

RESELLERS = Table(
    "core_resellers",
    {
        "reseller_surr_id": ID,
        **RESELLER_ATTRIBUTES,
        "geography_surr_id": ID,
        **AUDIT_COLUMNS,
    },
    key="reseller_surr_id",
    natural_key=("source_id",),
    links={"geography_surr_id": GEOGRAPHY},
    default_member={},
)

STORES = Table(
    "core_stores",
    {"store_surr_id": ID, **STORE_ATTRIBUTES, **AUDIT_COLUMNS},
    key="store_surr_id",
    natural_key=("store_key",),
    default_member={"store_key": UNKNOWN_BUSINESS_KEY},
)

CUSTOMERS = Table(
    "core_customers",
    {
        "customer_surr_id": ID,
        "customer_label": TEXT,
        **CUSTOMER_ATTRIBUTES,
        **VALIDITY_COLUMNS,
        **AUDIT_COLUMNS,
    },
    key="customer_surr_id",
    natural_key=("customer_label",),
    default_member={
        "customer_label": UNKNOWN_BUSINESS_KEY,
        "start_dt": UNKNOWN_DAY,
        "end_dt": OPEN_END_DATE,
        "is_active": "'Y'",
    },
    **active_version_partitioning("customer_label"),
)

# Two state tables summarising all staged data. They stop late-arriving sales from overwriting newer
# customer attributes, and let earlier employee assignments be resolved once the territory is known.
CUSTOMER_OBSERVATIONS = Table(
    "seen_customers",
    {
        "customer_label": TEXT,
        "full_date": DATE,
        "online_sales_key": "bigint",
        **CUSTOMER_ATTRIBUTES,
    },
    natural_key=("customer_label",),
    **bucket_partitioning("customer_label"),
)
OBSERVED_ASSIGNMENTS = Table(
    "seen_assignments",
    texts("employee_business_id", "assigned_sales_territory", *GEOGRAPHY_COLUMNS),
)

_SALES_FOREIGN_KEYS = {
    "date_3nf_id": DATES,
    "customer_3nf_id": CUSTOMERS,
    "product_3nf_id": PRODUCTS,
    "employee_3nf_id": EMPLOYEES,
    "geography_3nf_id": GEOGRAPHY,
    "reseller_3nf_id": RESELLERS,
    "store_3nf_id": STORES,
}

SALES = Table(
    "core_sales",
    {
        "sales_surr_id": ID,
        "sales_order_id": TEXT,
        "sales_amount": AMOUNT,
        "quantity": "int",
        "unit_price": AMOUNT,
        "cost": AMOUNT,
        "order_dt": DATE,
        **dict.fromkeys(_SALES_FOREIGN_KEYS, ID),
        **AUDIT_COLUMNS,
    },
    key="sales_surr_id",
    natural_key=("sales_order_id",),
    links=_SALES_FOREIGN_KEYS,
)

TARGETS = Table(
    "core_targets",
    {"target_surr_id": ID, "target": AMOUNT, "date_surr_id": ID, **AUDIT_COLUMNS},
    key="target_surr_id",
    natural_key=("source_id",),
    links={"date_surr_id": DATES},
)

# Entity tables, keyed by the names used in lineage and run summaries.
ENTITIES = {
    "seasons": SEASONS,
    "dates": DATES,
    "geography": GEOGRAPHY,
    "product_categories": PRODUCT_CATEGORIES,
    "product_subcategories": PRODUCT_SUBCATEGORIES,
    "products": PRODUCTS,
    "employees": EMPLOYEES,
    "employee_territory": EMPLOYEE_TERRITORY,
    "resellers": RESELLERS,
    "stores": STORES,
    "customers_scd2": CUSTOMERS,
    "sales_orders": SALES,
    "targets": TARGETS,
}
