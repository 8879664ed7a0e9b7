"""The legacy normalised model.

It has separate country and territory tables, denormalised products, case-insensitive geography keys
and per-salesperson targets. Natural keys are named ``*_nk``; unresolved foreign keys are -1.
"""

from starloom.model.core import (
    CUSTOMER_ATTRIBUTES,
    GEOGRAPHY_COLUMNS,
    RESELLER_ATTRIBUTES,
)
from starloom.model.core import CUSTOMER_OBSERVATIONS as CORE_SEEN_CUSTOMERS
from starloom.model.star import PRODUCT_HIERARCHY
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


def _build_entity_table(
    name: str, key: str, columns: dict[str, str], *parents: Table, **partitioning: str
) -> Table:
    """Build a table with the first of ``columns`` as its natural key and a foreign key per parent."""
    foreign_keys = {parent.key: parent for parent in parents}
    return Table(
        f"legacy_{name}",
        {key: ID, **columns, **dict.fromkeys(foreign_keys, ID), **AUDIT_COLUMNS},
        key=key,
        natural_key=(next(iter(columns)),),
        links=foreign_keys,
        **partitioning,
    )


def get_attribute_columns(table: Table) -> list[str]:
    """Return all columns except the surrogate key, foreign keys and audit columns."""
    return [
        name
        for name in table.columns
        if name not in {table.key, *table.links, *AUDIT_COLUMNS}
    ]


COUNTRIES = _build_entity_table(
    "countries",
    "country_surr_id",
    texts("country_nk", "country_name", "continent_name"),
)

GEOGRAPHIES = _build_entity_table(
    "geographies",
    "geography_surr_id",
    texts("geography_nk", "state_province_name", "city_name", "geography_type_name"),
    COUNTRIES,
)

TERRITORIES = _build_entity_table(
    "sales_territories",
    "territory_surr_id",
    texts("territory_nk", "assigned_sales_territory", "region"),
    COUNTRIES,
)

CALENDAR = _build_entity_table(
    "calendar",
    "date_surr_id",
    {"date_dt": DATE, **texts("day_of_week_name", "month_name"), "year_no": "smallint"},
)

PRODUCTS = _build_entity_table(
    "products",
    "product_surr_id",
    {
        "product_nk": TEXT,
        "product_key": "bigint",
        **texts("product_name", "product_description", "manufacturer", "brand_name"),
        **texts("class_name", "style_name", "size_txt"),
        "weight_num": WEIGHT,
        "unit_cost": AMOUNT,
        "unit_price": AMOUNT,
        **texts("status_product", *PRODUCT_HIERARCHY),
    },
)

EMPLOYEES = _build_entity_table(
    "employees",
    "employee_surr_id",
    texts("employee_nk", "employee_fullname", "employee_title", "email_address"),
)

RESELLERS = _build_entity_table(
    "resellers",
    "reseller_surr_id",
    {"reseller_nk": TEXT, **RESELLER_ATTRIBUTES},
    GEOGRAPHIES,
)

STORES = _build_entity_table(
    "stores",
    "store_surr_id",
    {
        "store_nk": TEXT,
        "entity_key": "bigint",
        **texts("parent_entity_label", "entity_description", "entity_type"),
        **texts("status_store", "status_entity"),
    },
    GEOGRAPHIES,
)

SEEN_CUSTOMERS = Table(
    "legacy_seen_customers",
    {
        **CORE_SEEN_CUSTOMERS.columns,
        "date_first_purchase": DATE,
        **texts(*GEOGRAPHY_COLUMNS),
    },
    natural_key=CORE_SEEN_CUSTOMERS.natural_key,
    **bucket_partitioning("customer_label"),
)

CUSTOMERS = _build_entity_table(
    "customers",
    "customer_surr_id",
    {
        "customer_label": TEXT,
        **VALIDITY_COLUMNS,
        **CUSTOMER_ATTRIBUTES,
        "date_first_purchase": DATE,
    },
    GEOGRAPHIES,
    **active_version_partitioning("customer_label"),
)

TARGETS = _build_entity_table(
    "sales_targets",
    "target_surr_id",
    {
        "target_nk": TEXT,
        "target_date": DATE,
        "employee_id": TEXT,
        "sales_territory_key": "bigint",
        "target_amt": AMOUNT,
    },
    CALENDAR,
    EMPLOYEES,
    TERRITORIES,
)

SALES = _build_entity_table(
    "sales",
    "sales_surr_id",
    {
        **texts("sales_nk", "order_nk", "order_no"),
        "event_dt": DATE,
        "customer_start_dt": DATE,
        **texts("store_nk", "territory_nk"),
        "quantity": "int",
        "unit_price": AMOUNT,
        "sales_amt": AMOUNT,
        "cost_amt": AMOUNT,
    },
    CALENDAR,
    PRODUCTS,
    CUSTOMERS,
    RESELLERS,
    EMPLOYEES,
    STORES,
    TERRITORIES,
)
