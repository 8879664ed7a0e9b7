"""Transform core entities into dimension rows. Default members are loaded separately."""

from pyspark.sql import DataFrame

from starloom.core import customers
from starloom.functions.calendar import or_unknown_day
from starloom.functions.sql import UNKNOWN_KEY, UNKNOWN_TEXT, exprs, project
from starloom.functions.text import business_key, or_unknown
from starloom.model import core
from starloom.model.star import PRODUCT_HIERARCHY, core_id
from starloom.model.table import TEXT, Table
from starloom.operators.joins import link, lookup
from starloom.plans.adoption import IS_ADOPTED

# A new SCD2 version is created when the core version or a tracked attribute changes. Unlike in the
# core layer, a null income is treated as different from zero income.
TRACKED_COLUMNS = customers.TRACKED_ATTRIBUTES | {
    "yearly_income": "-1",
    "customer_3nf_id": UNKNOWN_KEY,
}

_ENTITY_NAMES = {table: name for name, table in core.ENTITIES.items()}


def core_lineage(entity: Table, fallback_id: str) -> dict[str, str]:
    """Return lineage expressions for ``entity``, using ``fallback_id`` for a null source ID."""
    return {
        "source_system": "'BL_3NF'",
        "source_entity": f"'CE_{_ENTITY_NAMES[entity].upper()}'",
        "source_id": f"coalesce(source_id, {fallback_id})",
    }


def _build_dimension_rows(
    members: DataFrame, entity: Table, prefix: str, *columns: str, **derived_exprs: str
) -> DataFrame:
    """Select non-default members with their core ID and lineage, filling null text columns.

    Members adopted from the dimension are excluded because they contain no new information.
    """
    column_types = {name: entity.columns.get(name, TEXT) for name in columns}
    return project(
        members.filter(f"{entity.key} <> {UNKNOWN_KEY} AND NOT {IS_ADOPTED}"),
        f"{entity.key} AS {core_id(entity)}",
        **{
            name: or_unknown(name) if dtype == TEXT else name
            for name, dtype in column_types.items()
        },
        **derived_exprs,
        **core_lineage(entity, business_key(entity.key, prefix=prefix)),
    )


def geography(places: DataFrame) -> DataFrame:
    """Build geography dimension rows for locations and sales territories."""
    return _build_dimension_rows(places, core.GEOGRAPHY, "GEO", *core.GEOGRAPHY_COLUMNS)


def dates(days: DataFrame) -> DataFrame:
    """Build date dimension rows, keeping the foreign key to the core season."""
    return _build_dimension_rows(
        days,
        core.DATES,
        "DATE",
        "quarter",
        full_date=or_unknown_day("full_date"),
        season_3nf_id=f"coalesce(season_surr_id, {UNKNOWN_KEY})",
    )


def products(
    members: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build product dimension rows, denormalized with their subcategory and category."""
    hierarchy_df = lookup(
        subcategories,
        categories,
        ["product_category_surr_id"],
        ["product_category_description"],
    )
    denormalized_df = lookup(
        members,
        hierarchy_df,
        ["product_subcategory_surr_id"],
        PRODUCT_HIERARCHY,
        UNKNOWN_TEXT,
    )
    return _build_dimension_rows(
        denormalized_df,
        core.PRODUCTS,
        "PROD",
        *core.PRODUCT_ATTRIBUTES,
        *PRODUCT_HIERARCHY,
    )


def resellers(
    members: DataFrame, core_geography: DataFrame, dim_geography: DataFrame
) -> DataFrame:
    """Build reseller dimension rows with a foreign key to their city in the geography dimension."""
    enriched_df = lookup(
        members, core_geography, ["geography_surr_id"], core.GEOGRAPHY_COLUMNS
    )
    city_keys_df = dim_geography.groupBy(*core.GEOGRAPHY_COLUMNS).agg(
        *exprs(city_key="min(geography_surr_id)")
    )
    return _build_dimension_rows(
        link(enriched_df, city_keys_df, core.GEOGRAPHY_COLUMNS, "city_key"),
        core.RESELLERS,
        "RESELLER",
        *core.RESELLER_ATTRIBUTES,
        geography_surr_id="city_key",
    )


def employees(members: DataFrame) -> DataFrame:
    """Build employee dimension rows for salespeople."""
    return _build_dimension_rows(
        members, core.EMPLOYEES, "EMP", *core.EMPLOYEE_ATTRIBUTES
    )


def stores(members: DataFrame) -> DataFrame:
    """Build store dimension rows for stores, hubs and head offices."""
    return _build_dimension_rows(members, core.STORES, "STORE", *core.STORE_ATTRIBUTES)


def active_customers(versions: DataFrame) -> DataFrame:
    """Build customer dimension rows from each customer's latest active core version."""
    active_df = versions.filter(
        f"is_active = 'Y' AND customer_surr_id <> {UNKNOWN_KEY}"
    )
    passthrough_cols = (
        *core.CUSTOMER_ATTRIBUTES,
        "end_dt",
        "source_system",
        "source_id",
    )
    latest_df = customers.get_latest_versions(active_df, *passthrough_cols)
    columns = ("customer_label", *core.CUSTOMER_ATTRIBUTES, "start_dt", "end_dt")
    return _build_dimension_rows(latest_df, core.CUSTOMERS, "CUST", *columns)
