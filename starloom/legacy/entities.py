"""Build the legacy entities, with one row per natural key and foreign keys resolved."""

from pyspark.sql import DataFrame

from starloom.core import staged
from starloom.core.customers import TRACKED_ATTRIBUTES as CORE_TRACKED
from starloom.core.customers import current_customers, customer_states
from starloom.core.entities import get_reseller_attributes
from starloom.functions.sql import UNKNOWN_DAY, UNKNOWN_KEY, exprs, extend, project
from starloom.functions.text import (
    business_key,
    case_insensitive_key,
    tidy_columns,
    tidy,
)
from starloom.legacy import keys
from starloom.model.feeds import ARRIVAL_COLUMNS, ONLINE, RESELLER, Feed
from starloom.model.star import PRODUCT_HIERARCHY
from starloom.operators.dedupe import most_frequent_per_key, first_per_key
from starloom.operators.joins import link, union

# In the legacy model, a change of location or first purchase date also opens a new SCD2 version.
TRACKED = CORE_TRACKED | {
    "date_first_purchase": UNKNOWN_DAY,
    "geography_surr_id": UNKNOWN_KEY,
}

_GEOGRAPHY_KEY_COLUMNS = ("country", "state", "city", "geography_type")


def _lookup_country_key(df: DataFrame, countries_df: DataFrame) -> DataFrame:
    return link(
        df,
        countries_df,
        {case_insensitive_key("country"): "country_nk"},
        "country_surr_id",
    )


def _lookup_geography_key(df: DataFrame, places: DataFrame) -> DataFrame:
    return link(
        df,
        places,
        {case_insensitive_key(*_GEOGRAPHY_KEY_COLUMNS): "geography_nk"},
        "geography_surr_id",
    )


def countries(reseller: DataFrame, online: DataFrame) -> DataFrame:
    """Deduplicate countries ignoring case, keeping the most frequent spelling and continent."""

    def extract_countries(
        df: DataFrame, feed: Feed, country_col: str, continent_col: str
    ) -> DataFrame:
        filtered = df.filter(
            f"{country_col} IS NOT NULL OR {continent_col} IS NOT NULL"
        )
        attributes = tidy_columns(
            country_name=country_col, continent_name=continent_col
        )
        return project(filtered, **attributes, from_reseller=str(feed is RESELLER))

    source_dfs = [
        extract_countries(
            reseller, RESELLER, "sales_territory_country", "sales_territory_group"
        ),
        extract_countries(online, ONLINE, "region_country_name", "continent_name"),
    ]
    return _select_most_common_spelling(
        union(source_dfs), "country_nk", ["country_name"], "continent_name"
    )


def geographies(
    reseller: DataFrame, online: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Deduplicate locations ignoring case, keep the most frequent spelling and add country keys."""
    source_dfs = [
        project(reseller, **staged.RESELLER_GEOGRAPHY, from_reseller="true"),
        project(online, **staged.BUYER_GEOGRAPHY, from_reseller="false"),
    ]
    places = _select_most_common_spelling(
        union(source_dfs), "geography_nk", list(_GEOGRAPHY_KEY_COLUMNS)
    )
    return _lookup_country_key(places, countries_df).withColumnsRenamed(
        {
            "state": "state_province_name",
            "city": "city_name",
            "geography_type": "geography_type_name",
        }
    )


def _select_most_common_spelling(
    df: DataFrame, key: str, key_cols: list[str], *extra_cols: str
) -> DataFrame:
    """Keep the most frequent variant for each case-insensitive ``key`` built from ``key_cols``.

    The row gets reseller lineage if that variant appears in the reseller feed.
    """
    agg_exprs = exprs(count="count(*)", **staged.COMBINED_LINEAGE)
    variant_counts = df.groupBy(*key_cols, *extra_cols).agg(*agg_exprs)
    keyed = extend(
        variant_counts,
        **{key: case_insensitive_key(*key_cols)},
        source_id=business_key(*key_cols),
    )
    return most_frequent_per_key(keyed, [key], [*key_cols, *extra_cols])


def territories(reseller: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Return one row per sales territory key, with its country key."""
    attributes = {
        "sales_territory_key": "sales_territory_key",
        **tidy_columns(
            "assigned_sales_territory",
            region="sales_territory_region",
            country="sales_territory_country",
        ),
    }
    members = staged.extract_reseller_members(
        reseller, "sales_territory_key", attributes
    )
    members = extend(
        members, territory_nk=keys.TERRITORY_KEY, source_id=tidy("sales_territory_key")
    )
    return _lookup_country_key(members, countries_df)


def calendar(reseller: DataFrame, online: DataFrame) -> DataFrame:
    """Return one row per staged date, preferring the source's weekday name to the derived one."""
    unpivot_expr = (
        "stack(2, sales_order_date, trim(sales_order_date_day_of_week),"
        " target_date, trim(target_date_day_of_week)) AS (date_dt, weekday)"
    )
    source_dfs = [
        project(reseller, unpivot_expr, from_reseller="true"),
        project(online, date_dt="full_date", from_reseller="false"),
    ]
    grouped = (
        union(source_dfs).filter("date_dt IS NOT NULL").groupBy("date_dt", "weekday")
    )
    date_variants = grouped.agg(*exprs(**staged.COMBINED_LINEAGE))
    return extend(
        first_per_key(date_variants, ["date_dt"], ["weekday"]),
        day_of_week_name="coalesce(weekday, date_format(date_dt, 'EEEE'))",
        month_name="date_format(date_dt, 'MMMM')",
        year_no="year(date_dt)",
        source_id=tidy("date_dt"),
    )


def products(reseller: DataFrame, online: DataFrame) -> DataFrame:
    """Return denormalised products with their prices and category names.

    Columns that a channel does not provide are null.
    """
    attributes = {
        **tidy_columns(
            "product_description",
            "manufacturer",
            "brand_name",
            "class_name",
            "style_name",
        ),
        **tidy_columns("size_txt", "status_product", *PRODUCT_HIERARCHY),
        **{name: name for name in ("weight_num", "unit_cost", "unit_price")},
    }
    online_products = extend(
        staged.extract_online_members(online, "product_description", attributes),
        product_nk=keys.ONLINE_PRODUCT_KEY,
        source_id=keys.source_id("PRODUCT_DESC", "product_description"),
    )
    attributes = {"product_key": "product_key", **tidy_columns("product_name")}
    reseller_products = extend(
        staged.extract_reseller_members(
            reseller.filter(staged.HAS_PRODUCT), "product_key", attributes
        ),
        product_nk=keys.RESELLER_PRODUCT_KEY,
        source_id=keys.source_id("PRODUCT_KEY", "product_key"),
    )
    return union([online_products, reseller_products])


def employees(reseller: DataFrame) -> DataFrame:
    """Return one salesperson per employee ID."""
    attributes = tidy_columns(
        "employee_id",
        employee_fullname="salesperson_fullname",
        employee_title="salesperson_title",
        email_address="email_address",
    )
    return extend(
        staged.extract_reseller_members(
            reseller.filter("employee_id IS NOT NULL"), "employee_id", attributes
        ),
        employee_nk=keys.EMPLOYEE_KEY,
        source_id=keys.source_id("EMPLOYEE_KEY", "employee_id"),
    )


def resellers(reseller: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per reseller key, with its geography key."""
    return extend(
        _lookup_geography_key(get_reseller_attributes(reseller), places),
        reseller_nk=keys.RESELLER,
        source_id=keys.source_id("RESELLER_KEY", "reseller_key"),
    )


def stores(online: DataFrame, places: DataFrame) -> DataFrame:
    """Return one store per entity key, with the geography key of its first sale."""
    attributes = {
        "entity_key": "entity_key",
        **tidy_columns("parent_entity_label", "entity_description", "entity_type"),
        **tidy_columns("status_store", "status_entity"),
        **staged.BUYER_GEOGRAPHY,
    }
    members = staged.extract_online_members(
        online.filter("entity_key IS NOT NULL"), "entity_key", attributes
    )
    # Buyer locations are expected to vary within a store, so don't log them as conflicts.
    return extend(
        _lookup_geography_key(members.drop("conflicting"), places),
        store_nk=keys.STORE,
        source_id=keys.source_id("ENTITY_KEY", "entity_key"),
    )


def located_states(online: DataFrame) -> DataFrame:
    """Return each online sale's customer attributes, including location and first purchase date."""
    return customer_states(
        online, date_first_purchase="date_first_purchase", **staged.BUYER_GEOGRAPHY
    )


def customers(latest: DataFrame, places: DataFrame) -> DataFrame:
    """Return the latest record for each customer, with its geography key."""
    return extend(
        _lookup_geography_key(current_customers(latest), places),
        **ONLINE.lineage,
        source_id=keys.source_id("CUSTOMER_LABEL", "customer_label"),
    )


def targets(
    reseller: DataFrame,
    days: DataFrame,
    employees_df: DataFrame,
    territories_df: DataFrame,
) -> DataFrame:
    """Return the first target for each date, salesperson and territory. Revisions are ignored."""
    grain = ["target_date", "employee_id", "sales_territory_key"]
    staged_targets = project(
        reseller.filter(staged.HAS_TARGET),
        *ARRIVAL_COLUMNS,
        "target_date",
        "sales_territory_key",
        **tidy_columns("employee_id"),
        target_amt="target",
    )
    df = extend(
        first_per_key(staged_targets, grain, [*ARRIVAL_COLUMNS, "target_amt"]),
        target_nk=business_key(*grain, prefix="AW"),
        **RESELLER.lineage,
        source_id=business_key(*grain, prefix="TGT"),
    )
    df = link(df, days, {"target_date": "date_dt"}, "date_surr_id")
    df = link(df, employees_df, {keys.EMPLOYEE_KEY: "employee_nk"}, "employee_surr_id")
    return link(
        df, territories_df, {keys.TERRITORY_KEY: "territory_nk"}, "territory_surr_id"
    )
