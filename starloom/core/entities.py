"""Build the insert-only entities: one row per natural key, with foreign keys to its parents."""

from pyspark.sql import DataFrame

from starloom.core import staged
from starloom.functions.calendar import quarter_of
from starloom.functions.sql import UNKNOWN_KEY, UNKNOWN_TEXT, exprs, extend, project
from starloom.functions.text import business_key, split_list_items, tidy_columns, tidy
from starloom.model.core import GEOGRAPHY_COLUMNS, SEASON_NAMES
from starloom.model.feeds import ONLINE, RESELLER
from starloom.operators.dedupe import first_per_key
from starloom.operators.joins import link, union

# Dates come from both feeds, so they are attributed to the load itself.
_DERIVED_LINEAGE = {"source_system": "'BL_CL'", "source_entity": "'BL_CL'"}


def seasons(online: DataFrame) -> DataFrame:
    """Return the distinct combinations of regional seasons in online sales."""
    combinations = project(online, **tidy_columns(*SEASON_NAMES)).distinct()
    return extend(combinations, **ONLINE.lineage, source_id=business_key(*SEASON_NAMES))


def get_distinct_dates(reseller: DataFrame, online: DataFrame) -> DataFrame:
    """Return the distinct order, target and online sale dates as ``full_date``.

    ``has_sales`` is false for dates that appear only as target dates. If a date's online sales
    disagree on a region's season, the maximum name is used. Dates without online sales have null
    seasons.
    """
    date_dfs = [
        reseller.selectExpr(
            "stack(2, sales_order_date, true, target_date, false) AS (full_date, has_sales)"
        ),
        project(online, "full_date", has_sales="true", **tidy_columns(*SEASON_NAMES)),
    ]
    by_date = union(date_dfs).filter("full_date IS NOT NULL").groupBy("full_date")
    return by_date.agg(
        *exprs(**{name: f"max({name})" for name in ("has_sales", *SEASON_NAMES)})
    )


def dates(reseller: DataFrame, online: DataFrame, seasons_df: DataFrame) -> DataFrame:
    """Return the distinct dates from both feeds, each with its quarter and season key."""
    dates_df = link(
        get_distinct_dates(reseller, online), seasons_df, SEASON_NAMES, "season_surr_id"
    )
    return add_date_attributes(dates_df)


def add_date_attributes(dates_df: DataFrame) -> DataFrame:
    """Add quarter and lineage columns to a DataFrame with a ``full_date`` column."""
    return extend(
        dates_df,
        quarter=quarter_of("full_date"),
        **_DERIVED_LINEAGE,
        source_id=tidy("full_date"),
    )


def geography(reseller: DataFrame, online: DataFrame) -> DataFrame:
    """Return the distinct buyer locations, reseller cities and sales territories.

    A location with several sources keeps the lowest source system, then the lowest source id.
    """
    territories = reseller.filter("sales_territory_key IS NOT NULL")
    location_dfs = [
        project(online, **staged.BUYER_GEOGRAPHY, from_reseller="false"),
        project(reseller, **staged.RESELLER_GEOGRAPHY, from_reseller="true"),
        project(
            territories,
            "sales_territory_key",
            **staged.TERRITORY_GEOGRAPHY,
            from_reseller="true",
        ),
    ]
    location_id = business_key("country", "state", "city", "geography_type")
    territory_id = business_key(
        "sales_territory_key", "country", "state", prefix="TERR"
    )
    locations = extend(
        union(location_dfs)
        .groupBy(*GEOGRAPHY_COLUMNS, "sales_territory_key")
        .agg(*exprs(**staged.COMBINED_LINEAGE)),
        source_id=f"IF(sales_territory_key IS NULL, {location_id}, {territory_id})",
    )
    return first_per_key(
        locations.drop("sales_territory_key"),
        GEOGRAPHY_COLUMNS,
        ["source_system", "source_id"],
    )


def product_categories(online: DataFrame) -> DataFrame:
    """Return the distinct product categories in online sales."""
    categories = project(
        online, **tidy_columns("product_category_description")
    ).distinct()
    source_id = business_key("product_category_description", prefix="CAT")
    return extend(categories, **ONLINE.lineage, source_id=source_id)


def product_subcategories(online: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one subcategory per label, with its category key."""
    label_col = "product_subcategory_label"
    columns = tidy_columns(
        label_col, "product_subcategory_description", "product_category_description"
    )
    members = staged.extract_online_members(online, label_col, columns)
    members = extend(members, source_id=business_key(label_col, prefix="SUBCAT"))
    return link(
        members,
        categories,
        ["product_category_description"],
        "product_category_surr_id",
    )


def products(
    reseller: DataFrame, online: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Return online products deduplicated by description and reseller products by product key.

    Reseller products have no attributes other than a name.
    """
    attributes = tidy_columns(
        "manufacturer",
        "brand_name",
        "class_name",
        "style_name",
        "status_product",
        "product_subcategory_label",
        size="size_txt",
        stock_type="stock_type_name",
    )
    online_products = staged.extract_online_members(
        online.filter("product_description IS NOT NULL"),
        "product_description",
        {**tidy_columns("product_description"), **attributes, "weight": "weight_num"},
    )
    reseller_products = staged.extract_reseller_members(
        reseller.filter(staged.HAS_PRODUCT),
        "product_key",
        {
            "product_key": "product_key",
            **tidy_columns(product_description="product_name"),
        },
    )
    product_dfs = [
        extend(
            online_products,
            source_id=business_key("product_description", prefix="CT_PROD"),
        ),
        extend(
            reseller_products,
            **dict.fromkeys(attributes, UNKNOWN_TEXT),
            source_id=business_key("product_key", prefix="AW_PROD"),
        ),
    ]
    return link(
        union(product_dfs),
        subcategories,
        ["product_subcategory_label"],
        "product_subcategory_surr_id",
    )


def employees(reseller: DataFrame) -> DataFrame:
    """Return one salesperson per employee id. Missing ids map to a single 'n.a.' employee."""
    columns = tidy_columns(
        employee_business_id="employee_id",
        name="salesperson_fullname",
        title="salesperson_title",
        email="email_address",
    )
    order_lines = reseller.filter(staged.HAS_EMPLOYEE)
    members = staged.extract_reseller_members(
        order_lines, "employee_business_id", columns
    )
    return extend(members, source_id=business_key("employee_business_id", prefix="EMP"))


def assignments(reseller: DataFrame) -> DataFrame:
    """Return the assigned territories and sale territory of each order line with a salesperson."""
    return project(
        reseller.filter("employee_id IS NOT NULL"),
        "assigned_sales_territory",
        **tidy_columns(employee_business_id="employee_id"),
        **staged.TERRITORY_GEOGRAPHY,
    )


def employee_territories(
    assignments_df: DataFrame, employees_df: DataFrame, places: DataFrame
) -> DataFrame:
    """Pair each salesperson who has assigned territories with every territory they sold in.

    The territory is the order line's own region, and exists only once a reseller order line has
    supplied a key for it. The assigned list only contributes its minimum item to the source id.
    """
    territories = places.filter(f"source_system = {RESELLER.lineage['source_system']}")
    exploded_df = extend(
        assignments_df, item=f"explode({split_list_items('assigned_sales_territory')})"
    )
    joined_df = link(
        exploded_df, employees_df, ["employee_business_id"], "employee_surr_id"
    )
    joined_df = link(joined_df, territories, GEOGRAPHY_COLUMNS, "geography_surr_id")
    matched_df = joined_df.filter(
        f"{UNKNOWN_KEY} NOT IN (employee_surr_id, geography_surr_id)"
    )
    source_id = business_key("employee_business_id", "item", prefix="EMP_TERR")
    pairs = matched_df.groupBy("employee_surr_id", "geography_surr_id")
    return pairs.agg(*exprs(**RESELLER.lineage, source_id=f"min({source_id})"))


def get_reseller_attributes(reseller: DataFrame) -> DataFrame:
    """Return the name, business type and location from each ``reseller_key``'s first order line."""
    columns = {
        "reseller_key": "reseller_key",
        **tidy_columns("reseller_name", "reseller_business_type"),
        **staged.RESELLER_GEOGRAPHY,
    }
    return staged.extract_reseller_members(
        reseller.filter(staged.HAS_RESELLER), "reseller_key", columns
    )


def resellers(reseller: DataFrame, places: DataFrame) -> DataFrame:
    """Return one reseller per key, with the geography key of its city."""
    members = link(
        get_reseller_attributes(reseller),
        places,
        GEOGRAPHY_COLUMNS,
        "geography_surr_id",
    )
    return extend(members, source_id=business_key("reseller_key", prefix="RESELLER"))


def stores(online: DataFrame) -> DataFrame:
    """Return one store per entity key."""
    columns = tidy_columns(
        "entity_description",
        "entity_type",
        store_status="status_store",
        store_parent_entity="parent_entity_label",
        entity_status="status_entity",
    )
    members = staged.extract_online_members(
        online.filter("entity_key IS NOT NULL"),
        "entity_key",
        {"entity_key": "entity_key", **columns},
    )
    return extend(
        members,
        store_key=business_key("entity_key", prefix="CT"),
        source_id=business_key("entity_key", prefix="STORE"),
    )


def targets(reseller: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Return the distinct sales targets, each with its date key."""
    members = extend(
        staged.get_distinct_targets(reseller),
        **RESELLER.lineage,
        source_id=business_key("target_date", "target", prefix="TGT"),
    )
    return link(members, dates_df, {"target_date": "full_date"}, "date_surr_id")
