"""Schemas for the two sales extracts and the staging tables derived from them."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from starloom.model.table import AMOUNT, DATE, TEXT, TIMESTAMP, WEIGHT, Table, texts


@dataclass(frozen=True)
class Field:
    """A column in a source extract.

    Attributes:
        header: Column name in the source file.
        staged_as: Column name in staging, if different.
        type: Data type in staging.
        currency: Whether the numeric value may contain '$' and ','.
        required: Whether a missing value counts as a missing key.
    """

    header: str
    staged_as: str | None = None
    type: str = TEXT
    currency: bool = False
    required: bool = False

    @property
    def name(self) -> str:
        """The column name in staging."""
        return self.staged_as or self.header

    @property
    def is_text(self) -> bool:
        """Whether this is a string column, for which any text is valid."""
        return self.type == TEXT


@dataclass(frozen=True, eq=False)
class Feed:
    """The schema and staging rules for one sales channel's extract.

    Attributes:
        name: Sales channel name.
        fields: Source columns, in file order.
        identity: Staging columns that form a sale's business key. Each nullable column maps to
            the SQL sentinel that replaces null in comparisons.
        one_row_per_key: Whether staging deduplicates by business key, even when the rows differ.
        trims_text: Whether staging trims leading and trailing spaces from strings.
        lineage: Source metadata recorded on rows from this feed, as SQL expressions.
        constants: String columns added to every row in staging, as SQL expressions.
    """

    name: str
    fields: tuple[Field, ...]
    identity: Mapping[str, str | None]
    one_row_per_key: bool
    trims_text: bool
    lineage: Mapping[str, str]
    constants: Mapping[str, str]

    def __repr__(self) -> str:
        return f"Feed({self.name})"

    @property
    def headers(self) -> list[str]:
        """The column names in the source file."""
        return [field.header for field in self.fields]

    @property
    def typed_columns(self) -> dict[str, str]:
        """A mapping of staging column names to data types, in file order."""
        return {field.name: field.type for field in self.fields}

    def columns_through(self, *required_columns: str) -> list[str]:
        """Return the staging columns up to and including the last of ``required_columns``.

        This prefix is enough to select the first row in sort order: later columns only break ties
        between rows that already match on every required column.
        """
        columns = list(self.typed_columns)
        return columns[: max(map(columns.index, required_columns)) + 1]

    def field(self, header: str) -> Field:
        """Return the field with the given source header."""
        return self.fields[self.headers.index(header)]

    @cached_property
    def archive(self) -> Table:
        """The table of raw rows, stored as strings with their file's delivery date."""
        return Table(f"{self.name}_feed", {**texts(*self.headers), "delivery_dt": DATE})

    @cached_property
    def quarantine(self) -> Table:
        """The table of rejected rows, stored unchanged with a rejection reason."""
        error_columns = texts("reason", "field_name", "raw_value")
        return Table(
            f"quarantined_{self.name}", {**self.archive.columns, **error_columns}
        )

    @cached_property
    def accepted(self) -> Table:
        """The table of valid rows, typed but not yet deduplicated."""
        return Table(
            f"accepted_{self.name}", {**self.typed_columns, "delivery_dt": DATE}
        )

    @cached_property
    def staged(self) -> Table:
        """The staging table."""
        metadata_columns = {
            **texts(*self.constants),
            "ta_insert_dt": TIMESTAMP,
            "delivery_dt": DATE,
        }
        return Table(
            f"staged_{self.name}",
            {**self.typed_columns, **metadata_columns},
            natural_key=tuple(self.identity) if self.one_row_per_key else (),
        )


RESELLER = Feed(
    name="reseller",
    # Reseller extract schema: one row per order line.
    fields=(
        Field("sales_order_number", required=True),
        Field("sales_order_date", type=DATE, required=True),
        Field("sales_order_date_day_of_week"),
        Field("quantity", type="int"),
        Field("unit_price", type=AMOUNT, currency=True),
        Field("total_sales", type=AMOUNT, currency=True),
        Field("cost", type=AMOUNT, currency=True),
        Field("product_key", type="bigint"),
        Field("product_name"),
        Field("reseller_key", type="bigint"),
        Field("reseller_name"),
        Field("reseller_business_type"),
        Field("reseller_city"),
        Field("reseller_state"),
        Field("reseller_country"),
        Field("employee_id"),
        Field("salesperson_fullname"),
        Field("salesperson_title"),
        Field("email_address"),
        Field("sales_territory_key", type="bigint"),
        Field("assigned_sales_territory"),
        Field("sales_territory_region"),
        Field("sales_territory_country"),
        Field("sales_territory_group"),
        Field("target", type=AMOUNT, currency=True),
        Field("target_date", type=DATE),
        Field("target_date_day_of_week"),
    ),
    identity={
        "sales_order_number": None,
        "sales_order_date": None,
        "product_key": "-999999",
        "reseller_key": "-999999",
        "employee_id": "'n.a.'",
    },
    one_row_per_key=False,
    trims_text=True,
    lineage={"source_system": "'SA_AW'", "source_entity": "'SRC_SALES'"},
    constants={},
)

ONLINE = Feed(
    name="online",
    # Online extract schema: one row per sale.
    fields=(
        Field("onlinesaleskey", "online_sales_key", "bigint", required=True),
        Field("salesamount", "sales_amount", AMOUNT),
        Field("salesordernumber", "sales_order_number"),
        Field("fulldatelabel", "full_date", DATE),
        Field("customerlabel", "customer_label"),
        Field("quatter", "quarter_label"),
        Field("birthdate", "birth_date", DATE),
        Field("gender"),
        Field("education"),
        Field("occupation"),
        Field("statusstore", "status_store"),
        Field("entitykey", "entity_key", "bigint"),
        Field("parententitylabel", "parent_entity_label"),
        Field("entitydescription", "entity_description"),
        Field("entitytype", "entity_type"),
        Field("statusentity", "status_entity"),
        Field("geographytype", "geography_type"),
        Field("continentname", "continent_name"),
        Field("cityname", "city_name"),
        Field("stateprovincename", "state_province_name"),
        Field("regioncountryname", "region_country_name"),
        Field("productdescription", "product_description"),
        Field("manufacturer"),
        Field("brandname", "brand_name"),
        Field("classname", "class_name"),
        Field("stylename", "style_name"),
        Field("size", "size_txt"),
        Field("weight", "weight_num", WEIGHT),
        Field("stocktypename", "stock_type_name"),
        Field("unitcost", "unit_cost", AMOUNT),
        Field("unitprice", "unit_price", AMOUNT),
        Field("statusproduct", "status_product"),
        Field("productsubcategorylabel", "product_subcategory_label"),
        Field("productsubcategorydescription", "product_subcategory_description"),
        Field("productcategorydescription", "product_category_description"),
        Field("customer_name"),
        Field("europeseason", "europe_season"),
        Field("northamericaseason", "north_america_season"),
        Field("asiaseason", "asia_season"),
        Field("yearlyincome", "yearly_income", AMOUNT),
        Field("totalchildren", "total_children", "smallint"),
        Field("numberchildrenathome", "number_children_at_home", "smallint"),
        Field("houseownerflag", "house_owner_flag"),
        Field("numbercarsowned", "number_cars_owned", "smallint"),
        Field("datefirstpurchase", "date_first_purchase", DATE),
    ),
    identity={"online_sales_key": None},
    one_row_per_key=True,
    trims_text=False,
    lineage={"source_system": "'SA_CT'", "source_entity": "'online_cb'"},
    constants={"source_entity": "'online_cb'"},
)

# All feeds, in daily load order.
FEEDS = (RESELLER, ONLINE)

STAGED_RESELLER = RESELLER.staged
STAGED_ONLINE = ONLINE.staged

# Arrival order of staged rows: by load timestamp, then by delivery date.
ARRIVAL_COLUMNS = ("ta_insert_dt", "delivery_dt")
