"""Build the legacy sales entity from the reseller and online channels."""

from pyspark.sql import DataFrame

from starloom.core import staged
from starloom.core.customers import get_active_versions
from starloom.functions.calendar import or_unknown_day
from starloom.functions.sql import UNKNOWN_KEY, extend, project
from starloom.functions.text import business_key
from starloom.legacy import keys
from starloom.model.feeds import ONLINE, RESELLER
from starloom.model.legacy import SALES
from starloom.operators.joins import link, lookup, union


def linked_sales(
    reseller: DataFrame,
    online: DataFrame,
    days: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    resellers: DataFrame,
    employees: DataFrame,
    stores: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Return one row per sale with its foreign keys.

    Customers are referenced by both surrogate key and version start date.
    """

    def resolve_foreign_keys(sales: DataFrame, **parents: DataFrame) -> DataFrame:
        sales = link(sales, days, {"event_dt": "date_dt"}, "date_surr_id")
        for name, parent_df in parents.items():
            sales = link(sales, parent_df, [f"{name}_nk"], f"{name}_surr_id")
        return sales

    reseller_sales = resolve_foreign_keys(
        _project_reseller_sales(reseller),
        employee=employees,
        territory=territories,
        product=products,
        reseller=resellers,
    )
    online_sales = lookup(
        resolve_foreign_keys(
            _project_online_sales(online), store=stores, product=products
        ),
        get_active_versions(customers),
        on=["customer_label"],
        take={"customer_surr_id": "customer_surr_id", "customer_start_dt": "start_dt"},
    )
    return extend(
        union([reseller_sales, online_sales]),
        **{name: f"coalesce({name}, {UNKNOWN_KEY})" for name in SALES.links},
        customer_start_dt=or_unknown_day("customer_start_dt"),
    )


def _project_reseller_sales(reseller: DataFrame) -> DataFrame:
    return project(
        staged.deduplicate_reseller_sales(reseller, through="sales_territory_key"),
        "quantity",
        "unit_price",
        sales_nk=business_key(
            "sales_order_number", "product_key", "sales_order_date", prefix="AW"
        ),
        order_nk=business_key("sales_order_number", prefix="AW"),
        order_no="sales_order_number",
        event_dt="sales_order_date",
        sales_amt="total_sales",
        cost_amt="cost",
        product_nk=keys.RESELLER_PRODUCT_KEY,
        reseller_nk=keys.RESELLER,
        employee_nk=keys.EMPLOYEE_KEY,
        territory_nk=keys.TERRITORY_KEY,
        **RESELLER.lineage,
        source_id=keys.source_id("AW_ROW", "sales_order_number"),
    )


def _project_online_sales(online: DataFrame) -> DataFrame:
    return project(
        staged.filter_online_sales(online),
        "unit_price",
        sales_nk=staged.ONLINE_SALE_ID,
        order_nk=business_key("sales_order_number", prefix="CT"),
        order_no="sales_order_number",
        event_dt="full_date",
        sales_amt="sales_amount",
        product_nk=keys.ONLINE_PRODUCT_KEY,
        store_nk=keys.STORE,
        customer_label="trim(customer_label)",
        **ONLINE.lineage,
        source_id=keys.source_id("ONLINE_SALES_KEY", "online_sales_key"),
    )
