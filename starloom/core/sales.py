"""Build the core sales entity from the reseller and online channels."""

from pyspark.sql import DataFrame

from starloom.core import staged
from starloom.core.customers import get_latest_versions
from starloom.functions.calendar import month_of
from starloom.functions.sql import UNKNOWN_KEY, extend, project
from starloom.functions.text import business_key, member_key
from starloom.model.core import GEOGRAPHY_COLUMNS
from starloom.model.feeds import ONLINE, RESELLER
from starloom.operators.joins import link, union, unseen
from starloom.operators.numbering import with_row_numbers


def linked_sales(
    reseller: DataFrame,
    online: DataFrame,
    dates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    places: DataFrame,
    resellers: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Return one row per sale with its seven foreign keys, using the active customer version.

    Each channel joins only the entities it references, which avoids skew from null join keys.
    Small entities are joined first so their string join keys are dropped before a join with a
    growing entity that may require a shuffle.
    """
    # If a customer has several active versions, use the latest, as the star schema does.
    active_customers = get_latest_versions(customers.filter("is_active = 'Y'"))
    lookups = {
        "geography": (places, GEOGRAPHY_COLUMNS),
        "date": (dates, {"order_dt": "full_date"}),
        "employee": (employees, {"employee": "employee_business_id"}),
        "store": (stores, {"store": "source_id"}),
        "product": (products, {"product": "source_id"}),
        "reseller": (resellers, {"reseller": "source_id"}),
        "customer": (active_customers, {"customer": "customer_label"}),
    }

    def resolve_foreign_keys(sales: DataFrame, skip: tuple[str, ...]) -> DataFrame:
        for name, (parent_df, join_keys) in lookups.items():
            if name not in skip:
                sales = link(
                    sales, parent_df, join_keys, f"{name}_surr_id", f"{name}_3nf_id"
                )
        return extend(sales, **{f"{name}_3nf_id": UNKNOWN_KEY for name in skip})

    return union(
        [
            resolve_foreign_keys(
                _project_reseller_sales(reseller), skip=("customer", "store")
            ),
            resolve_foreign_keys(
                _project_online_sales(online), skip=("employee", "reseller")
            ),
        ]
    )


def _project_reseller_sales(reseller: DataFrame) -> DataFrame:
    return project(
        staged.deduplicate_reseller_sales(reseller, through="employee_id"),
        "quantity",
        "unit_price",
        "cost",
        sales_order_id=staged.RESELLER_SALE_ID,
        sales_amount="total_sales",
        order_dt="sales_order_date",
        product=member_key("product_key", prefix="AW_PROD"),
        reseller=member_key("reseller_key", prefix="RESELLER"),
        employee="trim(employee_id)",
        **staged.RESELLER_GEOGRAPHY,
        **RESELLER.lineage,
        source_id=business_key("sales_order_number", "product_key", prefix="AW_ROW"),
    )


def _project_online_sales(online: DataFrame) -> DataFrame:
    """Select the online sales columns. The feed has no quantity, so ``cost`` is the unit cost."""
    return project(
        staged.filter_online_sales(online),
        "sales_amount",
        "unit_price",
        sales_order_id=staged.ONLINE_SALE_ID,
        cost="unit_cost",
        order_dt="full_date",
        product=member_key("product_description", prefix="CT_PROD"),
        store=member_key("entity_key", prefix="STORE"),
        customer="trim(customer_label)",
        **staged.BUYER_GEOGRAPHY,
        **ONLINE.lineage,
        source_id=business_key("online_sales_key", prefix="CT_ROW"),
    )


def assign_consecutive_sale_keys(
    online: DataFrame, existing: DataFrame, last_key: int
) -> DataFrame:
    """Assign surrogate keys starting at ``last_key + 1`` to online sales not in ``existing``.

    Keys are ordered by month and sales order ID. Unlike the keys from a regular load, they have
    no gaps, which requires a sort and a checkpoint.
    """
    sales = project(
        staged.filter_online_sales(online),
        sales_order_id=staged.ONLINE_SALE_ID,
        sales_month=month_of("full_date"),
    )
    new_sales = unseen(
        sales, existing.select("sales_order_id").distinct(), ["sales_order_id"]
    )
    return with_row_numbers(
        new_sales, "sales_surr_id", ["sales_month", "sales_order_id"], last_key
    )
