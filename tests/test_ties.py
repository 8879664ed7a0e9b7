"""Tests on handwritten rows for tie-breaking and sentinel rules that random data rarely covers."""

from collections import Counter

import pytest

from starloom.analytics.networks import roll_up_store_hierarchy
from starloom.core.entities import employees
from starloom.model import core, star
from starloom.model.feeds import RESELLER, STAGED_RESELLER
from starloom.reports.sales import top_products
from starloom.staging.rows import get_unstaged_sales
from tests.staged_rows import line
from tests.support import count_row_occurrences, create_table_df


@pytest.mark.parametrize(
    ("column", "sentinel"),
    [("product_key", -999999), ("reseller_key", -999999), ("employee_id", "n.a.")],
)
def test_null_in_order_line_key_matches_sentinel(spark, column, sentinel):
    def make_order_lines(*values) -> list[dict]:
        indexed_values = enumerate(values)
        return [
            line(f"R{n}", **{column: value}, delivery_dt="2024-02-01")
            for n, value in indexed_values
        ]

    staged_df = create_table_df(
        spark, STAGED_RESELLER, *make_order_lines(None, sentinel, None)
    )
    incoming_df = create_table_df(
        spark, RESELLER.accepted, *make_order_lines(sentinel, None, 5)
    )
    assert count_row_occurrences(
        get_unstaged_sales(incoming_df, staged_df, RESELLER), "sales_order_number"
    ) == {"R2": 1}


def test_employee_deduplication_ignores_order_number_padding(spark):
    order_lines = [
        line(" R2", salesperson_fullname="Later"),
        line("R1", salesperson_fullname="Sooner"),
    ]
    assert count_row_occurrences(
        employees(create_table_df(spark, STAGED_RESELLER, *order_lines)), "name"
    ) == {"Sooner": 1}


def test_top_products_breaks_profit_ties_by_id_and_computes_share_of_total_sales(spark):
    product_ids = range(1, 5)
    sales = [
        {"product_3nf_id": n, "order_dt": "2024-01-01", "sales_amount": 5}
        for n in product_ids
    ]
    products = [{"product_surr_id": 9 - n, "product_3nf_id": n} for n in product_ids]
    top_products_df = top_products(
        create_table_df(spark, core.SALES, *sales),
        create_table_df(spark, star.DIM_PRODUCTS, *products),
        places=2,
    )
    assert count_row_occurrences(
        top_products_df, "profit_rank", "product_3nf_id", "sales_share"
    ) == Counter([(1, 1, 0.25), (2, 2, 0.25)])


def test_ambiguous_parent_store_name_resolves_to_lowest_id(spark):
    hierarchy = {
        1: ("Hub", "n.a."),
        2: ("Hub", "n.a."),
        3: ("Shop", "Hub"),
        4: ("n.a.", "Gone"),
    }
    stores = [
        {
            "store_3nf_id": store_id,
            "entity_description": name,
            "store_parent_entity": parent,
        }
        for store_id, (name, parent) in hierarchy.items()
    ]
    sales_df = create_table_df(
        spark, core.SALES, {"store_3nf_id": 3, "sales_amount": 7}
    )
    totals_df = roll_up_store_hierarchy(
        create_table_df(spark, star.DIM_STORES, *stores), sales_df
    )
    assert count_row_occurrences(
        totals_df, "store_3nf_id", "member_count", "total_sales"
    ) == Counter([(1, 2, 7), (2, 1, 0), (3, 1, 7), (4, 1, 0)])
