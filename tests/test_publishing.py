"""Test which core sales are published to the sales fact table, using synthetic data."""

from collections import Counter

from starloom.model import core, star
from starloom.star import facts
from starloom.star.publishing import publish_sales
from tests.support import count_row_occurrences, create_table_df, store


def test_deduplicates_only_unpublished_sales_with_duplicate_ids(
    spark, warehouse, tmp_path, monkeypatch
):
    def dedupe_spy(sales_df):
        dedupe_input_counts.update(count_row_occurrences(sales_df, "sales_order_id"))
        return original_first_sales(sales_df)

    order_ids = [*(f"S{number}" for number in range(50)), "S7", "S9", None, None]
    sales = (
        {"sales_surr_id": key, "sales_order_id": order_id}
        for key, order_id in enumerate(order_ids)
    )
    create_table_df(spark, core.SALES, *sales).write.parquet(str(tmp_path / "sales"))
    warehouse.attach(core.SALES, str(tmp_path / "sales"))
    store(warehouse, star.FCT_SALES, {"sales_order_id": "S9", "sales_dt": "2024-01-05"})
    original_first_sales = facts.first_sales
    dedupe_input_counts = Counter()
    monkeypatch.setattr(facts, "first_sales", dedupe_spy)

    assert publish_sales(warehouse).added == 50
    assert dedupe_input_counts == {"S7": 2, None: 2}
    inserted = count_row_occurrences(
        warehouse.read(star.FCT_SALES, after=1), "sales_3nf_id"
    )
    assert inserted == Counter({*range(50), 52} - {9})
