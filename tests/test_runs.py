"""Test an initial core and star load, then an incremental load that succeeds after two failures."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from starloom.model import core, star
from starloom.model.feeds import STAGED_ONLINE, STAGED_RESELLER
from starloom.operators.joins import union
from starloom.quality.queries import check_feed_fields, check_table_rules
from starloom.runs.drill import run_until_failure
from starloom.runs.load import WAREHOUSE_LOAD
from starloom.sources.warehouse import Warehouse
from starloom.star.slices import read_sales_between, aggregate_by_attributes
from tests.staged_rows import APRIL, MARCH, line, make_staged_sale
from tests.support import count_row_occurrences, get_log_entries, store


def _get_keys_by_table(warehouse: Warehouse) -> dict[str, Counter]:
    tables = (core.SALES, core.PRODUCTS, *star.DIMENSIONS, *star.FACTS)
    return {
        table.name: count_row_occurrences(warehouse.read(table), table.key, "source_id")
        for table in tables
    }


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory) -> tuple[Warehouse, dict]:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")), MARCH)
    store(warehouse, STAGED_ONLINE, make_staged_sale(1), make_staged_sale(2, None))
    store(
        warehouse,
        STAGED_RESELLER,
        line("R1"),
        line("R1", product_key=2, employee_id="E2"),
    )
    WAREHOUSE_LOAD.run(warehouse)
    return warehouse, _get_keys_by_table(warehouse)


@pytest.fixture(scope="module")
def loaded(first_run) -> Warehouse:
    warehouse = first_run[0].reopened(APRIL)
    sale_with_new_attributes = make_staged_sale(
        3, "2024-03-05", occupation="Cook", brand_name="New"
    )
    store(
        warehouse,
        STAGED_ONLINE,
        sale_with_new_attributes,
        make_staged_sale(4, "2023-12-31", customer_label=None),
    )
    store(warehouse, STAGED_RESELLER, line("R1", total_sales=1, reseller_key=8))
    run_until_failure(warehouse, core.SALES)
    run_until_failure(warehouse, star.FCT_SALES)
    assert warehouse.read(star.FCT_SALES).count() == 3
    WAREHOUSE_LOAD.run(warehouse.reopened(APRIL))
    return warehouse


def test_each_dated_sale_produces_one_fact_row(loaded):
    assert count_row_occurrences(
        loaded.read(star.FCT_SALES), "sales_order_id", "profit", "insert_dt"
    ) == {
        ("AW|R1|2024-01-20|1", 100, MARCH): 1,
        ("AW|R1|2024-01-20|2", 100, MARCH): 1,
        ("CT|n.a.|1", 6, MARCH): 1,
        ("CT|n.a.|3", 6, APRIL): 1,
        ("CT|n.a.|4", 6, APRIL): 1,
    }


def test_surrogate_keys_are_stable_across_runs(first_run, loaded):
    current_keys = _get_keys_by_table(loaded)
    assert all(keys <= current_keys[name] for name, keys in first_run[1].items())


def test_fact_references_customer_version_active_at_load_time(loaded):
    by_occupation_df = aggregate_by_attributes(
        loaded, loaded.read(star.FCT_SALES), {star.DIM_CUSTOMERS: ["occupation"]}
    )
    assert dict(by_occupation_df.select("occupation", "sales").collect()) == {
        "Baker": 10,
        "Cook": 10,
        "n.a.": 210,
    }


def test_scd2_end_date_is_previous_day_in_core_and_run_date_in_star(loaded):
    expected_end_dates = {
        core.CUSTOMERS: date(2024, 3, 31),
        star.DIM_CUSTOMERS: date(2024, 4, 1),
    }
    for table, end_date in expected_end_dates.items():
        expired_df = loaded.read(table).filter("is_active = 'N'")
        assert count_row_occurrences(
            expired_df, "end_dt", "insert_dt", "update_dt"
        ) == {(end_date, MARCH, APRIL): 1}


@pytest.mark.parametrize(
    ("dimension", "sales"),
    [
        (star.DIM_RESELLERS, {"RESELLER|7": 2, "-1": 3}),
        (star.DIM_STORES, {"STORE|5": 3, "-1": 2}),
        (star.DIM_EMPLOYEES, {"EMP|E1": 1, "EMP|E2": 1, "-1": 3}),
        (star.DIM_PRODUCTS, {"AW_PROD|1": 1, "AW_PROD|2": 1, "CT_PROD|Kettle": 3}),
        (star.DIM_GEOGRAPHY, {"Norway|n.a.|Oslo|City": 5}),
        (
            star.DIM_DATES,
            {"2023-12-31": 1, "2024-01-20": 2, "2024-02-10": 1, "2024-03-05": 1},
        ),
    ],
)
def test_facts_join_to_expected_dimension_rows(loaded, dimension, sales):
    totals_df = aggregate_by_attributes(
        loaded, loaded.read(star.FCT_SALES), {dimension: ["source_id"]}
    )
    assert dict(totals_df.select("source_id", "sale_count").collect()) == sales


def test_existing_entity_retains_initial_attributes(loaded):
    assert count_row_occurrences(loaded.read(star.DIM_PRODUCTS), "brand_name") == {
        "n.a.": 4
    }


def test_identical_targets_are_deduplicated_across_salespeople(loaded):
    assert count_row_occurrences(loaded.read(star.FCT_TARGETS), "source_id") == {
        "TGT|2024-01-01|500.0000": 1
    }


def test_lineage_columns_are_populated(loaded):
    lineage_exprs = ("source_system", "source_entity", "source_id IS NULL")
    entities_df = union(
        loaded.read(table).selectExpr(*lineage_exprs)
        for table in core.ENTITIES.values()
    )
    assert set(count_row_occurrences(entities_df)) == {
        ("MANUAL", "MANUAL", False),
        ("BL_CL", "BL_CL", False),
        ("SA_AW", "SRC_SALES", False),
        ("SA_CT", "online_cb", False),
        ("SA_CT", "SRC_ONLINE_SALES", False),
    }
    assert set(count_row_occurrences(loaded.read(star.FCT_SALES), *lineage_exprs)) == {
        ("BL_3NF", "CE_SALES_ORDERS", False)
    }


def test_load_log_retains_failed_attempts(loaded):
    entries = [entry[:2] for entry in get_log_entries(loaded, "load_fct_sales_orders")]
    assert entries == [("loaded", 3), ("error", 0), ("loaded", 2)]


def test_all_tables_pass_data_quality_rules(spark, loaded):
    assert check_table_rules(spark, loaded.folder).collect() == []


def test_feed_check_raises_when_feeds_are_missing(spark, loaded):
    with pytest.raises(AnalysisException, match="reseller_feed"):
        check_feed_fields(spark, loaded.folder)


def test_date_range_read_prunes_month_partitions(loaded):
    sales_df = read_sales_between(loaded, date(2024, 1, 21), date(2024, 2, 10))
    assert count_row_occurrences(sales_df, "sales_order_id") == {"CT|n.a.|1": 1}
    input_partitions = {path.split("/")[-3] for path in sales_df.inputFiles()}
    assert input_partitions == {"sales_month=2024-01-01", "sales_month=2024-02-01"}
