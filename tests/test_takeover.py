"""Tests for migrating a warehouse exported by another system and repairing its stored facts."""

from collections import Counter
from datetime import date, datetime

import pytest
from starloom.core.queries import core_sales_orders_load
from starloom.definitions import get_definition
from starloom.model import core, star
from starloom.model.table import Table
from starloom.operators.constraints import ConstraintViolation
from starloom.runs.load import migrate_warehouse
from starloom.runs.queries import warehouse_takeover_run
from starloom.sources.exports import read_export
from starloom.sources.warehouse import Warehouse
from starloom.star.load import STAR_LOAD
from starloom.star.queries import fact_sales_load
from starloom.star.repairs import RepairResult, relink_late_members, restate_sales
from tests.staged_rows import MARCH
from tests.support import (
    count_row_occurrences,
    get_log_entries,
    create_table_df,
    run_sql,
    store,
)

RUN_AT = datetime(2025, 1, 15)

# Look up the dimension members of exported facts or sales in the exported dimension tables.
FACT_DIMENSIONS_SQL = """
    SELECT sales_order_id, sales_dt, sales_amount, c.customer_label, p.source_id AS product,
           e.source_id AS employee, r.source_id AS reseller, s.source_id AS store,
           city, state, country
    FROM ({}) f
    LEFT JOIN dim_customers c ON c.customer_surr_id = nullif(f.customer_surr_id, -1)
    LEFT JOIN dim_products p ON p.product_surr_id = nullif(f.product_surr_id, -1)
    LEFT JOIN dim_employees e ON e.employee_surr_id = nullif(f.employee_surr_id, -1)
    LEFT JOIN dim_resellers r ON r.reseller_surr_id = nullif(f.reseller_surr_id, -1)
    LEFT JOIN dim_stores s ON s.store_surr_id = nullif(f.store_surr_id, -1)
    LEFT JOIN dim_geography g ON g.geography_surr_id = nullif(f.geography_surr_id, -1)
"""


def _query_tuples(data_dir: str, statement: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


@pytest.fixture(scope="module")
def taken_over(spark, data_dirs, tmp_path_factory) -> Warehouse:
    folder = str(tmp_path_factory.mktemp("warehouse"))
    migrate_warehouse(spark, data_dirs["sample"], folder, RUN_AT)
    return Warehouse(spark, folder, RUN_AT)


def test_migration_preserves_dimension_members_for_sales_from_every_layer(
    spark, data_dirs
):
    data_dir = data_dirs["sample"]
    facts = warehouse_takeover_run(spark, data_dir).collect()
    exported_facts = _query_tuples(
        data_dir, FACT_DIMENSIONS_SQL.format("FROM fct_sales_orders")
    )
    assert Counter(row[2:] for row in facts if row.old_id) == Counter(exported_facts)

    new_facts = {row.sales_order_id: row for row in facts if not row.old_id}
    assert len(new_facts) + len(exported_facts) == len(facts)
    unpublished_sql = "FROM ({}) ANTI JOIN fct_sales_orders USING (sales_order_id)"
    core_sql = unpublished_sql.format(get_definition(fact_sales_load).sql)
    for expected in _query_tuples(data_dir, FACT_DIMENSIONS_SQL.format(core_sql)):
        actual = new_facts.pop(expected[0])
        # The run may have published a customer version that the export lacked.
        assert actual[2:] == (
            *expected[:3],
            expected[3] or actual.customer_label,
            *expected[4:],
        )

    staging_sql = unpublished_sql.format(get_definition(core_sales_orders_load).sql)
    for expected in run_sql(data_dir, staging_sql).to_pylist():
        actual = new_facts.pop(expected["sales_order_id"])
        label = actual.customer_label
        assert expected["customer_ref"] == ("-1" if label is None else f"CUST|{label}")
        assert expected["city"] == ("n.a." if actual.city is None else actual.city)
        for column in ("product_ref", "employee_ref", "reseller_ref", "store_ref"):
            assert expected[column] == (actual[column] or "-1")
    assert not new_facts


@pytest.mark.parametrize("dimension", star.DIMENSIONS, ids=lambda table: table.name)
def test_migration_keeps_core_ids_stable_and_unique(
    spark, data_dirs, taken_over, dimension
):
    id_columns = (dimension.key, star.core_id(dimension))
    dimension_df = taken_over.read(dimension)
    assert count_row_occurrences(
        read_export(spark, data_dirs["sample"], dimension), *id_columns
    ) <= count_row_occurrences(dimension_df, *id_columns)
    assert set(
        count_row_occurrences(dimension_df, star.core_id(dimension)).values()
    ) == {1}


def test_new_facts_have_matching_date_keys(taken_over):
    new_facts_df = taken_over.written(star.FCT_SALES).join(
        taken_over.read(star.DIM_DATES), "date_surr_id"
    )
    assert count_row_occurrences(new_facts_df, "sales_dt = full_date") == {
        True: taken_over.written(star.FCT_SALES).count()
    }


def test_rerunning_migration_adds_no_rows(spark, data_dirs, taken_over):
    rerun_results = migrate_warehouse(
        spark, data_dirs["sample"], taken_over.folder, RUN_AT
    )
    assert not any(result.added for result in rerun_results.values())


def _attach_rows(warehouse: Warehouse, table: Table, *rows: dict) -> None:
    path = f"{warehouse.folder}-exports/{table.name}"
    create_table_df(warehouse.spark, table, *rows).write.parquet(path)
    warehouse.attach(table, path)


@pytest.mark.parametrize(("core_id", "source_id"), [(31, "STORE|5"), (30, "STORE|6")])
def test_merge_rejects_changed_or_duplicate_core_id(warehouse, core_id, source_id):
    store(warehouse, star.DIM_STORES, {"store_3nf_id": 30, "source_id": "STORE|5"})
    store(warehouse, core.STORES, {"store_surr_id": core_id, "source_id": source_id})
    with pytest.raises(ConstraintViolation, match="would change or repeat a core id"):
        STAR_LOAD.step_for(star.DIM_STORES).run(warehouse)
    assert count_row_occurrences(
        warehouse.read(star.DIM_STORES), "store_3nf_id", "source_id"
    ) == {(30, "STORE|5"): 1}
    assert get_log_entries(warehouse, "load_dim_stores")[-1][0] == "error"


def _make_fact_row(
    surrogate_key: int, order_id: str, sales_date: str, **overrides
) -> dict:
    fact = {
        "sales_order_surr_id": surrogate_key,
        "sales_order_id": order_id,
        "sales_dt": sales_date,
        "profit": 0,
    }
    return fact | dict.fromkeys(star.FCT_SALES.links, 1) | overrides


def _get_last_written_months(warehouse: Warehouse) -> set[str]:
    latest_commit = warehouse.latest(star.FCT_SALES)
    return set(
        count_row_occurrences(
            warehouse.read(star.FCT_SALES, latest_commit.version - 1),
            "string(sales_month)",
        )
    )


def test_relink_updates_only_unknown_keys_and_moves_fact_to_correct_partition(
    warehouse,
):
    unresolved_fact = _make_fact_row(
        1, "A", "1900-01-01", date_surr_id=-1, product_surr_id=-1, store_surr_id=-1
    )
    store(
        warehouse, star.FCT_SALES, unresolved_fact, _make_fact_row(2, "B", "2024-01-05")
    )
    sale_fields = {"order_dt": "2024-02-06", "product_3nf_id": 70, "store_3nf_id": 80}
    store(
        warehouse,
        core.SALES,
        *({"sales_order_id": order_id, **sale_fields} for order_id in "AB"),
    )
    store(warehouse, star.DIM_DATES, {"date_surr_id": 6, "full_date": "2024-02-06"})
    store(warehouse, star.DIM_PRODUCTS, {"product_surr_id": 7, "product_3nf_id": 70})

    assert [relink_late_members(warehouse) for _ in range(2)] == [
        RepairResult(updated=1),
        RepairResult(),
    ]
    key_columns = ("date_surr_id", "product_surr_id", "store_surr_id")
    assert count_row_occurrences(
        warehouse.read(star.FCT_SALES), "sales_month", *key_columns, "update_dt"
    ) == {
        (date(2024, 2, 1), 6, 7, -1, MARCH): 1,
        (date(2024, 1, 1), 1, 1, 1, None): 1,
    }
    assert _get_last_written_months(warehouse) == {"2024-02-01"}


def test_restate_updates_and_deletes_in_one_commit_and_skips_unaffected_partitions(
    warehouse,
):
    month_by_order = {"changed": 1, "doubled": 2, "withdrawn": 3, "right": 4}
    facts = [
        _make_fact_row(month, order_id, f"2024-{month}-05")
        for order_id, month in month_by_order.items()
    ]
    store(warehouse, star.FCT_SALES, *facts, _make_fact_row(9, "doubled", "2024-01-06"))
    cost_by_order = {"changed": 5, "doubled": None, "right": None, "unpublished": 1}
    store(
        warehouse,
        core.SALES,
        *(
            {"sales_order_id": order_id, "cost": cost}
            for order_id, cost in cost_by_order.items()
        ),
    )

    assert [restate_sales(warehouse) for _ in range(2)] == [
        RepairResult(1, 2),
        RepairResult(),
    ]
    assert count_row_occurrences(
        warehouse.read(star.FCT_SALES), "sales_order_surr_id", "profit", "update_dt"
    ) == {
        (1, -5, MARCH): 1,
        (2, 0, None): 1,
        (4, 0, None): 1,
    }
    assert warehouse.latest(star.FCT_SALES).version == 2
    assert _get_last_written_months(warehouse) == {"2024-01-01"}
    assert get_log_entries(warehouse, "restate_fact_sales")[0] == (
        "loaded",
        3,
        "updated=1, removed=2",
    )
