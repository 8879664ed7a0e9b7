"""Tests for individual load steps and load plans across multiple runs."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from starloom.core import entities
from starloom.core.load import CORE_LOAD
from starloom.legacy.load import LEGACY_LOAD
from starloom.model import core, legacy, star
from starloom.model.feeds import STAGED_ONLINE, STAGED_RESELLER
from starloom.operators.constraints import ConstraintViolation
from starloom.plans.defaults import load_default_members
from starloom.plans.plan import Plan
from starloom.plans.steps import Insert
from starloom.quality.rules import find_rule_violations
from starloom.runs.load import WAREHOUSE_LOAD
from starloom.star.load import STAR_LOAD
from starloom.star.months import fact_months, months_of_calendar
from tests.staged_rows import APRIL, MARCH, MAY, line, make_staged_sale
from tests.support import (
    count_row_occurrences,
    create_df,
    get_log_entries,
    create_table_df,
    store,
)


def test_step_reads_each_staged_load_once(warehouse):
    processed_batches = []

    def build_stores(online_df):
        processed_batches.append(count_row_occurrences(online_df, "online_sales_key"))
        return entities.stores(online_df)

    step = Insert(core.STORES, build_stores, new=(STAGED_ONLINE,))
    for key in (1, 2):
        store(
            warehouse,
            STAGED_ONLINE,
            make_staged_sale(key),
            make_staged_sale(-key, entity_type="Hub"),
        )
        step.run(warehouse)
        step.run(warehouse)
    assert processed_batches == [Counter([1, -1]), Counter([2, -2])]
    assert [
        message for _, _, message in get_log_entries(warehouse, "load_core_stores")
    ] == [
        "inserted=1, keys with conflicting values=1",
        "no new source rows",
        "inserted=0, keys with conflicting values=0",
        "no new source rows",
    ]


@pytest.mark.parametrize("plan", [CORE_LOAD, LEGACY_LOAD], ids=["core", "legacy"])
def test_reprocessing_all_staged_rows_is_idempotent(warehouse, data_dirs, plan):
    for run_warehouse in (warehouse, warehouse.reopened(APRIL)):
        for table in (STAGED_RESELLER, STAGED_ONLINE):
            run_warehouse.attach(table, f"{data_dirs['awkward']}/{table.name}.parquet")
        results = plan.run(run_warehouse)
    changed = {
        table.name
        for table, result in results.items()
        if result.added or result.changed
    }
    assert all("seen_" in name for name in changed)


def test_unchanged_or_late_arriving_sales_create_no_customer_version(warehouse):
    initial_sales = [
        make_staged_sale(1),
        make_staged_sale(2, customer_label="C2", yearly_income="10.004"),
    ]
    newer_sales = [
        make_staged_sale(3, "2024-02-11", yearly_income=0),
        make_staged_sale(4, "2024-02-12", customer_label=" C2", yearly_income="9.996"),
    ]
    late_sales = [make_staged_sale(5, "2020-01-01", occupation="Pupil")]
    for run_at, sales in {
        MARCH: initial_sales,
        APRIL: newer_sales,
        MAY: late_sales,
    }.items():
        run_warehouse = warehouse.reopened(run_at)
        store(run_warehouse, STAGED_ONLINE, *sales)
        CORE_LOAD.needed_for(core.CUSTOMERS).run(run_warehouse)
    assert count_row_occurrences(
        warehouse.read(core.CUSTOMERS), "customer_label"
    ) == Counter(["N/A", "C1", "C2"])


@pytest.mark.parametrize(
    ("plan", "table"),
    [(WAREHOUSE_LOAD, star.DIM_CUSTOMERS), (LEGACY_LOAD, legacy.CUSTOMERS)],
    ids=["warehouse", "legacy"],
)
def test_single_change_rewrites_one_bucket_and_skips_expired_versions(
    warehouse, plan, table
):
    def make_customer_sales(first_key: int, occupation: str) -> list[dict]:
        return [
            make_staged_sale(
                first_key + n, customer_label=f"C{n}", occupation=occupation
            )
            for n in range(200)
        ]

    plan, updates = plan.needed_for(table), [
        make_staged_sale(999, customer_label="C7", occupation="Pilot")
    ]
    for run_at, sales in {
        MARCH: make_customer_sales(0, "Baker"),
        APRIL: make_customer_sales(200, "Cook"),
    }.items():
        store(warehouse.reopened(run_at), STAGED_ONLINE, *sales)
        plan.run(warehouse.reopened(run_at))
    customer_tables = (target for target in plan.tables if "customers" in target.name)
    versions = {target: warehouse.latest(target).version for target in customer_tables}
    store(warehouse.reopened(MAY), STAGED_ONLINE, *updates)
    plan.run(warehouse.reopened(MAY))

    for target, version in versions.items():
        rewritten_df = warehouse.read(target, after=version)
        assert 0 < rewritten_df.count() < 200 / 8
        if "is_active" in target.columns:
            assert count_row_occurrences(
                rewritten_df.filter("is_active = 'N'"), "occupation"
            ) == {"Cook": 1}
            non_default_df = warehouse.read(target).filter("customer_surr_id > 0")
            assert count_row_occurrences(non_default_df, "is_active") == {
                "Y": 200,
                "N": 201,
            }


def test_overwriting_staging_retracts_misdated_sale(warehouse):
    plan = CORE_LOAD.needed_for(core.CUSTOMERS)
    store(
        warehouse, STAGED_ONLINE, make_staged_sale(1, "2042-02-10", occupation="Wrong")
    )
    plan.run(warehouse)
    store(warehouse, STAGED_ONLINE, make_staged_sale(1), replace=True)
    plan.run(warehouse.reopened(APRIL))
    active_df = warehouse.read(core.CUSTOMERS).filter(
        "is_active = 'Y' AND customer_label = 'C1'"
    )
    assert count_row_occurrences(active_df, "occupation") == {"Baker": 1}
    assert (
        get_log_entries(warehouse, "load_core_customers")[-1][2]
        == "new=0, closed=1, reopened=1"
    )


def test_late_arriving_territory_resolves_earlier_employee_assignment(warehouse):
    assignment_row = line(
        "R1", assigned_sales_territory="9, ,3", sales_territory_region="North"
    )
    territory_row = line(
        "R2", employee_id="E2", sales_territory_key=3, sales_territory_region="North"
    )
    pairs_per_run = []
    for staged_row in (assignment_row, territory_row):
        store(warehouse, STAGED_RESELLER, staged_row)
        CORE_LOAD.needed_for(core.EMPLOYEE_TERRITORY).run(warehouse)
        pairs_per_run.append(
            count_row_occurrences(warehouse.read(core.EMPLOYEE_TERRITORY), "source_id")
        )
    assert pairs_per_run == [{}, {"EMP_TERR|E1|3": 1}]


def test_customer_geography_is_not_a_territory_regardless_of_type(warehouse):
    geography = {
        "city_name": None,
        "state_province_name": "North",
        "region_country_name": None,
    }
    assignment_row = line(
        "R1", assigned_sales_territory="3", sales_territory_region="North"
    )
    store(
        warehouse,
        STAGED_ONLINE,
        make_staged_sale(1, **geography, geography_type="SalesTerritory"),
    )
    store(warehouse, STAGED_RESELLER, assignment_row)
    CORE_LOAD.needed_for(core.EMPLOYEE_TERRITORY).run(warehouse)
    assert warehouse.read(core.EMPLOYEE_TERRITORY).isEmpty()


def test_rows_staged_mid_run_are_deferred_to_next_run(warehouse):
    def build_categories_with_concurrent_write(online_df):
        late_sale = make_staged_sale(
            2, product_subcategory_label="02", product_category_description="Garden"
        )
        store(warehouse.reopened(), STAGED_ONLINE, late_sale)
        return entities.product_categories(online_df)

    plan = CORE_LOAD.needed_for(core.PRODUCT_SUBCATEGORIES)
    patched_step = replace(plan.steps[0], build=build_categories_with_concurrent_write)
    store(warehouse, STAGED_ONLINE, make_staged_sale(1))
    Plan("overtaken", [patched_step, *plan.steps[1:]]).run(warehouse)
    plan.run(warehouse)
    foreign_keys = count_row_occurrences(
        warehouse.read(core.PRODUCT_SUBCATEGORIES),
        "source_id",
        "product_category_surr_id",
    )
    assert foreign_keys == {("-1", -1): 1, ("SUBCAT|02", 1): 1}


def test_compaction_does_not_change_downstream_tables(warehouse):
    plan = CORE_LOAD.needed_for(core.STORES, core.CUSTOMERS)
    for key in (1, 2):
        store(
            warehouse,
            STAGED_ONLINE,
            make_staged_sale(key, entity_key=key, customer_label=key),
        )
        plan.run(warehouse)
    rows_before = {
        table: count_row_occurrences(warehouse.read(table)) for table in plan.tables
    }

    for table in (STAGED_ONLINE, core.STORES):
        warehouse.write(table, warehouse.read(table), replace=True)
    plan.run(warehouse.reopened(APRIL))
    assert len(warehouse.latest(core.STORES).loads) == 1
    assert {
        table: count_row_occurrences(warehouse.read(table)) for table in plan.tables
    } == rows_before


def test_default_member_is_inserted_once(warehouse):
    tables = [star.DIM_CUSTOMERS, star.DIM_DATES]
    assert [load_default_members(warehouse, tables) for _ in range(2)] == [tables, []]
    (customer,) = warehouse.read(star.DIM_CUSTOMERS).collect()
    assert tuple(customer) == (
        *(
            -1,
            -1,
            "N/A",
            "n.a.",
            None,
            "n.a.",
            "n.a.",
            "n.a.",
            None,
            None,
            None,
            "n.a.",
            None,
        ),
        *(
            date(1900, 1, 1),
            date(9999, 12, 31),
            "Y",
            MARCH,
            MARCH,
            "MANUAL",
            "MANUAL",
            "-1",
        ),
    )


def test_step_failure_is_logged_and_aborts_run(warehouse):
    def raise_violation(_online_df):
        raise ConstraintViolation("no seasons today")

    store(warehouse, STAGED_ONLINE, make_staged_sale(1))
    steps = [
        Insert(core.SEASONS, raise_violation, new=(STAGED_ONLINE,)),
        CORE_LOAD.step_for(core.DATES),
    ]
    with pytest.raises(ConstraintViolation):
        Plan("trial", steps).run(warehouse)
    assert get_log_entries(warehouse, "trial")[-1] == (
        "error",
        0,
        "ConstraintViolation: no seasons today",
    )
    assert get_log_entries(warehouse, "load_core_dates") == []


def test_orphan_fact_is_rejected_until_dimension_member_exists(warehouse):
    store(warehouse, core.TARGETS, {"target": 5, "source_id": "TGT|undated"})
    for _ in range(2):
        with pytest.raises(ConstraintViolation, match="missing members"):
            STAR_LOAD.step_for(star.FCT_TARGETS).run(warehouse)
    assert warehouse.read(star.FCT_TARGETS).isEmpty()

    load_default_members(warehouse, [star.DIM_DATES])
    assert STAR_LOAD.step_for(star.FCT_TARGETS).run(warehouse).added == 1


@pytest.mark.parametrize(
    "table", [core.PRODUCTS, star.DIM_DATES], ids=lambda table: table.name
)
def test_warehouse_load_validates_entity_and_dimension_foreign_keys(warehouse, table):
    store(warehouse, STAGED_ONLINE, make_staged_sale(1))
    store(warehouse, core.DATES, {"full_date": "2024-01-01", "season_surr_id": 7})
    with pytest.raises(
        ConstraintViolation, match=f"{table.name} would link to missing members"
    ):
        WAREHOUSE_LOAD.step_for(table).run(warehouse)
    assert warehouse.read(table).isEmpty()


@pytest.mark.parametrize(
    "plan", [WAREHOUSE_LOAD, LEGACY_LOAD], ids=["warehouse", "legacy"]
)
def test_tables_load_in_dependency_order(plan):
    loaded_tables = {STAGED_RESELLER, STAGED_ONLINE}
    for phase in plan.phases():
        for table in phase:
            assert loaded_tables >= {
                *plan.step_for(table).inputs,
                *table.links.values(),
            }
        loaded_tables.update(phase)


def test_null_and_duplicate_keys_are_reported_as_violations(spark):
    timestamps = {"insert_dt": MARCH, "update_dt": MARCH}
    seasons_df = create_table_df(
        spark, core.SEASONS, *[{"season_surr_id": 1, **timestamps}] * 3, timestamps
    )
    assert count_row_occurrences(
        find_rule_violations({core.SEASONS: seasons_df}),
        "rule",
        "column_name",
        "violations",
    ) == {
        ("unique", "season_surr_id", 2): 1,
        ("required", "season_surr_id", 1): 1,
    }


def test_fact_months_cover_date_range(warehouse):
    months_df = fact_months(warehouse, date(2023, 12, 31), date(2024, 1, 1))
    assert count_row_occurrences(months_df) == {
        (date(2023, 12, 1), date(2024, 1, 1), "fct_sales_orders_202312"): 1,
        (date(2024, 1, 1), date(2024, 2, 1), "fct_sales_orders_202401"): 1,
    }


@pytest.mark.parametrize("first", [None, date(2024, 2, 1)])
def test_fact_months_rejects_null_or_reversed_date_range(warehouse, first):
    with pytest.raises(ValueError, match="range"):
        fact_months(warehouse, first, date(2024, 1, 31))
    assert get_log_entries(warehouse, "ensure_fact_months")[0][0] == "error"


def test_calendar_with_only_sentinel_date_logs_error(spark, warehouse):
    calendar_df = create_df(
        spark, [("1900-01-01", True)], full_date="date", has_sales="boolean"
    )
    assert months_of_calendar(warehouse, calendar_df).isEmpty()
    assert get_log_entries(warehouse, "bootstrap_fact_months")[0][0] == "error"
