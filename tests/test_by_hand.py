"""Test each legacy load, report and quality check against hand-computed results on synthetic rows.

Unlike the SQL definitions, these expected results are derived independently of the implementation,
and they also verify the column types.
"""

from collections import Counter
from datetime import date

import pytest

from starloom.catalog import QUERIES
from starloom.model import core, star
from starloom.model.feeds import ONLINE, RESELLER, STAGED_ONLINE, STAGED_RESELLER
from starloom.model.table import to_ddl
from starloom.plans.threads import run_concurrently
from tests.support import create_table_df

TOTAL = "decimal(38,4)"
AMOUNT = "decimal(19,4)"
OPEN = "9999-12-31"
OSLO = "NORWAY|VIKEN|OSLO|CITY"


def _rows(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def _merge_row_parts(*parts: list[dict]) -> list[dict]:
    return [
        {k: v for part in row for k, v in part.items()}
        for row in zip(*parts, strict=True)
    ]


TABLES = {
    STAGED_RESELLER: _merge_row_parts(
        _rows(
            "sales_order_number sales_order_date ta_insert_dt total_sales cost target target_date",
            ("R1", "2022-03-01", "2022-06-01", 100, 60, 500, "2022-03-01"),
            ("R1", "2022-03-01", "2023-06-01", 110, 60, 600, "2022-03-01"),
            ("R2", "2022-04-02", "2022-06-01", 40, None, 50, "2022-03-01"),
        ),
        _rows(
            "product_key product_name employee_id salesperson_fullname target_date_day_of_week",
            (1, "Bike", "E1", "Ann", "Tues"),
            (1, "Bike", "E1", "Anne", None),
            (2, "Pump", "E2", "Bob", None),
        ),
        _rows(
            "reseller_key reseller_name reseller_city reseller_state reseller_country",
            *[(7, "Wheels", "Oslo", "Viken", "Norway")] * 2,
            (8, " Cogs", "OSLO", "Viken", "Norway"),
        ),
        _rows(
            "sales_territory_key sales_territory_region sales_territory_country"
            " sales_territory_group",
            *[(3, "North", "Norway", "Europe")] * 2,
            (None, None, None, None),
        ),
    ),
    STAGED_ONLINE: _merge_row_parts(
        _rows(
            "online_sales_key sales_order_number full_date ta_insert_dt sales_amount unit_cost",
            (1, "O1", "2022-03-01", "2022-06-01", 10, 4),
            (2, "O2", "2023-05-06", "2023-06-01", 20, 5),
            (3, "O3", None, "2022-06-01", 5, None),
        ),
        _rows(
            "customer_label occupation product_description entity_key entity_type europe_season",
            ("C1", "Baker", "Kettle", 5, "Shop", "Spring"),
            (" C1", "Cook", "Kettle", 5, "Hub", "Spring"),
            (None, None, "Mug", None, None, None),
        ),
        _rows(
            "city_name state_province_name region_country_name continent_name geography_type",
            ("Oslo", "Viken", "Norway", "Europe", "City"),
            ("Oslo", "Viken", "NORWAY", "Europe", "City"),
            ("Gießen", None, "Germany", "Europe", "City"),
        ),
    ),
    core.CUSTOMERS: _rows(
        "customer_surr_id customer_label customer_name occupation start_dt end_dt is_active",
        (1, "C1", "Cy", "Baker", "2020-01-01", "2020-12-31", "N"),
        (2, "C1", "Cyd", "Cook", "2021-01-01", OPEN, "Y"),
        (3, "C2", "Di", "Cook", "2020-01-01", "2020-06-30", "N"),
        (4, "C2", "Di", "Cook", "2020-08-01", OPEN, "Y"),
    ),
    core.SALES: _merge_row_parts(
        _rows(
            "sales_order_id source_system source_id order_dt sales_amount cost quantity",
            ("CT|O1|1", "SA_CT", "a", "2020-05-01", 10, 4, None),
            ("CT|X|8", "SA_CT", "a", "2021-05-01", 30, None, None),
            ("CT|X|9", "SA_CT", None, None, -5, 1, None),
            ("AW|X", "SA_AW", "b", "2021-07-01", 90, 50, 2),
        ),
        _rows(
            "customer_3nf_id product_3nf_id geography_3nf_id reseller_3nf_id employee_3nf_id",
            *((2, 11, 21, -1, -1), (1, 12, 22, -1, -1), (3, 99, None, -1, -1)),
            (-1, 11, 21, 31, 41),
        ),
    ),
    star.DIM_CUSTOMERS: _rows(
        "customer_surr_id customer_3nf_id customer_label start_dt end_dt is_active",
        (1, 1, "C1", "2020-01-01", "2021-01-01", "N"),
        (2, 2, "C1", "2021-01-01", OPEN, "Y"),
    ),
    star.DIM_PRODUCTS: _rows(
        "product_surr_id product_3nf_id product_category_description",
        *((1, 11, "Home"), (2, 12, "Home")),
    ),
    star.DIM_GEOGRAPHY: _rows(
        "geography_surr_id geography_3nf_id city state country",
        *((1, 21, "Oslo", "Viken", "Norway"), (2, 22, "Moss", "Viken", "Norway")),
    ),
    star.DIM_RESELLERS: _rows(
        "reseller_surr_id reseller_3nf_id reseller_name geography_surr_id",
        (1, 31, "Wheels", 2),
    ),
    star.DIM_EMPLOYEES: _rows("employee_surr_id employee_3nf_id name", (1, 41, "Ann")),
    star.DIM_STORES: [],
    star.FCT_SALES: _rows(
        "sales_order_id sales_dt sales_amount",
        *(
            ("CT|O1|1", "2020-05-01", 10),
            ("CT|X|8", "2021-05-01", 31),
            ("gone", "2021-07-09", 90),
        ),
    ),
    ONLINE.archive: _rows(
        "onlinesaleskey delivery_dt",
        *((key, "2024-02-01") for key in ("007", " 7 ", "1", "x", "")),
        *((key, "2024-02-02") for key in ("7", " ")),
    ),
    RESELLER.archive: _rows(
        "sales_order_number delivery_dt", (" " + "r" * 51, "2024-02-01")
    ),
}

# Query name (with a filter for large results) -> schema of selected columns, then all expected rows.
EXPECTED = {
    "legacy.countries_load": [
        "country_nk string, country_name string, continent_name string",
        *(("NORWAY", "Norway", "Europe"), ("GERMANY", "Germany", "Europe")),
    ],
    "legacy.geographies_load": [
        "geography_nk string, country_nk string, state_province_name string, city_name string",
        (OSLO, "NORWAY", "Viken", "Oslo"),
        ("GERMANY|N.A.|GIESSEN|CITY", "GERMANY", "n.a.", "Gießen"),
    ],
    "legacy.sales_territories_load": [
        "territory_nk string, region string, country_nk string",
        *(("AW|3", "North", "NORWAY"), ("AW|n.a.", "n.a.", None)),
    ],
    "legacy.calendar_load": [
        "date_dt date, day_of_week_name string, month_name string, year_no smallint",
        ("2022-03-01", "Tues", "March", 2022),
        ("2022-04-02", "Saturday", "April", 2022),
        ("2023-05-06", "Saturday", "May", 2023),
    ],
    "legacy.flat_products_load": [
        f"product_nk string, product_key bigint, brand_name string, unit_cost {AMOUNT}",
        *(("AW|1", 1, None, None), ("AW|2", 2, None, None)),
        *(("CT|Kettle", None, "n.a.", 4), ("CT|Mug", None, "n.a.", None)),
    ],
    "legacy.employees_load": [
        "employee_nk string, employee_fullname string",
        *(("AW|E1", "Ann"), ("AW|E2", "Bob")),
    ],
    "legacy.resellers_load": [
        "reseller_nk string, reseller_name string, geography_nk string",
        *(("AW|7", "Wheels", OSLO), ("AW|8", "Cogs", OSLO)),
    ],
    "legacy.stores_load": [
        "store_nk string, entity_key bigint, entity_type string, geography_nk string",
        ("CT|5", 5, "Shop", OSLO),
    ],
    "legacy.customers_scd2_load": [
        "customer_label string, start_dt date, end_dt date, is_active string, occupation string",
        ("C1", "2023-01-01", "2025-01-14", "N", "Baker"),
        ("C1", "2025-01-15", OPEN, "Y", "Cook"),
    ],
    "legacy.sales_targets_load": [
        f"target_nk string, sales_territory_key bigint, target_amt {AMOUNT}",
        *(("AW|2022-03-01|E1|3", 3, 500), ("AW|2022-03-01|E2|n.a.", None, 50)),
    ],
    "legacy.sales_load": [
        f"sales_nk string, customer_id bigint, customer_start_dt date, sales_amt {AMOUNT}",
        *(
            ("AW|R1|1|2022-03-01", -1, "1900-01-01", 100),
            ("CT|O1|1", 2, "2021-01-01", 10),
        ),
        *(
            ("AW|R2|2|2022-04-02", -1, "1900-01-01", 40),
            ("CT|O2|2", 2, "2021-01-01", 20),
        ),
    ],
    "legacy.layer_run WHERE table_name IN ('legacy_sales', 'legacy_customers')": [
        "table_name string, row_count bigint, key_count bigint",
        *(("legacy_sales", 4, 4), ("legacy_customers", 1, 1)),
    ],
    "reports.report_sales_profit": [
        f"sales_year int, quarter string, country string, category string, profit {TOTAL}",
        *((1900, "n.a.", "n.a.", "n.a.", -6), (2020, "Q2", "Norway", "Home", 6)),
        *((2021, "Q2", "Norway", "Home", 30), (2021, "Q3", "Norway", "Home", 40)),
    ],
    "reports.report_region_totals WHERE country <> 'n.a.'": [
        f"region_level string, state string, city string, sales {TOTAL}, margin double",
        *(("city", "Viken", "Oslo", 100, 0.46), ("city", "Viken", "Moss", 30, 1.0)),
        *(("state", "Viken", "", 130, 76 / 130), ("country", "", "", 130, 76 / 130)),
        ("total", "", "", 125, 0.56),
    ],
    "reports.report_monthly_growth WHERE source_system = 'SA_CT'": [
        f"month_start date, ytd_sales {TOTAL}, prior_year_sales {TOTAL}, growth double",
        *((f"2020-{month:02}-01", 10, None, None) for month in range(5, 13)),
        *((f"2021-{month:02}-01", 0, None, None) for month in range(1, 5)),
        ("2021-05-01", 30, 10, 2.0),
    ],
    "reports.report_top_products": [
        "sales_year int, profit_rank int, product_3nf_id bigint, sales_share double",
        *((2020, 1, 11, 1.0), (2021, 1, 11, 0.75), (2021, 2, 12, 0.25)),
    ],
    "reports.report_season_sales": [
        f"calendar_name string, season string, selling_days bigint, profit {TOTAL}",
        *(
            ("europe", "Spring", 2, 21),
            ("north_america", "n.a.", 2, 21),
            ("asia", "n.a.", 2, 21),
        ),
    ],
    "reports.report_customer_versions": [
        "month_start date, versions_opened bigint, new_customers bigint, changed_customers bigint,"
        " versions_closed bigint, customers_to_date bigint",
        *(("2020-01-01", 1, 1, 0, 0, 1), ("2021-01-01", 1, 0, 1, 1, 1)),
    ],
    "reports.report_customer_profit": [
        f"customer_name string, profit {TOTAL}, versions_used bigint, last_sale_dt date,"
        " profit_rank bigint",
        *(("Cyd", 36, 2, "2021-05-01", 1), ("Di", -6, 1, None, 2)),
    ],
    "reports.report_customer_demographics": [
        f"basis string, occupation string, customers bigint, sale_count bigint, sales {TOTAL}",
        *(("as_sold", "Baker", 1, 1, 30), ("as_sold", "Cook", 2, 2, 5)),
        ("current", "Cook", 2, 3, 35),
    ],
    "reports.sales_customer_as_of": [
        "loaded_id bigint, as_of_id bigint, occupation string, changed boolean",
        *((2, 1, "Baker", True), (1, 2, "Cook", True), (3, -1, None, True)),
    ],
    "reports.report_actual_vs_target": [
        f"month_start date, actual {TOTAL}, target {TOTAL}, variance {TOTAL}, attainment double",
        *(
            ("2022-03-01", 100, 1150, -1050, 100 / 1150),
            ("2022-04-01", 40, 0, 40, None),
        ),
    ],
    "reports.report_employee_attainment": [
        f"employee_id string, month_start date, variance {TOTAL}, variance_rank int",
        *(("E1", "2022-03-01", -500, 2), ("E2", "2022-03-01", -50, 1)),
        ("E2", "2022-04-01", None, None),
    ],
    "reports.report_reseller_performance": [
        f"reseller_name string, country string, profit {TOTAL}, units bigint,"
        " main_employee string, country_rank int",
        ("Wheels", "Norway", 40, 2, "Ann", 1),
    ],
    "quality.check_attribute_conflicts": [
        "entity string, business_key string, variants bigint, top_variant_rows bigint",
        *(("employee", "E1", 2, 1), ("store", "5", 2, 1)),
    ],
    "quality.check_customer_intervals": [
        "customer_surr_id bigint, problem string",
        (4, "gap"),
    ],
    "quality.check_feed_fields WHERE field_name = 'onlinesaleskey'": [
        "delivery_dt date, row_count bigint, missing_rows bigint, blank_rows bigint,"
        " padded_rows bigint, unreadable_rows bigint",
        *(("2024-02-01", 5, 1, 0, 1, 1), ("2024-02-02", 2, 0, 1, 0, 1)),
    ],
    "quality.check_online_duplicate_keys": [
        "online_sales_key bigint, deliveries bigint, already_staged boolean, cnt bigint",
        *((7, 2, False, 3), (1, 1, True, 2)),
    ],
    "quality.check_reseller_duplicate_keys": [
        "sales_order_number string, sales_order_date date, cnt bigint, cnt_rank int",
        ("R1", "2022-03-01", 2, 1),
    ],
    "quality.check_sales_links WHERE link_name = 'customer'": [
        f"default_rows bigint, resolved_rows bigint, orphan_rows bigint, orphan_amount {TOTAL}",
        *((0, 2, 1, -5), (1, 0, 0, 0)),
    ],
    "quality.check_staging_against_core": [
        "channel string, sales_month date, undated_rows bigint, collapsed_rows bigint,"
        " loaded_sales bigint, pending_sales bigint",
        *(
            ("reseller", "2022-03-01", 0, 1, 0, 1),
            ("reseller", "2022-04-01", 0, 0, 0, 1),
        ),
        *(("online", "2022-03-01", 0, 0, 1, 0), ("online", "2023-05-01", 0, 0, 0, 1)),
        ("online", "1900-01-01", 1, 0, 0, 0),
    ],
    "quality.check_core_against_star": [
        f"sales_month date, amount_difference {TOTAL}, missing_ids bigint, extra_ids bigint,"
        " differing_ids bigint, reconciled boolean",
        *(("1900-01-01", -5, 1, 0, 0, False), ("2020-05-01", 0, 0, 0, 0, True)),
        *(("2021-05-01", -1, 0, 0, 1, False), ("2021-07-01", 0, 1, 1, 0, False)),
    ],
    "quality.check_text_widths WHERE too_long_rows > 0": [
        "field_name string, max_width int, too_long_rows bigint, longest int",
        ("sales_order_number", 50, 1, 51),
    ],
    "quality.check_unique_keys WHERE table_name = 'core_sales'": [
        "key_name string, row_count bigint, null_keys bigint, extra_rows bigint, passed boolean",
        *(("sales_order_id", 4, 0, 0, True), ("source_id", 4, 1, 1, False)),
    ],
    "quality.check_unpublished_customers": [
        f"customer_surr_id bigint, status string, sales {TOTAL}, label_in_star boolean",
        (3, "lost", -5, False),
    ],
    "quality.check_table_rules WHERE rule = 'link'": [
        "table_name string, column_name string, violations bigint",
        ("core_sales", "customer_3nf_id", 1),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("by-hand")

    def export_table(table) -> None:
        df = create_table_df(spark, table, *TABLES[table])
        df.coalesce(1).write.parquet(f"{output_dir}/{table.name}.parquet")

    run_concurrently(spark, export_table, TABLES)
    return str(output_dir)


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_query_returns_expected_rows_and_schema(spark, data_dir, case):
    query_name, _, condition = case.partition(" WHERE ")
    expected_ddl, *expected = EXPECTED[case]
    result_df = QUERIES[query_name](spark, data_dir).filter(condition or "true")
    df = result_df.select(*(column.split()[0] for column in expected_ddl.split(", ")))

    assert to_ddl(dict(df.dtypes)) == expected_ddl
    actual = (
        tuple(str(v) if isinstance(v, date) else v for v in row) for row in df.collect()
    )
    assert Counter(actual) == Counter(expected)


def test_all_legacy_loads_reports_and_checks_are_covered():
    required = {
        name for name in QUERIES if name.startswith(("legacy.", "reports.", "quality."))
    }
    assert {case.split()[0] for case in EXPECTED} == required
