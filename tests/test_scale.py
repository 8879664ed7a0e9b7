"""Test that jobs parallelize on a cluster by inspecting query plans for small, skewed inputs."""

from collections.abc import Iterator
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from starloom.catalog import QUERIES
from starloom.core.load import CORE_LOAD
from starloom.legacy.load import LEGACY_LOAD
from starloom.model import core, legacy, star
from starloom.model.feeds import RESELLER
from starloom.model.table import Table
from starloom.operators import sieve
from starloom.operators.constraints import find_orphaned_foreign_keys
from starloom.operators.dedupe import first_per_key
from starloom.operators.joins import Salt, lookup, not_among, union
from starloom.reports.customers import customer_as_of_sale
from starloom.sources.literals import empty_df
from starloom.staging.rows import get_unstaged_sales
from starloom.star.facts import sales_facts
from tests.support import count_row_occurrences, configured, get_executed_plan

# Disable automatic broadcast joins and lower the AQE partition size thresholds to a few kilobytes.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
ORDER_NUMBER_EXPR = "sha2(STRING(id), 256)"


@pytest.fixture
def hot(spark) -> Iterator[DataFrame]:
    """Yield a skewed DataFrame with a unique ``id`` and ``key`` set to -1 in a third of rows."""
    with configured(spark, CLUSTER_LIKE_CONF):
        yield spark.range(0, 30_000, 1, 8).selectExpr(
            "id", "IF(id % 3 = 0, -1, id) AS key"
        )


def test_lookup_uses_skew_join_against_aggregate(hot):
    key_counts_df = hot.groupBy("key").count()
    assert "skew=true" in get_executed_plan(
        lookup(hot, key_counts_df, ["key"], ["count"])
    )


def test_salted_lookup_distributes_hot_key_without_aqe(spark, hot):
    lookup_df = spark.range(-1, 20_000).selectExpr("id AS key", "-id AS value")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        salted_df = lookup(hot, lookup_df, ["key"], ["value"], salt=Salt(by="id"))
        assert (
            max(count_row_occurrences(salted_df, "spark_partition_id()").values())
            < hot.count() / 20
        )
        assert count_row_occurrences(salted_df) == count_row_occurrences(
            lookup(hot, lookup_df, ["key"], ["value"])
        )


def test_anti_join_handles_skew_on_both_sides(hot):
    assert "skew=true" in get_executed_plan(not_among(hot, hot, ["key"]))


def test_sales_fact_handles_skew_in_every_dimension_join(spark, hot):
    dimension_names = list(star.SALE_DIMENSIONS)
    ids_df = hot.selectExpr(
        "id AS sales_surr_id",
        *(f"key + 1 AS {name}_3nf_id" for name in dimension_names),
    )
    dimension_dfs = [
        hot.selectExpr(f"id AS {name}_3nf_id", f"id AS {name}_surr_id")
        for name in dimension_names
    ]
    sales_df = union([ids_df, empty_df(spark, core.SALES.columns)])
    facts_df = sales_facts(
        sales_df, empty_df(spark, star.DIM_DATES.columns), *dimension_dfs
    )
    assert get_executed_plan(facts_df).count("Join(skew=true)") == len(dimension_names)


@pytest.mark.parametrize("plan", [CORE_LOAD, LEGACY_LOAD], ids=["core", "legacy"])
def test_sales_key_lookups_handle_customer_and_reseller_skew(spark, hot, plan):
    step = plan.step_for(core.SALES if plan is CORE_LOAD else legacy.SALES)
    date_expr = "date_add('2024-01-01', INT(id % 9))"
    order_expr = f"{ORDER_NUMBER_EXPR} AS sales_order_number"
    exprs_by_table = {
        "staged_reseller": [
            order_expr,
            f"{date_expr} AS sales_order_date",
            "key AS reseller_key",
        ],
        "staged_online": [
            order_expr,
            f"{date_expr} AS full_date",
            "STRING(key) AS customer_label",
        ],
        "customers": [
            "id AS customer_surr_id",
            "STRING(id) AS customer_label",
            "'Y' AS is_active",
        ],
        "resellers": [
            "id AS reseller_surr_id",
            "STRING(id) AS source_id",
            "source_id reseller_nk",
        ],
    }

    def build_input_df(table: Table) -> DataFrame:
        populated_dfs = [
            hot.selectExpr(*exprs)
            for name, exprs in exprs_by_table.items()
            if table.name.endswith(name)
        ]
        return union([*populated_dfs, empty_df(spark, table.columns)])

    assert (
        get_executed_plan(step.build(*map(build_input_df, step.inputs))).count(
            "Join(skew=true)"
        )
        == 2
    )


def test_customer_as_of_sale_handles_customer_skew(spark, hot):
    date_expr = "date_add('2024-01-01', INT(key % 9)) AS order_dt"
    sales_df = hot.selectExpr(
        f"{ORDER_NUMBER_EXPR} AS sales_order_id",
        date_expr,
        "key + 1 AS customer_3nf_id",
    )
    versions_df = hot.selectExpr(
        *("id AS customer_surr_id", "STRING(id) AS customer_label"),
        *("DATE '2020-01-01' AS start_dt", "DATE '2030-01-01' AS end_dt"),
    )
    customers_df = union([versions_df, empty_df(spark, core.CUSTOMERS.columns)])
    assert (
        get_executed_plan(customer_as_of_sale(sales_df, customers_df)).count(
            "Join(skew=true)"
        )
        >= 3
    )


def test_staging_handles_skewed_key_and_scans_input_once(spark, hot):
    lines_df = hot.selectExpr(
        "STRING(key) AS sales_order_number",
        "date_add('2024-01-01', INT(key % 9)) AS sales_order_date",
        "sha2(STRING(id), 512) AS product_name",
        "date_add('2024-02-01', INT(key % 2)) AS delivery_dt",
    )
    typed_df = union([lines_df, empty_df(spark, RESELLER.accepted.columns)])
    plan = get_executed_plan(
        get_unstaged_sales(typed_df, empty_df(spark, RESELLER.staged.columns), RESELLER)
    )
    assert "skew=true" in plan
    assert plan.count("Range (") == 1


@pytest.mark.parametrize(
    "address_bits", [1, 20], ids=["crowded filter", "sparse filter"]
)
def test_duplicate_null_and_existing_keys_are_never_classified_as_unique(
    spark, monkeypatch, address_bits
):
    monkeypatch.setattr(sieve, "_CONTESTED_ADDRESS_BITS", address_bits)
    df = spark.range(1000).selectExpr("id", "INT(nullif(id % 980, 3)) AS key")
    existing_df = spark.range(970, 990).selectExpr("id AS key")
    unique_df, possible_duplicates_df = sieve.split_possible_duplicates(
        df, {"key": "key"}, existing_df
    )
    assert count_row_occurrences(unique_df) + count_row_occurrences(
        possible_duplicates_df
    ) == count_row_occurrences(df)
    assert set() < count_row_occurrences(unique_df, "key").keys() <= set(range(20, 970))


def test_first_per_key_uses_partial_aggregation_before_shuffle(hot):
    plan = get_executed_plan(first_per_key(hot, ["key"], ["id"]))
    assert "partial_min" in plan.partition("Exchange")[2]


def test_foreign_keys_are_deduplicated_before_join(spark):
    df = spark.range(1000).selectExpr("id % 7 AS shop")
    plan = get_executed_plan(find_orphaned_foreign_keys(df, {"shop": spark.range(5)}))
    assert "Aggregate" not in plan.partition("Join")[0]


@pytest.mark.parametrize(
    "name",
    [
        "staging.stage_online_incremental_load",
        "staging.stage_reseller_incremental_load",
        "core.core_sales_orders_load",
        "star.fact_sales_incremental_load",
        "streaming.stream_stage_reseller",
    ],
)
def test_bloom_filtering_existing_keys_preserves_load_results(
    spark, data_dirs, monkeypatch, name
):
    def run_load():
        return count_row_occurrences(
            QUERIES[name](spark, data_dirs["awkward"]).drop("sales_surr_id")
        )

    monkeypatch.setattr(sieve, "sifted", Mock(wraps=sieve.sifted))
    baseline = run_load()
    sieve.sifted.assert_not_called()

    monkeypatch.setattr(sieve, "SIFT_ABOVE_BYTES", 0)
    monkeypatch.setattr(sieve, "SIFT_ABOVE_RATIO", 0)
    assert run_load() == baseline
    sieve.sifted.assert_called()


@pytest.mark.parametrize(
    "name", [n for n in QUERIES if n.startswith(("reports.", "quality."))]
)
def test_reports_and_checks_avoid_cross_joins_and_python_udfs(spark, data_dirs, name):
    execution = QUERIES[name](spark, data_dirs["sample"])._jdf.queryExecution()
    plan = execution.executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python")
    )


def test_profit_report_prunes_unused_columns(spark, data_dirs):
    report_df = QUERIES["reports.report_sales_profit"](spark, data_dirs["sample"])
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(report_df)
    assert "sales_amount" in plan
    assert not any(
        name in plan for name in ("sales_order_id", "source_id", "product_description")
    )
