"""Test approximate aggregates against exact results, and models against held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from starloom.analytics import queries, sketches
from starloom.analytics.categories import predict_categories
from starloom.analytics.segments import segment_customers, summarize_segments
from starloom.model import core, star
from starloom.reports.queries import report_customer_profit
from starloom.sources.exports import read_table
from tests.support import count_row_occurrences, configured, create_table_df, run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


def _query_keyed_rows(data_dir: str, statement: str) -> dict[tuple, tuple]:
    """Run the statement and return its rows keyed by their first two columns."""
    rows = (tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist())
    return {row[:2]: row[2:] for row in rows}


def test_approx_distinct_customers_are_within_five_percent(spark, data_dir):
    exact = _query_keyed_rows(
        data_dir,
        """
        SELECT coalesce(trim(region_country_name, ' '), 'n.a.') AS country, period,
               count(*) AS sales, count(DISTINCT trim(customer_label, ' ')) AS buyers
        FROM (SELECT *, unnest([strftime(full_date, '%Y-%m'), 'all']) AS period FROM staged_online)
        WHERE full_date IS NOT NULL AND customer_label IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = queries.approx_distinct_customers(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(exact.keys())
    for row in estimates:
        n_sales, n_customers = exact[row[:2]]
        assert (row.sale_count, row.customers) == (
            n_sales,
            pytest.approx(n_customers, rel=0.05, abs=2),
        )


def test_quantiles_are_observed_amounts_within_one_percent_rank_error(spark, data_dir):
    exact = _query_keyed_rows(
        data_dir,
        """
        SELECT s.source_system, coalesce(product_category_description, 'n.a.') AS category,
               list(sales_amount ORDER BY sales_amount) AS amounts
        FROM core_sales s
        LEFT JOIN (
            SELECT DISTINCT ON (product_3nf_id) * FROM dim_products ORDER BY product_surr_id DESC
        ) p ON p.product_3nf_id = coalesce(s.product_3nf_id, -1)
        WHERE sales_amount IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = queries.approx_sale_amount_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(exact.keys())
    for row in estimates:
        (amounts,) = exact[row[:2]]
        tolerance = 0.01 * len(amounts) + 1
        assert row.sale_count == len(amounts)
        for quantile, amount in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


@pytest.mark.parametrize("base", ["2234567890123.4567", "-999999999999999.9999"])
@pytest.mark.parametrize("step", ["0.0001", "7.0003"])
def test_quantiles_preserve_decimal_precision_for_large_amounts(spark, base, step):
    amounts = [Decimal(base) + Decimal(step) * n for n in range(1000)]
    sales_df = create_table_df(
        spark, core.SALES, *({"sales_amount": amount} for amount in amounts)
    )
    (estimate,) = sketches.estimate_amount_quantiles(
        sales_df, create_table_df(spark, star.DIM_PRODUCTS)
    ).collect()
    ranks = [
        amounts.index(amount) + 1
        for amount in (estimate.p50, estimate.p90, estimate.p99)
    ]
    assert ranks == pytest.approx([500, 900, 990], abs=10)


def test_frequent_keys_include_all_keys_above_one_percent(spark, data_dir):
    exact = _query_keyed_rows(
        data_dir,
        """
        SELECT field, text, n, (sum(n) OVER (PARTITION BY field))::BIGINT AS total
        FROM (
            SELECT field, trim(raw, ' ') AS text, count(*) AS n
            FROM (FROM online_feed UNION ALL BY NAME FROM reseller_feed)
            UNPIVOT (
                raw FOR field IN (customerlabel, productdescription, reseller_key, product_key)
            )
            WHERE text <> '' GROUP BY ALL
        )
        """,
    )
    estimates = queries.approx_frequent_keys(spark, data_dir).collect()
    frequent_keys = {
        key for key, (n_rows, total) in exact.items() if n_rows >= 0.01 * total
    }
    assert frequent_keys <= {row[:2] for row in estimates}
    for row in estimates:
        n_rows, total = exact[row[:2]]
        assert n_rows >= 0.005 * total
        assert row[2:] == (pytest.approx(n_rows, abs=0.005 * total), total)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    label_expr = "CASE WHEN id % 3 = 0 THEN 'guest' WHEN id % 60 = 1 THEN 'shop' ELSE STRING(id) END"
    raw_df = spark.range(300_000).selectExpr(f"{label_expr} AS label")
    estimates_df = sketches.estimate_frequent_values(raw_df, ["label"]).select(
        "key_value", "estimated_rows"
    )
    assert dict(estimates_df.collect()) == pytest.approx(
        {"guest": 100_000, "shop": 5_000}, abs=1_500
    )


def test_held_out_category_accuracy_is_at_least_85_percent(spark, data_dirs):
    predictions_df = queries.product_category_prediction(spark, data_dirs["large"])
    match_counts = count_row_occurrences(
        predictions_df.filter("row_kind = 'held_out'"),
        "actual_category = predicted_category",
    )
    assert match_counts.total() >= 200
    assert match_counts[True] / match_counts.total() >= 0.85


def test_held_out_labels_do_not_leak_into_predictions(spark, data_dirs):
    products_df = read_table(spark, data_dirs["sample"], star.DIM_PRODUCTS)
    is_held_out = "product_3nf_id % 5 = 0 AND product_category_description <> 'n.a.'"
    masked_df = products_df.selectExpr(
        "* EXCEPT (product_category_description)",
        f"IF({is_held_out}, 'Hidden', product_category_description) AS product_category_description",
    )
    original_predictions, masked_predictions = (
        count_row_occurrences(
            predict_categories(df), "product_3nf_id", "predicted_category"
        )
        for df in (products_df, masked_df)
    )
    assert original_predictions == masked_predictions


@pytest.mark.parametrize(("labelled", "guess"), [(400, "Common"), (0, "n.a.")])
def test_predicts_majority_category_for_uninformative_descriptions(
    spark, labelled, guess
):
    rng = random.Random(1)
    products = [
        {
            "product_surr_id": product_id,
            "product_3nf_id": product_id,
            "product_description": rng.choice(
                ["", " ?! ", f"item {rng.randrange(200)}"]
            ),
            "product_category_description": (
                rng.choice(["Common", "Common", "Rare"])
                if product_id < labelled
                else "n.a."
            ),
        }
        for product_id in range(420)
    ]
    predictions_df = predict_categories(
        create_table_df(spark, star.DIM_PRODUCTS, *products)
    )
    assert count_row_occurrences(predictions_df, "predicted_category") == {
        guess: 420 - labelled * 4 // 5
    }


def test_segmentation_recovers_two_customer_clusters(spark):
    rng = random.Random(1)
    profiles = {"student": (2003, 9_000, 1), "collector": (1955, 200_000, 12)}
    customers, sales = [], []
    for key in range(60):
        profile = rng.choice(list(profiles))
        birth_year, income, n_orders = profiles[profile]
        attributes = {
            "birth_date": f"{birth_year + key % 3}-01-01",
            "yearly_income": income + 100 * key,
        }
        customers.append(
            {
                "customer_surr_id": key,
                "customer_label": f"{profile} {key}",
                **attributes,
            }
        )
        sales += [
            {"customer_3nf_id": key, "sales_amount": 20 * n_orders + key}
        ] * n_orders
    customers[0]["yearly_income"] = customers[1]["birth_date"] = None

    segmented_df = segment_customers(
        create_table_df(spark, core.SALES, *sales),
        create_table_df(spark, core.CUSTOMERS, *customers),
        segments=2,
    )
    profile = "split(customer_label, ' ')[0]"
    is_high_spend = "segment_name LIKE '%high spend%'"
    segments = set(
        count_row_occurrences(segmented_df, profile, "segment", is_high_spend)
    )
    assert segments == {("collector", 1, True), ("student", 2, False)}


@pytest.mark.parametrize("buyers", [1, 3])
def test_identical_customers_form_one_segment(spark, buyers):
    customers = [
        {"customer_surr_id": key, "customer_label": key} for key in range(buyers)
    ]
    sales = [{"customer_3nf_id": key} for key in range(buyers)]
    segmented_df = segment_customers(
        create_table_df(spark, core.SALES, *sales),
        create_table_df(spark, core.CUSTOMERS, *customers),
    )
    assert count_row_occurrences(segmented_df, "segment", "segment_name") == {
        (1, "average"): buyers
    }


def test_segments_do_not_depend_on_partitioning(spark, data_dirs):
    def compute_segments(n_partitions: int) -> Counter:
        settings = {
            "spark.sql.shuffle.partitions": n_partitions,
            "spark.sql.adaptive.enabled": False,
        }
        with configured(spark, settings):
            return count_row_occurrences(
                queries.customer_segments(spark, data_dirs["sample"])
            )

    assert compute_segments(2) == compute_segments(5)


def test_segments_reconcile_with_customer_profit_report(spark, data_dir):
    profit_df = report_customer_profit(spark, data_dir)
    segmented_df = queries.customer_segments(spark, data_dir)
    assert count_row_occurrences(
        segmented_df, "customer_label", "profit"
    ) == count_row_occurrences(profit_df, "customer_label", "profit")
    assert count_row_occurrences(
        summarize_segments(segmented_df), "sum(customers)", "sum(profit)"
    ) == count_row_occurrences(profit_df, "sum(1L)", "sum(profit)")
