"""Test streaming queries with restarts, late data and varying batch sizes on synthetic sales."""

import os
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from starloom.model import core, star
from starloom.model.feeds import ONLINE, STAGED_ONLINE
from starloom.model.streams import CURRENT_PRODUCTS, CUSTOMER_HISTORY, DAILY_SALES
from starloom.model.table import Table, to_ddl
from starloom.plans.threads import run_concurrently
from starloom.sources.commits import CommitLog
from starloom.star.publishing import publish_sales
from starloom.streaming import queries
from starloom.streaming.deliveries import stream_daily_totals, stream_staging
from starloom.streaming.facts import stream_sales_fact
from starloom.streaming.members import stream_customers, stream_products
from tests.staged_rows import make_staged_sale
from tests.support import (
    count_row_occurrences,
    get_log_entries,
    create_table_df,
    store,
    write_extract,
)


def _make_online_sale(
    key: str, sale_date: str = "2024-01-01", amount: str = "10"
) -> dict:
    return {"onlinesaleskey": key, "fulldatelabel": sale_date, "salesamount": amount}


def _run_stream_with_crash(
    monkeypatch: pytest.MonkeyPatch,
    crash_table: Table,
    after_commit: bool,
    start_stream,
) -> None:
    """Run a stream and inject a failure just before or after it commits to ``crash_table``."""
    original_publish = CommitLog.publish

    def publish_with_failure(commit_log, table, commit):
        if after_commit or table is not crash_table:
            original_publish(commit_log, table, commit)
        if table is crash_table:
            raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitLog, "publish", publish_with_failure)
        start_stream().awaitTermination()


@pytest.mark.parametrize("committed", [False, True])
def test_staging_resumes_without_data_loss_or_duplicates(
    warehouse, tmp_path, monkeypatch, committed
):
    def start_stream():
        return stream_staging(warehouse, ONLINE, str(tmp_path / "inbox"))

    write_extract(
        tmp_path / "inbox/2024-02-01.csv",
        ONLINE,
        _make_online_sale("1"),
        _make_online_sale("2", "someday"),
    )
    _run_stream_with_crash(monkeypatch, STAGED_ONLINE, committed, start_stream)
    write_extract(
        tmp_path / "inbox/2024-02-02.csv",
        ONLINE,
        _make_online_sale("1", amount="5"),
        _make_online_sale("2"),
    )
    start_stream().awaitTermination()

    staged_df = warehouse.read(STAGED_ONLINE)
    assert count_row_occurrences(
        staged_df, "online_sales_key", "day(delivery_dt)"
    ) == Counter([(1, 1), (2, 2)])
    assert count_row_occurrences(warehouse.read(ONLINE.quarantine), "raw_value") == {
        "someday": 1
    }
    entries = [entry[:2] for entry in get_log_entries(warehouse, "stream_stage_online")]
    assert entries == [("error", 0), ("loaded", 1), ("loaded", 1)]


@pytest.mark.parametrize("committed", [False, True])
def test_daily_totals_count_each_sale_exactly_once_by_sale_date(
    warehouse, tmp_path, monkeypatch, committed
):
    def start_stream():
        return stream_daily_totals(warehouse, str(tmp_path / "inbox"))

    write_extract(
        tmp_path / "inbox/2024-02-05.csv",
        ONLINE,
        _make_online_sale("1"),
        _make_online_sale("2", ""),
    )
    _run_stream_with_crash(monkeypatch, DAILY_SALES, committed, start_stream)
    write_extract(
        tmp_path / "inbox/2026-01-01.csv",
        ONLINE,
        _make_online_sale("1"),
        _make_online_sale("2"),
        _make_online_sale("3"),
    )
    start_stream().awaitTermination()

    totals = count_row_occurrences(
        warehouse.read(DAILY_SALES), "sales_dt", "sale_count", "sales", "late_count"
    )
    assert totals == {(date(2024, 1, 1), 2, 20, 1): 1}


def test_ingests_new_file_with_old_modification_time(warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    write_extract(landing_dir / "2024-02-01.csv", ONLINE, _make_online_sale("1"))
    stream_staging(warehouse, ONLINE, str(landing_dir)).awaitTermination()
    os.utime(
        write_extract(landing_dir / "2024-02-02.csv", ONLINE, _make_online_sale("2")),
        (86_400, 86_400),
    )
    stream_staging(warehouse, ONLINE, str(landing_dir)).awaitTermination()
    assert count_row_occurrences(
        warehouse.read(STAGED_ONLINE), "online_sales_key"
    ) == Counter([1, 2])


def test_product_upsert_preserves_surrogate_key_and_ignores_older_sale(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "inbox")
    states = []
    for key, (sale_date, price) in enumerate(
        [("2024-01-01", 1), ("2024-03-01", 3), ("2024-02-01", 2)]
    ):
        sale = {"online_sales_key": key, "full_date": sale_date, "unit_price": price}
        batch_df = create_table_df(
            spark, STAGED_ONLINE, sale | {"product_description": "Kettle"}
        )
        batch_df.write.mode("append").parquet(landing_dir)
        stream_df = spark.readStream.schema(to_ddl(STAGED_ONLINE.columns)).parquet(
            landing_dir
        )
        stream_products(warehouse, stream_df).awaitTermination()
        states.extend(
            count_row_occurrences(
                warehouse.read(CURRENT_PRODUCTS), "product_surr_id", "unit_price"
            )
        )
    assert states == [(1, 1), (1, 3), (1, 3)]


@pytest.mark.parametrize(
    ("start", "table"),
    [(stream_products, CURRENT_PRODUCTS), (stream_customers, CUSTOMER_HISTORY)],
)
def test_micro_batch_rewrites_only_affected_buckets(
    spark, warehouse, tmp_path, start, table
):
    landing_dir = str(tmp_path / "inbox")
    for month, member_ids in enumerate([range(200), range(200), [7]], 1):
        base_key, attributes = month * 1000, {
            "occupation": month,
            "ta_insert_dt": f"2024-{month}-01",
        }
        sales = [
            make_staged_sale(
                base_key + n, customer_label=n, product_description=n, **attributes
            )
            for n in member_ids
        ]
        create_table_df(spark, STAGED_ONLINE, *sales).write.mode("append").parquet(
            landing_dir
        )
        stream_df = spark.readStream.schema(to_ddl(STAGED_ONLINE.columns)).parquet(
            landing_dir
        )
        start(warehouse, stream_df).awaitTermination()
    assert warehouse.latest(table).counts["rows"] < 200 / 8
    assert warehouse.read(table).count() == (401 if table is CUSTOMER_HISTORY else 200)


@pytest.mark.parametrize(
    "at", [star.DIM_DATES, star.FCT_SALES], ids=lambda table: table.name
)
def test_sales_and_dates_load_exactly_once_across_batch_and_streaming(
    spark, warehouse, tmp_path, monkeypatch, at
):
    def start_stream():
        stream_df = spark.readStream.schema(to_ddl(core.SALES.columns)).parquet(
            str(tmp_path / "inbox")
        )
        return stream_sales_fact(warehouse, stream_df)

    order_dates = {"A": "2024-01-05", "B": "2024-02-06", "C": None}
    sales = [
        {"sales_order_id": order_id, "order_dt": order_date}
        for order_id, order_date in order_dates.items()
    ]
    store(warehouse, core.SALES, sales[0])
    assert publish_sales(warehouse).added == 1
    create_table_df(spark, core.SALES, *sales, sales[1]).write.parquet(
        str(tmp_path / "inbox")
    )
    _run_stream_with_crash(monkeypatch, at, False, start_stream)
    start_stream().awaitTermination()
    store(warehouse, core.SALES, *sales[1:])
    assert publish_sales(warehouse).added == 0

    facts_df = warehouse.read(star.FCT_SALES).join(
        warehouse.read(star.DIM_DATES), "date_surr_id"
    )
    actual = count_row_occurrences(facts_df, "sales_order_id", "string(full_date)")
    assert actual == Counter((order_dates | {"C": "1900-01-01"}).items())
    assert (
        warehouse.read(star.DIM_DATES).count()
        == warehouse.read(core.DATES).count()
        == 3
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_stage_online,
        queries.stream_stage_reseller,
        queries.stream_daily_sales,
        queries.stream_customer_history,
        queries.stream_product_upsert,
        queries.stream_fact_sales,
        queries.fact_sales_handover_run,
    ],
)
def test_result_is_independent_of_batch_count(spark, data_dirs, query):
    def run_query(num_batches: int) -> Counter:
        result_df = query(spark, data_dirs["awkward"], num_batches)
        return count_row_occurrences(
            result_df.drop("sales_order_surr_id", "date_surr_id")
        )

    single_batch_result, multi_batch_result = run_concurrently(spark, run_query, [1, 4])
    assert single_batch_result
    assert single_batch_result == multi_batch_result
