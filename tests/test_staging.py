"""Test loading extract files into staging. All rows, including malformed ones, are synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from starloom.model.feeds import FEEDS, ONLINE, RESELLER, STAGED_ONLINE, STAGED_RESELLER
from starloom.sources.deliveries import read_deliveries
from starloom.sources.warehouse import Warehouse
from starloom.staging.glance import preview
from starloom.staging.load import stage_files
from starloom.staging.quarantine import split_feed
from starloom.staging.replay import redelivered
from starloom.staging.rows import distinct_sales
from tests.support import (
    count_row_occurrences,
    get_log_entries,
    create_table_df,
    store,
    write_extract,
)


def _make_online_sale(key: str, amount: str = "1") -> dict:
    return {"onlinesaleskey": key, "salesamount": amount}


def _make_reseller_sale(order_number: str, amount: str, **overrides: str) -> dict:
    line = {
        "sales_order_number": order_number,
        "sales_order_date": "2024-1-5",
        "total_sales": amount,
    }
    return line | overrides


def test_invalid_delivery_is_fully_rejected_while_others_load(warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    write_extract(
        landing_dir / "2024-02-01.csv",
        ONLINE,
        _make_online_sale("1", "10"),
        _make_online_sale("001", "5"),
        _make_online_sale(""),
    )
    write_extract(
        landing_dir / "2024-02-02.csv",
        ONLINE,
        _make_online_sale("2"),
        _make_online_sale("3", "ten"),
    )
    write_extract(
        landing_dir / "2024-02-03.csv",
        ONLINE,
        _make_online_sale("1"),
        _make_online_sale("2", "20"),
        _make_online_sale("", "x"),
    )

    deliveries = stage_files(warehouse, {ONLINE: str(landing_dir)})

    assert [
        (d.day.day, d.keyless_rows, d.rows_loaded, d.error) for d in deliveries
    ] == [
        (1, 1, 1, None),
        (2, 0, 0, "unreadable salesamount (1)"),
        (3, 1, 1, None),
    ]
    staged_df = warehouse.read(STAGED_ONLINE)
    assert count_row_occurrences(
        staged_df, "online_sales_key", "sales_amount"
    ) == Counter([(1, 5), (2, 20)])
    assert count_row_occurrences(staged_df, "source_entity", "ta_insert_dt") == {
        ("online_cb", warehouse.run_at): 2
    }
    statuses = [status for status, _, _ in get_log_entries(warehouse, "stage_online")]
    assert statuses == ["info", "loaded", "error", "loaded"]


def test_truncated_file_is_rejected(warehouse, tmp_path):
    path = Path(
        write_extract(
            tmp_path / "2024-02-01.csv",
            ONLINE,
            _make_online_sale("1"),
            _make_online_sale("2"),
        )
    )
    path.write_text(path.read_text()[:-10])
    (delivery,) = stage_files(warehouse, {ONLINE: str(path)})
    assert delivery.error == "malformed (1)"
    assert warehouse.read(STAGED_ONLINE).isEmpty()


def test_distinct_order_lines_load_only_from_first_delivery_per_key(
    warehouse, tmp_path
):
    landing_dir = tmp_path / "inbox"
    first_delivery = [
        _make_reseller_sale("R1", "$1"),
        _make_reseller_sale(" R1", "1.00"),
        _make_reseller_sale("R1", "2"),
    ]
    second_delivery = [
        _make_reseller_sale("R1", "3"),
        _make_reseller_sale("R1", "4", employee_id="n.a."),
        _make_reseller_sale("r1", "5"),
    ]
    write_extract(landing_dir / "2024-02-01.csv", RESELLER, *first_delivery)
    write_extract(landing_dir / "2024-02-02.csv", RESELLER, *second_delivery)

    loads = [stage_files(warehouse, {RESELLER: str(landing_dir)}) for _ in range(2)]

    assert [[delivery.rows_loaded for delivery in load] for load in loads] == [
        [2, 1],
        [0, 0],
    ]
    assert count_row_occurrences(
        warehouse.read(STAGED_RESELLER), "total_sales"
    ) == Counter([1, 2, 5])


def test_incremental_load_shuffles_only_duplicate_or_staged_keys(warehouse, tmp_path):
    store(warehouse, STAGED_ONLINE, {"online_sales_key": 9})
    sales = [
        *(_make_online_sale(str(key)) for key in range(100)),
        _make_online_sale("7", "0"),
    ]
    path = write_extract(tmp_path / "2024-02-01.csv", ONLINE, *sales)
    assert _count_shuffled_rows_by_key(warehouse, path, full=False) == {7: 2, 9: 1}
    inserted = count_row_occurrences(
        warehouse.read(STAGED_ONLINE, after=1), "online_sales_key", "sales_amount"
    )
    assert inserted == Counter((key, int(key != 7)) for key in range(100) if key != 9)


def _count_shuffled_rows_by_key(warehouse: Warehouse, path: str, full: bool) -> Counter:
    """Stage an online extract and count the rows per key that are shuffled for deduplication."""

    def dedupe_spy(df, feed):
        dedupe_input_counts.update(count_row_occurrences(df, "online_sales_key"))
        return distinct_sales(df, feed)

    dedupe_input_counts = Counter()
    with patch("starloom.staging.rows.distinct_sales", dedupe_spy):
        stage_files(warehouse, {ONLINE: path}, full)
    return dedupe_input_counts


def test_bulk_and_sequential_loads_produce_same_result(spark, warehouse, data_dirs):
    sequential_warehouse = Warehouse(
        spark, f"{warehouse.folder}-one-by-one", warehouse.run_at
    )
    with redelivered(spark, data_dirs["awkward"], *FEEDS) as feed_paths:
        bulk_results = stage_files(warehouse, feed_paths)
        sequential_results = [
            delivery
            for day in sorted({delivery.day for delivery in bulk_results})
            for delivery in stage_files(
                sequential_warehouse, {f: f"{feed_paths[f]}/*{day}" for f in FEEDS}
            )
        ]
    assert sequential_results == bulk_results
    for feed in FEEDS:
        assert count_row_occurrences(
            sequential_warehouse.read(feed.staged)
        ) == count_row_occurrences(warehouse.read(feed.staged))


def test_full_load_overwrites_staging_unless_all_deliveries_are_rejected(
    warehouse, tmp_path
):
    store(warehouse, STAGED_ONLINE, {"online_sales_key": 9})
    invalid_path = write_extract(
        tmp_path / "2024-02-01.csv", ONLINE, _make_online_sale("one")
    )
    valid_path = write_extract(
        tmp_path / "2024-02-02.csv", ONLINE, _make_online_sale("1")
    )

    stage_files(warehouse, {ONLINE: invalid_path}, full=True)
    assert count_row_occurrences(
        warehouse.read(STAGED_ONLINE), "online_sales_key"
    ) == Counter([9])
    stage_files(warehouse, {ONLINE: [invalid_path, valid_path]}, full=True)
    assert count_row_occurrences(
        warehouse.read(STAGED_ONLINE), "online_sales_key"
    ) == Counter([1])


def test_full_load_shuffles_only_duplicate_keys(warehouse, tmp_path):
    store(warehouse, STAGED_ONLINE, {"online_sales_key": 9})
    sales = [
        *(_make_online_sale(str(key)) for key in range(100)),
        _make_online_sale("7", "0"),
    ]
    path = write_extract(tmp_path / "2024-02-01.csv", ONLINE, *sales)
    assert _count_shuffled_rows_by_key(warehouse, path, full=True) == {7: 2}
    staged = count_row_occurrences(
        warehouse.read(STAGED_ONLINE), "online_sales_key", "sales_amount"
    )
    assert staged == Counter((key, int(key != 7)) for key in range(100))


def test_full_load_of_header_only_file_truncates_staging_and_logs_it(
    warehouse, tmp_path
):
    store(warehouse, STAGED_ONLINE, {"online_sales_key": 9})
    stage_files(
        warehouse,
        {ONLINE: write_extract(tmp_path / "2024-02-03.csv", ONLINE)},
        full=True,
    )
    assert warehouse.read(STAGED_ONLINE).isEmpty()
    assert get_log_entries(warehouse, "stage_online")[1:] == [
        ("info", 0, "emptied: earlier staged rows are replaced"),
        ("loaded", 0, "the files hold no rows"),
    ]


@pytest.mark.parametrize(
    ("path", "error"), [(" ", ValueError), ("/no.csv", AnalysisException)]
)
def test_invalid_path_raises_and_logs_error_while_other_feed_loads(
    warehouse, tmp_path, path, error
):
    valid_path = write_extract(
        tmp_path / "2024-02-01.csv", RESELLER, _make_reseller_sale("R1", "1")
    )
    with pytest.raises(error):
        stage_files(warehouse, {ONLINE: path, RESELLER: valid_path})
    assert get_log_entries(warehouse, "stage_online")[-1][:2] == ("error", 0)
    assert get_log_entries(warehouse, "stage_reseller")[-1][:2] == ("loaded", 1)


def test_split_feed_accepts_or_quarantines_each_row_idempotently(spark, warehouse):
    sales = [
        _make_online_sale("1"),
        _make_online_sale("1"),
        _make_online_sale("", "x"),
        _make_online_sale("two", "x"),
        _make_online_sale("3", " "),
    ]
    raw_df = create_table_df(
        spark, ONLINE.archive, *(s | {"delivery_dt": date(2024, 2, 1)} for s in sales)
    )

    for _ in range(2):
        split_feed(warehouse, ONLINE, raw_df)

    assert count_row_occurrences(
        warehouse.read(ONLINE.accepted), "online_sales_key"
    ) == {1: 2}
    assert count_row_occurrences(
        warehouse.read(ONLINE.quarantine), "reason", "field_name", "raw_value"
    ) == {
        ("keyless", None, None): 1,
        ("unreadable", "onlinesaleskey", "two"): 1,
        ("unreadable", "salesamount", " "): 1,
    }
    assert get_log_entries(warehouse, "quarantine_online") == [
        ("loaded", 5, "accepted=2, rejected=3")
    ]


def test_split_feed_processes_each_same_day_file_once(spark, warehouse, tmp_path):
    delivery_dir = tmp_path / "2024-02-01"
    for filename in ("morning.csv", "evening.csv", "evening.csv"):
        write_extract(
            delivery_dir / filename,
            ONLINE,
            _make_online_sale("1"),
            _make_online_sale("2"),
            _make_online_sale("three"),
        )
        split_feed(warehouse, ONLINE, read_deliveries(spark, ONLINE, str(delivery_dir)))

    assert count_row_occurrences(
        warehouse.read(ONLINE.accepted), "online_sales_key"
    ) == {1: 2, 2: 2}
    assert count_row_occurrences(warehouse.read(ONLINE.quarantine), "raw_value") == {
        "three": 2
    }
    assert (
        get_log_entries(warehouse, "quarantine_online")
        == [("loaded", 3, "accepted=2, rejected=1")] * 2
    )


@pytest.mark.parametrize("size", [0, 3, 25])
def test_preview_returns_up_to_ten_raw_rows(spark, size):
    amounts = [None, " junk ", *map(str, range(size))][:size]
    raw_df = create_table_df(
        spark, ONLINE.archive, *({"salesamount": amount} for amount in amounts)
    )
    preview_rows = preview(raw_df, ONLINE).collect()
    assert [row.row_no for row in preview_rows] == list(range(1, min(size, 10) + 1))
    assert Counter(row.amount for row in preview_rows) <= Counter(amounts)
