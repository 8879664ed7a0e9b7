"""End-to-end CLI tests, from synthetic extract files to reports."""

import pyarrow.parquet as pq
import pytest

from starloom.cli import EXIT_REJECTED, main
from starloom.model import core
from starloom.model.feeds import ONLINE, RESELLER, STAGED_ONLINE
from tests.support import count_row_occurrences, write_extract

ONLINE_SALE_ROW = {
    "onlinesaleskey": "1",
    "fulldatelabel": "2024-01-05",
    "salesamount": "10",
    "unitcost": "4",
}
RESELLER_SALE_ROW = {
    "sales_order_number": "R1",
    "sales_order_date": "2024-01-06",
    "total_sales": "$1,000",
}


def test_load_then_report(warehouse, tmp_path, capsys):
    write_extract(tmp_path / "online/2024-02-01.csv", ONLINE, ONLINE_SALE_ROW)
    write_extract(
        tmp_path / "online/2024-02-02.csv",
        ONLINE,
        ONLINE_SALE_ROW | {"unitcost": "four"},
    )
    reseller_path = write_extract(
        tmp_path / "reseller_2024-02-01.csv", RESELLER, RESELLER_SALE_ROW
    )

    feed_args = ["--online", str(tmp_path / "online"), "--reseller", reseller_path]
    assert (
        main(["load", warehouse.folder, *feed_args, "--run-at", "2024-02-03"])
        == EXIT_REJECTED
    )
    stdout = capsys.readouterr().out
    assert "fct_sales_orders: inserted=2" in stdout
    assert "online 2024-02-02: refused: unreadable unitcost (1)" in stdout

    report_dir = tmp_path / "report"
    main(
        [
            "query",
            warehouse.folder,
            "reports.report_sales_profit",
            "--output",
            str(report_dir),
        ]
    )
    assert pq.read_table(report_dir)["profit"].to_pylist() == [1006]

    star_join = "fct_sales_orders JOIN dim_dates USING (date_surr_id)"
    main(
        [
            "sql",
            warehouse.folder,
            f"SELECT max(quarter) || '=' || sum(profit) FROM {star_join}",
        ]
    )
    assert "Q1=1006.0000" in capsys.readouterr().out


def test_stage_and_watch_share_one_staging_table(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    first_path = write_extract(inbox / "2024-02-01.csv", ONLINE, ONLINE_SALE_ROW)
    assert main(["stage", warehouse.folder, "--online", first_path]) == 0
    write_extract(
        inbox / "2024-02-02.csv", ONLINE, ONLINE_SALE_ROW | {"onlinesaleskey": "2"}
    )
    assert main(["watch", warehouse.folder, "online", str(inbox)]) == 0
    assert count_row_occurrences(warehouse.read(STAGED_ONLINE), "online_sales_key") == {
        1: 1,
        2: 1,
    }


def test_attach_exports_and_load_one_table(warehouse, data_dirs):
    export_path = f"{data_dirs['sample']}/staged_online.parquet"
    main(["attach", warehouse.folder, "staged_online", export_path])
    main(["layer", warehouse.folder, "core", "--tables", "core_stores"])
    assert warehouse.read(core.STORES).count() > 1
    assert warehouse.read(core.SEASONS).isEmpty()
    with pytest.raises(SystemExit, match="does not load core_stores"):
        main(["layer", warehouse.folder, "star", "--tables", "core_stores"])


def test_take_over_and_repair(warehouse, data_dirs, capsys):
    main(["take-over", warehouse.folder, data_dirs["awkward"]])
    assert "fct_sales_orders: inserted=" in capsys.readouterr().out
    for repair in ("relink", "restate"):
        for is_rerun in (False, True):
            main(["repair", warehouse.folder, repair])
            assert (capsys.readouterr().out == "updated=0, removed=0\n") == is_rerun


@pytest.mark.parametrize(
    ("inspection", "shown"),
    [
        ("preview", "$1,000"),
        ("fields", "blank_rows"),
        ("widths", "255"),
        ("rejects", "many"),
    ],
)
def test_inspect_files(spark, tmp_path, capsys, inspection, shown):
    path = write_extract(
        tmp_path / "sales.csv", RESELLER, RESELLER_SALE_ROW | {"quantity": "many"}
    )
    assert main(["inspect", inspection, "reseller", path]) == 0
    assert shown in capsys.readouterr().out
