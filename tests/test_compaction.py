"""Tests for compaction of the sales fact table."""

import pytest

from starloom.cli import main
from starloom.model.star import FCT_SALES
from starloom.sources.warehouse import Warehouse
from starloom.star.compaction import compact_sales
from tests.support import count_row_occurrences, get_log_entries, create_table_df


@pytest.fixture
def scattered(spark, warehouse) -> Warehouse:
    """Return a warehouse with January sales in one load, February in two and March in three."""
    for batch_id, months in enumerate([(1, 2, 3), (2, 3), (3,)]):
        facts = [
            {"sales_order_id": f"{batch_id}-{n}", "sales_dt": f"2024-0{n}-09"}
            for n in months
        ]
        warehouse.write(
            FCT_SALES,
            create_table_df(spark, FCT_SALES, *facts),
            progress={"stream": batch_id},
        )
    return warehouse


def test_compacts_only_fragmented_partitions_and_preserves_rows_and_progress(scattered):
    def list_files(month: str) -> list[str]:
        return sorted(scattered.read_partitions(FCT_SALES, [month]).inputFiles())

    rows_before = count_row_occurrences(scattered.read(FCT_SALES))
    february_files = list_files("2024-02-01")
    assert compact_sales(scattered, most_loads=2) == ["2024-03-01"]
    assert (list_files("2024-02-01"), len(list_files("2024-03-01"))) == (
        february_files,
        1,
    )
    assert count_row_occurrences(scattered.reopened().read(FCT_SALES)) == rows_before
    assert scattered.latest(FCT_SALES).progress == {"stream": 2}
    assert get_log_entries(scattered, "compact_fact_sales")[0][1:] == (
        3,
        "months merged=1",
    )


def test_removes_compacted_loads_from_commit_and_is_idempotent(scattered, capsys):
    for compacted_count in (2, 0):
        main(["compact", scattered.folder])
        assert capsys.readouterr().out == f"months merged={compacted_count}\n"
        latest_commit = scattered.latest(FCT_SALES)
        assert (latest_commit.version, len(latest_commit.loads)) == (4, 2)


def test_attached_facts_are_not_lost_or_duplicated(spark, scattered, tmp_path):
    exported_rows = [
        {FCT_SALES.key: 100 + n, "sales_dt": f"2024-0{n}-20"} for n in (3, 4)
    ]
    create_table_df(spark, FCT_SALES, *exported_rows).write.parquet(
        str(tmp_path / "export")
    )
    scattered.attach(FCT_SALES, str(tmp_path / "export"))
    rows_before = count_row_occurrences(scattered.read(FCT_SALES))
    compact_sales(scattered)
    assert count_row_occurrences(scattered.read(FCT_SALES)) == rows_before


def test_skips_empty_table_and_rejects_load_limit_below_one(warehouse):
    assert (compact_sales(warehouse), warehouse.latest(FCT_SALES).version) == ([], 0)
    with pytest.raises(ValueError, match="at least one load"):
        compact_sales(warehouse, most_loads=0)
