"""Tests for atomic writes, surrogate keys, attached exports, monthly partitions and the run log."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame

from starloom.model.table import Table
from starloom.operators.constraints import ConstraintViolation
from starloom.plans.audits import require_unique_keys
from starloom.sources.scratch import (
    checkpoint,
    get_checkpoint_folder,
    temporary_folder,
    working_tables,
)
from starloom.sources.warehouse import Warehouse
from tests.support import count_row_occurrences, get_log_entries, create_table_df, store

COLOURS = Table(
    "colours", {"id": "bigint", "name": "string"}, key="id", natural_key=("name",)
)
VISITS = Table(
    "visits",
    {"id": "bigint", "day": "date", "month": "date"},
    key="id",
    partition_by="month",
    sort_by=("month", "day"),
)


def _make_name_rows(*names: str) -> list[dict]:
    return [{"name": name} for name in names]


def _list_parquet_files(warehouse: Warehouse, pattern: str) -> set[Path]:
    return set(Path(warehouse.folder).glob(f"{pattern}/**/*.parquet"))


def test_appends_and_overwrites_are_visible_across_runs(warehouse):
    for name in ("red", "green", "blue"):
        store(warehouse, COLOURS, *_make_name_rows(name))
    assert count_row_occurrences(warehouse.reopened().read(COLOURS), "name") == Counter(
        ["red", "green", "blue"]
    )
    assert count_row_occurrences(warehouse.read(COLOURS, after=2), "name") == Counter(
        ["blue"]
    )

    store(warehouse.reopened(), COLOURS, *_make_name_rows("grey"), replace=True)
    assert count_row_occurrences(warehouse.read(COLOURS)) == Counter([(4, "grey")])


def test_write_preserves_explicit_keys_and_generates_new_keys_above_max(warehouse):
    store(warehouse, COLOURS, {"id": -1, "name": "none"}, {"id": 40, "name": "red"})
    store(warehouse, COLOURS, *_make_name_rows("green", "blue"))
    assert count_row_occurrences(warehouse.read(COLOURS)) == Counter(
        [(-1, "none"), (40, "red"), (41, "blue"), (42, "green")]
    )


@pytest.mark.parametrize("table", [COLOURS, VISITS])
def test_write_is_not_committed_when_audit_fails(spark, warehouse, table):
    def reject_write(written_df):
        raise ConstraintViolation(f"{written_df.count()} rows")

    df = create_table_df(
        spark, table, {"month": "2024-01-01"} if table.partition_by else {}
    )
    warehouse.write(table, df)
    with pytest.raises(ConstraintViolation, match="1 rows"):
        warehouse.write(table, df, replace=True, audits=[reject_write])
    assert len(_list_parquet_files(warehouse, table.name)) == 2
    assert count_row_occurrences(warehouse.reopened().read(table), "id") == Counter([1])


def test_write_is_not_committed_when_task_fails(spark, warehouse):
    df = spark.range(0, 100, 1, 4).selectExpr(
        "IF(id = 99, raise_error('disk'), 'red') AS name"
    )
    with pytest.raises(SparkRuntimeException, match="disk"):
        warehouse.write(COLOURS, df)
    assert warehouse.read(COLOURS).isEmpty()


def test_task_retries_do_not_drop_rows_or_duplicate_keys(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise OSError("the executor went away")

    df = spark.range(0, 1000, 1, 4).selectExpr("CAST(id AS STRING) AS name")
    commit = warehouse.write(COLOURS, df.mapInArrow(fail_first_attempt, df.schema))
    baseline_warehouse = Warehouse(spark, f"{warehouse.folder}-unbroken")
    baseline_warehouse.write(COLOURS, df)
    assert (
        commit.counts["rows"]
        == len(count_row_occurrences(warehouse.read(COLOURS), "id"))
        == 1000
    )
    assert count_row_occurrences(warehouse.read(COLOURS)) == count_row_occurrences(
        baseline_warehouse.read(COLOURS)
    )


def test_later_commit_fails_on_concurrent_write(spark, warehouse):
    def commit_concurrent_write(_written_df):
        store(warehouse.reopened(), COLOURS, *_make_name_rows("first"))

    with pytest.raises(FileExistsError):
        warehouse.write(
            COLOURS,
            create_table_df(spark, COLOURS, *_make_name_rows("second")),
            audits=[commit_concurrent_write],
        )
    assert count_row_occurrences(warehouse.read(COLOURS), "name") == Counter(["first"])


@pytest.mark.parametrize("names", [["red"], ["blue", "blue"]])
def test_audit_rejects_new_duplicate_keys(spark, warehouse, names):
    def audit_unique_keys(written_df):
        require_unique_keys(COLOURS, written_df, warehouse.read(COLOURS).select("name"))

    store(warehouse, COLOURS, *_make_name_rows("red", "old", "old"))
    with pytest.raises(ConstraintViolation, match=names[0]):
        warehouse.write(
            COLOURS,
            create_table_df(spark, COLOURS, *_make_name_rows(*names)),
            audits=[audit_unique_keys],
        )
    warehouse.write(
        COLOURS,
        create_table_df(spark, COLOURS, *_make_name_rows("green")),
        audits=[audit_unique_keys],
    )


def test_attached_export_is_read_in_place_and_never_modified(
    spark, warehouse, tmp_path
):
    export_dir = tmp_path / "export"
    export_df = create_table_df(
        spark, COLOURS, {"id": 7, "name": "red"}, {"id": 90, "name": "left out"}
    )
    export_df.write.parquet(str(export_dir))
    original_contents = {path: path.read_bytes() for path in export_dir.iterdir()}

    warehouse.attach(COLOURS, str(export_dir), "id < 10")
    store(warehouse.reopened(), COLOURS, *_make_name_rows("green"))
    assert count_row_occurrences(warehouse.read(COLOURS)) == Counter(
        [(7, "red"), (8, "green")]
    )
    assert count_row_occurrences(warehouse.written(COLOURS)) == Counter([(8, "green")])

    store(warehouse, COLOURS, *_make_name_rows("blue"), replace=True)
    assert count_row_occurrences(warehouse.read(COLOURS)) == Counter([(9, "blue")])
    assert {
        path: path.read_bytes() for path in export_dir.iterdir()
    } == original_contents


def test_attach_rejects_missing_export(warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        warehouse.attach(COLOURS, str(tmp_path / "nowhere"))
    assert warehouse.read(COLOURS).isEmpty()


def test_load_writes_one_sorted_file_per_month_and_preserves_other_partitions(
    spark, warehouse
):
    days_df = spark.range(0, 600, 1, 6).selectExpr(
        "date_add('2024-01-01', INT(id * 7 % 60)) AS day"
    )
    warehouse.write(VISITS, days_df.selectExpr("day", "trunc(day, 'month') AS month"))
    january_files = _list_parquet_files(warehouse, "visits/month=2024-01-01")
    (stored_days,) = (
        pq.ParquetFile(path).read()["day"].to_pylist() for path in january_files
    )
    assert stored_days == sorted(stored_days)

    store(warehouse, VISITS, {"day": "2024-02-09", "month": "2024-02-01"})
    assert _list_parquet_files(warehouse, "visits/month=2024-01-01") == january_files
    assert count_row_occurrences(warehouse.read(VISITS), "month") == {
        date(2024, 1, 1): 310,
        date(2024, 2, 1): 291,
    }


@pytest.mark.parametrize("attached", [False, True])
def test_write_overwrites_selected_partitions_and_appends_to_others(
    spark, warehouse, tmp_path, attached
):
    def create_visits_df(*days: str) -> DataFrame:
        return create_table_df(
            spark, VISITS, *({"day": day, "month": f"{day[:8]}01"} for day in days)
        )

    initial_df = create_visits_df("2024-01-05", "2024-02-05", "2024-03-05")
    if attached:
        initial_df.write.parquet(str(tmp_path / "export"))
        warehouse.attach(VISITS, str(tmp_path / "export"))
    else:
        warehouse.write(VISITS, initial_df)
    warehouse.write(
        VISITS,
        create_visits_df("2024-01-09", "2024-03-09"),
        replace_partitions=["2024-01-01"],
    )
    warehouse.write(VISITS, create_visits_df(), replace_partitions=["2024-02-01"])

    expected_days = ["2024-01-09", "2024-03-05", "2024-03-09"]
    assert count_row_occurrences(
        warehouse.reopened().read(VISITS), "string(day)"
    ) == Counter(expected_days)
    march_df = warehouse.read_partitions(VISITS, ["2024-03-01"])
    assert count_row_occurrences(march_df, "string(day)") == Counter(expected_days[1:])


def test_read_raises_when_load_has_no_partition_metadata(warehouse):
    store(warehouse, replace(VISITS, partition_by=None), {"month": "2024-01-01"})
    with pytest.raises(ValueError, match="earlier layout"):
        warehouse.read(VISITS)


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark, "trial") as save:
        saved_df = save(spark.range(9).selectExpr("id % 3 AS rest").distinct())
        files = [Path(urlparse(uri).path) for uri in saved_df.inputFiles()]
        assert count_row_occurrences(saved_df) == Counter([0, 1, 2])
    assert files and not any(file.exists() for file in files)


def test_run_log_records_and_reraises_errors(warehouse):
    warehouse.log.loaded("job", 3, "went well")
    with pytest.raises(KeyError), warehouse.log.errors_of("job"):
        raise KeyError("two\nlines")
    assert get_log_entries(warehouse.reopened(), "job") == [
        ("loaded", 3, "went well"),
        ("error", 0, "KeyError: 'two\\nlines'"),
    ]


def test_warehouse_rejects_blank_folder_path(spark):
    with pytest.raises(ValueError, match="blank"):
        Warehouse(spark, " ")


def test_scratch_storage_uses_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints

    with temporary_folder(spark, "trial") as folder:
        assert Path(folder) in checkpoint_dir.iterdir()
    assert not Path(folder).exists()


def test_cluster_requires_configured_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
