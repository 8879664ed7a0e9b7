"""Tests for reading and writing extract files, using synthetic valid and malformed records."""

import gzip
import os
import random
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from starloom.model.feeds import RESELLER
from starloom.sources.deliveries import (
    MALFORMED_COLUMN,
    parsed_once,
    read_deliveries,
    write_deliveries,
)
from tests.support import (
    count_row_occurrences,
    configured,
    plans_written,
    create_table_df,
    write_extract,
)

EDGE_CASE_VALUES = [
    *(
        "plain",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\",
        '\\"',
        "#hash",
        "Straße",
    ),
    *(
        "two\nlines",
        "\n",
        "\n\n\n",
        "dos\r\nline",
        "ends\r",
        '"\n"',
        '",\n,"',
        "nul\0, too",
    ),
]
SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "0",
}


def _generate_edge_case_rows(count: int) -> list[dict]:
    rng = random.Random(count)
    return [
        {header: rng.choice(EDGE_CASE_VALUES) for header in RESELLER.headers}
        for _ in range(count)
    ]


def test_deliveries_round_trip_unchanged(spark, tmp_path):
    days = [date(2024, 2, 3), date(2024, 3, 3)]
    rows = [
        row | {"delivery_dt": day}
        for row in _generate_edge_case_rows(40)
        for day in days
    ]
    archive_df = create_table_df(
        spark, RESELLER.archive, *rows, {"delivery_dt": days[0]}
    )
    write_deliveries(archive_df, str(tmp_path))
    assert count_row_occurrences(
        read_deliveries(spark, RESELLER, str(tmp_path)).drop(MALFORMED_COLUMN)
    ) == count_row_occurrences(archive_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_preserves_line_breaks_in_quoted_values(spark, tmp_path, line_end):
    rows_by_date = {
        date(2024, 1, day): _generate_edge_case_rows(count)
        for day, count in [(1, 150), (2, 3), (3, 0)]
    }
    for day, rows in rows_by_date.items():
        write_extract(tmp_path / f"{day}.csv", RESELLER, *rows, line_end=line_end)
    with configured(spark, SMALL_PARTITIONS_CONF):
        actual = count_row_occurrences(read_deliveries(spark, RESELLER, str(tmp_path)))
    assert actual == Counter(
        (*row.values(), None, day) for day, rows in rows_by_date.items() for row in rows
    )


@pytest.mark.parametrize(
    ("line_end", "name", "preamble"),
    [
        ("\r", "plain", ""),
        ("\r", '"quoted\rbreak"', ""),
        ("\n", 'TV 32" black', ""),
        ("\n", "non-\uffff", ""),
        ("\n", "plain", "\n"),
        ("\r\n", "plain", "\r\n"),
    ],
)
def test_reads_all_rows_from_edge_case_files(spark, tmp_path, line_end, name, preamble):
    record = ",".join(
        name if header == "product_name" else "1" for header in RESELLER.headers
    )
    text = preamble + line_end.join([",".join(RESELLER.headers), *[record] * 100, ""])
    (tmp_path / "sales.csv").write_bytes(text.encode())
    df = read_deliveries(spark, RESELLER, str(tmp_path))
    assert count_row_occurrences(df, "product_name", MALFORMED_COLUMN) == {
        (name.strip('"'), None): 100
    }


def test_reads_files_with_mixed_line_endings_names_and_compression(spark, tmp_path):
    record = ",".join(['"a\r\nb"'] * len(RESELLER.headers))
    file_names = {
        "\n": "copy [1] of 50%.csv",
        "\r": "{old}+*.csv",
        "\r\n": "packed.csv.gz",
    }
    for line_end, name in file_names.items():
        content = f"{record}{line_end}".encode() * 3
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    (tmp_path / "nothing.csv").touch()
    df = read_deliveries(spark, RESELLER, str(tmp_path))
    assert count_row_occurrences(df, RESELLER.headers[-1], MALFORMED_COLUMN) == {
        ("a\r\nb", None): 6
    }


def test_single_file_is_parsed_once_and_repartitioned(spark, tmp_path):
    path = write_extract(tmp_path / "all.csv", RESELLER, *_generate_edge_case_rows(400))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, no_coalesce_conf), parsed_once(
        read_deliveries(spark, RESELLER, path)
    ) as parsed_df:
        assert all(name.endswith(".parquet") for name in parsed_df.inputFiles())
        rows_per_partition = count_row_occurrences(parsed_df, "spark_partition_id()")
    assert rows_per_partition.total() == 400
    assert max(rows_per_partition.values()) < 400 / 3


def test_multi_partition_input_is_parsed_without_shuffle(spark, tmp_path):
    for day in range(1, 5):
        write_extract(
            tmp_path / f"2024-01-0{day}.csv", RESELLER, *_generate_edge_case_rows(50)
        )
    raw_df = read_deliveries(spark, RESELLER, str(tmp_path))
    with configured(spark, SMALL_PARTITIONS_CONF), plans_written(
        spark
    ) as plans, parsed_once(raw_df) as parsed_df:
        assert count_row_occurrences(parsed_df) == count_row_occurrences(raw_df)
        assert len(count_row_occurrences(parsed_df, "spark_partition_id()")) == 4
    assert len(plans) == 1 and "Rebalance" not in plans[0]


def test_written_deliveries_are_compressed(spark, tmp_path):
    row = dict.fromkeys(RESELLER.headers, "0123456789") | {
        "delivery_dt": date(2024, 2, 3)
    }
    write_deliveries(
        create_table_df(spark, RESELLER.archive, *[row] * 1000), str(tmp_path)
    )
    bytes_written = sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
    assert 0 < bytes_written < 1000 * len(RESELLER.headers)


def test_flags_records_with_wrong_field_count_as_malformed(spark, tmp_path):
    path = Path(
        write_extract(tmp_path / "sales.csv", RESELLER, {"sales_order_number": "R1"})
    )
    short_record = "R2,2024-01-01"
    long_record = "R3" + "," * 27
    path.write_text(f"{path.read_text()}{short_record}\n\n{long_record}")
    df = read_deliveries(spark, RESELLER, str(path))
    assert count_row_occurrences(df, "sales_order_number", MALFORMED_COLUMN) == Counter(
        [("R1", None), ("R2", short_record), ("R3", long_record)]
    )


def test_infers_delivery_date_from_file_name_then_directory_then_mtime(spark, tmp_path):
    expected_dates = {
        "2020-01-01/sales_2024-02-03_part1.csv": date(2024, 2, 3),
        "day=2024-03-03/part-0.csv": date(2024, 3, 3),
        "2020-01-01/inbox/undated.csv": date(2024, 4, 3),
    }
    mtime = datetime(2024, 4, 3, 12, tzinfo=UTC).timestamp()
    for name in expected_dates:
        path = write_extract(tmp_path / name, RESELLER, {"product_name": name})
        os.utime(path, (mtime, mtime))
    df = read_deliveries(spark, RESELLER, str(tmp_path))
    assert count_row_occurrences(df, "product_name", "delivery_dt") == Counter(
        expected_dates.items()
    )


@pytest.mark.parametrize("paths", [None, "", "  ", [], ["/somewhere", " "]])
def test_rejects_blank_paths(spark, paths):
    with pytest.raises(ValueError, match="must not be blank"):
        read_deliveries(spark, RESELLER, paths)
