"""Generate small tables of edge cases for testing loads.

All values are synthetic, including the corrupt ones. They are sampled from small pools to produce
duplicate keys, sort ties and sentinel values in the data. The tables satisfy only the constraints
that real ones do: required columns are non-null and first columns are unique.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.model import core, star
from starloom.model.feeds import (
    FEEDS,
    ONLINE,
    RESELLER,
    STAGED_ONLINE,
    STAGED_RESELLER,
    Feed,
)
from starloom.model.table import (
    AMOUNT,
    AUDIT_COLUMNS,
    DATE,
    TEXT,
    TIMESTAMP,
    WEIGHT,
    Table,
)

TABLES = (
    RESELLER.archive,
    ONLINE.archive,
    STAGED_RESELLER,
    STAGED_ONLINE,
    core.CUSTOMERS,
    core.SALES,
    *star.SALE_DIMENSIONS.values(),
    star.DIM_DATES,
    star.FCT_SALES,
)

_PLAIN_TEXT = ["a", "a", "b", "A", " a ", "n.a."]
_EDGE_CASE_TEXT = [
    *("", " ", "N/A", " N/A", "n/a", "-1", "a|b", "a\t", "a ", "Straße", "STRASSE"),
    *(
        'say "hi", twice',
        '"',
        "back\\slash\\",
        "two\nlines",
        "dos\r\nline",
        "lone\rreturn",
    ),
    *("#hash", "～", "\U0001f600", "NULL", "x" * 300, "it's", "nul\0, too"),
]
_DAYS = [
    *(date(2021, 3, 14), date(2021, 3, 15), date(2021, 3, 16), date(2021, 6, 14)),
    *(date(2021, 6, 15), date(2022, 3, 1), date(2022, 12, 31), date(1900, 1, 1)),
]
_AMOUNTS = [
    *("0", "0", "10", "-10", "-1", "0.005", "0.0049", "19.9999", "1000000.5"),
    *("999999999999999.9999", "-999999999999999.9999"),
]
_DELIVERY_DAYS = [date(2024, month, 1) for month in (2, 5, 6, 7, 8, 11)]
_CORRUPT_DELIVERY_DAYS = {date(2024, 5, 1), date(2024, 8, 1)}

_VALUES_BY_TYPE = {
    "bigint": (pa.int64(), [-1, 0, 1, 2, 3, 5, 10, 999]),
    "int": (pa.int32(), [-1, 0, 2]),
    "smallint": (pa.int16(), [-1, 0, 2]),
    AMOUNT: (pa.decimal128(19, 4), [Decimal(amount) for amount in _AMOUNTS]),
    "decimal(20,4)": (pa.decimal128(19, 4), [Decimal(0), Decimal(10)]),
    WEIGHT: (pa.decimal128(18, 4), [Decimal(0), Decimal("1.5")]),
    "decimal(18,2)": (pa.decimal128(18, 2), [Decimal(0), Decimal(-1), Decimal("0.01")]),
    DATE: (pa.date32(), _DAYS),
    TIMESTAMP: (
        pa.timestamp("us"),
        [
            datetime(2021, 6, 30, 23, 59, 59),
            datetime(2021, 7, 1),
            datetime(2022, 12, 31, 1),
            datetime(2022, 12, 31, 23),
            datetime(2023, 1, 1),
            datetime(2026, 1, 1),
        ],
    ),
    TEXT: (pa.string(), _PLAIN_TEXT * 6 + _EDGE_CASE_TEXT),
}
_VALUES_BY_COLUMN = {
    "is_active": ["Y", "Y", "N", "N", "y"],
    "end_dt": [*_DAYS, *[date(9999, 12, 31)] * 4],
    "geography_type": ["City", "City", "city", "SalesTerritory", "n.a."],
    "source_system": ["SA_AW", "SA_CT"],
    "source_id": [
        "-1",
        "EMP|a",
        "EMP|n.a.",
        "STORE|1",
        "RESELLER|2",
        "AW_PROD|1",
        "CT_PROD|a",
    ],
    "assigned_sales_territory": [
        "1",
        "1, 2",
        "2,,3 ",
        "07",
        "7",
        " , ",
        "",
        "8\t",
        "9,9",
    ],
    "product_key": [1, 2, -999999],
    "birth_date": [
        date(1000, 1, 1),
        date(1582, 10, 10),
        date(1900, 1, 1),
        date(1980, 2, 29),
    ],
}
_NON_NULLABLE_COLUMNS = {
    STAGED_RESELLER: {"sales_order_number", "sales_order_date"},
    STAGED_ONLINE: {"source_entity"},
    core.CUSTOMERS: {"customer_label", "start_dt", "end_dt", "is_active"},
    core.SALES: {"sales_order_id", "source_system"},
    star.FCT_SALES: {
        "sales_order_id",
        "sales_dt",
        *star.FCT_SALES.links,
        *AUDIT_COLUMNS,
    },
}
_NULLABLE_IN_DIMENSIONS = {"weight"} | {
    name for name, data_type in core.CUSTOMER_ATTRIBUTES.items() if data_type != TEXT
}

# Raw extract strings for each data type, as (valid, invalid) pairs.
_INTEGER_STRINGS = (
    ["7", "007", " 7 ", "+7", "-0", "12"],
    ["1.0", "1e2", " ", "7\t", "7\n", "٧", "+"],
)
_DECIMAL_STRINGS = (
    ["10", " 10.00 ", "-10", "+0.00005", "-0.00005", "0.000049", "0" * 40 + "1.5"],
    [".5", "5.", "1e3", "NaN", " ", "1,5x", "999999999999999.99995"],
)
_RAW_STRINGS_BY_TYPE = {
    "bigint": (
        _INTEGER_STRINGS[0] + ["9223372036854775807"],
        _INTEGER_STRINGS[1] + ["9223372036854775808"],
    ),
    "int": (
        _INTEGER_STRINGS[0] + ["-2147483648"],
        _INTEGER_STRINGS[1] + ["2147483648"],
    ),
    "smallint": (
        _INTEGER_STRINGS[0] + ["32767", "-1"],
        _INTEGER_STRINGS[1] + ["32768"],
    ),
    AMOUNT: _DECIMAL_STRINGS,
    WEIGHT: (_DECIMAL_STRINGS[0], _DECIMAL_STRINGS[1] + ["100000000000000"]),
    DATE: (
        [
            "2024-1-5",
            "2024-01-05",
            " 2024-02-29 ",
            "2024-05-27",
            "1900-01-01",
            "1000-01-01",
        ],
        [
            "2023-02-29",
            "2024-05",
            "0999-01-01",
            "2024-01-05T00",
            "2024-01-05 x",
            " ",
            "24-1-5",
        ],
    ),
}
_CURRENCY_STRINGS = (["$1,234.56785", "-$10", "$", "$ 10", ","], ["$ ", "(10)"])


def write_edge_case_tables(folder: Path, seed: int, rows: int = 240) -> None:
    """Write all fourteen exported tables, with ``rows`` rows in each of the large ones."""
    rng = random.Random(seed)
    customer_defaults = {}
    records_by_table = {
        feed.archive: _generate_feed_rows(rng, feed, rows) for feed in FEEDS
    }
    for table in TABLES[len(FEEDS) :]:
        num_rows = rows // 12 if table in star.DIMENSIONS else rows
        records_by_table[table] = _generate_table_rows(
            rng, customer_defaults, table, num_rows
        )
    for sale, staged in zip(
        records_by_table[core.SALES][::3], records_by_table[STAGED_ONLINE], strict=False
    ):
        sale["sales_order_id"] = f"CT|a|{staged['online_sales_key']}"
    for table, records in records_by_table.items():
        schema = pa.schema(
            (name, _VALUES_BY_TYPE[data_type][0])
            for name, data_type in _get_export_columns(table).items()
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table.name}.parquet"
        )


def _get_export_columns(table: Table) -> dict[str, str]:
    excluded = {
        **dict.fromkeys((STAGED_RESELLER, STAGED_ONLINE), {"delivery_dt"}),
        core.SALES: {"date_3nf_id"},
        star.FCT_SALES: {"sales_3nf_id", "sales_month"},
    }.get(table, ())
    return {
        name: data_type
        for name, data_type in table.columns.items()
        if name not in excluded
    }


def _generate_table_rows(
    rng: random.Random, customer_defaults: dict, table: Table, num_rows: int
) -> list[dict]:
    def generate_value(name: str, data_type: str):
        if table in star.DIMENSIONS:
            nullable = name in _NULLABLE_IN_DIMENSIONS
        else:
            nullable = (
                data_type != TIMESTAMP and name not in _NON_NULLABLE_COLUMNS[table]
            )
        # Most customer attributes use a shared default, so versions can differ in just one.
        if name in core.CUSTOMER_ATTRIBUTES and rng.random() < 0.9:
            return customer_defaults.setdefault(
                name, "a" if data_type == TEXT else None
            )
        if nullable and rng.random() < 0.15:
            return None
        return rng.choice(_VALUES_BY_COLUMN.get(name, _VALUES_BY_TYPE[data_type][1]))

    columns = _get_export_columns(table)
    records = [
        {name: generate_value(name, data_type) for name, data_type in columns.items()}
        for _ in range(num_rows)
    ]
    if table is STAGED_RESELLER:
        return _add_duplicates(
            rng, records, lambda _, name: generate_value(name, columns[name])
        )
    key_column = next(iter(columns))
    for record, key in zip(
        records, rng.sample(range(-1, num_rows + 3), num_rows), strict=True
    ):
        record[key_column] = key
    return records


def _generate_feed_rows(rng: random.Random, feed: Feed, num_rows: int) -> list[dict]:
    def generate_raw_value(day: date, header: str) -> str | None:
        field = feed.field(header)
        if field.name in core.CUSTOMER_ATTRIBUTES and rng.random() < 0.9:
            return None
        if rng.random() < 0.1:
            return rng.choice([None, ""])
        if field.is_text:
            return rng.choice(
                _VALUES_BY_COLUMN.get(field.name, _VALUES_BY_TYPE[TEXT][1])
            )
        is_corrupt = day in _CORRUPT_DELIVERY_DAYS and rng.random() < 0.06
        if header == "onlinesaleskey" and not is_corrupt and rng.random() < 0.9:
            return rng.choice(["{}", "0{}", " {} "]).format(
                rng.randrange(num_rows - 20, num_rows + 90)
            )
        return rng.choice(
            _RAW_STRINGS_BY_TYPE[field.type][is_corrupt]
            + _CURRENCY_STRINGS[is_corrupt] * field.currency
        )

    def regenerate_value(record: dict, name: str):
        day = record["delivery_dt"]
        if name != "delivery_dt":
            return generate_raw_value(day, name)
        return day if day in _CORRUPT_DELIVERY_DAYS else rng.choice(_DELIVERY_DAYS)

    delivery_days = rng.choices(_DELIVERY_DAYS, k=num_rows)
    records = [
        {name: generate_raw_value(day, name) for name in feed.headers}
        | {"delivery_dt": day}
        for day in delivery_days
    ]
    return _add_duplicates(rng, records, regenerate_value)


def _add_duplicates(
    rng: random.Random, records: list[dict], regenerate_value
) -> list[dict]:
    """Add exact duplicates, and near-duplicates with a random or the last column regenerated."""
    duplicates = [dict(record) for record in rng.sample(records, len(records) // 2)]
    for duplicate in duplicates[len(duplicates) // 4 :]:
        name = rng.choice([rng.choice(list(duplicate)), list(duplicate)[-1]])
        duplicate[name] = regenerate_value(duplicate, name)
    return rng.sample(records + duplicates, len(records) + len(duplicates))
