"""Test validation and type casting of individual extract fields. Invalid values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from starloom.functions.parsing import is_missing_key, is_malformed, parse_field
from starloom.model.feeds import ONLINE, RESELLER
from tests.support import create_df

VALID_PARSE_CASES = [
    (RESELLER, "total_sales", "$1,234.56785", Decimal("1234.5679")),
    (RESELLER, "total_sales", "-$0.00005", Decimal("-0.0001")),
    (RESELLER, "total_sales", "$,", None),
    (RESELLER, "quantity", " +007 ", 7),
    (RESELLER, "quantity", "", None),
    (RESELLER, "target_date", "2014-1-5", date(2014, 1, 5)),
    (RESELLER, "target_date", " 2024-02-29 ", date(2024, 2, 29)),
    (RESELLER, "reseller_name", "  Bikes\t ", "Bikes\t"),
    (RESELLER, "reseller_name", "   ", None),
    (ONLINE, "occupation", "   ", "   "),
    (ONLINE, "occupation", "", None),
    (ONLINE, "totalchildren", "32767", 32767),
    (ONLINE, "weight", "99999999999999.99994", Decimal("99999999999999.9999")),
]
INVALID_PARSE_CASES = [
    (RESELLER, "quantity", ["abc", "1.0", "1e2", " ", "7\t", "7\n", "2147483648", "٧"]),
    (
        RESELLER,
        "target_date",
        ["2014-02-30", "2014-02", "14-2-3", "0999-01-01", "2014-02-03T00"],
    ),
    (RESELLER, "cost", ["(10)", ".5", "5.", "NaN", "$ "]),
    (ONLINE, "salesamount", ["$10", "1,000", "999999999999999.99995"]),
    (ONLINE, "totalchildren", ["32768"]),
]


@pytest.mark.parametrize(("feed", "header", "text", "value"), VALID_PARSE_CASES)
def test_parses_valid_field(spark, feed, header, text, value):
    field = feed.field(header)
    df = create_df(spark, [[text]], **{header: "string"})
    assert tuple(
        df.selectExpr(is_malformed(field), parse_field(feed, field)).first()
    ) == (False, value)


@pytest.mark.parametrize(("feed", "header", "texts"), INVALID_PARSE_CASES)
def test_flags_malformed_field(spark, feed, header, texts):
    df = create_df(spark, [[text] for text in texts], **{header: "string"})
    assert df.filter(f"{is_malformed(feed.field(header))} IS NOT TRUE").collect() == []


def test_spaces_count_as_missing_key_in_order_number_but_not_in_date(spark):
    cases = [
        ("R1", "2024-01-01"),
        ("  ", "2024-01-01"),
        ("R1", ""),
        (None, None),
        ("R1", " "),
    ]
    df = create_df(spark, cases, sales_order_number="string", sales_order_date="string")
    missing_key_flags = [
        row[0] for row in df.selectExpr(is_missing_key(RESELLER)).collect()
    ]
    assert missing_key_flags == [False, True, True, True, False]
