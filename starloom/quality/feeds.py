"""Quality checks to run on raw feed data before it is loaded."""

from pyspark.sql import DataFrame

from starloom.functions.parsing import is_missing, is_malformed, parse_field
from starloom.functions.sql import exprs, project
from starloom.model.feeds import ONLINE, RESELLER, Feed
from starloom.model.table import texts
from starloom.operators.joins import union
from starloom.sources.literals import single_row_df

# Declared maximum lengths, in characters, of the free-text fields at risk of exceeding them.
MAX_TEXT_LENGTHS = {
    RESELLER: {
        "sales_order_number": 50,
        "employee_id": 50,
        "product_name": 255,
        "reseller_name": 255,
        "reseller_city": 100,
        "salesperson_fullname": 255,
        "email_address": 255,
        "assigned_sales_territory": 100,
    },
    ONLINE: {
        "salesordernumber": 50,
        "customerlabel": 100,
        "customer_name": 255,
        "cityname": 100,
        "entitydescription": 200,
        "productdescription": 255,
        "manufacturer": 100,
        "productcategorydescription": 255,
    },
}


def field_profile(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count missing, blank, padded and malformed values per delivery and field."""
    stack_args = ", ".join(
        f"{index}, {field.header}, {is_malformed(field)}"
        for index, field in enumerate(feed.fields)
    )
    unpivoted_df = raw_df.selectExpr(
        "delivery_dt",
        f"stack({len(feed.fields)}, {stack_args}) AS (field_no, text, unreadable)",
    )
    count_exprs = {
        "row_count": "count(*)",
        "missing_rows": f"count_if({is_missing('text')})",
        "blank_rows": "count_if(text <> '' AND trim(text) = '')",
        "padded_rows": "count_if(trim(text) <> text AND trim(text) <> '')",
        "unreadable_rows": "count_if(unreadable)",
    }
    profile_df = unpivoted_df.groupBy("delivery_dt", "field_no").agg(
        *exprs(**count_exprs)
    )
    name_expr = f"array({', '.join(map(repr, feed.headers))})[field_no] AS field_name"
    return profile_df.selectExpr(
        f"'{feed.name}' AS feed", "delivery_dt", name_expr, *count_exprs
    )


def overlong_text(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count values over each field's declared length limit and report the longest length.

    Ignores spaces that staging trims, and trailing spaces, which a length-limited column drops.
    """
    max_lengths = MAX_TEXT_LENGTHS[feed]
    trim_func = "trim" if feed.trims_text else "rtrim"
    stack_args = ", ".join(
        f"'{name}', {limit}, {trim_func}({name})" for name, limit in max_lengths.items()
    )
    # An all-null row ensures that an empty feed still reports its fields, without affecting counts.
    text_df = union(
        [
            raw_df.selectExpr(*max_lengths),
            single_row_df(raw_df.sparkSession, texts(*max_lengths)),
        ]
    )
    unpivoted_df = text_df.selectExpr(
        f"stack({len(max_lengths)}, {stack_args}) AS (field_name, max_width, text)"
    )
    lengths_df = project(unpivoted_df, "*", size="coalesce(length(text), 0)")
    per_value_df = lengths_df.groupBy(
        "field_name", "max_width", *exprs(too_long="IF(size > max_width, text, NULL)")
    ).agg(*exprs(cnt="count(*)", longest="max(size)"))
    return per_value_df.groupBy(
        *exprs(feed=f"'{feed.name}'"), "field_name", "max_width"
    ).agg(
        *exprs(
            too_long_rows="sum(IF(too_long IS NULL, 0, cnt))",
            too_long_values="count(too_long)",
            longest="max(longest)",
        )
    )


def find_duplicate_online_keys(raw_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return online sale keys that occur more than once across the feed and staging."""
    key_field = ONLINE.field("onlinesaleskey")
    feed_keys_df = project(
        raw_df.filter(
            f"NOT {is_missing(key_field.header)} AND NOT {is_malformed(key_field)}"
        ),
        "delivery_dt",
        online_sales_key=parse_field(ONLINE, key_field),
    )
    # After the union, only staged rows have a null delivery_dt.
    all_keys_df = union([feed_keys_df, staged_df.select("online_sales_key")])
    per_delivery_df = all_keys_df.groupBy("online_sales_key", "delivery_dt").count()
    agg_exprs = exprs(
        feed_rows="sum(IF(delivery_dt IS NULL, 0, count))",
        deliveries="count(delivery_dt)",
        already_staged="bool_or(delivery_dt IS NULL)",
        cnt="sum(count)",
    )
    return per_delivery_df.groupBy("online_sales_key").agg(*agg_exprs).filter("cnt > 1")
