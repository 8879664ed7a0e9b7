"""Shared column expressions and helpers for document DataFrames."""

from pyspark.sql import DataFrame

from starloom.functions.sql import project

# Text expression used by every operator: null becomes empty and invalid UTF-8 becomes U+FFFD.
TEXT = "make_valid_utf8(coalesce(text, ''))"

# Non-null key columns used to identify and sort documents.
KEY = ["doc_no", "text_hash"]

NULL_DOC_NO = f"{2**63 - 1}L"


def select_with_key(docs: DataFrame, **named_exprs: str) -> DataFrame:
    """Select only the ``KEY`` columns and the given named SQL expressions."""
    doc_no = f"coalesce(doc_id, {NULL_DOC_NO})"
    return project(docs, doc_no=doc_no, text_hash="xxhash64(text)", **named_exprs)


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select the ``KEY`` and nest all input columns in a ``row`` struct to avoid name conflicts."""
    return select_with_key(docs, row="struct(*)")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
