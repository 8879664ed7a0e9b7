"""The warehouse's sentinel values as SQL literals, and the step from SQL text to columns."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

UNKNOWN_KEY = "-1"
UNKNOWN_TEXT = "'n.a.'"
UNKNOWN_BUSINESS_KEY = "'N/A'"
UNKNOWN_DAY = "DATE '1900-01-01'"
OPEN_END_DATE = "DATE '9999-12-31'"


def day_literal(day: date) -> str:
    """``day`` as a date literal."""
    return f"DATE '{day.isoformat()}'"


def time_literal(moment: datetime) -> str:
    """``moment`` as a timestamp without zone, so that the session's zone cannot shift it."""
    return f"TIMESTAMP_NTZ '{moment.replace(tzinfo=None).isoformat()}'"


def struct(fields: Iterable[str]) -> str:
    """The expressions as one struct, which compares field by field."""
    return f"struct({', '.join(fields)})"


def alias_exprs(**named: str) -> list[str]:
    """``expression AS name`` for each keyword."""
    return [f"{expression} AS {name}" for name, expression in named.items()]


def exprs(*plain: str, **named: str) -> list[Column]:
    """Columns for ``groupBy`` and ``agg``; a keyword names its expression."""
    return [expr(expression) for expression in (*plain, *alias_exprs(**named))]


def project(rows: DataFrame, /, *plain: str, **named: str) -> DataFrame:
    """Select SQL expressions; a keyword names its expression."""
    return rows.selectExpr(*plain, *alias_exprs(**named))


def extend(rows: DataFrame, /, **named: str) -> DataFrame:
    """Add columns or replace them in place. Every expression sees the old values."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in named.items()}
    )
