"""Month and quarter expressions."""

from starloom.functions.sql import UNKNOWN_DAY, UNKNOWN_TEXT


def or_unknown_day(date_expr: str) -> str:
    """Replace a null date with the default date, 1900-01-01."""
    return f"coalesce({date_expr}, {UNKNOWN_DAY})"


def is_known_day(date_expr: str) -> str:
    """Return a predicate matching dates that are neither null nor the default date."""
    return f"{date_expr} <> {UNKNOWN_DAY}"


def month_of(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"


def quarter_of(date_expr: str) -> str:
    """Return the quarter label ('Q1' to 'Q4'), or 'n.a.' for a null or default date."""
    return f"IF({is_known_day(date_expr)}, concat('Q', quarter({date_expr})), {UNKNOWN_TEXT})"


def months_spanning(start: str, end: str) -> str:
    """Return an array of month start dates covering ``start`` through ``end``, inclusive."""
    month_diff = f"CAST(months_between({month_of(end)}, {month_of(start)}) AS INT)"
    return f"transform(sequence(0, {month_diff}), step -> add_months({month_of(start)}, step))"
