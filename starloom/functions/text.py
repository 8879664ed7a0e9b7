"""Expressions that normalise staged strings into attribute values and business keys.

``trim`` removes only U+0020, so tabs and non-breaking spaces are preserved.
"""

from starloom.functions.sql import UNKNOWN_TEXT


def or_unknown(value: str) -> str:
    """Replace a null string with 'n.a.'."""
    return f"coalesce({value}, {UNKNOWN_TEXT})"


def tidy(value: str) -> str:
    """Cast to string and trim spaces. Nulls become 'n.a.' and blank strings become empty."""
    return or_unknown(f"trim(CAST({value} AS STRING))")


def tidy_columns(*columns: str, **aliased: str) -> dict[str, str]:
    """Apply ``tidy`` to each column and return the expressions keyed by output name."""
    sources = {column: column for column in columns} | aliased
    return {name: tidy(source) for name, source in sources.items()}


def business_key(*parts: str, prefix: str | None = None) -> str:
    """Join an optional ``prefix`` and the normalised parts with '|', e.g. 'STORE|17'."""
    prefix_parts = [f"'{prefix}'"] if prefix else []
    return f"concat_ws('|', {', '.join([*prefix_parts, *map(tidy, parts)])})"


def member_key(part: str, prefix: str) -> str:
    """Build a prefixed business key from ``part``, or null if ``part`` is null."""
    return f"IF({part} IS NULL, NULL, {business_key(part, prefix=prefix)})"


def case_insensitive_key(*parts: str) -> str:
    """Build a business key in Unicode upper case for case-insensitive matching."""
    return f"upper({business_key(*parts)})"


def split_list_items(value: str) -> str:
    """Split a comma-separated string into an array of trimmed, non-empty items."""
    return f"array_remove(transform(split({value}, ','), item -> trim(item)), '')"
