"""Expressions that validate and cast raw extract fields.

Spark's casts are more lenient than the extract format: they accept '1e3', '2024-05' or a leading
tab. A field is therefore valid only if it matches the declared format and its cast succeeds.
"""

from starloom.model.feeds import Feed, Field

# Accepted number and date formats. Leading and trailing spaces are allowed.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_TYPE_PATTERNS = {
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": f"{_INTEGER_PATTERN}(?:[.][0-9]+)?",
    "date": "[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}",
}


def is_missing(value: str) -> str:
    """Return a predicate matching null or empty strings."""
    return f"({value} IS NULL OR {value} = '')"


def _strip_formatting(field: Field) -> str:
    if field.currency:
        return f"replace(replace({field.header}, '$', ''), ',', '')"
    return field.header


def _text_expr(feed: Feed, field: Field) -> str:
    return (
        f"trim({field.header})" if field.is_text and feed.trims_text else field.header
    )


def _cast(field: Field) -> str:
    return f"try_cast({_strip_formatting(field)} AS {field.type})"


def parse_field(feed: Feed, field: Field) -> str:
    """Parse a valid field into its staging type. Missing values become null."""
    return f"nullif({_text_expr(feed, field)}, '')" if field.is_text else _cast(field)


def is_malformed(field: Field) -> str:
    """Return a predicate matching values that are present but invalid for the field's type.

    Text fields are always valid.
    """
    if field.is_text:
        return "false"
    pattern = _TYPE_PATTERNS[field.type.partition("(")[0]]
    is_valid = rf"{_strip_formatting(field)} RLIKE r'\A *{pattern} *\z' AND {_cast(field)} IS NOT NULL"
    return f"IF({is_missing(_strip_formatting(field))}, false, NOT ({is_valid}))"


def is_missing_key(feed: Feed) -> str:
    """Return a predicate matching rows that are missing a field required to identify a sale."""
    return " OR ".join(
        is_missing(_text_expr(feed, field)) for field in feed.fields if field.required
    )
