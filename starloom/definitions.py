"""Reference SQL definitions of each query's expected result.

The ``sql`` directory next to a package's queries holds one DuckDB statement per query, written for
clarity rather than scale. The tests compare each query with its reference SQL. Within a statement,
``${package.name}`` includes the statement from another such file, and a ``-- Unstated: a, b`` line
lists the columns that the SQL cannot reproduce, such as surrogate keys.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import NamedTuple

_QUERIES_MODULE = re.compile(rf"{__package__}\.(\w+)\.queries")
_INCLUDE = re.compile(r"\$\{(\w+)\.(\w+)\}")
_UNSTATED = re.compile(r"^-- Unstated: (.+)$", re.MULTILINE)


class Definition(NamedTuple):
    """A query's reference SQL over the exported tables, and the output columns it omits."""

    sql: str
    unstated: tuple[str, ...]


def get_definition(query: Callable) -> Definition | None:
    """Return the SQL definition of a function in a ``queries`` module, or None if it has none."""
    module_match = _QUERIES_MODULE.fullmatch(query.__module__)
    if (
        not module_match
        or not (sql_file := _get_sql_file(module_match[1], query.__name__)).is_file()
    ):
        return None
    sql = sql_file.read_text(encoding="utf-8")
    unstated = _UNSTATED.search(sql)
    return Definition(
        _expand_includes(sql), tuple(unstated[1].split(", ")) if unstated else ()
    )


def _get_sql_file(package: str, name: str) -> Traversable:
    return files(f"{__package__}.{package}") / "sql" / f"{name}.sql"


def _expand_includes(sql: str) -> str:
    def resolve_include(match: re.Match) -> str:
        return f"(\n{_expand_includes(_get_sql_file(*match.groups()).read_text(encoding='utf-8'))})"

    return _INCLUDE.sub(resolve_include, sql)
