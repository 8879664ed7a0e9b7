"""Compare each query with its reference SQL on realistic, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from starloom.catalog import QUERIES
from starloom.definitions import get_definition
from tests.support import run_sql

QUERIES_WITH_DEFINITIONS = [
    name for name, query in QUERIES.items() if get_definition(query)
]


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected case, run concurrently since query planning dominates runtime."""

    def run_query(query_name: str, dataset: str) -> pa.Table:
        return QUERIES[query_name](spark, data_dirs[dataset]).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, data_dirs, name, data):
    definition = get_definition(QUERIES[name])
    expected = run_sql(data_dirs[data], definition.sql)
    actual = results[name, data].result()

    _assert_same_rows(actual.drop_columns(list(definition.unstated)), expected)
    for column in definition.unstated:
        assert actual[column].null_count == 0
        if column.endswith("_surr_id") and column == actual.column_names[0]:
            _assert_valid_surrogate_keys(actual, column)


def _assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert sorted(actual.column_names) == sorted(expected.column_names)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    order = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    actual_data = actual.sort_by(order).to_pydict()
    expected_data = expected.sort_by(order).to_pydict()
    for name in float_columns:
        expected_data[name] = [
            None if value is None else pytest.approx(value, rel=1e-9, abs=1e-6)
            for value in expected_data[name]
        ]
    assert actual_data == expected_data


def _assert_valid_surrogate_keys(table: pa.Table, column: str) -> None:
    """Assert existing keys are preserved and new keys are unique, positive and above them all."""
    keys = table[column].to_pylist()
    assert len(set(keys)) == len(keys)
    if "old_id" not in table.column_names:
        assert min(keys, default=1) > 0
        return
    old_ids = table["old_id"].to_pylist()
    max_existing_key = max([0, *old_ids])
    for key, old_id in zip(keys, old_ids, strict=True):
        assert key == old_id or (old_id == 0 and key > max_existing_key)
