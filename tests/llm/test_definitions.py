"""Compare queries that are fully expressible in plain SQL with their SQL definitions."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.definitions import get_definition
from starloom.llm import queries
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import count_row_occurrences, run_sql


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.repeated_passages]
)
def test_query_matches_sql_definition(spark, sample_texts, tmp_path, query):
    texts = [*sample_texts.values(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    expected = run_sql(str(tmp_path), get_definition(query).sql).to_pylist()
    assert count_row_occurrences(query(spark, str(tmp_path))) == Counter(
        tuple(row.values()) for row in expected
    )
