"""Test every operator and pipeline stage on edge-case rows, colliding columns and empty input."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

import corpus_pipeline
from starloom.llm.decontamination import find_contamination
from starloom.llm.inputs import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    get_tokenizer_dir,
    get_tokenizer_path,
)
from starloom.llm.language_id import fit_language_model, predict_languages
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.near_dedup import group_near_duplicates
from starloom.llm.quality_rules import evaluate_quality
from starloom.llm.secret_scan import scan_secrets
from starloom.llm.sentence_pieces import encode_pieces
from starloom.llm.substring_dedup import dedup_substrings
from starloom.llm.token_counts import count_tokens
from starloom.llm.token_store import EncodingConfig, read_tokens, write_tokens
from starloom.sources.scratch import create_scratch_folder
from tests.llm.texts import documents, generate_text, create_documents_df

BENCHMARK_ITEM = generate_text(1, 20)

# Synthetic rows: null and duplicate ids, null and empty texts, a duplicate row, a very long text.
ROWS = [
    *((1, None), (2, ""), (None, None), (None, generate_text(2, 60))),
    *((3, generate_text(3, 60)), (3, generate_text(3, 60)), (3, generate_text(4, 60))),
    (4, f"{generate_text(5, 500_000)} {BENCHMARK_ITEM}"),
]

# Column names the operators use internally, plus some that need quoting in SQL.
COLLIDING_COLUMNS = [
    *(
        "row",
        "doc_no",
        "text_hash",
        "line",
        "line_no",
        "lines",
        "removed",
        "remaining",
        "places",
    ),
    *(
        "id",
        "node",
        "first",
        "kept",
        "matches",
        "carried",
        "findings",
        "spans",
        "ids",
        "n_tokens",
    ),
    *(
        "_on_0",
        "_rows",
        "unit",
        "draw",
        "rank",
        "start",
        "select",
        "two words",
        "dotted.name",
    ),
]


def _round_trip_tokens(docs: DataFrame) -> DataFrame:
    output_dir = create_scratch_folder(docs.sparkSession, "test")
    write_tokens(
        docs,
        output_dir,
        EncodingConfig(get_tokenizer_path(WORD_TOKENIZER), 1, by_word=True),
    )
    return read_tokens(docs.sparkSession, output_dir)


def _build_benchmark(spark) -> DataFrame:
    return documents(spark, [BENCHMARK_ITEM], "item_id")


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "pieces": lambda docs: encode_pieces(
        docs, get_tokenizer_path(PIECE_MODEL), decode=True
    ),
    "secrets": scan_secrets,
    "contamination": lambda docs: find_contamination(
        docs, _build_benchmark(docs.sparkSession)
    ),
    "lines": dedup_lines,
    "languages": lambda docs: predict_languages(docs, fit_language_model(docs)),
    "near duplicates": group_near_duplicates,
    "quality": lambda docs: evaluate_quality(docs, get_tokenizer_dir()),
    "substrings": dedup_substrings,
    "token counts": lambda docs: count_tokens(docs, get_tokenizer_path(PIECE_MODEL)),
    "token store": _round_trip_tokens,
}

# The ids from ROWS that each stage should keep.
EXPECTED_KEPT_IDS = {
    "quality_rules": [None, 3, 3, 3, 4],
    "line_dedup": [1, 2, None, None, 3, 3, 3, 4],
    "near_dedup": [1, 2, None, None, 3, 3, 4],
    "decontamination": [1, 2, None, None, 3, 3, 3],
}
ALL_OPERATIONS = [*REPORTS, *dict(corpus_pipeline.STAGES)]


@pytest.fixture(scope="module")
def tables(spark) -> dict[str, DataFrame]:
    plain_df = create_documents_df(spark, ROWS).selectExpr(
        "*",
        "IF(doc_id = 3, 'xx', NULL) AS lang",
        "string(NULL) AS source",
        "NULL + 0L AS n_chars",
    )
    wide_df = plain_df.select(
        *(lit(n).alias(name) for n, name in enumerate(COLLIDING_COLUMNS)), "*"
    )
    return {"plain": plain_df, "wide": wide_df, "empty": plain_df.limit(0)}


@pytest.fixture(scope="module")
def results(spark, tables, tmp_path_factory) -> Iterator[dict[tuple[str, str], Future]]:
    """Run every operation on every table concurrently, as query planning dominates the runtime."""
    data_dir = tmp_path_factory.mktemp("corpus")
    _build_benchmark(spark).write.parquet(str(data_dir / "benchmark.parquet"))

    def run_operation(name: str, table: str):
        if name in REPORTS:
            return REPORTS[name](tables[table]).toArrow()
        return dict(corpus_pipeline.STAGES)[name](
            spark, tables[table], str(data_dir)
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, t): pool.submit(run_operation, name, t)
            for name in ALL_OPERATIONS
            for t in tables
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ALL_OPERATIONS)
def test_returns_expected_doc_ids(results, name):
    ids = results[name, "plain"].result()["doc_id"].to_pylist()
    assert Counter(ids) == Counter(
        EXPECTED_KEPT_IDS.get(name, [doc_id for doc_id, _ in ROWS])
    )


@pytest.mark.parametrize("name", ALL_OPERATIONS)
def test_column_name_collisions_do_not_affect_results(results, name):
    plain = results[name, "plain"].result()
    wide = results[name, "wide"].result()
    projected = wide.select(plain.column_names) if name in EXPECTED_KEPT_IDS else wide
    assert sorted(map(repr, projected.to_pylist())) == sorted(
        map(repr, plain.to_pylist())
    )


@pytest.mark.parametrize("name", EXPECTED_KEPT_IDS)
def test_filter_preserves_all_columns(results, tables, name):
    wide = results[name, "wide"].result()
    assert wide.column_names == tables["wide"].columns
    assert [wide[name].unique().to_pylist() for name in COLLIDING_COLUMNS] == [
        [value] for value in range(len(COLLIDING_COLUMNS))
    ]


@pytest.mark.parametrize("name", ALL_OPERATIONS)
def test_empty_input_returns_empty_output_with_same_schema(results, name):
    plain = results[name, "plain"].result()
    empty = results[name, "empty"].result()
    assert empty.num_rows == 0
    assert (empty.column_names, empty.schema.types) == (
        plain.column_names,
        plain.schema.types,
    )
