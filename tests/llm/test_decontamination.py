"""Compare pigeonhole matching with brute-force edit distance on synthetic benchmark items."""

import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.decontamination import (
    PARTIAL_MATCH_TOLERANCE,
    MatchTolerance,
    drop_contaminated,
    find_contamination,
    min_substring_edit_distance,
)
from tests.llm.brute_force import edit_distance, sliding_windows
from tests.llm.texts import (
    documents,
    apply_random_edits,
    collect_sorted_by_doc_id,
    generate_words,
    generate_text,
)

SYMBOLS = st.integers(0, 2)


def _find_matches(spark, texts, items, *options) -> list[list[tuple[int, int]]]:
    docs = documents(spark, texts)
    benchmark = documents(spark, items, "item_id")
    rows = collect_sorted_by_doc_id(find_contamination(docs, benchmark, *options))
    return [list(map(tuple, row.matches)) for row in rows]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(SYMBOLS, min_size=1, max_size=80), st.lists(SYMBOLS, max_size=100))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert min_substring_edit_distance(pattern, text) == edit_distance(
        pattern, text, anywhere=True
    )


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_finds_exactly_the_items_within_edit_tolerance(spark, block_bytes):
    rng = random.Random(3)
    items = [generate_words(n, 8 + 7 * n) for n in range(4)] + [
        rng.choices("ab", k=n) for n in (8, 11, 19)
    ]
    texts = [
        rng.choices("ab", k=rng.randrange(20))
        + apply_random_edits(rng.choice(items), rng.randrange(8), rng)
        + rng.choices("abc", k=rng.randrange(9))
        for _ in range(200)
    ]
    expected = [
        sorted(
            (distance, item_id)
            for item_id, item in enumerate(items)
            if (distance := edit_distance(item, text, anywhere=True)) <= len(item) // 5
        )
        for text in texts
    ]
    actual = _find_matches(
        spark, map(" ".join, texts), map(" ".join, items), MatchTolerance(), block_bytes
    )
    assert actual == expected
    assert [] in expected and {
        distance for matches in expected for distance, _ in matches
    } >= {0, 1, 4}


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_finds_exactly_the_partial_matches_within_edit_tolerance(spark, block_bytes):
    def has_partial_match(lines: list[list[str]], text: list[str]) -> bool:
        parts = [
            sum(lines, []),
            *sliding_windows(sum(lines, []), 13),
            sum(lines[:1] + lines[1:][-1:], []),
        ]
        for start in range(len(lines)):
            spans = (
                sum(lines[start : last + 1], []) for last in range(start, len(lines))
            )
            parts.append(next((span for span in spans if len(span) >= 8), []))
        parts = [part for part in parts if len(part) >= 8]
        return any(
            edit_distance(part, text, anywhere=True) <= len(part) // 5 for part in parts
        )

    rng = random.Random(4)
    shapes = [
        (40,),
        (4, 27, 6),
        (1, 20, 9),
        (5, 0, 4, 5, 3, 6),
        (3, 20, 4),
        (8, 8),
        (3, 2, 2),
    ]
    items = [
        [generate_words(rng.randrange(10**9), size) for size in shape]
        for shape in shapes
    ]
    texts = []
    for lines in rng.choices(items, k=150):
        sampled_lines = sum((line for line in lines if rng.random() < 0.6), [])
        word_span = sum(lines, [])[rng.randrange(7) :][: rng.randrange(7, 18)]
        doc_words = [*"abc", *rng.choice([sampled_lines, word_span]), *"de"]
        texts.append(apply_random_edits(doc_words, rng.randrange(4), rng))
    expected = [
        sorted(
            (edit_distance(sum(lines, []), text, anywhere=True), item_id)
            for item_id, lines in enumerate(items)
            if has_partial_match(lines, text)
        )
        for text in texts
    ]
    item_texts = ["\n".join(map(" ".join, lines)) for lines in items] + [
        None,
        "",
        "?\n\n!",
    ]
    assert (
        _find_matches(
            spark,
            map(" ".join, texts),
            item_texts,
            PARTIAL_MATCH_TOLERANCE,
            block_bytes,
        )
        == expected
    )
    assert [] in expected and {
        item_id for matches in expected for _, item_id in matches
    } == set(range(6))


def test_filter_drops_partial_matches_and_ignores_items_without_words(spark):
    item = generate_words(1, 40)
    docs = documents(spark, [" ".join(item[10:30]), " ".join(item[:7])])
    for items, expected_ids in ([" ".join(item)], [1]), ([None, "?"], [0, 1]):
        rows = collect_sorted_by_doc_id(
            drop_contaminated(docs, documents(spark, items, "item_id"))
        )
        assert [row.doc_id for row in rows] == expected_ids


def test_rejects_window_too_short_to_match(spark):
    with pytest.raises(ValueError, match="window"):
        _find_matches(spark, ["some text"], ["an item"], MatchTolerance(window_words=7))


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    items = [
        "Which río is the longest, of all the rivers there?",
        "世界上最长的河流是哪一条",
    ]
    texts = [
        "Q: WHICH!! RÍO | is\nthe longest of all—the rivers there",
        "问：世界上最大的河流是哪一条？",
    ]
    assert _find_matches(spark, texts, items) == [[(0, 0)], [(1, 1)]]


def test_ignores_short_null_and_duplicate_items(spark):
    item = generate_text(1, 8)
    assert _find_matches(
        spark, [f"the {item}", None], [None, "", "the", item, item]
    ) == [[(0, 3)], []]


def test_matches_do_not_cross_document_boundaries(spark):
    item = generate_words(1, 20)
    docs = (
        documents(spark, [" ".join(item[:10]), " ".join(item[10:])])
        .coalesce(1)
        .sort("doc_id")
    )
    assert (
        drop_contaminated(docs, documents(spark, [" ".join(item)], "item_id")).count()
        == 2
    )


def test_empty_benchmark_yields_no_matches(spark):
    assert _find_matches(spark, ["some text"], []) == [[]]


def test_query_flags_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    items = list(
        map(
            normalize,
            pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    normalized = {doc_id: normalize(text) for doc_id, text in sample_texts.items()}
    expected_ids = {
        doc_id for doc_id, text in normalized.items() if any(i in text for i in items)
    }
    rows = queries.benchmark_contamination(spark, sample_dir).collect()
    assert (
        expected_ids
        and {row.doc_id for row in rows if row.contaminated} == expected_ids
    )
