"""Test the deletion-neighbourhood join against a brute-force comparison of all line pairs."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import census, queries
from starloom.llm.line_dedup import (
    EditBound,
    dedup_lines,
    drop_repeated_lines,
    is_within_edit_distance,
)
from tests.llm import brute_force
from tests.llm.texts import (
    documents,
    apply_random_edits,
    collect_sorted_by_doc_id,
    generate_words,
    generate_text,
    create_documents_df,
)
from tests.support import count_row_occurrences

LINES = st.lists(st.sampled_from("ab"), max_size=8)


@settings(max_examples=300, deadline=None, database=None)
@given(LINES, LINES, st.integers(0, 3))
def test_bounded_edit_distance_matches_brute_force(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        brute_force.edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize(
    "bound", [EditBound(0), EditBound(), EditBound(1, 1), EditBound(2, 6)]
)
def test_removes_exactly_the_near_duplicates_of_earlier_lines(spark, bound):
    rng = random.Random(4)

    def generate_line() -> str:
        if rng.random() < 0.5:
            return rng.choice([" ", " \t"]).join(
                rng.choices("abc", k=rng.randrange(12))
            )
        return " ".join(
            apply_random_edits(
                generate_words(rng.randrange(25), 9), rng.randrange(4), rng
            )
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 6))) for _ in range(90)
    ]
    rows = collect_sorted_by_doc_id(dedup_lines(documents(spark, texts), bound))
    assert [row.removed_lines for row in rows] == brute_force.removed_lines(
        texts, *bound
    )
    for row, text in zip(rows, texts, strict=True):
        lines = dict(enumerate(text.split("\n")))
        assert row.n_lines == len(lines)
        assert row.text == "\n".join(
            line for n, line in lines.items() if n not in row.removed_lines
        )


def test_detects_substitution_of_either_repeated_word_across_runs(spark, monkeypatch):
    monkeypatch.setattr(census, "_RUN_BYTES", 1)
    prefixes = ["so so", "x so", "so so", "so x"] * 10
    texts = [
        f"{prefix} {generate_text(n // 2, 4)}" for n, prefix in enumerate(prefixes)
    ]
    rows = collect_sorted_by_doc_id(dedup_lines(documents(spark, texts)))
    assert [row.removed_lines for row in rows] == [[], [0]] * 20


def test_shared_deletion_variant_alone_is_not_a_match(spark):
    texts = ["x a b c d e", "a b c d e y"]
    assert [
        row.text
        for row in collect_sorted_by_doc_id(dedup_lines(documents(spark, texts)))
    ] == texts


def test_keeps_first_of_many_templated_lines(spark):
    text_expr = "'posted by ' || id || ' at noon' AS text"
    docs = spark.range(30_000).selectExpr("id AS doc_id", text_expr)
    assert count_row_occurrences(drop_repeated_lines(docs)) == {
        (0, "posted by 0 at noon"): 1
    }


def test_fully_deduplicates_document_with_many_lines(spark):
    lines = [f"line {line_no}" for line_no in range(100_000)]
    (row,) = drop_repeated_lines(documents(spark, ["\n".join(lines * 2)])).collect()
    assert row.text.split("\n") == lines


def test_filter_updates_n_chars_and_drops_only_emptied_documents(spark):
    rows = [(None, "head\nlast"), (2, "head\n\nown"), (1, "head"), (3, "head\n ")]
    docs = create_documents_df(spark, [*rows, rows[1], (4, None), (5, "")]).selectExpr(
        "*", "99 AS n_chars"
    )
    assert count_row_occurrences(drop_repeated_lines(docs)) == {
        (1, "head", 99): 1,
        (2, "\nown", 4): 2,
        (4, None, 99): 1,
        (5, "", 99): 1,
        (None, "last", 4): 1,
    }


def test_query_output_has_no_duplicate_lines(spark, sample_dir, sample_texts):
    def tokenize_lines(texts) -> list[tuple[str, ...]]:
        tokenized = (
            brute_force.words(line) for text in texts for line in text.split("\n")
        )
        return [tuple(words) for words in tokenized if words]

    kept_lines = tokenize_lines(
        row.text for row in queries.repeated_lines(spark, sample_dir).collect()
    )
    assert (
        len(kept_lines)
        == len(set(kept_lines))
        > 0.95 * len(set(tokenize_lines(sample_texts.values())))
    )
