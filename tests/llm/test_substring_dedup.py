"""Test substring deduplication (compacted De Bruijn graph) against brute-force window counts."""

import random

import numpy as np
import pytest

from starloom.llm import queries, substring_dedup
from starloom.llm.ragged import Ragged
from starloom.llm.substring_dedup import dedup_substrings
from starloom.llm.words import window_hashes, word_hashes
from tests.llm.brute_force import words, remove_repeated_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    apply_random_edits,
    collect_sorted_by_doc_id,
    generate_words,
    generate_text,
    create_documents_df,
)
from tests.support import count_row_occurrences


@pytest.mark.parametrize("k", [1, 6, 35])
def test_removes_exactly_the_words_in_repeated_windows(spark, k):
    rng = random.Random(k)
    source_words = generate_words(0, 400)

    def concat_random_spans() -> list[str]:
        starts = rng.choices(range(400), k=3)
        return [
            word
            for start in starts
            for word in source_words[start : start + rng.randint(20, 60)]
        ]

    word_lists = [
        *(apply_random_edits(concat_random_spans(), 1, rng) for _ in range(15)),
        *(rng.choices("abcd", k=rng.randrange(60)) for _ in range(40)),
        *(
            ["z"] * 35,
            ["y"] * 36,
            generate_words(1, 7) * 12,
            generate_words(2, 34),
            generate_words(2, 34),
            generate_words(3, 35),
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, word_lists),
        "\n\t".join(generate_words(3, 36)),
    ]
    rows = collect_sorted_by_doc_id(dedup_substrings(documents(spark, texts), k))
    assert [words(row.text) for row in rows] == remove_repeated_spans(texts, k)
    for row, text in zip(rows, texts, strict=True):
        assert row.n_words == len(words(text)) == row.n_removed + len(words(row.text))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = collect_sorted_by_doc_id(
        dedup_substrings(documents(spark, [" é\ta b\nc  end\n", "a b c"]), k=3)
    )
    assert [(row.spans, row.text) for row in rows] == [
        ([(1, 4)], " é\tend\n"),
        ([(0, 3)], ""),
    ]


def test_detects_duplicates_by_text_not_doc_id(spark):
    duplicate_text = generate_text(1, 40)
    unique_text = generate_text(2, 40)
    docs_df = create_documents_df(
        spark,
        [
            (1, duplicate_text),
            (1, duplicate_text),
            (1, unique_text),
            (None, generate_text(3, 40)),
        ],
    )
    removal_counts = count_row_occurrences(
        dedup_substrings(docs_df), "doc_id", "n_removed"
    )
    assert removal_counts == {(1, 40): 2, (1, 0): 1, (None, 0): 1}


def test_removes_shared_passage_from_every_document(spark):
    text_expr = f"concat('a', id, ' {generate_text(1, 50)} b', id) AS text"
    docs_df = spark.range(5000).selectExpr("id AS doc_id", text_expr)
    assert count_row_occurrences(dedup_substrings(docs_df), "n_words", "n_removed") == {
        (52, 50): 5000
    }


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    def hash_by_position(texts, k):
        edges = window_hashes(word_hashes(texts), k)
        positions = np.arange(len(edges.values)) - edges.offsets[edges.owners()]
        return Ragged(positions.astype(np.uint64) + 1, edges.offsets)

    monkeypatch.setattr(substring_dedup, "_edges_of", hash_by_position)
    docs_df = documents(spark, [generate_text(seed, 50) for seed in (1, 2, 3, 3)])
    assert [
        row.n_removed for row in collect_sorted_by_doc_id(dedup_substrings(docs_df))
    ] == [0, 0, 50, 50]


def test_query_returns_digest_of_remaining_words(spark, sample_dir, sample_texts):
    deduplicated = remove_repeated_spans(list(sample_texts.values()), 35)
    assert collect_sorted_by_doc_id(queries.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            len(words(text)),
            len(words(text)) - len(remaining),
            digest(" ".join(remaining)),
        )
        for (doc_id, text), remaining in zip(
            sample_texts.items(), deduplicated, strict=True
        )
    ]
