"""Test Chosen Path trees and candidate verification against brute force on overlapping pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries, set_overlap
from starloom.llm.batches import map_groups
from starloom.llm.chosen_path import ForestConfig
from starloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from starloom.llm.set_overlap import find_verified_components
from starloom.llm.shingles import compute_minhash_signatures, shingle_sets
from starloom.sources.scratch import working_tables
from tests.llm.brute_force import shingles, cluster_near_duplicates
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted_by_doc_id,
    generate_words,
    generate_text,
    create_documents_df,
)
from tests.support import count_row_occurrences


def _expected_rows(texts: dict, percent: int = 75) -> list[tuple]:
    groups = cluster_near_duplicates(texts, percent)
    return [
        (n, len(shingles(texts[n])), groups[n], groups[n] == n) for n in sorted(texts)
    ]


def _generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate variants of one text, with similarities on both sides of the threshold."""
    rng = random.Random(seed)
    return [
        " ".join(apply_random_edits(generate_words(seed, 120), rng.randint(1, 4), rng))
        for _ in range(count)
    ]


def test_minhash_agreement_estimates_jaccard_similarity():
    pairs = [(generate_text(seed, 79), generate_text(seed, 104)) for seed in range(400)]
    left, right = (
        compute_minhash_signatures(shingle_sets(pa.array(side), 5))
        for side in zip(*pairs)
    )
    agreement = (left == right).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.75 * 0.25 / left.shape[1]), rel=0.15
    )


def test_tree_count_increases_with_recall_and_depth():
    assert (
        ForestConfig(recall=0.9).trees(0.75)
        < ForestConfig().trees(0.75)
        < ForestConfig(depth=8).trees(0.75)
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    lengths = [(seed, n) for seed in range(600) for n in (79, 104 + seed % 2)]
    texts = dict(enumerate(generate_text(seed, length) for seed, length in lengths))
    rows = collect_sorted_by_doc_id(group_near_duplicates(documents(spark, texts)))
    assert rows == _expected_rows(texts)
    assert sum(not row.kept for row in rows) == 300


@pytest.mark.parametrize(
    ("percent", "forest"),
    [
        (50, ForestConfig()),
        (75, ForestConfig()),
        (75, ForestConfig(leaf_size=16, merged_size=30)),
        (100, ForestConfig()),
    ],
)
def test_matches_brute_force_on_chains_large_groups_and_edge_cases(
    spark, percent, forest
):
    words = generate_words(1, 900)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 800, 10)]
    shared_prefix_texts = [
        f"{generate_text(2, 60)} {generate_text(100 + n, 5 + n % 40)}"
        for n in range(200)
    ]
    case_variants = ["Two Words", "two  words", "É", "é"]
    texts = [
        *chain,
        *shared_prefix_texts,
        *_generate_near_duplicates(3, 400),
        *case_variants,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(6).shuffle(texts)
    texts = dict(enumerate(texts, -50))
    result_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(percent=percent), forest
    )
    assert collect_sorted_by_doc_id(result_df) == _expected_rows(texts, percent)


@pytest.mark.parametrize("tile_shingles", [2000, 30_000, 1 << 20])
def test_verified_components_are_independent_of_tile_size(spark, tile_shingles):
    texts = dict(
        enumerate(
            [
                *_generate_near_duplicates(4, 150),
                *_generate_near_duplicates(5, 40),
                *_generate_near_duplicates(6, 3),
            ]
        )
    )
    candidates = documents(spark, texts, "id").selectExpr(
        "*", "116 AS n_shingles", "0L AS group"
    )
    with working_tables(spark, "test") as save:
        actual = dict(
            find_verified_components(candidates, 5, 75, save, tile_shingles).collect()
        )
    assert actual == {
        n: min_id for n, min_id in cluster_near_duplicates(texts).items() if n != min_id
    }


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many texts each step submits for exact shingle set comparison."""

    def map_groups_spy(df, *args):
        counts.append(df.count())
        return map_groups(df, *args)

    counts = []
    monkeypatch.setattr(set_overlap, "map_groups", map_groups_spy)
    return counts


def test_verification_cost_is_linear_for_long_revision_chain(spark, compared):
    words = generate_words(1, 25_000)
    texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words) - 100, 5)
    ]
    group_sizes = count_row_occurrences(
        group_near_duplicates(documents(spark, texts)), "component_id"
    )
    assert group_sizes == {0: len(texts)}
    assert len(compared) == 1 and compared[0] < 20 * len(texts)


@pytest.mark.parametrize("own_words", [1, 20])
def test_verification_cost_is_linear_for_large_group(spark, compared, own_words):
    texts = [
        f"{generate_text(0, 104)} {generate_text(n, own_words)} {n}"
        for n in range(1, 2001)
    ]
    candidates = documents(spark, texts, "id")
    candidates = candidates.selectExpr(
        "*", f"{101 + own_words} AS n_shingles", "0L AS group"
    )
    with working_tables(spark, "test") as save:
        n_duplicates = find_verified_components(
            candidates, 5, 75, save, tile_shingles=10_000
        ).count()
    assert n_duplicates == (1999 if own_words == 1 else 0)
    assert sum(compared) <= 2 * len(texts)


def test_joins_signatures_once_per_near_duplicate_across_tree_nodes(spark, monkeypatch):
    def join_spy(df, *args, **kwargs):
        joined_df = original_join(df, *args, **kwargs)
        if "tokens" in joined_df.columns:
            counts.append(joined_df.count())
        return joined_df

    docs = documents(
        spark, [f"{generate_text(0, 104)} {generate_text(n, 5)}" for n in range(1, 301)]
    )
    original_join, counts = type(docs).join, []
    monkeypatch.setattr(type(docs), "join", join_spy)
    assert count_row_occurrences(group_near_duplicates(docs), "component_id") == {
        0: 300
    }
    assert max(counts) == 300


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (8, f"{text_a} more"),
        (7, text_b),
        (9, None),
        (10, None),
    ]
    docs = create_documents_df(spark, [*rows, (None, "alone")])
    assert count_row_occurrences(drop_near_duplicates(docs)) == dict.fromkeys(
        [(7, text_a), (7, text_b), (9, None), (10, None), (None, "alone")], 1
    )
    null_id_df = group_near_duplicates(docs).filter("doc_id IS NULL")
    assert count_row_occurrences(null_id_df, "component_id", "kept") == {
        (7, False): 1,
        (None, True): 1,
    }


def test_query_groups_match_brute_force(spark, sample_dir, sample_texts):
    assert collect_sorted_by_doc_id(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == _expected_rows(sample_texts)
