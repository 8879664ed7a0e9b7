"""Test trie-cached forward scores against a reference Viterbi search over each full text."""

from math import exp, inf
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starloom.llm import queries
from starloom.llm.piece_vocabulary import PieceVocabulary
from starloom.llm.token_counts import (
    UNKNOWN_PENALTY,
    ForwardTrie,
    count_tokens,
    unigram_scores,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted_by_doc_id

SCORES = st.dictionaries(
    st.text("abé", min_size=1, max_size=4), st.integers(-5, -1), min_size=1
)


@pytest.fixture(scope="module")
def scores(piece_model) -> dict[str, float]:
    return unigram_scores(PieceVocabulary(Path(piece_model).read_bytes()))


def _find_best_segmentation(
    text: str, scores: dict[str, float], byte_fallback: bool = True
) -> tuple[int, float]:
    """Return the best segmentation's token count and score, using a backward Viterbi pass."""
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    max_piece_length = max(map(len, scores))
    suffix_best = {len(text): (0.0, 0)}
    for start in reversed(range(len(text))):
        ends = range(start + 1, min(start + max_piece_length, len(text)) + 1)
        edges = [(scores.get(text[start:end], -inf), 1, end) for end in ends]
        edges.append(
            (
                unknown_score,
                len(text[start].encode()) if byte_fallback else 1,
                start + 1,
            )
        )
        suffix_best[start] = max(
            (suffix_best[end][0] + score, suffix_best[end][1] - n_tokens)
            for score, n_tokens, end in edges
        )
    return -suffix_best[0][1], suffix_best[0][0]


@settings(max_examples=300, deadline=None, database=None)
@given(
    SCORES,
    st.lists(st.text("abé😀", max_size=12)),
    st.booleans(),
    st.sampled_from([3, 1000]),
)
def test_trie_finds_best_segmentation_at_any_capacity(
    scores, words, fallback, capacity
):
    actual = ForwardTrie(scores, fallback, capacity).measure(words)
    assert list(zip(*actual, strict=True)) == [
        _find_best_segmentation(word, scores, fallback) for word in words
    ]


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie({"a": -1.0}, byte_fallback=False)
    trie.measure(["abcd", "abce", "ab", "abcd"])
    assert len(trie) == 5


def test_converts_bpe_ranks_to_log_probabilities(scores):
    assert sum(map(exp, scores.values())) == pytest.approx(1)
    assert scores["▁the"] > scores["▁theory"]


def test_pre_tokenization_preserves_counts_and_scores(
    spark, piece_model, piece_library, scores, sample_texts
):
    texts = [*EDGE_CASE_TEXTS, *list(sample_texts.values())[:30]]
    rows = collect_sorted_by_doc_id(count_tokens(documents(spark, texts), piece_model))
    for row, text in zip(rows, texts, strict=True):
        count, score = _find_best_segmentation(
            piece_library.normalize(text or ""), scores
        )
        assert (row.n_tokens, row.log_probability) == (count, pytest.approx(score))


def test_unigram_model_counts_match_library(
    spark, tmp_path, piece_settings, scores, sample_texts
):
    piece_settings.trainer_spec.model_type = piece_settings.trainer_spec.UNIGRAM
    for piece in piece_settings.pieces:
        # Rounded scores sum exactly in float32; the 1/64 penalty breaks ties toward fewer tokens.
        piece.score = round(scores.get(piece.piece, 0) * 4) / 4 - 1 / 64
    (model_path := tmp_path / "unigram.model").write_bytes(
        piece_settings.SerializeToString()
    )
    texts = [text for text in sample_texts.values() if len(text) < 5000]
    rows = collect_sorted_by_doc_id(
        count_tokens(documents(spark, texts), str(model_path))
    )
    expected = SentencePieceProcessor(model_file=str(model_path)).encode(texts)
    assert [row.n_tokens for row in rows] == list(map(len, expected))


def test_query_token_total_is_within_ten_percent_of_bpe(
    spark, sample_dir, sample_texts, piece_library
):
    rows = queries.unigram_token_counts(spark, sample_dir).collect()
    bpe_token_count = sum(map(len, piece_library.encode(list(sample_texts.values()))))
    assert len(rows) == len(sample_texts)
    assert sum(row.n_tokens for row in rows) == pytest.approx(bpe_token_count, rel=0.1)
