"""Tests for the string-kernel classifier: held-out accuracy and agreement with the closed form."""

import random
import zlib

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.inputs import read_documents
from starloom.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    build_ngram_features,
    predict_languages,
)
from tests.llm.texts import documents, collect_sorted_by_doc_id

# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"north": "abcde ", "south": "defgö "}


def _generate_labelled_samples(count: int) -> list[tuple[str, str]]:
    rng = random.Random(count)
    languages = list(ALPHABETS) * count
    return [("".join(rng.choices(ALPHABETS[lang], k=25)), lang) for lang in languages]


def _fit_model(spark, rows, config=TrainingConfig()):
    return fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), config
    )


def test_kernel_counts_distinct_shared_ngrams_of_every_length():
    left, right = build_ngram_features(["Abab", "bab"], longest_gram=3)
    assert left @ right == len({" ", "a", "b", "ab", "ba", "b ", "bab", "ab "})


def test_scores_match_kernel_ridge_regression_when_all_rows_are_landmarks(spark):
    rows = _generate_labelled_samples(10)
    test_texts = [text for text, _ in _generate_labelled_samples(3)]
    vectors = build_ngram_features([text for text, _ in rows] + test_texts, 4).astype(
        float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    kernel = vectors @ vectors[: len(rows)].T
    targets = [[lang == label for label in ALPHABETS] for _, lang in rows]
    dual = np.linalg.solve(
        kernel[: len(rows)] + TrainingConfig().ridge * np.eye(len(rows)), targets
    )

    predictions = collect_sorted_by_doc_id(
        predict_languages(documents(spark, test_texts), _fit_model(spark, rows))
    )
    assert [row.lang_pred for row in predictions] == list(ALPHABETS) * 3
    expected_scores = (kernel[len(rows) :] @ dual).max(axis=1).clip(0, 1)
    assert [row.score for row in predictions] == pytest.approx(
        expected_scores, abs=1e-3
    )


def test_learns_rare_language_despite_class_imbalance_and_duplicates(spark):
    rows = [
        row for row in _generate_labelled_samples(3000) if row[1] == "north"
    ] + _generate_labelled_samples(4)
    model = _fit_model(
        spark, [*rows, *rows[:1] * 3000], TrainingConfig(max_rows=40, landmarks=10)
    )
    predictions = collect_sorted_by_doc_id(
        predict_languages(documents(spark, ["fög gef", "cab bad"]), model)
    )
    assert [row.lang_pred for row in predictions] == ["south", "north"]


def test_uses_full_text_and_marks_text_without_letters_undetermined(spark):
    model = _fit_model(
        spark,
        [
            *_generate_labelled_samples(10),
            (None, "void"),
            ("123", "digits"),
            ("abc", None),
        ],
    )
    texts = [None, "", "12 !?", "1 " * 100_000 + "fög gef ögg"]
    predictions = collect_sorted_by_doc_id(
        predict_languages(documents(spark, texts), model)
    )
    assert model.languages == tuple(ALPHABETS)
    assert [row[1:] for row in predictions[:3]] == [("und", 0)] * 3
    assert predictions[3].lang_pred == "south"


def test_predicts_undetermined_without_training_labels(spark):
    model = _fit_model(spark, [("abc", None)])
    assert collect_sorted_by_doc_id(
        predict_languages(documents(spark, ["abc"]), model)
    ) == [(0, "und", 0)]


def test_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="more languages than landmarks"):
        _fit_model(spark, _generate_labelled_samples(2), TrainingConfig(landmarks=1))


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_documents(spark, sample_dir)
    masked_df = docs.selectExpr(
        "doc_id", "text", f"IF({queries.HELD_OUT}, 'leak', lang) AS lang"
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        queries.predicted_languages(spark, str(tmp_path)).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "leak" for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
