"""Train and apply a language identification model based on a string kernel.

The model uses a blended-spectrum presence kernel: the number of character n-grams, up to a maximum
length, that two texts share, normalised so that self-similarity is 1. Kernel ridge regression fits
a one-vs-rest score per language. The Nystrom approximation compares texts with only a small set of
landmark texts, so tasks can aggregate the normal equations as fixed-size partial sums.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, lit, map_from_arrays

from starloom.functions.sql import extend, project
from starloom.llm.batches import (
    Columns,
    map_chunks,
    map_partitions,
    apply_text_udf,
    report,
)
from starloom.llm.corpus import TEXT
from starloom.sources.scratch import working_tables

UNDETERMINED = "und"

_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"
_FEATURE_BITS = 16
_HASH_MULTIPLIER = 0x9E3779B1
_TEXTS_PER_MATMUL = 32
_TRAINING_TASKS = 16
_SAMPLE_HASH_RANGE = 2**40


class TrainingConfig(NamedTuple):
    """Training parameters. The limits also bound how much data is collected or broadcast.

    Attributes:
        max_rows: Maximum number of labelled training rows, split evenly across languages.
        landmarks: Maximum number of landmark texts, also split evenly. Each language needs one.
        longest_gram: Maximum n-gram length in characters. All lengths from 1 are used.
        ridge: Regularisation strength applied to the norm of each scoring function.
    """

    max_rows: int = 8000
    landmarks: int = 256
    longest_gram: int = 4
    ridge: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    A score is a weighted sum of kernel values against the landmarks, each a dot product of n-gram
    vectors. ``weights`` is the product of landmarks and coefficients, with one row per hashed
    n-gram and one column per language, so that a batch of texts is scored by one matrix product.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    longest_gram: int


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a language identification model on the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are dropped, and duplicate texts count once. Training
    rows are sampled by text hash. If there are none, the returned model has no languages.
    """
    valid_docs = project(
        labelled_docs.filter(f"lang IS NOT NULL AND {_HAS_LETTER}"), "lang", text=TEXT
    )
    hashed_docs = extend(valid_docs, draw=f"pmod(xxhash64(text), {_SAMPLE_HASH_RANGE})")
    distinct_counts = hashed_docs.groupBy("lang").agg(approx_count_distinct("draw"))
    lang_counts = dict(sorted(distinct_counts.limit(config.landmarks + 1).collect()))
    if len(lang_counts) > min(config.landmarks, config.max_rows):
        raise ValueError(
            "there are more languages than landmarks or rows to learn from"
        )
    if not lang_counts:
        return LanguageModel((), np.zeros((1 << _FEATURE_BITS, 0)), config.longest_gram)

    with working_tables(labelled_docs.sparkSession, "language-id") as checkpoint:
        sample = checkpoint(
            _sample_per_language(
                hashed_docs, lang_counts, config.max_rows // len(lang_counts)
            )
        )
        landmark_docs = sample.filter(f"rank <= {config.landmarks // len(lang_counts)}")
        packed_landmarks = _collect_packed_ngrams(landmark_docs, config.longest_gram)
        gram, moments = _compute_normal_equations(
            sample, packed_landmarks, list(lang_counts), config.longest_gram
        )
    landmarks = _unpack_ngram_vectors(packed_landmarks)
    penalty = config.ridge * (landmarks @ landmarks.T + 1e-4 * np.eye(len(landmarks)))
    coefficients = np.linalg.solve(gram + penalty, moments).astype(np.float32)
    return LanguageModel(
        tuple(lang_counts), landmarks.T @ coefficients, config.longest_gram
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and ``score`` from 0 to 1.

    Predictions use the full text and no other column. The result is 'und' with score 0 if the text
    is null or has no letters, or if the model has no languages. Ties are broken by language name.
    """

    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> Columns:
        if not model.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        scores = _project_ngram_vectors(texts, model.weights, model.longest_gram)
        is_valid = has_letter.to_numpy(zero_copy_only=False)
        predictions = np.array(model.languages, object)[scores.argmax(axis=1)]
        return {
            "lang_pred": np.where(is_valid, predictions, UNDETERMINED),
            "score": np.where(is_valid, scores.max(axis=1).clip(0, 1).round(4), 0.0),
        }

    return report(
        docs,
        apply_text_udf(
            docs, predict_batch, "lang_pred string, score double", _HAS_LETTER
        ),
    )


def build_ngram_features(texts: Sequence[str], longest_gram: int) -> np.ndarray:
    """Build a binary matrix of hashed lower-case character n-grams, with one row per text."""
    features = np.zeros((len(texts), 1 << _FEATURE_BITS), np.float32)
    for row, text in zip(features, texts, strict=True):
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(longest_gram):
            prefixes = hashes[:-1]
            hashes = ((prefixes ^ prefixes >> 15) + code_points[offset:]) * np.uint32(
                _HASH_MULTIPLIER
            )
            row[hashes >> (32 - _FEATURE_BITS)] = 1
    return features


def _project_ngram_vectors(
    texts: pa.Array, matrix: np.ndarray, longest_gram: int
) -> np.ndarray:
    """Multiply the texts' L2-normalised n-gram vectors by ``matrix``."""
    products = []
    for batch in batched(texts.to_pylist(), _TEXTS_PER_MATMUL):
        features = build_ngram_features(batch, longest_gram)
        products.append(
            features @ matrix / np.sqrt(features.sum(axis=1, keepdims=True))
        )
    return np.concatenate(products, dtype=np.float64)


def _sample_per_language(
    hashed_docs: DataFrame, lang_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample the ``quota`` rows with the smallest hashes in each language.

    A pre-filter limits the input of the window function to about twice that many rows.
    """
    cutoffs = [
        min(_SAMPLE_HASH_RANGE, 2 * quota * _SAMPLE_HASH_RANGE // count)
        for count in lang_counts.values()
    ]
    cutoff = map_from_arrays(lit(list(lang_counts)), lit(cutoffs))[col("lang")]
    candidates = hashed_docs.filter(col("draw") < cutoff).dropDuplicates(
        ["lang", "draw"]
    )
    ranked = extend(
        candidates, rank="row_number() OVER (PARTITION BY lang ORDER BY draw)"
    )
    return ranked.filter(f"rank <= {quota}")


def _collect_packed_ngrams(landmarks: DataFrame, longest_gram: int) -> list[bytes]:
    def pack_features(batch: pa.RecordBatch) -> Columns:
        rows = (
            build_ngram_features([text], longest_gram)
            for text in batch["text"].to_pylist()
        )
        return {"bits": [np.packbits(row > 0).tobytes() for row in rows]}

    return sorted(
        bytes(row.bits)
        for row in map_chunks(landmarks, pack_features, "bits binary").collect()
    )


def _unpack_ngram_vectors(packed_landmarks: list[bytes]) -> np.ndarray:
    """Unpack the landmark bitsets into L2-normalised n-gram vectors."""
    vectors = np.empty((len(packed_landmarks), 1 << _FEATURE_BITS), np.float32)
    for vector, bits in zip(vectors, packed_landmarks, strict=True):
        features = np.unpackbits(np.frombuffer(bits, np.uint8))
        vector[:] = features / np.sqrt(features.sum())
    return vectors


def _compute_normal_equations(
    sample: DataFrame,
    packed_landmarks: list[bytes],
    languages: list[str],
    longest_gram: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y for the sample-by-landmark kernel matrix K and one-hot labels Y."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            kernels = _project_ngram_vectors(
                batch["text"], _unpack_ngram_vectors(packed_landmarks).T, longest_gram
            )
            labels = np.array(batch["lang"].to_pylist(), object)
            targets = labels[:, None] == np.array(languages, object)
            yield {"sums": [(kernels.T @ np.hstack([kernels, targets])).tobytes()]}

    partial_sums = map_partitions(
        sample.repartition(_TRAINING_TASKS), compute_partial_sums, "sums binary"
    ).collect()
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        len(packed_landmarks), -1
    )
    return sums[:, : len(packed_landmarks)], sums[:, len(packed_landmarks) :]
