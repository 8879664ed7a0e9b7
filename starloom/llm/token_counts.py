"""Count the tokens in each document with a unigram model, without materializing them.

A unigram tokenizer picks the segmentation with the highest total log probability. The best score
of a prefix is independent of what follows it, so each task inserts its distinct pre-tokens into a
trie and computes the Viterbi forward score once per node, reusing it across shared prefixes.
A pre-token's terminal node stores its token count. No shuffle is required.
"""

from array import array
from collections.abc import Mapping, Sequence
from functools import lru_cache
from math import inf, log
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.batches import Columns, apply_text_udf, report
from starloom.llm.piece_vocabulary import PieceVocabulary
from starloom.llm.ragged import Ragged

# As in SentencePiece, an out-of-vocabulary character scores this much below the lowest piece score.
UNKNOWN_PENALTY = 10.0

_CODE_POINT_BITS = 21


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and total ``log_probability``.

    All three metrics are 0 for null or empty text. Rows are counted independently, regardless of
    id or length. An out-of-vocabulary character counts as one token per UTF-8 byte if the model has
    byte fallback, and as one token otherwise. Ties go to the segmentation with fewer tokens.

    Args:
        model_path: Path to a SentencePiece model. See ``unigram_scores`` for BPE models.
    """
    model = Path(model_path).read_bytes()

    def count_batch(texts: pa.Array) -> Columns:
        vocabulary, trie = _get_token_counter(model)
        pre_tokens = vocabulary.pre_tokens(texts.to_pylist())
        counts, scores = trie.measure(pre_tokens.spellings())
        codes = pre_tokens.codes
        return {
            "n_pre_tokens": codes.sizes(),
            "n_tokens": Ragged(counts[codes.values], codes.offsets).sums(),
            "log_probability": np.bincount(
                codes.owners(), scores[codes.values], len(codes)
            ),
        }

    schema = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    return report(docs, apply_text_udf(docs, count_batch, schema))


def unigram_scores(vocabulary: PieceVocabulary) -> dict[str, float]:
    """Return the log probability of each piece.

    Unigram models store these directly. BPE models store integer ranks that follow frequency
    instead, so their probabilities are estimated using Zipf's law.
    """
    model_scores = {
        piece: vocabulary.library.get_score(i) for piece, i in vocabulary.ids.items()
    }
    if not all(score.is_integer() for score in model_scores.values()):
        return model_scores
    ranked = sorted(model_scores, key=model_scores.get, reverse=True)
    harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {piece: -log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)}


class ForwardTrie:
    """Trie that caches the score and token count of each pre-token prefix's best segmentation.

    Args:
        capacity: Node count above which the trie is cleared. Does not affect the results.
    """

    def __init__(
        self, scores: Mapping[str, float], byte_fallback: bool, capacity: int = 650_000
    ):
        # Round scores to binary fractions so sums are exact and ties don't depend on addition order.
        quantized = {
            piece: round(score * 2**20) / 2**20 for piece, score in scores.items()
        }
        self._unknown = min(quantized.values()) - UNKNOWN_PENALTY
        # Index piece suffixes so the backward search can stop once no longer piece can match.
        self._endings = {
            piece[i:]: -inf for piece in quantized for i in range(len(piece))
        } | quantized
        self._byte_fallback = byte_fallback
        self._capacity = capacity
        self._clear()

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores = array("d", [0.0])
        self._counts = array("q", [0])

    def __len__(self) -> int:
        """Return the number of prefixes with a cached score."""
        return len(self._children)

    def measure(self, pre_tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and score of each pre-token."""
        counts, scores = array("q"), array("d")
        for pre_token in pre_tokens:
            if len(self._children) > self._capacity:
                self._clear()
            terminal = self._insert(pre_token)
            counts.append(self._counts[terminal])
            scores.append(self._scores[terminal])
        return np.array(counts, np.int64), np.array(scores)

    def _insert(self, pre_token: str) -> int:
        children, node, path = self._children, 0, [0]
        for character in pre_token:
            edge_key = node << _CODE_POINT_BITS | ord(character)
            node = children.get(edge_key)
            if node is None:
                node = children[edge_key] = self._new_node(pre_token, path)
            path.append(node)
        return node

    def _new_node(self, pre_token: str, path: list[int]) -> int:
        """Add a node for the next prefix after ``path``, scoring every piece that can end it."""
        scores = self._scores
        counts = self._counts
        get_score = self._endings.get
        end = len(path)
        best_score, best_count = get_score(last_char := pre_token[end - 1], -inf), 1
        if best_score == -inf:
            best_score = self._unknown
            best_count = len(last_char.encode()) if self._byte_fallback else 1
        best_score = best_score + scores[path[-1]]
        best_count = best_count + counts[path[-1]]
        for start in range(end - 2, -1, -1):
            if (score := get_score(pre_token[start:end])) is None:
                break
            score += scores[path[start]]
            if score > best_score or (
                score == best_score and counts[path[start]] < best_count
            ):
                best_score = score
                best_count = counts[path[start]] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(counts) - 1


@lru_cache(maxsize=1)
def _get_token_counter(model: bytes) -> tuple[PieceVocabulary, ForwardTrie]:
    vocabulary = PieceVocabulary(model)
    return vocabulary, ForwardTrie(
        unigram_scores(vocabulary), bool(vocabulary.byte_ids)
    )
