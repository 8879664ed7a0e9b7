"""Measure tokenizer fertility: how efficiently a public vocabulary encodes a text.

A vocabulary trained on prose encodes other prose as long, varied tokens. Garbled or encoded data
produces short tokens and single bytes, and templated text produces few distinct tokens.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable
from functools import cache, lru_cache
from math import log2
from pathlib import Path
from typing import NamedTuple

import numpy as np
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor

# The Unicode scripts to detect. Letters from any other script are classified as 'Other'.
SCRIPTS = (
    *("Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Thai"),
    *("Han", "Hiragana", "Katakana", "Hangul"),
)

# GPT-2's pre-tokenizer pattern. A tiktoken ranks file does not include a pattern of its own.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken fails on very long runs of one character class, so text is encoded in chunks, split
# before a space where possible.
_TEXT_CHUNK_PATTERN = regex.compile(r"(?s).{1,10000}(?= |\Z)|.{10000}")


class Fertility(NamedTuple):
    """Token statistics for a text. All metrics are 0 if there are no tokens.

    Attributes:
        fallback_share: Fraction of tokens that fall back to raw bytes, excluding whitespace.
        entropy: Shannon entropy of the tokens, in bits. It increases with text length.
        collision_entropy: Negative log2 of the probability that two tokens are equal. It does not
            increase with length, so one threshold works for both short and long texts.
    """

    n_tokens: int = 0
    chars_per_token: float = 0.0
    fallback_share: float = 0.0
    entropy: float = 0.0
    collision_entropy: float = 0.0


class Vocabulary(NamedTuple):
    """The contents of a SentencePiece ``.model`` or ``.tiktoken`` file, shipped to executors."""

    name: str
    content: bytes

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a file."""
        return cls(Path(path).name, Path(path).read_bytes())

    def meter(self) -> Callable[[str], Fertility]:
        """Return the fertility scoring function, which is cached per process."""
        return _build_fertility_scorer(self)


@lru_cache(maxsize=4)
def _build_fertility_scorer(vocabulary: Vocabulary) -> Callable[[str], Fertility]:
    loader = (
        _load_tiktoken_ranks
        if vocabulary.name.endswith(".tiktoken")
        else _load_sentencepiece_model
    )
    encode, is_fallback = loader(vocabulary.content)

    def score_text(text: str) -> Fertility:
        token_ids, counts = np.unique(encode(text), return_counts=True)
        if not (n_tokens := int(counts.sum())):
            return Fertility()
        equal_pairs = int(counts @ (counts - 1))
        return Fertility(
            n_tokens=n_tokens,
            chars_per_token=len(text) / n_tokens,
            fallback_share=counts[is_fallback[token_ids]].sum() / n_tokens,
            entropy=counts @ np.log2(n_tokens / counts) / n_tokens,
            collision_entropy=log2(
                max(n_tokens * (n_tokens - 1), 1) / max(equal_pairs, 1)
            ),
        )

    return score_text


def _load_sentencepiece_model(content: bytes) -> tuple[Callable, np.ndarray]:
    tokenizer = SentencePieceProcessor(model_proto=content)
    is_fallback = [
        tokenizer.is_unknown(i)
        or (tokenizer.is_byte(i) and not tokenizer.decode([i]).isspace())
        for i in range(tokenizer.vocab_size())
    ]
    return tokenizer.encode_as_numpy, np.array(is_fallback)


def _load_tiktoken_ranks(content: bytes) -> tuple[Callable, np.ndarray]:
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    tokenizer = tiktoken.Encoding(
        "", pat_str=_PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = np.zeros(tokenizer.n_vocab, bool)
    for token, rank in ranks.items():
        is_fallback[rank] = "\ufffd" in token.decode(errors="replace")

    def encode(text: str) -> list[int]:
        return [
            rank
            for chunk in _TEXT_CHUNK_PATTERN.findall(text)
            for rank in tokenizer.encode_ordinary(chunk)
        ]

    return encode, is_fallback


def main_script(text: str) -> str:
    """Return the most frequent script, or 'None' without letters. Ties go to the first listed."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    counts = np.bincount(_build_script_lookup().take(code_points), minlength=1)
    counts[0] = 0
    return ("None", *SCRIPTS, "Other")[counts.argmax()]


@cache
def _build_script_lookup() -> np.ndarray:
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    script_ids = np.zeros(len(all_chars), np.uint8)
    unicode_classes = {len(SCRIPTS) + 1: "L", **dict(enumerate(SCRIPTS, 1))}
    for script_id, name in unicode_classes.items():
        for match in regex.finditer(rf"(?V1)[\p{{{name}}}&&\p{{L}}]+", all_chars):
            script_ids[match.start() : match.end()] = script_id
    return script_ids
