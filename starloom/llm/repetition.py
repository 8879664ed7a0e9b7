"""Count the words, symbols and repetitions in a text, without a tokenizer vocabulary."""

import numpy as np
import pyarrow as pa

from starloom.llm.ragged import Ragged, group_duplicate_indexes, run_start_mask
from starloom.llm.words import window_hashes, word_hashes

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"

REPEAT_WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITE_SPACE = b" \t\n\v\f\r"


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` metrics for each text.

    These count words, code points in words, ``SYMBOLS`` characters, non-blank lines that duplicate
    an earlier line, and words covered by a 5-gram that occurs more than once in the text.
    """
    words = word_hashes(texts)
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": words.sizes(),
        "word_chars": np.array(
            [len(t.translate(None, _WHITE_SPACE).decode()) for t in encoded]
        ),
        "n_symbols": np.array(
            [len(t) - len(t.translate(None, SYMBOLS)) for t in encoded]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in encoded]),
        "n_repeat_words": _count_repeated_words(window_hashes(words, REPEAT_WINDOW)),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(windows: Ragged) -> np.ndarray:
    text_indexes = windows.owners()
    repeat_indexes = np.sort(
        group_duplicate_indexes(windows.values + text_indexes.astype(np.uint64)).values
    )
    # Windows can overlap, so count only the words not covered by the previous repeated window.
    steps = np.minimum(np.diff(repeat_indexes, prepend=0), REPEAT_WINDOW)
    n_new_words = np.where(
        run_start_mask(text_indexes[repeat_indexes]), REPEAT_WINDOW, steps
    )
    return np.bincount(text_indexes[repeat_indexes], n_new_words, len(windows)).astype(
        np.int64
    )
