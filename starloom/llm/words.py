"""Word splitting, word and n-gram hashing, and per-word token caching.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from starloom.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

# The base must be odd to have an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

_BLOCK_BYTES = 8


def normalize_whitespace(text_expr: str) -> str:
    """Return SQL that trims ``text_expr`` and collapses each whitespace run to a single space."""
    return (
        rf"trim(regexp_replace({text_expr}, r'[\x20\x09-\x0D]{{2,}}|[\x09-\x0D]', ' '))"
    )


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` holds each text's indices into the ``distinct`` words."""

    codes: Ragged
    distinct: pa.Array

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        """Build from a flat array of words and the start offset of each text."""
        encoded = words.dictionary_encode()
        return cls(Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary)

    def spellings(self) -> list[str]:
        """Return the distinct words as Python strings."""
        return _as_strings(self.distinct)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(map(xxh3_64_intdigest, self.spellings()), np.uint64)


def split_words(texts: pa.Array) -> Words:
    """Split each text into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return Words.of(
        word_lists.flatten(),
        sizes_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy()),
    )


def word_hashes(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of every word in each text. Null texts produce no hashes.

    Bytes are read in place in 8-byte blocks, with no per-word copies or lookups.
    """
    padding = pa.scalar(" " * _BLOCK_BYTES, texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(
        texts, padding, separator, null_handling="replace"
    )
    text_bytes = Ragged.from_bytes(padded, np.uint8)
    boundaries = np.flatnonzero(np.diff(is_in_word(text_bytes.values), prepend=False))
    starts = boundaries[::2].copy()
    sizes = boundaries[1::2] - boundaries[::2]
    hashes = _block_hashes(text_bytes.values, starts, sizes)

    long_indices = np.flatnonzero(sizes > _BLOCK_BYTES)
    counts = (sizes[long_indices] - 1) // _BLOCK_BYTES
    word_indices = np.repeat(long_indices, counts)
    offsets = _BLOCK_BYTES * concat_ranges(np.ones_like(counts), counts)
    tail_hashes = _block_hashes(
        text_bytes.values, starts[word_indices] + offsets, sizes[word_indices] - offsets
    )
    np.add.at(hashes, word_indices, tail_hashes)
    return Ragged(hashes, np.searchsorted(starts, text_bytes.offsets))


def is_in_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to a word."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _block_hashes(
    data: np.ndarray, starts: np.ndarray, remaining_bytes: np.ndarray
) -> np.ndarray:
    """Hash each block, mixing in its word's ``remaining_bytes`` to make the hash position-dependent."""
    strided_view = np.ndarray(len(data[_BLOCK_BYTES - 1 :]), "<u8", data, strides=1)
    excess_bits = 8 * np.maximum(_BLOCK_BYTES - remaining_bytes, 0)
    blocks = strided_view[starts] << excess_bits.view(np.uint64)
    return mix64(mix64(blocks) + remaining_bytes.view(np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RollingHasher:
    """Computes the polynomial hash of any span of a word hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.cumulative_sum(
            hashes * _powers(_HASH_BASE, len(hashes)), include_initial=True
        )
        self._inverses = _powers(_HASH_BASE_INVERSE, len(hashes) + 1)

    def __call__(
        self, starts: np.ndarray, stops: np.ndarray, origins: np.ndarray
    ) -> np.ndarray:
        """Return the spans' contributions to the hashes of sequences starting at ``origins``."""
        return (self._sums[stops] - self._sums[starts]) * self._inverses[origins]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumulative_prod(np.full(count, base, np.uint64), include_initial=True)[
        :-1
    ]


def window_hashes(hashes: Ragged, width: int | np.ndarray) -> Ragged:
    """Hash every sliding window of ``width`` words in each list of word hashes, in order.

    ``width`` is a positive integer, or an array with one width per list.
    """
    counts = np.maximum(hashes.sizes() - width + 1, 0)
    starts = concat_ranges(hashes.offsets[:-1], counts)
    stops = starts + (np.repeat(width, counts) if np.ndim(width) else width)
    return Ragged.of_sizes(
        mix64(RollingHasher(hashes.values)(starts, stops, starts)), counts
    )


class WordTokenCache:
    """Encodes words as token IDs, keeping a bounded cache of recent words.

    Words and IDs are stored in Arrow arrays, using a quarter of the memory of a dict. Each word
    hashes to a slot that points to its latest entry. Lookups compare words to detect collisions.

    Args:
        encode: Returns the token IDs of each input word, serialised as 32-bit integers.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], capacity: int = 1 << 21
    ):
        self._encode = encode
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(4 * self._capacity, np.int32)
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([b""], pa.large_binary())

    def ids(self, words: Words) -> Ragged:
        """Return the concatenated token IDs of each text's words."""
        if len(self._words) > self._capacity:
            self._forget()
        entries = self._entries(words)
        token_bytes = self._ids.take(entries).take(words.codes.values)
        offsets = (
            sizes_to_offsets(pc.binary_length(token_bytes).to_numpy())[
                words.codes.offsets
            ]
            // 4
        )
        return Ragged(
            np.frombuffer(token_bytes.buffers()[2], np.int32, offsets[-1]), offsets
        )

    def _entries(self, words: Words) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any misses."""
        distinct = words.distinct.cast(pa.large_string())
        slots = words.distinct_hashes() % len(self._slots)
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), distinct))
        entries[misses] = self._slots[slots[misses]] = len(self._words) + np.arange(
            len(misses)
        )
        new_words = distinct.take(misses)
        new_ids = pa.array(self._encode(_as_strings(new_words)), pa.large_binary())
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        # Arrow's memory pool would otherwise retain the memory of the replaced arrays.
        pa.default_memory_pool().release_unused()
        return entries


def _as_strings(words: pa.Array) -> list[str]:
    # This is several times faster than to_pylist.
    return words.to_numpy(zero_copy_only=False).tolist()
