"""Test the operators' word hashing and ragged array helpers against plain Python."""

import re
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import ragged
from starloom.llm.ragged import Ragged, group_duplicate_indexes
from starloom.llm.words import word_hashes

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TEXT_FRAGMENTS = [
    "a",
    "b",
    "\0",
    "é",
    "語",
    "\xa0",
    "abcdefg",
    "abcdefgh",
    " ",
    "\t",
    "\n",
    "\r",
    "\v",
    "\f",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)
)


def _assert_one_hash_per_word(texts: pa.Array) -> None:
    word_lists = [WORD_PATTERN.findall(text or "") for text in texts.to_pylist()]
    hashes = word_hashes(texts)
    assert hashes.sizes().tolist() == list(map(len, word_lists))
    pairs = set(
        zip(
            (word for words in word_lists for word in words),
            hashes.values.tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None)
@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]), st.integers(0, 2))
def test_hashes_match_iff_words_are_equal(texts, arrow_type, offset):
    _assert_one_hash_per_word(pa.array(texts, arrow_type)[offset:])


def test_hash_depends_on_block_order_and_trailing_zero_bytes():
    blocks = ["aaaaaaaa", "bbbbbbbb", "\0" * 8, "\0", "a", ""]
    words = ["".join(parts) for parts in product(blocks, repeat=5)]
    _assert_one_hash_per_word(pa.array([*words, "x" * 100_000, "x" * 99_999 + "y"]))


def test_sample_corpus_has_no_hash_collisions(sample_texts):
    _assert_one_hash_per_word(pa.array(sample_texts.values()))


def _assert_duplicates_grouped(values: np.ndarray) -> None:
    indexes_by_value = defaultdict(list)
    for index, value in enumerate(values.tolist()):
        indexes_by_value[value].append(index)
    actual = sorted(group.tolist() for group in group_duplicate_indexes(values))
    assert actual == [
        indexes for indexes in indexes_by_value.values() if len(indexes) > 1
    ]


@pytest.mark.parametrize("kind", [np.int32, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 2, 255, 256, 5000])
def test_equal_values_are_grouped(kind, size):
    _assert_duplicates_grouped(
        np.random.default_rng(size).integers(-size, size + 1, size).astype(kind)
    )


def test_grouping_separates_values_whose_hashes_differ_only_in_index_bits():
    hashes = np.array([1, 2, 1, 3, 2, 0, 1], np.uint64)
    _assert_duplicates_grouped(hashes * pow(ragged._HASH_MULTIPLIER, -1, 2**64))


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-(2**31), 2**31 - 1))), st.integers(0, 2))
def test_ragged_array_round_trips_through_bytes(lists, offset):
    serialized = Ragged.from_arrow(pa.array(lists, pa.list_(pa.int32()))).to_bytes()
    assert [
        row.tolist() for row in Ragged.from_bytes(serialized[offset:], np.int32)
    ] == lists[offset:]
