"""Tests for repeated key detection, using each word as a key."""

import random
from collections import Counter

import pytest

from starloom.llm import census
from starloom.llm.census import with_repeated_keys
from starloom.llm.words import word_hashes
from starloom.sources.scratch import working_tables
from tests.llm.texts import documents


@pytest.mark.parametrize("within_rows", [False, True])
@pytest.mark.parametrize("run_bytes", [100, 1 << 20])
def test_finds_exactly_the_repeated_keys_regardless_of_run_size(
    spark, monkeypatch, within_rows, run_bytes
):
    rng = random.Random(9)
    rows = [
        [str(rng.randrange(9000)) for _ in range(rng.randrange(12))] for _ in range(600)
    ]
    rows += [["twice", "twice"], *(["hot", f"own{n}"] for n in range(300))]
    counts = Counter(
        word for row in rows for word in (row if within_rows else set(row))
    )
    expected = [
        [position for position, word in enumerate(row) if counts[word] > 1]
        for row in rows
    ]

    monkeypatch.setattr(census, "_RUN_BYTES", run_bytes)
    docs = documents(spark, map(" ".join, rows))
    with working_tables(spark, "test") as save:
        result_df = with_repeated_keys(
            docs, ["doc_id"], word_hashes, save, within_rows=within_rows
        )
        actual = dict(result_df.select("doc_id", "places").collect())
    assert actual == {
        doc_id: positions for doc_id, positions in enumerate(expected) if positions
    }
