"""Test that token ids round-trip through the store and match the tokenizers library."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from starloom.llm import queries, token_store
from starloom.llm.batches import chunks
from starloom.llm.inputs import WORD_TOKENIZER, read_documents, get_tokenizer_path
from starloom.llm.token_store import EncodingConfig, read_tokens, write_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    generate_text,
    create_documents_df,
)
from tests.support import configured

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _make_word_encoding() -> EncodingConfig:
    return EncodingConfig(get_tokenizer_path(WORD_TOKENIZER), end_id=1, by_word=True)


def _build_expected_rows(texts: dict, encoding: EncodingConfig) -> list[tuple]:
    tokenizer = Tokenizer.from_file(encoding.tokenizer_path)
    encoded_docs = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    ids = [[*doc.ids, encoding.end_id] for doc in encoded_docs]
    return list(zip(texts, accumulate(map(len, ids), initial=0), map(len, ids), ids))


@pytest.fixture
def store(spark, sample_dir, tmp_path) -> Path:
    write_tokens(
        read_documents(spark, sample_dir), str(tmp_path), _make_word_encoding()
    )
    return tmp_path


@pytest.mark.parametrize(
    ("name", "end_id", "by_word"),
    [
        (WORD_TOKENIZER, 1, True),
        (WORD_TOKENIZER, 1, False),
        ("byte_bpe_50k.json", 70_000, False),
    ],
)
def test_round_trip_preserves_token_order_across_shards(
    spark, tmp_path, name, end_id, by_word
):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(200))], -9)
    )
    encoding = EncodingConfig(get_tokenizer_path(name), end_id, by_word)
    store_dir = tmp_path / "a store"
    with configured(spark, NO_COALESCE_CONF):
        write_tokens(documents(spark, texts), str(store_dir), encoding)
    assert len(list(store_dir.glob("shards/*.bin"))) > 3
    assert collect_sorted_by_doc_id(
        read_tokens(spark, str(store_dir))
    ) == _build_expected_rows(texts, encoding)
    filtered_rows = collect_sorted_by_doc_id(
        read_tokens(spark, str(store_dir), "pmod(doc_id, 7) < 2")
    )
    assert filtered_rows == [
        row for row in _build_expected_rows(texts, encoding) if row[0] % 7 < 2
    ]


def test_short_documents_are_seekable_and_compress_better_with_dictionary(
    store, sample_texts
):
    ids_by_doc = {
        row[0]: row[3]
        for row in _build_expected_rows(sample_texts, _make_word_encoding())
    }
    short_entries = [
        row
        for row in pq.read_table(store / "index").to_pylist()
        if row["n_tokens"] < 300
    ]
    dictionary = zstandard.ZstdCompressionDict((store / "dictionary.zstd").read_bytes())
    id_bytes = json.loads((store / "manifest.json").read_text())["id_bytes"]
    size_without_dict = 0
    for entry in short_entries:
        with (store / "shards" / entry["shard"]).open("rb") as shard:
            shard.seek(entry["offset"])
            data = zstandard.ZstdDecompressor(dictionary).decompress(
                shard.read(entry["length"])
            )
        assert (
            np.frombuffer(data, f"<u{id_bytes}").tolist() == ids_by_doc[entry["doc_id"]]
        )
        size_without_dict += len(zstandard.compress(data))
    assert sum(entry["length"] for entry in short_entries) < 0.9 * size_without_dict


def test_corrupted_frame_raises(spark, store):
    shard = min(store.glob("shards/*.bin"))
    corrupted = bytearray(shard.read_bytes())
    corrupted[-1] ^= 1
    shard.write_bytes(corrupted)
    with pytest.raises(PythonException, match="checksum"):
        read_tokens(spark, str(store)).collect()


def test_dictionary_mismatch_raises(spark, store, tmp_path_factory):
    other_store = tmp_path_factory.mktemp("other")
    (other_store / "manifest.json").write_bytes((store / "manifest.json").read_bytes())
    (other_store / "dictionary.zstd").write_bytes(b"another one")
    with pytest.raises(ValueError, match="not the one"):
        read_tokens(spark, str(other_store))


def test_writing_to_existing_store_raises(spark, store):
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, ["more"]), str(store), _make_word_encoding())


def test_duplicate_doc_ids_are_adjacent_and_nulls_sort_last(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(None, "a"), (2, "b"), (1, None), (2, "b"), (3, "c")]
    )
    write_tokens(docs_df, str(tmp_path), _make_word_encoding())
    rows = (
        read_tokens(spark, str(tmp_path))
        .orderBy("start")
        .select("doc_id", "start")
        .collect()
    )
    assert rows == [(1, 0), (2, 1), (2, 3), (3, 5), (None, 7)]


def test_failed_write_attempt_leaves_only_an_orphaned_shard(
    spark, tmp_path, monkeypatch
):
    def fail_first_attempt(batches):
        yield from chunks(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")

    monkeypatch.setattr(token_store, "chunks", fail_first_attempt)
    texts = {n: generate_text(n, 20) for n in range(50)}
    write_tokens(documents(spark, texts), str(tmp_path), _make_word_encoding())
    indexed_shards = set(pq.read_table(tmp_path / "index")["shard"].to_pylist())
    assert len(list(tmp_path.glob("shards/*.bin"))) == 2 * len(indexed_shards)
    assert collect_sorted_by_doc_id(
        read_tokens(spark, str(tmp_path))
    ) == _build_expected_rows(texts, _make_word_encoding())


def test_query_checksums_match_library_token_ids(spark, sample_dir, sample_texts):
    assert collect_sorted_by_doc_id(queries.stored_token_ids(spark, sample_dir)) == [
        (*index_fields, zlib.crc32(np.array(ids, "<u4")))
        for *index_fields, ids in _build_expected_rows(
            sample_texts, _make_word_encoding()
        )
    ]
