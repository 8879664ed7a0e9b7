"""Test the SentencePiece BPE implementation against the sentencepiece library."""

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from starloom.llm import queries, sentence_pieces
from starloom.llm.sentence_pieces import (
    LibraryMismatchError,
    PieceCodec,
    decode_pieces,
    encode_pieces,
    merge_symbols,
)
from tests.llm.texts import EDGE_CASE_TEXTS, digest, documents, collect_sorted_by_doc_id


@pytest.fixture(scope="module")
def unchecked(piece_model) -> PieceCodec:
    return PieceCodec(Path(piece_model).read_bytes(), check=False)


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"bc": 1, "ab": 2, "cd": 2, "bcd": 3}) == ["a", "bcd"]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\r\n;){}thein=-é"), min_size=1))
def test_unchecked_codec_matches_library_on_arbitrary_text(
    unchecked, piece_library, texts
):
    ids = unchecked.encode(texts)
    assert [row.tolist() for row in ids] == piece_library.encode(texts)
    assert unchecked.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_edge_case_encoding_and_decoding_match_library(
    spark, piece_model, piece_library
):
    encoded_df = encode_pieces(
        documents(spark, EDGE_CASE_TEXTS), piece_model, check=False
    )
    expected = piece_library.encode([text or "" for text in EDGE_CASE_TEXTS])
    assert [
        (row.n_tokens, row.ids) for row in collect_sorted_by_doc_id(encoded_df)
    ] == [(len(e), e) for e in expected]
    decoded_rows = collect_sorted_by_doc_id(
        decode_pieces(encoded_df, piece_model, check=False)
    )
    assert [row.text for row in decoded_rows] == piece_library.decode(expected)


@pytest.mark.parametrize(
    ("adds_space", "trims"), [(True, True), (False, False), (False, True)]
)
def test_whitespace_options_without_byte_fallback_match_library(
    piece_settings, adds_space, trims
):
    del piece_settings.pieces[3:259]
    piece_settings.trainer_spec.byte_fallback = False
    piece_settings.normalizer_spec.add_dummy_prefix = adds_space
    piece_settings.normalizer_spec.remove_extra_whitespaces = trims
    model = piece_settings.SerializeToString()
    texts = [*filter(None, EDGE_CASE_TEXTS), "𝔘𝔘", "𝔘"]
    codec = PieceCodec(model, check=False)
    library = SentencePieceProcessor(model_proto=model)
    ids = codec.encode(texts)
    assert [row.tolist() for row in ids] == library.encode(texts)
    assert codec.decode(ids) == library.decode(library.encode(texts))


def test_decoding_control_ids_and_invalid_bytes_matches_library(
    spark, piece_model, piece_library
):
    rng = random.Random(1)
    candidate_ids = [0, 1, 2, 35, 131, 132, 153, 198, 229, 243, 259, 264, 28705]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(1, 6)) for _ in range(2000)]
    encoded_df = spark.createDataFrame(
        list(enumerate([*id_lists, None])), "doc_id long, ids array<int>"
    )
    decoded_rows = collect_sorted_by_doc_id(
        decode_pieces(encoded_df, piece_model, check=False)
    )
    assert [row.text for row in decoded_rows] == [*piece_library.decode(id_lists), ""]


def test_out_of_vocabulary_id_raises(spark, piece_model):
    encoded_df = spark.createDataFrame([(1, [-1])], "doc_id long, ids array<int>")
    with pytest.raises(PythonException, match="outside the vocabulary"):
        decode_pieces(encoded_df, piece_model).collect()


def test_library_mismatch_raises(piece_model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "merge_symbols", lambda text, _: list(text))
    with pytest.raises(LibraryMismatchError, match="encodes 'the end' differently"):
        PieceCodec(Path(piece_model).read_bytes(), check=True).encode(["the end"])


def test_round_trip_query_digests_match_library(
    spark, sample_dir, sample_texts, piece_library
):
    ids_by_doc = dict(
        zip(
            sample_texts, piece_library.encode(list(sample_texts.values())), strict=True
        )
    )
    assert collect_sorted_by_doc_id(queries.piece_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(piece_library.decode(ids)),
        )
        for doc_id, ids in ids_by_doc.items()
    ]
