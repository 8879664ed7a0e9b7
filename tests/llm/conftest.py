"""Fixtures for the tokenizer model and the sample corpus."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from starloom.llm.inputs import PIECE_MODEL, get_tokenizer_path


@pytest.fixture(scope="session")
def piece_model() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def piece_library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture
def piece_settings(piece_model):
    """Return the SentencePiece model as a protobuf message, so tests can modify its settings."""
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    return model_pb2.ModelProto.FromString(Path(piece_model).read_bytes())


@pytest.fixture(scope="session")
def sample_dir(data_dirs) -> str:
    return data_dirs["sample"]


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    """Return the sample corpus texts keyed by doc_id, in ascending order."""
    columns = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    return dict(zip(columns["doc_id"], columns["text"], strict=True))
