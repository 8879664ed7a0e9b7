"""Encode and decode text with a SentencePiece BPE vocabulary.

Each pre-token is split into characters. Adjacent pairs that form a vocabulary piece are pushed onto
a priority queue ordered by score, and the best pair (leftmost on ties) is merged until none remain.
Each Arrow batch is then validated against the sentencepiece library, so a model that uses an
unsupported feature fails the job instead of producing different ids. No shuffle is required.
"""

from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.functions.sql import project
from starloom.llm.batches import Columns, map_chunks, map_partitions, slice_by_size
from starloom.llm.corpus import TEXT
from starloom.llm.piece_vocabulary import SPACE_MARK, PieceVocabulary
from starloom.llm.ragged import Ragged, concat_ranges, run_start_mask
from starloom.llm.words import WordTokenCache

_IDS_PER_BATCH = 1 << 20

# Match sentencepiece, which replaces each invalid UTF-8 byte with its own U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class LibraryMismatchError(RuntimeError):
    """Raised when the codec's output differs from that of the sentencepiece library."""


def encode_pieces(
    docs: DataFrame, model_path: str, *, decode: bool = False, check: bool = True
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens`` and ``ids``, without BOS or EOS tokens.

    Null or empty text has no tokens. Rows are encoded independently, regardless of id or length.

    Args:
        decode: Add a ``decoded`` column with the text decoded from the token ids.
        check: Validate each batch against sentencepiece, which roughly doubles the work.
    """
    model = Path(model_path).read_bytes()

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = _get_codec(model, check)
        ids = codec.encode(batch["text"].to_pylist())
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.sizes(),
            "ids": ids.to_arrow(),
        }
        return columns | {"decoded": codec.decode(ids)} if decode else columns

    schema = "doc_id bigint, n_tokens bigint, ids array<int>"
    texts = project(docs, "doc_id", text=TEXT)
    return map_chunks(
        texts, encode_batch, f"{schema}, decoded string" if decode else schema
    )


def decode_pieces(
    encoded: DataFrame, model_path: str, *, check: bool = True
) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``text``. Null or empty ids decode to empty text."""
    model = Path(model_path).read_bytes()

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_by_size(
                Ragged.from_arrow(batch["ids"]).sizes(), _IDS_PER_BATCH
            ):
                texts = _get_codec(model, check).decode(
                    Ragged.from_arrow(batch["ids"][chunk])
                )
                yield {"doc_id": batch["doc_id"][chunk], "text": texts}

    return map_partitions(
        encoded.select("doc_id", "ids"), decode_partition, "doc_id bigint, text string"
    )


def merge_symbols(text: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE merges to the characters of ``text``, lowest cost first, in O(n log n) steps."""
    symbols = list(text)
    size, get_cost = len(symbols), costs.get
    prev_start = list(range(-1, size))
    heap = [
        (cost, left, left + 2)
        for left in range(size - 1)
        if (cost := get_cost(text[left : left + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        right = left + len(symbols[left])
        if not left < right < end or right + len(symbols[right]) != end:
            continue  # Stale entry: one of the symbols was already merged with another neighbour.
        merged = symbols[left] = text[left:end]
        symbols[right], prev_start[end] = "", left
        if left and (cost := get_cost(text[prev_start[left] : end])) is not None:
            heappush(heap, (cost, prev_start[left], end))
        if end < size and (cost := get_cost(merged + symbols[end])) is not None:
            heappush(heap, (cost, left, end + len(symbols[end])))
    return list(filter(None, symbols))


class PieceCodec:
    """Batch encoder and decoder for a model. Each worker process caches one instance."""

    def __init__(self, model: bytes, check: bool):
        self._vocabulary = PieceVocabulary(model)
        self._library = processor = self._vocabulary.library
        self._check = check
        self._costs = {
            piece: -processor.get_score(i) for piece, i in self._vocabulary.ids.items()
        }
        self._memo = WordTokenCache(lambda pre_tokens: map(self._ids_of, pre_tokens))

        surfaces = [b""] * processor.vocab_size()
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, token_id in self._vocabulary.byte_ids.items():
            surfaces[token_id] = bytes([byte])
        # At the start of a text, pieces decode without the prefix space added by the normaliser.
        leading_surfaces = surfaces.copy()
        for piece, token_id in self._vocabulary.ids.items():
            surfaces[token_id] = piece.replace(SPACE_MARK, " ").encode()
            leading_surfaces[token_id] = processor.decode([token_id]).encode()
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        self._is_control = np.array([not surface for surface in surfaces])
        # Leading surface forms apply through the first token after which a space is preserved.
        space_id = processor.piece_to_id(SPACE_MARK)
        decoded_with_space = (
            processor.decode([token_id, space_id]) for token_id in range(len(surfaces))
        )
        self._ends_start = np.array([bool(text) for text in decoded_with_space])

    def encode(self, texts: list[str]) -> Ragged:
        """Encode each text as token ids."""
        ids = self._memo.ids(self._vocabulary.pre_tokens(texts))
        if not self._vocabulary.byte_ids:
            ids = self._one_id_per_unknown_run(ids)
        if self._check:
            expected = self._library.encode_as_numpy(texts, num_threads=1)
            _check_library_agreement(
                map(np.array_equal, ids, expected), texts, "encodes"
            )
        return ids

    def _ids_of(self, pre_token: str) -> bytes:
        piece_ids = self._vocabulary.ids
        byte_ids = self._vocabulary.byte_ids
        ids = array("i")
        for symbol in merge_symbols(pre_token, self._costs):
            if symbol in piece_ids:
                ids.append(piece_ids[symbol])
            elif byte_ids:
                ids.extend(byte_ids[byte] for byte in symbol.encode())
            else:
                ids.append(self._library.unk_id())
        return ids.tobytes()

    def _one_id_per_unknown_run(self, ids: Ragged) -> Ragged:
        is_known = ids.values != self._library.unk_id()
        keep_mask = is_known | run_start_mask(ids.values) | run_start_mask(ids.owners())
        return Ragged.of_sizes(
            ids.values[keep_mask], Ragged(keep_mask, ids.offsets).sums()
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each sequence of token ids to text."""
        vocab_size = len(self._is_control)
        surface_ids = ids.values.copy()
        starts = ids.offsets[:-1]
        if ((ids.values < 0) | (ids.values >= vocab_size)).any():
            raise ValueError("an id lies outside the vocabulary")
        prefix_ends = np.append(
            np.flatnonzero(self._ends_start[ids.values]), len(surface_ids)
        )
        stops = np.minimum(
            prefix_ends[np.searchsorted(prefix_ends, starts)] + 1, ids.offsets[1:]
        )
        surface_ids[concat_ranges(starts, stops - starts)] += vocab_size
        # Split at control tokens so the bytes on either side cannot combine into one character.
        boundaries = np.union1d(
            ids.offsets, np.flatnonzero(self._is_control[ids.values])
        )
        runs = pa.LargeListArray.from_arrays(
            boundaries, self._surfaces.take(surface_ids)
        )
        segments = list(map(_decode_utf8, pc.binary_join(runs, b"").to_pylist()))
        texts = [
            "".join(segments[a:b])
            for a, b in pairwise(np.searchsorted(boundaries, ids.offsets))
        ]
        if self._check:
            expected = (self._library.decode(row) if len(row) else "" for row in ids)
            _check_library_agreement(map(str.__eq__, texts, expected), texts, "decodes")
        return texts


@lru_cache(maxsize=1)
def _get_codec(model: bytes, check: bool) -> PieceCodec:
    return PieceCodec(model, check)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _check_library_agreement(
    matches: Iterator[bool], texts: list[str], operation: str
) -> None:
    for is_match, text in zip(matches, texts, strict=True):
        if not is_match:
            raise LibraryMismatchError(
                f"sentencepiece {operation} {text[:80]!r} differently"
            )
