"""Load a SentencePiece vocabulary and pre-tokenise text at boundaries that no piece can span."""

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from starloom.llm.ragged import sizes_to_offsets
from starloom.llm.words import Words

SPACE_MARK = "\u2581"


class PieceVocabulary:
    """A vocabulary parsed from the contents of a SentencePiece ``.model`` file.

    Attributes:
        library: The underlying ``SentencePieceProcessor``.
        ids: Maps each piece to its id, excluding byte, control and unknown pieces.
        byte_ids: Maps each byte value to its id. Empty if the model has no byte fallback.
    """

    def __init__(self, model_proto: bytes):
        processor = self.library = SentencePieceProcessor(model_proto=model_proto)
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_unused(piece_id):
                raise ValueError(
                    f"the model marks {piece!r} as unused, which is not supported"
                )
            if processor.is_byte(piece_id):
                self.byte_ids[int(piece.strip("<>"), 16)] = piece_id
            elif not (processor.is_control(piece_id) or processor.is_unknown(piece_id)):
                self.ids[piece] = piece_id
        self._separable = self._separable_byte_pairs()

    def _separable_byte_pairs(self) -> np.ndarray:
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False  # Never split before a UTF-8 continuation byte.
        for piece in self.ids:
            piece_bytes = list(piece.encode())
            separable[piece_bytes[:-1], piece_bytes[1:]] = False
        return separable.ravel()

    def pre_tokens(self, texts: list[str]) -> Words:
        """Normalise the texts and split them between characters that are adjacent in no piece.

        No piece can span such a boundary, so each pre-token can be tokenised independently. With
        typical vocabularies, pre-tokens are words with their leading space, digits and punctuation.
        """
        normalised = [self.library.normalize(text).encode() for text in texts]
        text_offsets = sizes_to_offsets(np.fromiter(map(len, normalised), np.int64))
        data = np.frombuffer(b"".join(normalised), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        token_offsets = np.flatnonzero(is_boundary)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(data)
        )
        return Words.of(pre_tokens, np.searchsorted(token_offsets, text_offsets))
