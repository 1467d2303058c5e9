"""Encoders that also expose the byte sequence each token represents."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from meterloom.llm.tokenizing import (
    TOKEN_IDS_TYPE,
    Encoder,
    WordwiseEncoder,
    broadcast_cached_factory,
)

# Byte-level vocabularies map these bytes to the same code points, and all others to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The character that represents a space in a SentencePiece vocabulary.
_SPACE_MARK = "▁"

# Serialized protobuf for `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides that setting.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

_WORD_START_BYTES = b" \n.,"


class ByteLevelEncoder(Encoder):
    """Encoder built from a byte-level tokenizer's JSON definition. `spellings` maps token ids to bytes."""

    def __init__(self, definition: bytes):
        super().__init__(definition.decode(), names_are_text=True)
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(non_printable_bytes, 0x100))
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        self.spellings = pa.array(
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        )


class SentencePieceEncoder(WordwiseEncoder):
    """SentencePiece encoder with the dummy prefix space disabled. `spellings` maps token ids to bytes."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model + _NO_DUMMY_PREFIX)
        token_bytes = [self._spelling(token_id) for token_id in range(len(self._model))]
        self.spellings = pa.array(token_bytes)
        self._parts_at = np.zeros((256, 256), bool)
        self._parts_at[:, list(_WORD_START_BYTES)] = True
        for pair in {pair for piece in token_bytes for pair in zip(piece, piece[1:])}:
            self._parts_at[pair] = False
        self._parts_at[_SPACE_MARK.encode()[-1]] = False
        super().__init__()

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

    def _by_texts(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            self._model.encode(texts.to_pylist(), num_threads=1) if len(texts) else [],
            TOKEN_IDS_TYPE,
        )

    def _cuts(self, text_bytes: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return safe split offsets. A token cannot span a byte pair that appears in no vocabulary piece."""
        data = np.frombuffer(b" " + text_bytes + b" ", np.uint8)
        is_boundary = self._parts_at.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


TokenBytesEncoder = ByteLevelEncoder | SentencePieceEncoder


def broadcast_token_bytes_encoder(
    spark: SparkSession, path: str
) -> Callable[[], TokenBytesEncoder]:
    """Broadcast a byte-level tokenizer (a .json file) or a SentencePiece model to the executors."""
    return broadcast_cached_factory(
        spark,
        ByteLevelEncoder if path.endswith(".json") else SentencePieceEncoder,
        Path(path).read_bytes(),
    )
