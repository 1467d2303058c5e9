"""Convert texts to token ids with a pretrained tokenizer, encoding each distinct word only once."""

import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from meterloom.llm.batches import sizes_to_offsets
from meterloom.llm.words import CASE_PRESERVING_TABLE, concat_utf8

Built = TypeVar("Built")

# Bytes of text to encode per batch. Larger batches have a higher proportion of duplicate words.
BLOCK_BYTES = 2**22

TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": TOKEN_IDS_TYPE})
_REMEMBERED_BYTES = 48 * 2**20
_WORDS_PER_CALL = 500

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = [0xC2, 0x9A, 0x80, 0x81]

_PROBE_TEXT = "It's a  test, isn't it?\n\n\tNaïve café.  Ends 12.5%, e.g. x,y... \n"


class WordwiseEncoder(ABC):
    """Base class for caching encoders that produce the same ids as tokenizing the full text.

    If the tokenizer never merges across word boundaries, texts are encoded word by word and recent words are cached.
    """

    def __init__(self):
        self._memory = []
        self._is_wordwise = self._by_words(pa.array([_PROBE_TEXT])).equals(
            self._by_texts(pa.array([_PROBE_TEXT]))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        return self._by_words(texts) if self._is_wordwise else self._by_texts(texts)

    @abstractmethod
    def _by_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text directly with the tokenizer, bypassing the cache."""

    @abstractmethod
    def _cuts(self, text_bytes: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the sorted offsets of text boundaries and of positions where the tokenizer always starts a new token."""

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return self._by_texts(words)

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        text_bytes, text_offsets = concat_utf8(texts)
        word_offsets = self._cuts(text_bytes, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(text_bytes)
        )
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, caching new ones and evicting the oldest when the cache is full."""
        cache = pa.Table.from_batches(self._memory, _CACHE_SCHEMA)
        positions = pc.index_in(cache["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.record_batch(
            [words.take(misses), self._encode_words(words.take(misses))],
            schema=_CACHE_SCHEMA,
        )
        ids = pa.concat_arrays(
            [*cache["ids"].filter(positions.is_valid()).chunks, new_entries["ids"]]
        )
        if len(new_entries):
            self._memory.append(new_entries)
        while sum(batch.nbytes for batch in self._memory) > _REMEMBERED_BYTES:
            del self._memory[0]
        return ids.take(np.argsort(np.concatenate([hits, misses])))


class Encoder(WordwiseEncoder):
    """Encoder built from a tokenizer's JSON definition. Special token names map to their ids unless `names_are_text` is set."""

    def __init__(self, definition: str, names_are_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = names_are_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        super().__init__()

    def _by_texts(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, TOKEN_IDS_TYPE)

    def _cuts(self, text_bytes: bytes, text_offsets: np.ndarray) -> np.ndarray:
        return _token_boundaries(text_bytes, text_offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], TOKEN_IDS_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            tokens = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(tokens.word_ids, np.int64), minlength=len(batch)
            )
            encoded.append(
                pa.ListArray.from_arrays(
                    sizes_to_offsets(counts),
                    pa.array(tokens.ids, TOKEN_IDS_TYPE.value_type),
                )
            )
        return pa.concat_arrays(encoded)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer's JSON file and return a factory that tasks call to get their worker's cached encoder."""
    return broadcast_cached_factory(
        spark, Encoder, Path(path).read_text(encoding="utf-8")
    )


def broadcast_cached_factory(
    spark: SparkSession, build: Callable[..., Built], definition: str | bytes
) -> Callable[[], Built]:
    """Broadcast `definition` and return a factory that calls `build` on it once per worker and caches the result."""
    state_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> Built:
        # Each worker deserializes a broadcast once, so values stored in it persist across tasks.
        state = state_broadcast.value
        if "built" not in state:
            state["built"] = build(state["definition"])
        return state["built"]

    return get_or_create


def _token_boundaries(text_bytes: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, starts of whitespace runs, and periods or commas after a lowercase letter."""
    data = np.frombuffer(
        b"  " + text_bytes.translate(CASE_PRESERVING_TABLE) + b" ", np.uint8
    )
    second_prev_byte = data[:-2]
    prev_byte = data[1:-1]
    next_byte = data[2:]
    is_boundary = (next_byte == ord(" ")) & (prev_byte > ord(" "))
    multibyte_ends = np.flatnonzero(is_boundary & (prev_byte >= 0x80))
    is_boundary[multibyte_ends] = ~np.isin(
        second_prev_byte[multibyte_ends], _WIDE_SPACE_BYTES
    )
    is_boundary |= (
        ((next_byte == ord(".")) | (next_byte == ord(",")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
