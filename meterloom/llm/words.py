"""Vectorized word tokenization, with 64-bit hashing of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterloom.llm.batches import sizes_to_offsets, concat_ranges, sum_segments

WHITESPACE = b" \t\n\x0b\x0c\r"

# A translation table maps each byte to its normalized form, or to a space if it is a word delimiter.
CASE_PRESERVING_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. The words of text i are at indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return concat_ranges(0, np.diff(self.bounds))


def concat_utf8(texts: pa.Array, suffix: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts as UTF-8, appending `suffix` to each. Return the bytes and the text offsets."""
    padding = (pa.scalar(value, pa.large_binary()) for value in (suffix, b""))
    padded = pc.binary_join_element_wise(texts.cast(pa.large_binary()), *padding)
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    return (
        padded.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize the texts by applying `translation_table` and splitting on spaces."""
    joined, text_offsets = concat_utf8(texts, b" ")
    data = np.frombuffer(
        b" " + joined.translate(translation_table) + b" " * 8, np.uint8
    )
    in_word = data != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    return TokenizedTexts(
        data,
        starts,
        ends,
        _hash_spans(data, starts, ends),
        np.searchsorted(starts, text_offsets + 1),
    )


def ngram_hashes(hashes: np.ndarray, positions: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each word. N-grams at the start of a text have fewer than `n` words."""
    ngrams = hashes
    text_starts = np.flatnonzero(positions == 0)
    for _ in range(n - 1):
        prefix_hashes = np.roll(ngrams, 1) * _GOLDEN_RATIO
        prefix_hashes[text_starts] = 0
        ngrams = mix64(prefix_hashes + hashes)
    return ngrams


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte chunks, salting each chunk with its distance from the end of the span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_starts = np.repeat(starts[long_spans], extra_chunks) + 8 * concat_ranges(
        1, extra_chunks
    )
    hashes[long_spans] += sum_segments(
        hash_chunks(
            chunk_starts, np.repeat(ends[long_spans], extra_chunks) - chunk_starts
        ),
        sizes_to_offsets(extra_chunks),
    )
    return hashes
