"""Find all exact occurrences of multiple word sequences in texts."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator

import numpy as np

from meterloom.llm.batches import sizes_to_offsets
from meterloom.llm.words import TokenizedTexts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Keep the filter as small as possible: lookups are only fast while it fits in the CPU cache.
_SLOTS_PER_QUOTE = 128
_MAX_FILTER_BITS = 23
_PREFIX_WORDS = 3


class QuoteIndex:
    """Index of labelled word-hash sequences. A rolling hash prefilters positions before a full comparison."""

    def __init__(self, quotes: Iterable[tuple[np.ndarray, Hashable]]):
        self._labels = defaultdict(list)
        for word_hashes, label in quotes:
            self._labels[word_hashes.tobytes()].append(label)
        lengths = np.array([len(quote) // 8 for quote in self._labels], np.int64)
        self._lengths = set(lengths.tolist())
        starts = sizes_to_offsets(lengths)[:-1]
        self._opening = min([_PREFIX_WORDS, *self._lengths])
        self._bits = min(
            ((len(lengths) + 1) * _SLOTS_PER_QUOTE).bit_length(), _MAX_FILTER_BITS
        )
        self._filter = np.zeros(2**self._bits, bool)
        hashes = np.frombuffer(b"".join(self._labels), np.uint64)
        self._filter[self._opening_slots(hashes)[starts]] = True
        for length, slots in self._slots(hashes, starts):
            self._filter[slots[lengths == length]] = True

    def find(self, words: TokenizedTexts) -> Iterator[tuple[int, int, Hashable]]:
        """Yield (text index, word offset within the text, label) for each match."""
        candidates = np.flatnonzero(
            self._filter.take(self._opening_slots(words.hashes))
        )
        for length, slots in self._slots(words.hashes, candidates):
            starts = candidates[self._filter.take(slots)]
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + length <= words.bounds[text_indices + 1]
            for text_idx, start in zip(
                text_indices[in_bounds].tolist(), starts[in_bounds].tolist()
            ):
                for label in self._labels.get(
                    words.hashes[start : start + length].tobytes(), ()
                ):
                    yield text_idx, start - int(words.bounds[text_idx]), label

    def _opening_slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the filter slot of the fixed-length prefix starting at each word."""
        rolling_hashes = hashes
        for offset in range(1, self._opening):
            rolling_hashes = rolling_hashes[:-1] * _HASH_MULTIPLIER + hashes[offset:]
        return self._slot_of(rolling_hashes)

    def _slots(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed length with the filter slots of the n-grams of that length beginning at `starts`."""
        rolling_hashes = np.zeros(len(starts), np.uint64)
        for length in range(1, max(self._lengths, default=0) + 1):
            rolling_hashes = rolling_hashes * _HASH_MULTIPLIER + hashes.take(
                starts + length - 1, mode="clip"
            )
            if length in self._lengths:
                yield length, self._slot_of(rolling_hashes)

    def _slot_of(self, rolling_hashes: np.ndarray) -> np.ndarray:
        return (rolling_hashes >> np.uint64(64 - self._bits)).view(np.int64)
