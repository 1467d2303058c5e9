"""Build word shingle sets and compute their MinHash signatures and exact intersection sizes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from meterloom.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    sum_segments,
)
from meterloom.llm.words import LOWERCASE_TABLE, ngram_hashes, mix64, split_words

SIGNATURE_TOKENS = 256
TOKEN_BYTES = 2

_COLUMN_BATCH_SIZE = 4096


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes.

    A text shorter than `width` yields a single shingle, or none if it has no words.
    """
    words = split_words(texts, LOWERCASE_TABLE)
    ngrams = ngram_hashes(words.hashes, words.places(), width)
    starts = np.maximum(
        np.minimum(words.bounds[:-1] + width, words.bounds[1:]) - 1, words.bounds[:-1]
    )
    sorted_shingles = (
        np.sort(ngrams[start:end]) for start, end in zip(starts, words.bounds[1:])
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


def compute_minhash_sketches(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, list[bytes], list[bytes]]:
    """Return each set's size, 128-bit digest (identical for equal sets) and MinHash signature."""
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets)
    offsets = sizes_to_offsets(sizes)
    digests = np.column_stack(
        [sum_segments(values, offsets), sum_segments(mix64(values), offsets)]
    )

    # Shingles are already uniformly hashed, so multiplying by an odd number is a sufficient permutation.
    shingles = _to_odd_uint32(values)
    multipliers = _to_odd_uint32(
        mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64))
    )
    nonempty = np.flatnonzero(sizes)
    min_hashes = np.zeros((len(sets), SIGNATURE_TOKENS), np.uint32)
    min_hashes[nonempty] = np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, offsets[nonempty])
            for multiplier in multipliers
        ]
    )
    signatures = mix64(min_hashes.astype(np.uint64)).astype(f"<u{TOKEN_BYTES}")
    return (
        sizes,
        [digest.tobytes() for digest in digests],
        [signature.tobytes() for signature in signatures],
    )


def compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix of shared shingles by its transpose."""
    sizes = [len(shingles) for shingles in sets]
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    run_starts = find_run_starts(values[order])
    doc_freqs = np.diff(run_starts, append=len(values))
    shared = np.flatnonzero(doc_freqs > 1)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(shared), _COLUMN_BATCH_SIZE):
        batch = shared[start : start + _COLUMN_BATCH_SIZE]
        incidence = np.zeros((len(sets), len(batch)), np.float32)
        incidence[
            set_indices[concat_ranges(run_starts[batch], doc_freqs[batch])],
            np.repeat(np.arange(len(batch)), doc_freqs[batch]),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _to_odd_uint32(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
