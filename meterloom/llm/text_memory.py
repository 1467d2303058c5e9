"""Bit predictors and a mixer that adapt online to each text, reducing the coding cost of repeated content.

Each predictor hashes a context, finds its previous occurrence in the same text, and predicts the bits of the byte that
followed it, up to the first mismatch. A logistic mixer adds these predictions to the corpus model's log odds.
A prediction's weight is gated by whether the context's last two occurrences were followed by the same byte.

Every text starts from the same weights and updates them with a Newton step after each segment. Segments grow
geometrically, so all texts in a batch are processed together in a few steps, with no state shared between texts.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise

import numpy as np

from meterloom.llm.batches import sizes_to_offsets, find_run_starts

# Longer texts are split into frames of this size, and the adaptive state resets for each frame.
FRAME_BYTES = 2**19
_POSITION_BITS = 20

# Number of matching leading bits (0 to 8) in two bytes, indexed by their XOR.
MATCHING_PREFIX_BITS = np.array([8 - xor.bit_length() for xor in range(256)], np.int8)

# Lengths in bytes of the two fixed-size contexts. The remaining context begins at the start of the previous word.
_SHORT, _LONG = 6, 24
_INITIAL_WEIGHTS = np.array([[0.1, 0.3], [0.2, 0.6], [2.0, 3.0]])
_INITIAL_CURVATURE = 8.0

# After the first 64 bytes, the weights are updated four times per doubling of the text length.
_SEGMENT_STARTS = np.outer(2 ** np.arange(4, _POSITION_BITS - 3), [4, 5, 6, 7]).ravel()

# Polynomial rolling hash: powers of the base and its modular inverse let any byte range be hashed from prefix sums.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_HASH_BASE, -1, 2**64)

# Context lookup and mixing run in small batches to fit in the CPU cache.
_PREDICTION_BATCH_BYTES = 2**14
_MIX_BATCH_BYTES = 2**11

_BIT_POSITIONS = np.arange(8, dtype=np.int8)[:, None, None]


def compute_adaptive_costs(
    data: np.ndarray,
    offsets: np.ndarray,
    get_log_odds: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of bytes with at least one prediction, and the cost of each in bits.

    `data` holds concatenated frames, at most 2 * FRAME_BYTES bytes in total. For each position passed to it,
    `get_log_odds` returns the corpus model's log odds of the eight observed bits.
    """
    sizes = np.diff(offsets)
    matched_bits, is_repeat = _evaluate_predictors(data, np.unique(offsets))
    positions = np.flatnonzero(matched_bits.max(axis=0) >= 0)
    frame_ids = np.repeat(
        np.arange(len(sizes)), np.diff(np.searchsorted(positions, offsets))
    )
    segment_ids = np.searchsorted(
        _SEGMENT_STARTS, np.arange(sizes.max()), "right"
    ).astype(np.uint8)
    segment_ids = segment_ids.take(positions - offsets.take(frame_ids))
    order = np.argsort(segment_ids, kind="stable")
    positions = positions.take(order)
    weight_offsets = frame_ids.take(order) * _INITIAL_WEIGHTS.size
    matched_bits = matched_bits.take(positions, axis=1)
    gates = 2 * np.arange(len(matched_bits), dtype=np.int8)[:, None] + is_repeat.take(
        positions, axis=1
    )

    weights = np.tile(_INITIAL_WEIGHTS.ravel(), len(sizes))
    costs = np.empty(len(positions), np.float32)
    curvatures = np.full(len(weights), _INITIAL_CURVATURE)
    for start, end in pairwise(sizes_to_offsets(np.bincount(segment_ids))):
        gradient = np.zeros(len(weights))
        current_weights = weights.astype(np.float32)
        for batch_start in range(start, end, _MIX_BATCH_BYTES):
            batch = slice(batch_start, min(batch_start + _MIX_BATCH_BYTES, end))
            weight_idx = weight_offsets[batch] + gates[:, batch]
            costs[batch], grad_terms, curv_terms = _mix_predictions(
                get_log_odds(positions[batch]),
                matched_bits[:, batch],
                current_weights.take(weight_idx),
            )
            gradient += np.bincount(
                weight_idx.ravel(), grad_terms.ravel(), len(weights)
            )
            curvatures += np.bincount(
                weight_idx.ravel(), curv_terms.ravel(), len(weights)
            )
        weights += np.clip(gradient / curvatures, -1, 1)
    return positions, costs


def _mix_predictions(
    log_odds: np.ndarray, matched_bits: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each byte's cost and its contributions to the gradient and curvature of each predictor's weight.

    Terms are added sequentially because NumPy's summation order along an axis depends on the number of bytes.
    """
    # Shape (bit, predictor, byte): 1 for a correct prediction, -1 for an incorrect one, 0 for none.
    votes = (
        (_BIT_POSITIONS < matched_bits).view(np.int8)
        - (_BIT_POSITIONS == matched_bits).view(np.int8)
    ).astype(np.float32)
    neg_logits = reduce(np.add, (votes * -weights).swapaxes(0, 1))
    neg_logits -= log_odds.T
    probs = 1 / (
        1 + np.exp(np.clip(neg_logits, -80, 80, out=neg_logits), out=neg_logits)
    )
    error = 1 - probs
    grad_terms = reduce(np.add, votes * error[:, None])
    # Predictors are correlated. Scale the curvature by the number of active ones so their joint update does not overshoot.
    curv_terms = np.abs(votes, out=votes)
    curv_terms *= (error * probs * reduce(np.add, curv_terms.swapaxes(0, 1)))[:, None]
    return (
        reduce(np.add, np.log(probs)) / np.float32(-np.log(2)),
        grad_terms,
        reduce(np.add, curv_terms),
    )


def _evaluate_predictors(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of correct leading bits (-1 if no prediction) and a repeat flag, per predictor and byte."""
    shape = len(_INITIAL_WEIGHTS), len(data)
    matched_bits = np.full(shape, -1, np.int8)
    is_repeat = np.zeros(shape, bool)
    batch_bounds = np.append(
        find_run_starts(offsets[:-1] // _PREDICTION_BATCH_BYTES), len(offsets) - 1
    )
    max_batch_bytes = np.diff(offsets[batch_bounds]).max()
    powers, inv_powers = (
        np.cumprod(np.full(max_batch_bytes, base, np.uint64))
        for base in (_HASH_BASE, _INVERSE_BASE)
    )
    for start, end in pairwise(batch_bounds):
        span = slice(offsets[start], offsets[end])
        batch = data[span]
        matches = _find_repeated_contexts(
            batch,
            offsets[start : end + 1] - span.start,
            powers[: len(batch)],
            inv_powers[: len(batch)],
        )
        for bit_counts, repeat_flags, (prev_pos, next_pos) in zip(
            matched_bits[:, span], is_repeat[:, span], matches
        ):
            bit_counts[next_pos] = MATCHING_PREFIX_BITS.take(
                batch.take(prev_pos) ^ batch.take(next_pos)
            )
            repeat_flags[next_pos] = bit_counts.take(prev_pos) == 8
    return matched_bits, is_repeat


def _find_repeated_contexts(
    data: np.ndarray, offsets: np.ndarray, powers: np.ndarray, inv_powers: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each predictor, return the positions whose context recurs in the same frame, and their next occurrences.

    A context can only recur if the short contexts within it do, so most word and long contexts are never hashed.
    """
    positions = np.arange(len(data))
    frame_starts = np.repeat(offsets[:-1], np.diff(offsets))
    # Salt each byte with its frame's start offset so that contexts do not match across frames.
    terms = (frame_starts * 256 + data + 1).view(np.uint64) * powers
    prefix_sums = np.cumsum(terms) - terms

    def find_matches(
        ends: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _find_next_occurrences(
            (prefix_sums.take(ends) - prefix_sums.take(starts)) * inv_powers.take(ends),
            ends,
            frame_starts,
        )

    ends = np.flatnonzero(positions - frame_starts >= _SHORT)
    short_matches = find_matches(ends, ends - _SHORT)
    has_match = np.zeros(len(data) + _LONG, bool)
    has_match[short_matches[0]] = has_match[short_matches[1]] = True

    subcontext_masks = [
        has_match[shift : shift + len(data)]
        for shift in range(_SHORT, _LONG + 1, _SHORT // 2)
    ]
    starts = np.flatnonzero(np.logical_and.reduce(subcontext_masks))
    long_matches = find_matches(starts + _LONG, starts)

    starts = np.maximum(_previous_word_starts(data), frame_starts)
    ends = np.flatnonzero(
        (positions - starts < _SHORT)
        | has_match[: len(data)] & has_match[_SHORT:].take(starts)
    )
    return [find_matches(ends, starts.take(ends)), short_matches, long_matches]


def _previous_word_starts(data: np.ndarray) -> np.ndarray:
    """For each byte, return the position after the second-to-last space or control character preceding it."""
    word_offsets = np.concatenate(
        [[0, 0], np.flatnonzero(data <= ord(" ")) + 1, [len(data)]]
    )
    return np.repeat(word_offsets[:-2], word_offsets[2:] - word_offsets[1:-1])


def _find_next_occurrences(
    hashes: np.ndarray, positions: np.ndarray, frame_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each position with the next one in its frame that has the same hash prefix, if any."""
    keys = hashes.view(np.int64) & -(2**_POSITION_BITS) | positions
    keys.sort()
    match_idx = np.flatnonzero(
        (keys[1:] ^ keys[:-1]).view(np.uint64) < 2**_POSITION_BITS
    )
    keys &= 2**_POSITION_BITS - 1
    prev_pos = keys.take(match_idx)
    next_pos = keys[1:].take(match_idx)
    is_same_frame = prev_pos >= frame_starts.take(next_pos)
    return prev_pos[is_same_frame], next_pos[is_same_frame]
