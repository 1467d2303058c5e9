"""Score texts with a context-mixing bit model (Mahoney, "Adaptive Weighing of Context Models", 2005).

Each bit of the UTF-8 text is predicted several times, from the counts of zeros and ones that followed
contexts of different lengths. A logistic mixer sums the predictions' log odds, with weights selected by the
bit's position and by how often the longest context was seen. An adaptive map then refines the mixed odds.
The mixer and map are trained online with mini-batch gradient updates.

These odds depend only on a byte's window: the byte and those just before it. Training and scoring therefore
aggregate the corpus to distinct windows and join those to the counts. The counts are a distributed table
keyed by each context's raw bytes, so contexts never collide, however many there are.

Word and longer contexts are hashed and learned per text during scoring: see `text_memory`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm.batches import (
    Batches,
    map_batches,
    concat_ranges,
    find_run_starts,
    sum_segments,
    slice_text_batches,
)
from meterloom.llm.corpus import (
    document_key,
    join_groups,
    select_keyed_texts,
    compute_rare_count_threshold,
    text_or_empty,
)
from meterloom.llm.text_memory import (
    MATCHING_PREFIX_BITS,
    FRAME_BYTES,
    compute_adaptive_costs,
)
from meterloom.llm.words import concat_utf8
from meterloom.models.arrays import to_matrix
from meterloom.operators.joins import lookup_join
from meterloom.workspace import written

# Context mask per predictor: orders 0 to 3, a sparse context, order 4. A window's lowest byte is the target.
_CONTEXT_MASKS = (0, 0xFF00, 0xFFFF00, 0xFFFFFF00, 0xFFFF00FF00, 0xFFFFFFFF00)
_WINDOW_BYTES = 5

# Two bytes share 0 to 8 leading bits.
_NUM_MATCH_LENGTHS = 9

# This byte never occurs in UTF-8. It terminates every text and pads the context before its start.
_BOUNDARY_BYTE = b"\xff"

_PRIOR_COUNT = 0.4
_CONFIDENCE_LEVELS = 8
_NUM_KNOTS = 25
_NUM_WEIGHTS = 8 * _CONFIDENCE_LEVELS * len(_CONTEXT_MASKS)
_LEARNING_RATE = 0.05
_WINDOWS_PER_UPDATE = 128

_BLOCK_BYTES = 2**22
_WINDOW_BATCH_SIZE = 2048

# Fibonacci hashing: the multiplier is 2 ** 64 divided by the golden ratio.
_SLOT_BITS = 20
_SLOT_MULTIPLIER = 0x9E3779B97F4A7C15

# Costs are summed as fixed-point integers so that a text's total doesn't depend on batching.
_UNITS_PER_BIT = 2**24


@dataclass(frozen=True)
class MixingModel:
    """Next-byte `counts` per context and trained `parameters`: the mixer's weights, then the adaptive map's knots."""

    counts: DataFrame
    parameters: np.ndarray


class _Prediction(NamedTuple):
    """Per-bit results for a batch of windows: the actual bit, its log odds after each stage, and the stage inputs."""

    bits: np.ndarray
    mixed: np.ndarray
    weight_cells: np.ndarray
    inputs: np.ndarray
    refined: np.ndarray
    knot_cells: np.ndarray
    knot_shares: np.ndarray


class _Forecasts:
    """Lookup table from `windows` to rows of `values`: the log odds of each actual target bit, then their total cost.

    On a hash collision, the first window gets the slot and the others fall back to a slower index,
    so pass frequent windows first.
    """

    def __init__(self, windows: np.ndarray, values: np.ndarray):
        self.windows = pd.Index(windows)
        # Missing windows map to index -1, which points to a trailing row of zeros.
        self.values = np.pad(values[: len(windows)], ((0, 1), (0, 0)))
        self._known = np.append(windows, -1)
        slots, first_indices = np.unique(
            _hash_to_slots(self._known[:-1]), return_index=True
        )
        self._places = np.full(2**_SLOT_BITS, -1, np.int32)
        self._places[slots] = first_indices

    @classmethod
    def of(cls, windows: pa.Array, predictions: pa.Array) -> "_Forecasts":
        """Build a lookup table from Arrow arrays, deduplicating by window."""
        unique_windows, first_indices = np.unique(windows.to_numpy(), return_index=True)
        return cls(unique_windows, to_matrix(predictions, 8 + 1)[first_indices])

    def places_of(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's row index in `values`, or -1 if it is missing."""
        indices = self._places.take(_hash_to_slots(windows)).astype(np.int64)
        slot_misses = np.flatnonzero(self._known.take(indices) != windows)
        indices[slot_misses] = self.windows.get_indexer(windows[slot_misses])
        return indices


def train_mixing_model(
    training_docs: DataFrame, learners: int = 4, rounds: int = 2
) -> MixingModel:
    """Train a model on every byte of `training_docs`. With empty input, it gives every bit a probability of 0.5.

    The counts table has one row per observed context, with no size limit. Training makes one pass over the shuffled
    windows, split across `rounds` rounds and `learners` parallel learners. Parameters are averaged after each round.
    """
    _validate_training_params(learners, rounds)
    windows = _aggregate_window_counts(training_docs)
    counts = _count_contexts(windows)
    return MixingModel(
        counts,
        _fit_parameters(
            written(_with_match_counts(windows, counts), "cases"), learners, rounds
        ),
    )


def score_documents(
    docs: DataFrame,
    model: MixingModel,
    broadcast_windows: int = 2**20,
    adapt: bool = False,
) -> DataFrame:
    """Return doc_id, text_hash, n_bytes, the encoding cost in `bits`, and `bits_per_byte` for each row.

    The terminator counts as a byte, so a null or empty text costs only that. With `adapt`, each byte is also predicted
    from earlier bytes of the same text, resetting every `FRAME_BYTES`. Scoring does not modify the model:
    identical texts get identical scores, and no state carries over between texts.

    Up to `broadcast_windows` frequent windows are broadcast so that they never become shuffle keys.
    The rest are joined once per text that contains them. The scores are the same either way.
    """
    return _score_texts(
        docs,
        _predict_windows(_aggregate_window_counts(docs), model),
        broadcast_windows,
        adapt,
    )


def train_and_score_corpus(
    docs: DataFrame,
    held_out: Column,
    learners: int = 4,
    rounds: int = 2,
    broadcast_windows: int = 2**20,
    adapt: bool = False,
) -> DataFrame:
    """Train on rows where `held_out` is false or null, then score all rows as `score_documents` does.

    This is cheaper than separate calls because each text's windows are counted and joined to their contexts only once.
    """
    _validate_training_params(learners, rounds)
    held_out = held_out.eqNullSafe(True)
    train_df = _aggregate_window_counts(docs.where(~held_out))
    held_out_df = _preaggregate_window_counts(docs.where(held_out))
    combined_df = train_df.withColumn("trained", F.col("count")).unionByName(
        held_out_df, allowMissingColumns=True
    )
    windows = combined_df.groupBy("window").agg(
        *(F.sum(name).alias(name) for name in ("count", "trained"))
    )
    samples = written(
        _with_match_counts(written(windows, "windows"), _count_contexts(train_df)),
        "cases",
    )
    params = _fit_parameters(
        samples.dropna(subset="trained").withColumn("count", F.col("trained")),
        learners,
        rounds,
    )
    return _score_texts(
        docs, _compute_predictions(samples, params), broadcast_windows, adapt
    )


def _validate_training_params(learners: int, rounds: int) -> None:
    if min(learners, rounds) < 1:
        raise ValueError("Training takes at least one learner and one round.")


def _score_texts(
    docs: DataFrame, predictions: DataFrame, broadcast_windows: int, adapt: bool
) -> DataFrame:
    rare_threshold = compute_rare_count_threshold(predictions, broadcast_windows)
    table = (
        predictions.where(F.col("count") > rare_threshold)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    # Broadcast plain arrays: classes are pickled by name, and executors may not have this package installed.
    arrays = table["window"].to_numpy(), to_matrix(
        table["forecast"].combine_chunks(), 8 + 1
    )
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(arrays)

    def extract_rare_windows(batches: Batches) -> Batches:
        frequent = _Forecasts(*frequent_broadcast.value)
        for batch in slice_text_batches(batches):
            for windows, bounds in _iter_window_blocks(batch["text"], FRAME_BYTES):
                missing = np.flatnonzero(frequent.places_of(windows) < 0)
                rows = np.searchsorted(bounds, missing, "right") - 1
                pairs = (
                    pd.DataFrame({"row": rows, "window": windows[missing]})
                    .drop_duplicates()
                    .to_numpy()
                )
                yield pa.record_batch(
                    {"key": batch["key"].take(pairs[:, 0]), "window": pairs[:, 1]}
                )

    def score_batches(batches: Batches) -> Batches:
        frequent = _Forecasts(*frequent_broadcast.value)
        for batch in slice_text_batches(batches):
            rare = (
                _Forecasts.of(*batch["rare"].flatten().flatten())
                if rare_threshold
                else None
            )
            bits = _compute_text_bits(batch["text"], frequent, rare, adapt)
            yield batch.select(["doc_id", "text_hash", "n_bytes"]).append_column(
                "bits", pa.array(bits)
            )

    texts = select_keyed_texts(
        docs, F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    )
    if rare_threshold:
        texts = texts.select("*", document_key())
        rare_windows = map_batches(
            texts.select("key", "text"),
            extract_rare_windows,
            "key array<long>, window long",
        )
        joined = rare_windows.hint("merge").join(
            predictions.where(F.col("count") <= rare_threshold), "window"
        )
        rare_predictions = F.collect_set(F.struct("window", "forecast")).alias("rare")
        texts = lookup_join(
            texts, joined.groupBy("key").agg(rare_predictions), ["key"], "left"
        )
    scored = map_batches(
        texts, score_batches, "doc_id long, text_hash long, n_bytes long, bits double"
    )
    return scored.withColumn("bits_per_byte", F.col("bits") / (F.col("n_bytes") + 1))


def _iter_window_blocks(
    texts: pa.Array, block_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of windows, one window per byte and terminator, with the text boundaries in each block.

    A block holds the frames that start in one `block_bytes` range, so texts are split only at frame boundaries.
    """
    buffer, bounds = concat_utf8(texts, _BOUNDARY_BYTE)
    sliding_windows = np.ndarray(
        len(buffer), ">u8", _BOUNDARY_BYTE * 7 + buffer, strides=(1,)
    )
    n_frames = -(-np.diff(bounds) // FRAME_BYTES)
    frame_starts = (
        np.repeat(bounds[:-1], n_frames) + concat_ranges(0, n_frames) * FRAME_BYTES
    )
    block_starts = frame_starts[find_run_starts(frame_starts // block_bytes)]
    for start, end in zip(block_starts, [*block_starts[1:], len(buffer)]):
        windows = sliding_windows[start:end].astype(np.uint64)
        for offset in range(_WINDOW_BYTES - 1):
            to_pad = bounds[:-1] + offset - start
            windows[to_pad[(to_pad >= 0) & (to_pad < len(windows))]] |= ~np.uint64(
                256 ** (offset + 1) - 1
            )
        windows &= np.uint64(256**_WINDOW_BYTES - 1)
        yield windows.view(np.int64), np.clip(bounds - start, 0, len(windows))


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _BLOCK_BYTES):
        for windows, _ in _iter_window_blocks(batch["text"], _BLOCK_BYTES):
            yield pa.record_batch(
                list(np.unique(windows, return_counts=True)), ["window", "count"]
            )


def _preaggregate_window_counts(docs: DataFrame) -> DataFrame:
    return map_batches(
        select_keyed_texts(docs).select("text"),
        _count_windows,
        "window long, count long",
    )


def _aggregate_window_counts(docs: DataFrame) -> DataFrame:
    return written(
        _preaggregate_window_counts(docs)
        .groupBy("window")
        .agg(F.sum("count").alias("count")),
        "windows",
    )


def _explode_ngrams(windows: DataFrame) -> DataFrame:
    """Explode each window to one row per predictor. `gram` packs the predictor index, context and target byte."""
    window = F.col("window")
    ngrams = (
        window.bitwiseAND(mask | 0xFF) + (i << 8 * _WINDOW_BYTES)
        for i, mask in enumerate(_CONTEXT_MASKS)
    )
    return windows.withColumn("gram", F.explode(F.array(*ngrams)))


def _context_column() -> Column:
    return F.shiftright("gram", 8).alias("context")


def _count_contexts(windows: DataFrame) -> DataFrame:
    """Return each `context` with its next-byte counts in `followers`, packed as `count * 256 + byte`."""
    ngrams = _explode_ngrams(windows).groupBy("gram").agg(F.sum("count").alias("count"))
    packed_counts = F.collect_list(F.col("count") * 256 + F.col("gram") % 256).alias(
        "followers"
    )
    return written(ngrams.groupBy(_context_column()).agg(packed_counts), "contexts")


def _with_match_counts(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `agreements`: per predictor, counts of next bytes sharing exactly 0 to 8 leading bits with the target byte.

    To limit skew, each context joins only to its distinct n-grams (at most 256), and hot n-grams are broadcast.
    """
    ngrams = _explode_ngrams(windows)
    unique_ngrams = (
        ngrams.groupBy("gram")
        .agg(F.count("*").alias("windows"))
        .select("*", _context_column())
    )
    unique_ngrams = unique_ngrams.join(counts.hint("merge"), "context", "left")
    matches = written(
        map_batches(
            unique_ngrams,
            _count_prefix_matches,
            "gram long, windows long, agreements array<float>",
        ),
        "grams",
    )
    by_predictor = F.sort_array(F.collect_list(F.struct("gram", "agreements")))[
        "agreements"
    ]
    joined = join_groups(ngrams, matches, "gram", "windows")
    return joined.groupBy(windows.columns).agg(
        F.flatten(by_predictor).alias("agreements")
    )


def _count_prefix_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.repeat(
            np.arange(len(batch)),
            batch["followers"].value_lengths().fill_null(0).to_numpy(),
        )
        packed_counts = batch["followers"].flatten().to_numpy()
        match_len = MATCHING_PREFIX_BITS[
            (packed_counts ^ batch["gram"].to_numpy()[rows]) & 0xFF
        ]
        sums = np.bincount(
            rows * _NUM_MATCH_LENGTHS + match_len,
            packed_counts >> 8,
            len(batch) * _NUM_MATCH_LENGTHS,
        )
        match_counts = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * _NUM_MATCH_LENGTHS, sums.astype(np.float32)
        )
        yield batch.select(["gram", "windows"]).append_column(
            "agreements", match_counts
        )


def _get_match_counts(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["agreements"]
        .flatten()
        .to_numpy()
        .reshape(-1, len(_CONTEXT_MASKS), _NUM_MATCH_LENGTHS)
    )


def _predict(
    windows: np.ndarray,
    match_counts: np.ndarray,
    params: np.ndarray,
    counted: bool = False,
) -> _Prediction:
    """Predict each target bit. If the windows were already `counted`, use leave-one-out counts to mimic unseen text."""
    byte_with_sentinel = (windows & 0xFF | 0x100)[:, None]
    shifts = np.arange(7, -1, -1)
    bits = byte_with_sentinel >> shifts & 1
    prefixes = byte_with_sentinel >> (shifts + 1)
    # At each bit, bytes whose prefix match ends there have the opposite value; longer matches have the same value.
    match_counts = match_counts.swapaxes(0, 1)
    n_opposite = match_counts[..., :-1]
    n_same = match_counts[..., :0:-1].cumsum(axis=-1)[..., ::-1] - counted
    zeros = np.where(bits, n_opposite, n_same)
    ones = np.where(bits, n_same, n_opposite)
    inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
    confidence = np.minimum(
        np.ceil(np.log1p(zeros[-1] + ones[-1])), _CONFIDENCE_LEVELS - 1
    ).astype(np.int64)
    weight_indices = (confidence * 8 + np.arange(8)) * len(inputs) + np.arange(
        len(inputs)
    )[:, None, None]
    mixed = (params[weight_indices] * inputs).sum(axis=0)

    fraction, knot = np.modf(np.clip(mixed + _NUM_KNOTS // 2, 0, _NUM_KNOTS - 1.001))
    knot_indices = (
        _NUM_WEIGHTS
        + prefixes * _NUM_KNOTS
        + knot.astype(np.int64)
        + np.arange(2)[:, None, None]
    )
    knot_weights = np.stack([1 - fraction, fraction])
    refined = mixed + (params[knot_indices] * knot_weights).sum(axis=0)
    return _Prediction(
        bits, mixed, weight_indices, inputs, refined, knot_indices, knot_weights
    )


def _initial_parameters() -> np.ndarray:
    return np.concatenate(
        [np.full(_NUM_WEIGHTS, 1 / len(_CONTEXT_MASKS)), np.zeros(256 * _NUM_KNOTS)]
    )


def _fit_parameters(samples: DataFrame, learners: int, rounds: int) -> np.ndarray:
    """Fit the model parameters on materialized windows with their frequencies and match counts."""
    (mean_count,) = samples.agg(F.avg("count")).first()
    # Split each frequent window into several equally weighted samples.
    n_splits = F.ceil(F.col("count") / (mean_count or 1))
    samples = samples.withColumn("portion", F.explode(F.sequence(F.lit(1), n_splits)))
    shuffle_key = F.xxhash64("window", "portion").alias("turn")
    weight = (F.col("count") / n_splits).alias("times")
    samples = samples.select("window", "agreements", shuffle_key, weight)
    params = _initial_parameters()
    squares = np.ones(len(params))
    for round_index in range(rounds):
        shards = samples.where(
            F.pmod("turn", F.lit(rounds)) == round_index
        ).repartition(learners, "turn")
        params, squares = _run_training_round(
            shards.sortWithinPartitions("turn"), params, squares
        )
    return params.astype(np.float32)


def _run_training_round(
    shards: DataFrame, params: np.ndarray, squares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resume AdaGrad on each partition and return the averaged parameters and sums of squared gradients."""

    def train_partition(batches: Batches) -> Batches:
        local_params = params.copy()
        local_squares = squares.copy()
        batch = None
        for batch in _rebatch(batches, _WINDOWS_PER_UPDATE):
            pred = _predict(
                batch["window"].to_numpy(),
                _get_match_counts(batch),
                local_params,
                counted=True,
            )
            gradient = np.zeros(len(local_params))
            stages = (pred.mixed, pred.weight_cells, pred.inputs), (
                pred.refined,
                pred.knot_cells,
                pred.knot_shares,
            )
            for log_odds, indices, inputs in stages:
                error = (pred.bits - (1 + np.tanh(log_odds / 2)) / 2) * batch[
                    "times"
                ].to_numpy()[:, None]
                gradient += np.bincount(
                    indices.ravel(), (error * inputs).ravel(), len(local_params)
                )
            local_squares += gradient**2
            local_params += _LEARNING_RATE * gradient / np.sqrt(local_squares)
        if batch is not None:
            yield pa.record_batch(
                {
                    "cell": np.arange(len(local_params)),
                    "value": local_params,
                    "squares": local_squares,
                }
            )

    learner_states = map_batches(
        shards, train_partition, "cell long, value double, squares double"
    )
    _, *means = (
        learner_states.groupBy("cell").avg("value", "squares").toArrow().sort_by("cell")
    )
    return (
        tuple(mean.to_numpy() for mean in means) if len(means[0]) else (params, squares)
    )


def _rebatch(batches: Batches, size: int) -> Batches:
    """Yield batches of `size` rows regardless of Spark's batch boundaries. The last batch may be smaller."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        cutoff = len(rows) - len(rows) % size
        yield from (rows.slice(start, size) for start in range(0, cutoff, size))
        remainder = [rows.slice(cutoff)] if cutoff < len(rows) else []
    yield from remainder


def _predict_windows(windows: DataFrame, model: MixingModel) -> DataFrame:
    """Return each window with its count and the `forecast` for its last byte, in the `_Forecasts` layout."""
    return _compute_predictions(
        _with_match_counts(windows, model.counts), model.parameters
    )


def _compute_predictions(samples: DataFrame, params: np.ndarray) -> DataFrame:
    def predict_batches(batches: Batches) -> Batches:
        for batch in _rebatch(batches, _WINDOW_BATCH_SIZE):
            pred = _predict(
                batch["window"].to_numpy(), _get_match_counts(batch), params
            )
            log_odds = np.where(pred.bits, pred.refined, -pred.refined)
            values = np.column_stack(
                [log_odds, np.logaddexp(0, -log_odds).sum(axis=1) / np.log(2)]
            ).astype(np.float32)
            predictions = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * values.shape[1], values.ravel()
            )
            yield batch.select(["window", "count"]).append_column(
                "forecast", predictions
            )

    schema = "window long, count long, forecast array<float>"
    return written(map_batches(samples, predict_batches, schema), "forecasts")


def _compute_text_bits(
    texts: pa.Array, frequent: _Forecasts, rare: _Forecasts | None, adapt: bool
) -> np.ndarray:
    """Return each text's encoding cost in bits. Every window must be in either `frequent` or `rare`."""
    totals = np.zeros(len(texts), np.int64)
    for windows, bounds in _iter_window_blocks(texts, FRAME_BYTES):
        costs = _compute_byte_costs(windows, bounds, frequent, rare, adapt)
        totals += sum_segments(np.rint(costs * _UNITS_PER_BIT).astype(np.int64), bounds)
    return totals / _UNITS_PER_BIT


def _compute_byte_costs(
    windows: np.ndarray,
    bounds: np.ndarray,
    frequent: _Forecasts,
    rare: _Forecasts | None,
    adapt: bool,
) -> np.ndarray:
    indices = frequent.places_of(windows)

    def get_values(positions: np.ndarray) -> np.ndarray:
        rows = indices.take(positions)
        values = frequent.values.take(rows, axis=0)
        if rare is not None:
            values[rows < 0] = rare.values[rare.places_of(windows[positions[rows < 0]])]
        return values

    costs = frequent.values[indices, -1]
    missing = np.flatnonzero(indices < 0)
    costs[missing] = get_values(missing)[:, -1]
    if adapt:
        to_update, adapted = compute_adaptive_costs(
            windows.astype(np.uint8), bounds, lambda pos: get_values(pos)[:, :-1]
        )
        costs[to_update] = adapted
    return costs


def _hash_to_slots(windows: np.ndarray) -> np.ndarray:
    return (
        windows.view(np.uint64) * np.uint64(_SLOT_MULTIPLIER)
        >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)
