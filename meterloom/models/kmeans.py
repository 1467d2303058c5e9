"""Initialise k-means centres from the full dataset using k-means|| (Bahmani et al., 2012)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.models.arrays import to_matrix, squared_distances, sum_over_batches

_SAMPLING_ROUNDS = 3
_CANDIDATES_PER_CENTRE = 20
_RESTARTS = 12
_GREEDY_TRIALS = 8
_CANDIDATE_PASSES = 12
_RANKING_PASSES = 4
_DISTANCE_EPSILON = 1e-24


def init_centres(df: DataFrame, n_clusters: int, n_features: int) -> np.ndarray:
    """Return the best initial centres for rows with a `point` of length `n_features` and a key hash in `lot`.

    Several restarts are refined together, sharing each pass over the data, and ranked by total squared error.
    """
    candidates = _sample_candidates(df, n_clusters * _CANDIDATES_PER_CENTRE, n_features)
    if not len(candidates):
        return np.zeros((n_clusters, n_features))
    _, (weights,), _ = _cluster_totals(df, candidates[None])
    restarts = np.stack(
        [
            _cluster_candidates(
                candidates, weights, n_clusters, np.random.default_rng(seed)
            )
            for seed in range(_RESTARTS)
        ]
    )
    for _ in range(_RANKING_PASSES):
        sums, sizes, errors = _cluster_totals(df, restarts)
        restarts = np.where(
            sizes[..., None] > 0, sums / np.maximum(sizes, 1)[..., None], restarts
        )
    best_centres = restarts[errors.sum(axis=1).argmin()]
    # Restarts often find the same clusters, so sort the centres to keep cluster IDs independent of which is selected.
    return best_centres[np.lexsort(best_centres.round(9).T)]


def _sample_candidates(
    df: DataFrame, samples_per_round: int, n_features: int
) -> np.ndarray:
    """Pick one point, then sample more in each round, weighted by squared distance to the nearest candidate."""
    candidates = _collect_points(df.orderBy("lot").limit(1), n_features)
    for round_idx in range(_SAMPLING_ROUNDS):

        @F.arrow_udf("double")
        def min_squared_distance(points: pa.Array) -> pa.Array:
            return pa.array(
                squared_distances(to_matrix(points, n_features), candidates).min(axis=1)
            )

        # Taking the smallest exponential waiting times gives a weighted sample without a pass to sum the weights.
        uniform = (
            F.pmod(F.xxhash64("lot", F.lit(round_idx)), F.lit(2**52)) + 0.5
        ) / 2**52
        keyed = df.withColumn(
            "wait",
            -F.log(uniform) / (min_squared_distance("point") + _DISTANCE_EPSILON),
        )
        candidates = np.vstack(
            [
                candidates,
                _collect_points(
                    keyed.orderBy("wait").limit(samples_per_round), n_features
                ),
            ]
        )
    return candidates


def _collect_points(df: DataFrame, n_features: int) -> np.ndarray:
    return to_matrix(df.select("point").toArrow()["point"].combine_chunks(), n_features)


def _cluster_totals(
    df: DataFrame, models: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sum, count and squared error of the points assigned to each centre of each model."""
    _, n_clusters, n_features = models.shape

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch["point"], n_features)
        model_totals = []
        for centres in models:
            distances = squared_distances(points, centres)
            membership = distances.argmin(axis=1) == np.arange(n_clusters)[:, None]
            model_totals.append(
                membership
                @ np.column_stack([points, np.ones(len(points)), distances.min(axis=1)])
            )
        return np.stack(model_totals)

    sums = sum_over_batches(
        df.select("point"), aggregate_batch, (len(models), n_clusters, n_features + 2)
    )
    return sums[..., :n_features], sums[..., -2], sums[..., -1]


def _cluster_candidates(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centres with greedy k-means++ and then k-means, weighting each candidate by the rows it represents."""
    centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    while len(centres) < n_clusters:
        min_distances = squared_distances(points, centres).min(axis=1)
        sampling_weights = weights * (min_distances + _DISTANCE_EPSILON)
        trials = points[
            rng.choice(
                len(points), _GREEDY_TRIALS, p=sampling_weights / sampling_weights.sum()
            )
        ]
        costs = weights @ np.minimum(
            min_distances[:, None], squared_distances(points, trials)
        )
        centres = np.vstack([centres, trials[costs.argmin()]])
    for _ in range(_CANDIDATE_PASSES):
        membership = (
            np.eye(n_clusters)[squared_distances(points, centres).argmin(axis=1)].T
            * weights
        )
        non_empty = membership.any(axis=1)
        centres[non_empty] = (
            membership[non_empty]
            @ points
            / membership[non_empty].sum(axis=1, keepdims=True)
        )
    return centres
