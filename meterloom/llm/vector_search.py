"""Approximate nearest neighbour search using shifted space-filling curves (Liao, Lopez and Leutenegger, 2001).

Spark sorts all vectors along each of several Hilbert curves. Each query is compared with the vectors in a window around
its position on every curve. The resulting candidates are merged and ranked by exact distance.

The required window size depends on the data, so it is calibrated: a sample of queries is answered by brute force, and
the smallest window that reaches the target recall is used. Clustered vectors only need narrow windows. Unstructured
vectors need a fixed fraction of the table, in which case the search is no cheaper than brute force.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm.batches import Batches, map_batches, concat_ranges, find_run_starts
from meterloom.llm.hilbert import ShiftedCurve
from meterloom.models.arrays import to_matrix
from meterloom.operators.joins import lookup_join
from meterloom.operators.ordering import with_row_number, top_rows
from meterloom.workspace import written

log = logging.getLogger(__name__)

# Each curve is split into blocks of half the window radius, within these limits. A task holds one block in memory.
_MIN_BLOCK_ROWS = 64
_MAX_BLOCK_VALUES = 2**21
_TILE_VALUES = 2**20

# Distances are first estimated from dot products. This relative tolerance is well above their rounding error.
_ESTIMATE_ERROR = 1e-12

_PAIRS_SCHEMA = "query array<long>, point array<long>, first_id long, score double"


@dataclass(frozen=True)
class CurveSearchConfig:
    """Search settings, including the number of `curves` and the projected `dimensions` of each.

    The curves are fitted on at most `sample_size` vectors, and the window size is calibrated to reach `recall` on at
    most `probes` queries. Both samples are hash-based. Every vector is still indexed and every query is answered.
    """

    curves: int = 8
    dimensions: int = 12
    recall: float = 0.98
    sample_size: int = 2048
    probes: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.curves, self.dimensions, self.sample_size, self.probes) < 1
            or not 0 < self.recall <= 1
        ):
            raise ValueError(
                "Counts must be positive, and the recall above 0 and at most 1."
            )


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The result `rows`, the window radius in curve positions (`reach`), and the `recall` on the probe queries."""

    rows: DataFrame = field(repr=False)
    reach: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    search: CurveSearchConfig = CurveSearchConfig(),
) -> NeighbourSearchResult:
    """Find the `k` approximate nearest neighbours of each row matching `is_query`, excluding the row itself.

    The input needs vec_id and `embedding`. The output has query_id, a 1-based `rank`, vec_id and the exact Euclidean
    distance as `score`. Ties go to the smaller id, and a query has fewer than `k` neighbours only if there are too few
    rows. Identical vectors are indexed and searched once, and duplicate rows count once. Rows with the same id but
    different vectors are treated as distinct.

    A row is dropped if its id or vector is null, or if its vector is empty, all zeros, or has a null or non-finite
    component. Shorter vectors are zero-padded. Other columns are ignored. With no queries, the result is empty.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    rows = _prepare_vectors(vectors, is_query)
    points = rows.groupBy("point").agg(
        F.min("vec_id").alias("first_id"),
        F.bool_or("asked").alias("asked"),
        F.any_value("vector").alias("vector"),
    )
    points = written(points, "points")
    probes = _sample_points(points.filter("asked"), search.probes)
    if not len(probes):
        empty_pairs = vectors.sparkSession.createDataFrame([], _PAIRS_SCHEMA)
        return NeighbourSearchResult(
            _expand_to_ranked_rows(empty_pairs, rows, k), 0, 1.0
        )
    positions = written(_places(points, search), "places")
    # Fetch one extra point: the nearest is the query's own vector, which other rows may share.
    limit = k + 1
    gaps = _true_neighbour_curve_distances(points, positions, probes, limit)
    radius = max(int(np.quantile(gaps, search.recall, method="inverted_cdf")), k)
    pairs = _top_k_pairs(
        _search_windows(
            points.join(positions, "point"), radius, _vector_dimension(probes), limit
        ),
        limit,
    )
    result = NeighbourSearchResult(
        _expand_to_ranked_rows(written(pairs, "found"), rows, k),
        radius,
        float(np.mean(gaps <= radius)),
    )
    log.info("Searched %d curves: %s", search.curves, result)
    return result


def _prepare_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    """Return valid rows as vec_id, the query flag `asked`, the padded `vector`, and its 128-bit hash `point`."""
    vector = F.col("vector")
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        is_query.eqNullSafe(True).alias("asked"),
        F.col("embedding").alias("vector"),
    )
    is_finite = F.forall(
        vector, lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    (dimension,) = rows.agg(F.max(F.size(vector))).first()
    zero = F.lit(0).cast(rows.schema["vector"].dataType.elementType)
    padded = rows.withColumn(
        "vector",
        F.concat(vector, F.array_repeat(zero, (dimension or 0) - F.size(vector))),
    )
    return padded.withColumn(
        "point", F.array(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    )


def _sample_points(points: DataFrame, size: int) -> pa.RecordBatch:
    sample = points.orderBy("point").limit(size).select("point", "vector").toArrow()
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in sample.column_names}
    )


def _places(points: DataFrame, search: CurveSearchConfig) -> DataFrame:
    """Compute each point's `position` on each `curve`, from 1 to `group_size`. Only the keys are range-sorted."""
    sample = _matrix(_sample_points(points, search.sample_size))
    rng = np.random.default_rng(search.seed)
    curves = [
        ShiftedCurve.fit(sample, search.dimensions, rng) for _ in range(search.curves)
    ]

    def add_keys(batches: Batches) -> Batches:
        for batch in batches:
            matrix = _matrix(batch)
            for curve_id, curve in enumerate(curves):
                keys = [key.tobytes() for key in curve.keys(matrix)]
                yield pa.record_batch(
                    {
                        "point": batch["point"],
                        "curve": np.full(len(batch), curve_id),
                        "key": keys,
                    }
                )

    keys = map_batches(
        points.select("point", "vector"),
        add_keys,
        "point array<long>, curve long, key binary",
    )
    return with_row_number(
        written(keys, "keys"), ["key", "point"], within=["curve"]
    ).drop("key")


def _true_neighbour_curve_distances(
    points: DataFrame, positions: DataFrame, probes: pa.RecordBatch, k: int
) -> np.ndarray:
    """Return the minimum position gap across all curves between each probe and each of its true neighbours."""
    broadcast_probes = points.sparkSession.sparkContext.broadcast(probes)

    def search_exact(batches: Batches) -> Batches:
        for batch in batches:
            yield from _BruteForceIndex(batch).nearest(broadcast_probes.value, k)

    ground_truth = _top_k_pairs(
        map_batches(points, search_exact, _PAIRS_SCHEMA), k
    ).filter(F.col("query") != F.col("point"))
    endpoints = ground_truth.select(
        F.struct("query", "point").alias("pair"),
        F.explode(F.array("query", "point")).alias("point"),
    )
    by_curve = positions.join(F.broadcast(endpoints), "point").groupBy("pair", "curve")
    gaps = by_curve.agg((F.max("position") - F.min("position")).alias("gap"))
    return np.array(
        [gap for _, gap in gaps.groupBy("pair").min("gap").collect()] or [0]
    )


def _search_windows(
    indexed_points: DataFrame, radius: int, dimension: int, k: int
) -> DataFrame:
    """Find each query's `k` nearest points in every block that overlaps one of its windows."""
    block_size = max(min(radius // 2, _MAX_BLOCK_VALUES // dimension), _MIN_BLOCK_ROWS)

    def block_at(offset: int) -> Column:
        return F.floor(
            F.least(F.greatest(F.col("position") + offset, F.lit(1)), "group_size")
            / block_size
        )

    candidates = indexed_points.withColumns(
        {"block": block_at(0), "is_visitor": F.lit(False)}
    )
    queries = indexed_points.filter("asked").withColumn(
        "block", F.explode(F.sequence(block_at(-radius), block_at(radius)))
    )
    blocks = (
        candidates.unionByName(queries.withColumn("is_visitor", F.lit(True)))
        .select("curve", "block", "is_visitor", "point", "first_id", "vector")
        .repartitionByRange("curve", "block")
        .sortWithinPartitions("curve", "block", "is_visitor")
    )

    def search_blocks(batches: Batches) -> Batches:
        """Buffer each block's candidates, which sort first, then stream any number of queries against them."""
        current_key, candidate_batches = None, []
        for (*block_key, is_query), rows in _runs(
            batches, ["curve", "block", "is_visitor"]
        ):
            if block_key != current_key:
                current_key, candidate_batches = block_key, []
            if is_query:
                yield from _BruteForceIndex(
                    pa.concat_batches(candidate_batches)
                ).nearest(rows, k)
            else:
                candidate_batches.append(rows)

    return map_batches(blocks, search_blocks, _PAIRS_SCHEMA)


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("query", "point", "first_id").agg(
        F.min("score").alias("score")
    )
    return top_rows(deduplicated, ["query"], ["score", "first_id", "point"], k).drop(
        "place"
    )


def _expand_to_ranked_rows(pairs: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Expand point pairs into ranked row pairs. Only the `k + 1` smallest ids per point can appear in the result."""
    top_ids = top_rows(
        rows.select("point", "vec_id").distinct(), ["point"], ["vec_id"], k + 1
    )
    ids_by_point = top_ids.groupBy("point").agg(F.collect_list("vec_id").alias("ids"))
    neighbours = (
        lookup_join(pairs, ids_by_point, ["point"])
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .groupBy("query")
        .agg(
            F.slice(
                F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k + 1
            ).alias("nearest")
        )
    )
    queries = (
        rows.filter("asked")
        .select(F.col("point").alias("query"), F.col("vec_id").alias("query_id"))
        .distinct()
    )
    non_self_matches = F.filter(
        "nearest",
        lambda other: (other["vec_id"] != F.col("query_id")) | (other["score"] > 0),
    )
    return (
        lookup_join(queries, neighbours, ["query"])
        .select(
            "query_id",
            F.posexplode(F.slice(non_self_matches, 1, k)).alias("ahead", "other"),
        )
        .select(
            "query_id",
            (F.col("ahead") + 1).alias("rank"),
            "other.vec_id",
            "other.score",
        )
    )


class _BruteForceIndex:
    """An in-memory index for exact nearest neighbour search."""

    def __init__(self, points: pa.RecordBatch):
        self._points = points["point"]
        self._ids = points["first_id"].to_numpy()
        self._matrix = _matrix(points)
        self._centre = self._matrix.mean(axis=0)
        self._centred = self._matrix - self._centre
        self._squares = np.square(self._centred).sum(axis=1)

    def nearest(self, queries: pa.RecordBatch, k: int) -> Batches:
        """Yield each query's `k` nearest points by exact distance, breaking ties by the smaller id."""
        for start in range(0, len(queries), step := _TILE_VALUES // len(self._ids) + 1):
            query_batch = queries.slice(start, step)
            matrix = _matrix(query_batch)
            query_idx, point_idx = self._contenders(matrix, k)
            scores = self._distances(matrix, query_idx, point_idx)
            order = np.lexsort((self._ids[point_idx], scores, query_idx))
            top_k = order[concat_ranges(0, np.bincount(query_idx)) < k]
            pairs = {
                "query": query_batch["point"].take(query_idx[top_k]),
                "point": self._points.take(point_idx[top_k]),
            }
            yield pa.record_batch(
                {
                    **pairs,
                    "first_id": self._ids[point_idx[top_k]],
                    "score": scores[top_k],
                }
            )

    def _contenders(self, matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and point indices of top-k candidates, allowing for rounding error in the estimates."""
        centred = matrix - self._centre
        kth = min(k, len(self._ids)) - 1
        estimates = self._squares - 2 * centred @ self._centred.T
        tolerance = _ESTIMATE_ERROR * (
            np.square(centred).sum(axis=1) + self._squares.max()
        )
        return np.nonzero(
            ~(
                estimates
                > (np.partition(estimates, kth, axis=1)[:, kth] + tolerance)[:, None]
            )
        )

    def _distances(
        self, matrix: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        tiles = np.array_split(
            np.arange(len(query_idx)),
            len(query_idx) * matrix.shape[1] // _TILE_VALUES + 1,
        )
        return np.concatenate(
            [
                np.linalg.norm(
                    matrix[query_idx[tile]] - self._matrix[point_idx[tile]], axis=1
                )
                for tile in tiles
            ]
        )


def _runs(
    batches: Batches, key_names: list[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Split each batch into runs of consecutive rows with equal keys, yielding (key values, rows)."""
    for batch in batches:
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in key_names]
        starts = np.unique(
            np.concatenate([find_run_starts(column) for column in columns])
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield [column[start] for column in columns], batch.slice(start, end - start)


def _vector_dimension(points: pa.RecordBatch) -> int:
    return len(points["vector"][0])


def _matrix(points: pa.RecordBatch) -> np.ndarray:
    return to_matrix(points["vector"], _vector_dimension(points)).astype(np.float64)
