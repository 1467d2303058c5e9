"""Each meter's nearest neighbours by daily load curve, found with a number of comparisons per meter that hardly grows.

Meters are compared only in small groups. Some groups are the leaves of random projection trees (Dasgupta and Freund,
2008). The others are the neighbours that one meter has so far, who are likely to be each other's too (Dong, Charikar
and Li, 2011). Passes of both kinds go on until a sample of meters, whose true neighbours were searched among all
meters, has found enough of them.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import DAYPARTS
from meterloom.models.arrays import to_matrix, squared_distances
from meterloom.operators.joins import lookup_join
from meterloom.operators.ordering import top_rows
from meterloom.operators.readings import complete_curves
from meterloom.workspace import checkpoint

_CELL_METERS = 16_384
_GUIDE_METERS = 1024
_SAMPLES_PER_CELL = 16
_LEAF_METERS = 128
_TREES_PER_PASS = 2
_CANDIDATES_PER_NEIGHBOUR = 3
_PROBE_SAMPLE_SIZE = 512
_NEIGHBOURS_SCHEMA = "meter_id string, neighbour_id string, distance double"


def mean_curves(readings: DataFrame) -> DataFrame:
    """Each meter's `curve`: its mean usage in every daypart over its complete days."""
    mean = vector_to_array(Summarizer.mean(array_to_vector(F.col("curve"))))
    meters = complete_curves(readings).groupBy("meter_id").agg(mean.alias("curve"))
    # Dropping the last digits, which depend on the order of summing, keeps equal meters exactly equal.
    return meters.withColumn(
        "curve", F.transform("curve", lambda kwh: F.rint(kwh * 1e11) / 1e11)
    )


def nearest_meters(
    curves: DataFrame,
    count: int = 5,
    recall: float = 0.96,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """`count` other meters for each one, by `place`, with their true Euclidean distance.

    Measured on the sample, at least the share `recall` of them are among the truly nearest. If `comparisons` is
    given, the pairs that are compared in groups are added to it.
    """
    curves = checkpoint(curves.select("meter_id", "curve"))
    # Of meters with the very same curve, the first few are neighbours enough for all the others.
    meters = checkpoint(
        top_rows(curves, ["curve"], ["meter_id"], count + 1).drop("place")
    )
    twins = meters.toDF("neighbour_id", "curve").join(
        curves.join(meters, "meter_id", "left_anti"), "curve"
    )

    def best(found: DataFrame, kept: int) -> DataFrame:
        pairs = found.groupBy("meter_id", "neighbour_id").agg(
            F.min("distance").alias("distance")
        )
        return top_rows(pairs, ["meter_id"], ["distance", "neighbour_id"], kept)

    truth = best(_probe_exact_neighbours(meters, count), count).groupBy("meter_id")
    truth = checkpoint(
        truth.agg(F.max("distance").alias("radius"), F.count("*").alias("wanted"))
    )
    enough = recall * (truth.agg(F.sum("wanted")).first()[0] or 0)
    candidates = count * _CANDIDATES_PER_NEIGHBOUR

    def in_new_trees(seed: int) -> DataFrame:
        trees = F.lit(
            [seed * _TREES_PER_PASS + tree for tree in range(_TREES_PER_PASS)]
        ).cast("array<bigint>")
        roots = meters.select(F.explode(trees).alias("cell"), "meter_id", "curve")
        return _search_within_cells(roots, _LEAF_METERS, candidates, comparisons)

    known = checkpoint(best(in_new_trees(0), candidates))
    for seed in itertools.count(1):
        nearby = _search_within_cells(
            _neighbourhoods(known, meters), 3 * candidates, candidates, comparisons
        )
        known = checkpoint(
            best(
                nearby.union(in_new_trees(seed)).union(known.drop("place")), candidates
            )
        )
        if (
            known.join(truth, "meter_id")
            .filter(f"place <= {count} AND distance <= radius + 1e-9")
            .count()
            >= enough
        ):
            break
    found = known.drop("place").union(
        twins.select("meter_id", "neighbour_id", F.lit(0.0))
    )
    return best(found, count).select("meter_id", "place", "neighbour_id", "distance")


def _probe_exact_neighbours(meters: DataFrame, count: int) -> DataFrame:
    """For a sample of a fixed size, the nearest meters in every batch of all meters."""
    sample = meters.orderBy(F.xxhash64("meter_id")).limit(_PROBE_SAMPLE_SIZE).toArrow()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _brute_force_knn(sample, pa.table(batch), count).to_batches()

    return meters.mapInArrow(search, _NEIGHBOURS_SCHEMA)


def _split_large_cells(cells: DataFrame) -> DataFrame:
    """Divide cells until each fits one task. A sample of a large cell guides its cuts."""

    def route(key: tuple, members: pa.Table, guides: pa.Table) -> pa.Table:
        parts = np.zeros(len(members), np.int64)
        guiding = _points(guides.sort_by("meter_id"))
        for number, rows in enumerate(
            _partition_into_leaves(
                _points(members), guiding, _SAMPLES_PER_CELL, key[0].as_py()
            )
        ):
            parts[rows] = number
        return members.drop_columns("lane").append_column("part", pa.array(parts))

    while True:
        sizes = cells.groupBy("cell").agg(
            F.ceil(F.count("*") / _CELL_METERS).alias("lanes")
        )
        if sizes.filter("lanes > 1").isEmpty():
            return cells
        sized = checkpoint(lookup_join(cells, sizes, ["cell"]))
        large = sized.filter("lanes > 1")
        members = large.select(
            *cells.columns, F.pmod(F.xxhash64("meter_id"), "lanes").alias("lane")
        )
        guides = top_rows(
            large, ["cell"], [F.xxhash64("meter_id", "cell")], _GUIDE_METERS
        ).repartition("meter_id")
        every_lane = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        guides = guides.select(*cells.columns, every_lane).toDF(*members.columns)
        routed = members.groupBy("cell", "lane").cogroup(guides.groupBy("cell", "lane"))
        routed = routed.applyInArrow(
            route, "cell bigint, meter_id string, curve array<double>, part bigint"
        )
        divided = routed.withColumn("cell", F.xxhash64("cell", "part")).drop("part")
        cells = checkpoint(divided.union(sized.filter("lanes = 1").drop("lanes")))


def _neighbourhoods(known: DataFrame, meters: DataFrame) -> DataFrame:
    """A cell per meter, with its candidates and all the meters whose candidate it is."""
    pairs = (
        known.select("meter_id", "neighbour_id")
        .union(known.select("neighbour_id", "meter_id"))
        .distinct()
    )
    members = pairs.select(
        F.xxhash64("meter_id").alias("cell"), F.col("neighbour_id").alias("meter_id")
    )
    return members.join(meters, "meter_id").select("cell", "meter_id", "curve")


def _search_within_cells(
    cells: DataFrame, leaf_meters: int, count: int, comparisons: Accumulator | None
) -> DataFrame:
    """Cut each cell down to leaves, and give every member its nearest in the leaf."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for cell, gathered in zip(batch["cell"].to_pylist(), batch["members"]):
                members = pa.Table.from_struct_array(gathered.values)
                for rows in _partition_into_leaves(
                    _points(members),
                    _points(members),
                    max(leaf_meters, 2 * count + 2),
                    cell,
                ):
                    found.append(
                        _brute_force_knn(members.take(rows), members.take(rows), count)
                    )
                    if comparisons is not None:
                        comparisons.add(len(rows) ** 2)
            yield from pa.concat_tables(found).combine_chunks().to_batches()

    gathered = F.sort_array(F.collect_list(F.struct("meter_id", "curve"))).alias(
        "members"
    )
    return (
        _split_large_cells(cells)
        .groupBy("cell")
        .agg(gathered)
        .mapInArrow(search, _NEIGHBOURS_SCHEMA)
    )


def _partition_into_leaves(
    points: np.ndarray, guides: np.ndarray, guides_per_leaf: int, seed: int
) -> Iterator[np.ndarray]:
    """The rows of `points` in each leaf of a tree that keeps halving the guides, along the line through two of them."""
    dice = np.random.default_rng(seed % 2**64)
    nodes = [(np.arange(len(points)), guides)]
    while nodes:
        rows, guides = nodes.pop()
        if len(guides) <= guides_per_leaf:
            yield rows
            continue
        origin, towards = guides[dice.choice(len(guides), 2, replace=False)]
        # The slight turn keeps different curves from tying.
        direction = (
            towards
            - origin
            + dice.normal(0, 1e-3 * np.abs(towards - origin).max(), len(origin))
        )
        heights = (guides - origin) @ direction
        middle = np.median(heights)
        low = (points[rows] - origin) @ direction <= middle
        halves = (rows[low], guides[heights <= middle]), (
            rows[~low],
            guides[heights > middle],
        )
        nodes += [half for half in halves if len(half[0])]


def _points(meters: pa.Table) -> np.ndarray:
    return to_matrix(meters["curve"].combine_chunks(), DAYPARTS)


def _brute_force_knn(asking: pa.Table, offered: pa.Table, count: int) -> pa.Table:
    """For each asking meter, the `count` nearest other meters on offer."""
    points, others = _points(asking), _points(offered)
    kept = min(count + 1, len(others))
    asker = np.repeat(np.arange(len(points)), kept)
    found = squared_distances(points, others).argpartition(kept - 1)[:, :kept].ravel()
    pairs = pa.table(
        {
            "meter_id": asking["meter_id"].take(asker),
            "neighbour_id": offered["meter_id"].take(found),
            "distance": np.linalg.norm(points[asker] - others[found], axis=1),
        }
    )
    return pairs.filter(pc.not_equal(pairs["meter_id"], pairs["neighbour_id"]))
