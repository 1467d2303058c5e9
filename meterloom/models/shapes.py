"""PCA and clustering of daily load shapes: load curves normalised to be independent of total usage."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.clock import DAYPARTS
from meterloom.models.arrays import to_matrix, squared_distances, sum_over_batches
from meterloom.models.kmeans import init_centres
from meterloom.operators.readings import METER_DAY, complete_curves
from meterloom.workspace import checkpoint

_CONVERGENCE_SHARE = 0.01
_MAX_ITERATIONS = 200
_SHAPE_TOLERANCE = 1e-12


def day_shapes(readings: DataFrame) -> DataFrame:
    """Return the `shape` (L1-normalised curve) of each complete day that is not all zeros.

    The result is checkpointed, because a model reads it several times.
    """
    curve = F.col("curve")
    nonzero_days = complete_curves(readings).filter(
        (F.array_min(curve) != 0) | (F.array_max(curve) != 0)
    )
    shape = F.aggregate(
        curve,
        F.lit(0.0),
        lambda acc, kwh: acc + F.abs(kwh),
        lambda norm: F.transform(curve, lambda kwh: kwh / norm),
    )
    return checkpoint(nonzero_days.select(*METER_DAY, shape.alias("shape")))


def _moments(shapes: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance matrix of the shapes."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(len(batch)), to_matrix(batch["shape"], DAYPARTS)]
        )
        return augmented.T @ augmented

    sums = sum_over_batches(
        shapes.select("shape"), compute_gram_matrix, (DAYPARTS + 1, DAYPARTS + 1)
    )
    means = sums / max(sums[0, 0], 1)
    return (
        int(sums[0, 0]),
        means[0, 1:],
        means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]),
    )


def _save_shapes(spark: SparkSession, path: str, shapes: dict[str, np.ndarray]) -> None:
    table = pa.table(
        {
            "position": range(len(shapes)),
            "name": list(shapes),
            "shape": list(shapes.values()),
        }
    )
    spark.createDataFrame(table).write.parquet(path)


def _load_shapes(spark: SparkSession, path: str) -> np.ndarray:
    return np.array(
        [row["shape"] for row in spark.read.parquet(path).orderBy("position").collect()]
    )


@dataclass(frozen=True)
class ShapeComponents:
    """A PCA model: the mean shape and the principal components, in descending order of variance."""

    mean: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(cls, shapes: DataFrame, n_components: int = 3) -> "ShapeComponents":
        """Fit principal components in one pass, each signed so that its largest-magnitude loading is positive."""
        _, mean, covariance = _moments(shapes)
        components = np.linalg.eigh(covariance).eigenvectors.T[::-1][:n_components]
        largest_loadings = components[
            np.arange(n_components), np.abs(components).round(12).argmax(axis=1)
        ]
        return cls(mean, components * np.sign(largest_loadings)[:, None])

    def score(self, shapes: DataFrame) -> DataFrame:
        """Return each day's component scores and its reconstruction error (`residual`)."""
        names = [
            *(f"score_{i}" for i in range(1, len(self.components) + 1)),
            "residual",
        ]

        @F.arrow_udf(", ".join(f"{name} double" for name in names))
        def project(column: pa.Array) -> pa.Array:
            centred = to_matrix(column, DAYPARTS) - self.mean
            scores = centred @ self.components.T
            residual = np.linalg.norm(centred - scores @ self.components, axis=1)
            return pa.StructArray.from_arrays([*scores.T, residual], names)

        return shapes.select(*METER_DAY, project("shape").alias("scores")).select(
            *METER_DAY, "scores.*"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table of named shapes."""
        named_components = {
            f"component_{i}": component
            for i, component in enumerate(self.components, 1)
        }
        _save_shapes(spark, path, {"mean": self.mean, **named_components})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShapeComponents":
        """Load a saved model for scoring new data."""
        shapes = _load_shapes(spark, path)
        return cls(shapes[0], shapes[1:])


@dataclass(frozen=True)
class ShapeClusters:
    """A k-means model. Shapes are assigned to the nearest of `centres`; `means` holds the resulting cluster means."""

    centres: np.ndarray
    means: np.ndarray

    @classmethod
    def fit(cls, shapes: DataFrame, n_clusters: int = 6) -> "ShapeClusters":
        """Fit k-means on all shapes, iterating until almost no cluster assignments change.

        Sampling is hash-based, so the result is independent of row order and partitioning.
        """
        points = shapes.select(
            F.xxhash64(*METER_DAY).alias("lot"), F.col("shape").alias("point")
        )
        initial_centres = init_centres(points, n_clusters, DAYPARTS)
        model = cls(initial_centres, initial_centres)
        for iteration in range(_MAX_ITERATIONS):
            sums, sizes, reassigned = model._regroup(shapes)
            means = np.where(
                sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], model.means
            )
            farthest_shape = (
                None if sizes.all() else cls(means, means)._farthest(shapes)
            )
            if farthest_shape is not None:
                means[sizes.argmin()] = farthest_shape
            elif iteration and _has_converged(sizes, reassigned):
                return model
            model = cls(model.means, means)
        raise ArithmeticError("The load shape clusters did not settle.")

    def assign(self, shapes: DataFrame) -> DataFrame:
        """Return each day's cluster and its distance from that cluster's mean."""
        return self._placed(shapes).select(*METER_DAY, "cluster_id", "distance")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the mean shapes as a new Parquet table."""
        _save_shapes(
            spark, path, {f"cluster_{i}": mean for i, mean in enumerate(self.means)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShapeClusters":
        """Load a saved model, which assigns each day to the nearest mean shape."""
        means = _load_shapes(spark, path)
        return cls(means, means)

    def _placed(self, shapes: DataFrame) -> DataFrame:
        @F.arrow_udf("cluster_id int, distance double")
        def assign_cluster(column: pa.Array) -> pa.Array:
            points = to_matrix(column, DAYPARTS)
            labels = squared_distances(points, self.centres).argmin(axis=1)
            distance = np.linalg.norm(points - self.means[labels], axis=1)
            return pa.StructArray.from_arrays(
                [labels.astype(np.int32), distance], ["cluster_id", "distance"]
            )

        return shapes.withColumn("place", assign_cluster("shape")).select(
            *shapes.columns, "place.*"
        )

    def _regroup(self, shapes: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Reassign shapes to the nearest mean and return each cluster's sum, size and number of new members."""

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            points = to_matrix(batch["shape"], DAYPARTS)
            old_labels, new_labels = (
                squared_distances(points, centres).argmin(axis=1)
                for centres in (self.centres, self.means)
            )
            membership = np.eye(len(self.means))[new_labels]
            return membership.T @ np.column_stack(
                [points, np.ones(len(points)), old_labels != new_labels]
            )

        sums = sum_over_batches(
            shapes.select("shape"), aggregate_batch, (len(self.means), DAYPARTS + 2)
        )
        return sums[:, :DAYPARTS], sums[:, -2], sums[:, -1]

    def _farthest(self, shapes: DataFrame) -> list[float] | None:
        """Return the shape farthest from its cluster mean, to reseed an empty cluster, or None if all fit exactly."""
        candidates = self._placed(shapes).filter(F.col("distance") > _SHAPE_TOLERANCE)
        farthest_row = candidates.orderBy(F.desc("distance"), *METER_DAY).first()
        return farthest_row["shape"] if farthest_row else None


def _has_converged(sizes: np.ndarray, reassigned: np.ndarray) -> bool:
    """Return whether few shapes were reassigned and no cluster has only new members, as happens after reseeding."""
    return reassigned.sum() <= _CONVERGENCE_SHARE * sizes.sum() and bool(
        np.all((reassigned < sizes) | (sizes == 0))
    )
