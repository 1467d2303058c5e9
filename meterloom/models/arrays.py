"""Helpers for processing Spark array columns with NumPy."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between `points` (rows) and `others` (columns)."""
    origin = others.mean(axis=0)
    points, others = points - origin, others - origin
    squares = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(others).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.maximum(squares, 0)


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of fixed `shape` that `batch_fn` returns per batch. Only the total is collected to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        (indices,) = values.nonzero()
        yield pa.record_batch({"cell": indices, "value": values[indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result


def fit_per_meter(
    days: DataFrame, fit: Callable[..., tuple], model_schema: str, min_days: int = 1
) -> DataFrame:
    """Fit each meter with at least `min_days` days, returning meter_id and the `model_schema` (DDL) columns from `fit`.

    `days` has meter_id, usage_date and additional columns. `fit` receives the dates in ascending order, followed by
    each additional column as an array or matrix. Dates are passed and returned as days since the Unix epoch. Spark
    groups and sorts the days, and meters are sent to Python in batches.
    """
    input_columns = ["usage_date", *days.drop("meter_id", "usage_date").columns]
    schema = StructType.fromDDL(f"meter_id string, {model_schema}")
    arrow_schema = to_arrow_schema(schema)

    def to_ndarray(column: pa.Array) -> np.ndarray:
        is_matrix = pa.types.is_list(column.type)
        return (
            to_matrix(column, len(column[0]))
            if is_matrix
            else column.to_numpy(zero_copy_only=False)
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, ends = batch["days"].flatten(), np.cumsum(
                batch["days"].value_lengths()
            )
            fits = map(
                fit,
                *(
                    np.split(to_ndarray(flat.field(name)), ends[:-1])
                    for name in input_columns
                ),
            )
            yield pa.record_batch(
                [batch["meter_id"], *map(list, zip(*fits))], schema=arrow_schema
            )

    day = F.struct(*input_columns).withField("usage_date", F.unix_date("usage_date"))
    meters = days.groupBy("meter_id").agg(
        F.sort_array(F.collect_list(day)).alias("days")
    )
    return meters.where(F.size("days") >= min_days).mapInArrow(fit_partition, schema)
