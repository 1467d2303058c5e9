"""Run NumPy code over text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterloom.session import shuffle_partitions, apply_defaults

Batches = Iterator[pa.RecordBatch]

# Small enough for the arrays built from one slice of text to fit in the CPU cache.
_MAX_SLICE_BYTES = 2**19
_STRIPE_CELLS = 2**13

# Each batch is buffered off-heap several times in transit to Python, and Spark's default 10,000 rows is large for text.
_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**22)}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with low memory usage. Sets the session's Arrow batch size to a few MB if not configured."""
    apply_defaults(df.sparkSession, _BATCH_DEFAULTS)

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused, and Arrow's and NumPy's allocators retain peak memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most `max_bytes` of text, excluding each slice's last row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        starts = find_run_starts((np.cumsum(lengths) - lengths) // max_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    make_transform: Callable[[], Callable[[pa.Array], Sequence]],
    ddl: str,
    max_bytes: int = _MAX_SLICE_BYTES,
) -> DataFrame:
    """Replace the `text` column with the columns defined by `ddl`.

    Each task calls `make_transform` once to get a function that maps about `max_bytes` of text to those columns.
    """
    added_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = make_transform()
        for batch in slice_text_batches(batches, max_bytes):
            result = batch.drop_columns("text")
            for field, values in zip(
                arrow_schema, transform(batch["text"]), strict=True
            ):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return map_batches(
        df, transform_batches, StructType([*df.drop("text").schema, *added_schema])
    )


def aggregate_to_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: Sequence[int],
    dtype: type = np.float64,
) -> np.ndarray:
    """Aggregate `df` into a dense array of fixed `shape`, calling `accumulate` to add each batch in place.

    Per-task arrays are split into stripes and summed in a shuffle, so only the final sum is collected to the driver.
    """

    def serialize_stripes(
        stripes: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for offset, values in stripes:
            if values.any():
                yield pa.record_batch({"first": [offset], "values": [values.tobytes()]})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(np.prod(shape), dtype)
        for batch in batches:
            accumulate(acc.reshape(shape), batch)
        return serialize_stripes(
            (i, acc[i : i + _STRIPE_CELLS]) for i in range(0, len(acc), _STRIPE_CELLS)
        )

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for offset, values in zip(batch["first"].to_pylist(), batch["values"]):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                )
        return serialize_stripes(sums.items())

    schema = "first long, values binary"
    partial_sums = map_batches(
        df.coalesce(shuffle_partitions(df.sparkSession)), aggregate_partition, schema
    )
    by_stripe = partial_sums.repartition("first").coalesce(
        df.sparkSession.sparkContext.defaultParallelism
    )
    release_memory()
    merged = map_batches(by_stripe, merge_stripes, schema).toArrow()
    total = np.zeros(np.prod(shape), dtype)
    for offset, values in zip(merged["first"].to_pylist(), merged["values"]):
        total[offset : offset + _STRIPE_CELLS] = np.frombuffer(
            values.as_buffer(), dtype
        )
    return total.reshape(shape)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets. Empty segments sum to 0."""
    is_nonempty = offsets[:-1] < offsets[1:]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums
