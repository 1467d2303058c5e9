"""Split a corpus into contiguous shards of nearly equal size using global prefix sums of row sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.llm.corpus import text_or_empty
from meterloom.session import shuffle_partitions
from meterloom.workspace import written

_RECORD_OVERHEAD_BYTES = 16


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a fixed header."""
    return F.octet_length(text_or_empty()).cast("long") + _RECORD_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add or replace the zero-based `shard` and `slot` (position within the shard) columns.

    Rows are sorted by `order_by` and their cumulative size is split into equal ranges. Each row goes to the shard
    containing its midpoint, so no shard deviates from the average size by more than the largest row. A row larger
    than the average shard can leave a shard empty. Nulls sort first, and null or negative sizes count as 0.
    Identical texts, ties and duplicate rows each get their own slot and may span a shard boundary.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    # The tiebreaker id lets tied rows span multiple range partitions. Materializing it keeps it stable on retries.
    sort_key = F.struct(*order_by, F.monotonically_increasing_id().alias("_serial"))
    row_size = F.greatest(size.cast("long"), F.lit(0))
    sized = written(
        df.select(
            F.struct("*").alias("row"), sort_key.alias("place"), row_size.alias("size")
        ),
        "sizes",
    )
    num_partitions = shuffle_partitions(df.sparkSession)
    partitioned = written(
        sized.repartitionByRange(num_partitions, "place").withColumn(
            "slice", F.spark_partition_id()
        ),
        "slices",
    )

    offsets, total_bytes = _compute_slice_offsets(partitioned)
    slice_window = (
        Window.partitionBy("slice")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.col("bytes_before") + F.sum("size").over(slice_window)
    twice_midpoint = (2 * end_offset - F.col("size")).cast("decimal(20,0)")
    shard = F.least(
        F.call_function(
            "div", twice_midpoint * num_shards, F.lit(max(2 * total_bytes, 1))
        ),
        F.lit(num_shards - 1),
    )
    position = F.col("rows_before") + F.row_number().over(slice_window)
    assigned = (
        partitioned.repartitionById(num_partitions, "slice")
        .join(F.broadcast(offsets), "slice")
        .select("row", shard.cast("int").alias("shard"), position.alias("position"))
    )
    shard_starts = assigned.groupBy("shard").agg(F.min("position").alias("opener"))
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - F.col("opener"))
    )
    return (
        assigned.join(F.broadcast(shard_starts), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents in doc_id order to new Parquet partitions `path/shard=N`. Large shards span multiple files."""
    assigned = assign_shards(
        docs, num_shards, record_size(), ["doc_id", F.xxhash64("text")]
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_slice_offsets(df: DataFrame) -> tuple[DataFrame, int]:
    """Return each slice's byte and row offsets, plus the total bytes. Collects only one row per shuffle partition."""
    offsets, total_bytes, total_rows = [], 0, 0
    for slice_id, size, count in sorted(
        df.groupBy("slice").agg(F.sum("size"), F.count("*")).collect()
    ):
        offsets.append((slice_id, total_bytes, total_rows))
        total_bytes = total_bytes + size
        total_rows = total_rows + count
    return (
        df.sparkSession.createDataFrame(
            offsets, "slice int, bytes_before long, rows_before long"
        ),
        total_bytes,
    )
