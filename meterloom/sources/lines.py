"""Batch and streaming readers that load delivered text files as numbered lines.

Large files are read in parallel splits, and each task counts only its own lines. A line number is the line's position
in its split plus the line count of the file's preceding splits, so it is independent of splitting and batching.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterloom.operators.joins import broadcast_if_small
from meterloom.sources import folders
from meterloom.workspace import checkpoint, written

log = logging.getLogger(__name__)

# The streaming file source silently ignores files much older than the newest one, which could drop late-arriving files.
_MAX_FILE_AGE = "36500d"


class SkippedFilesError(RuntimeError):
    """Raised when a strict delivery contains files that would be skipped."""


@dataclass(frozen=True)
class Delivery:
    """Text files under `folder`, identified by relative path. `line_break` defaults to any standard line ending.

    Files that were renamed or split for transfer come with a `manifest`. It maps each `part` (a file or single-file
    folder directly under `folder`) to its original `file_name` and its line offset in that file, `lines_before`.

    Spark cannot read files whose names start with a dot or underscore. A `strict` delivery fails if it has any.
    """

    folder: str
    line_break: str | None = None
    manifest: DataFrame | None = None
    strict: bool = False

    @classmethod
    def of(cls, delivery: "Delivery | str") -> "Delivery":
        """Convert a folder path to a `Delivery` with default options, or return an existing one unchanged."""
        return cls(delivery) if isinstance(delivery, str) else delivery

    def hidden_files(self, spark: SparkSession) -> list[str]:
        """List the hidden files and folders that Spark skips. Raise `FileNotFoundError` if the delivery is missing."""
        if not folders.exists(spark, self.folder):
            raise FileNotFoundError(f"There is no input at {self.folder}.")
        return folders.list_hidden_paths(spark, self.folder)

    def report_skipped(self, file_names: list[str], hint: str) -> None:
        """Report any skipped files: raise `SkippedFilesError` in strict mode, otherwise log a warning for each."""
        if file_names and self.strict:
            raise SkippedFilesError(
                f"Cannot load {', '.join(file_names)} in {self.folder}. {hint}"
            )
        for file_name in file_names:
            log.warning("Skipped %s in %s. %s", file_name, self.folder, hint)


def read_lines(
    spark: SparkSession,
    delivery: Delivery | str,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read a delivery as `file_name`, 1-based `line_no`, and either `line` or the columns `parse` derives from it."""
    delivery = Delivery.of(delivery)
    delivery.report_skipped(
        delivery.hidden_files(spark),
        "To load it, take the dot or underscore off its name.",
    )
    text_df = spark.read.text(
        delivery.folder, lineSep=delivery.line_break, recursiveFileLookup=True
    )
    indexed_lines = text_df.select(
        *_split_and_line_columns(), F.monotonically_increasing_id().alias("position")
    )
    # Positions depend on how the scan is partitioned, so materialize them before two downstream steps read them.
    return add_line_numbers(written(parse(indexed_lines), "lines"), delivery)


def stream_lines(
    spark: SparkSession, delivery: Delivery, files_per_batch: int
) -> DataFrame:
    """Stream lines from incoming files, with each file's `modified` time, as input for `add_line_numbers`.

    Each micro-batch contains whole files. A file is read once, on discovery, so it must be moved in fully written.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    text_df = reader.text(
        delivery.folder, lineSep=delivery.line_break, recursiveFileLookup=True
    )
    lines = text_df.select(
        *_split_and_line_columns(),
        F.unix_millis("_metadata.file_modification_time").alias("modified"),
    )

    # monotonically_increasing_id() is not supported on streaming DataFrames.
    def add_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            yield batch.append_column(
                "position", pa.array(np.arange(offset, offset + len(batch)))
            )
            offset += len(batch)

    return lines.mapInArrow(
        add_positions,
        "file string, split bigint, line string, modified bigint, position bigint",
    )


def add_line_numbers(lines: DataFrame, delivery: Delivery) -> DataFrame:
    """Replace `file`, `split` and `position` with `file_name` and `line_no`.

    The input must be materialized and contain every line of the files it covers.
    """
    lines_before = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("lines")
    splits = (
        lines.groupBy("file", "split")
        .agg(F.count("*").alias("lines"), F.min("position").alias("first_position"))
        .withColumn("shift", lines_before - F.col("first_position") + 1)
    )
    line_offset = (F.col("shift") + F.col("lines_before")).alias("shift")
    split_offsets = _add_file_metadata(splits, delivery).select(
        "file", "split", "file_name", line_offset
    )
    joined_df = lines.join(
        broadcast_if_small(checkpoint(split_offsets)), ["file", "split"]
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return joined_df.select(
        "file_name", line_no, *lines.drop("file", "split", "position").columns
    )


def list_files(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Return the `file_name` and `modified` time of each non-empty delivered file, without opening any files."""
    files = spark.read.load(delivery.folder, "binaryFile", recursiveFileLookup=True)
    modified_times = files.select(
        "_metadata.file_path", F.unix_millis("modificationTime")
    ).toDF("file", "modified")
    return _add_file_metadata(modified_times, delivery).select("file_name", "modified")


def _split_and_line_columns() -> list[Column]:
    aliases = {
        "_metadata.file_path": "file",
        "_metadata.file_block_start": "split",
        "value": "line",
    }
    return [F.col(source).alias(alias) for source, alias in aliases.items()]


def _add_file_metadata(files: DataFrame, delivery: Delivery) -> DataFrame:
    """Add `file_name` and `lines_before` for each `file`. Files not in a manifest get their relative path and 0."""
    root = folders.absolute_path(files.sparkSession, delivery.folder)
    named_files = files.withColumn(
        "file_name", _relative_file_name(F.col("file"), root)
    )
    if delivery.manifest is None:
        return named_files.withColumn("lines_before", F.lit(0))
    parts = delivery.manifest.select(
        "part", F.col("file_name").alias("true_name"), "lines_before"
    )
    joined_df = named_files.withColumn(
        "part", F.substring_index("file_name", "/", 1)
    ).join(parts, "part", "left")
    original_name = F.coalesce("true_name", "file_name")
    return joined_df.withColumns(
        {"file_name": original_name, "lines_before": F.zeroifnull("lines_before")}
    )


def _relative_file_name(uri: Column, root: str) -> Column:
    encoded_path = F.regexp_replace(uri, r"^[^/]*(?://[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(path, F.lit(len(root.rstrip("/")) + 2))
    return F.when(path == root, F.substring_index(path, "/", -1)).otherwise(
        relative_path
    )
