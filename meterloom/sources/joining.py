"""Concatenate part files into a single file using the most efficient method the file system supports."""

import shutil
import uuid
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Row, SparkSession

from meterloom.sources import folders

_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_BUFFER_BYTES = 2**20


def write_concatenated_file(
    spark: SparkSession,
    folder: str,
    file_name: str,
    header: bytes,
    write_parts: Callable[[str], None],
) -> None:
    """Create `file_name` in `folder` from a header and the part files that `write_parts` writes to a given path.

    The file is assembled in a unique hidden staging folder and then renamed, so readers only ever see a complete
    file: either the previous version, if any, or the new one.
    """
    if file_name in ("", ".", "..") or "/" in file_name:
        raise ValueError(f"{file_name!r} is not the name of a file.")
    fs, target = folders.get_fs_and_path(spark, f"{folder}/{file_name}")
    if fs.exists(target) and fs.getFileStatus(target).isDirectory():
        raise IsADirectoryError(f"{folder}/{file_name} is a folder.")
    staging_folder = f"{folder}/_joining-{uuid.uuid4().hex}"
    _, staging_path = folders.get_fs_and_path(spark, staging_folder)
    try:
        write_parts(staging_folder)
        stream = fs.create(staging_path.suffix("/header"), False)
        stream.write(header)
        stream.close()
        part_names = sorted(
            folders.names(spark, staging_folder, "part-"),
            key=lambda name: int(name.split("-")[1]),
        )
        parts = [
            fs.getFileStatus(staging_path.suffix(f"/{name}"))
            for name in ("header", *part_names)
        ]
        _concat_parts(
            spark,
            fs,
            [part for part in parts if part.getLen()],
            staging_path.suffix("/whole"),
        )
        _rename_with_overwrite(spark, fs, staging_path.suffix("/whole"), target)
    finally:
        fs.delete(staging_path, True)


def _concat_parts(spark: SparkSession, fs, parts: list, output_path) -> None:
    if fs.hasPathCapability(output_path, _CONCAT_CAPABILITY):
        # HDFS concat relinks the blocks without copying data.
        fs.create(output_path, False).close()
        fs.concat(
            output_path,
            _java_array(
                spark, "org.apache.hadoop.fs.Path", [part.getPath() for part in parts]
            ),
        )
    elif fs.getUri().getScheme() == "file":
        _copy_parts_in_parallel(
            spark, parts, fs.makeQualified(output_path).toUri().getPath()
        )
    else:
        _copy_parts_sequentially(spark, fs, parts, output_path)


def _copy_parts_in_parallel(spark: SparkSession, parts: list, output_path: str) -> None:
    """Copy parts to their byte offsets in parallel on a mounted file system. Each task is idempotent."""
    offsets = list(accumulate((part.getLen() for part in parts), initial=0))
    with open(output_path, "xb") as file:
        file.truncate(offsets[-1])

    def copy_part(part: Row) -> None:
        with open(part.path, "rb") as source, open(output_path, "r+b") as target:
            target.seek(part.offset)
            shutil.copyfileobj(source, target, _BUFFER_BYTES)

    part_offsets = [
        (part.getPath().toUri().getPath(), offset)
        for part, offset in zip(parts, offsets)
    ]
    spark.createDataFrame(part_offsets, "path string, offset bigint").foreach(copy_part)


def _copy_parts_sequentially(spark: SparkSession, fs, parts: list, output_path) -> None:
    """Stream parts through a single buffer on the driver, for file systems that only support sequential writes."""
    target = fs.create(output_path, False)
    try:
        for part in parts:
            source = fs.open(part.getPath())
            try:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    source, target, _BUFFER_BYTES
                )
            finally:
                source.close()
    finally:
        target.close()


def _rename_with_overwrite(spark: SparkSession, fs, source, target) -> None:
    # A plain rename overwrites an existing file on some file systems but fails on others.
    if not fs.rename(source, target):
        context_cls = spark._jvm.org.apache.hadoop.fs.FileContext
        option_class_name = "org.apache.hadoop.fs.Options$Rename"
        context = context_cls.getFileContext(fs.getUri(), fs.getConf())
        context.rename(
            source,
            target,
            _java_array(
                spark,
                option_class_name,
                [getattr(spark._jvm, option_class_name).OVERWRITE],
            ),
        )


def _java_array(spark: SparkSession, class_name: str, values: list):
    array = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, class_name), len(values)
    )
    for index, value in enumerate(values):
        array[index] = value
    return array
