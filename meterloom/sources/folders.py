"""File and folder utilities for any Hadoop-compatible file system."""

import itertools
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _matches(spark: SparkSession, literal_prefix: str, pattern: str):
    fs, glob_path = get_fs_and_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", literal_prefix) + pattern
    )
    return fs.globStatus(glob_path) or []


def _path_suffix(status, count: int) -> str:
    return "/".join(status.getPath().toString().split("/")[-count:])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the names of a folder's direct children that start with `prefix`, or [] if the folder is missing."""
    return [
        status.getPath().getName()
        for status in _matches(spark, f"{folder}/{prefix}", "*")
    ]


def find_any_name(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """Return the name of any direct child of `folder` that starts with `prefix`, or None if there is no match."""
    return next(
        (
            status.getPath().getName()
            for status in _matches(spark, f"{folder}/{prefix}", "*")
        ),
        None,
    )


def iter_paths(spark: SparkSession, folder: str, prefix: str) -> Iterator[str]:
    """Iterate over the paths of a folder's direct children whose names start with `prefix`."""
    return (f"{folder}/{name}" for name in names(spark, folder, prefix))


def list_visible_paths(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """List the relative paths visible to Spark readers exactly `depth` levels below `folder`."""
    return [
        _path_suffix(status, depth)
        for status in _matches(spark, folder, "/[^._]*" * depth)
    ]


def filter_existing_paths(
    spark: SparkSession, folder: str, paths: Iterable[str]
) -> list[str]:
    """Return the relative `paths` that exist under `folder`."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return [path for path in paths if fs.exists(hadoop_path.suffix(f"/{path}"))]


def sizes(spark: SparkSession, folder: str, paths: Iterable[str]) -> dict[str, int]:
    """Return the recursive size in bytes of each of the relative `paths` under `folder`, omitting missing ones."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    existing_paths = filter_existing_paths(spark, folder, paths)
    return {
        path: fs.getContentSummary(hadoop_path.suffix(f"/{path}")).getLength()
        for path in existing_paths
    }


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the folders and non-empty files that Spark skips because of a leading dot or underscore."""
    hidden_paths = []
    for depth in itertools.takewhile(
        lambda depth: _matches(spark, folder, "/*" * depth), itertools.count(1)
    ):
        statuses = _matches(spark, folder, "/[^._]*" * (depth - 1) + "/[._]*")
        paths = (
            _path_suffix(status, depth)
            for status in statuses
            if status.isDirectory() or status.getLen()
        )
        hidden_paths += [path for path in paths if not path.endswith(".crc")]
    return sorted(hidden_paths)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_temporary(rows: DataFrame, folder: str, name_prefix: str) -> DataFrame:
    """Write `rows` to a temporary subfolder and read them back. The subfolder is deleted on application exit."""
    spark = rows.sparkSession
    temp_path = f"{folder}/{name_prefix}-{uuid.uuid4().hex}"
    rows.write.parquet(temp_path)
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(temp_path)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which appears atomically on every file system. The path must not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_missing_subfolders(
    spark: SparkSession, folder: str, paths: Iterable[str]
) -> None:
    """Create the given subfolders under `folder` if they don't already exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    for path in paths:
        if not fs.mkdirs(hadoop_path.suffix(f"/{path}")):
            raise OSError(f"Could not create {path} in {folder}.")


def move(spark: SparkSession, paths: list[str], source: str, target: str) -> None:
    """Move relative `paths` from the `source` folder to `target`, where they must not already exist."""
    fs, _ = get_fs_and_path(spark, target)
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    for parent in {posixpath.dirname(f"{target}/{name}") for name in paths}:
        fs.mkdirs(path_cls(parent))
    for name in paths:
        if not fs.rename(path_cls(f"{source}/{name}"), path_cls(f"{target}/{name}")):
            raise OSError(f"Could not move {name} from {source} to {target}.")
