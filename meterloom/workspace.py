"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from meterloom.sources.folders import write_temporary


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="meterloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint so that several downstream steps can reuse it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, prefix: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet, which gives the optimizer accurate size statistics and column pruning."""
    return write_temporary(df, get_shared_folder(df.sparkSession), prefix)
