"""Spark session setup and default configuration for this library."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These can only be set at application startup.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_QUERY_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables are highly compressed, so file-size estimates are unreliable. Broadcast on runtime statistics only.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Most queries start with the same parsing stage; omitting the stage ID lets them reuse its compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Readings compress to about three bytes per row, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Creating each date's file costs more than writing its rows, so even a small shuffle benefits from several writers.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a few hundred small folders on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit.

    The configuration only affects performance: results are the same in any session, regardless of its time zone.
    """
    builder = SparkSession.builder.appName("meterloom").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # By default, partition discovery would launch one listing task per date partition.
    discovery_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            shuffle_partitions(spark)
        )
    }
    apply_defaults(spark, _QUERY_DEFAULTS | discovery_config)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply config defaults without overriding values set by the caller or the cluster."""
    for key, value in defaults.items():
        spark.conf.set(key, spark.conf.get(key, value))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which also determines how finely a hot key is split."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so small jobs don't leave cores idle, and wait for all of them to finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
