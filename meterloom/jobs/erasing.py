"""Delete meters that are no longer in the customer list from the readings and daily summary tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.numbers import coalesce_zero
from meterloom.operators.customers import listed_meters
from meterloom.sources.tables import KeyedTable
from meterloom.workspace import written

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """The audit receipt for an erasure and the directories that still need to be purged.

    `receipt` has one row per meter that was in either table, with the `former` flag, counts of deleted and remaining
    readings and summaries, and `kwh_left`. Consume it before the next write.

    Rows are only logically deleted: readers no longer see them, but they remain in superseded files because the
    library never deletes files from earlier runs. Delete the `to_purge` directories to remove them permanently.
    """

    receipt: DataFrame
    to_purge: tuple[str, ...]


def find_former_meters(summary: DataFrame, customers: DataFrame) -> DataFrame:
    """Return meters that have an account in the summary but are no longer listed. Other unlisted meters may be new."""
    assigned_meters = (
        summary.filter(F.col("account_id").isNotNull()).select("meter_id").distinct()
    )
    return assigned_meters.join(listed_meters(customers), "meter_id", "left_anti")


def erase_former_meters(
    customers: DataFrame, readings: KeyedTable, summary: KeyedTable
) -> ErasureResult:
    """Delete former meters' rows from both tables across all dates, leaving other rows unchanged.

    Former meters are identified from the summary, so it is rewritten last to let an interrupted job finish on rerun.
    """
    readings.recover()
    summary.recover()
    former_meters = written(find_former_meters(summary.read(), customers), "former")
    counts_before = written(
        _count_rows_by_meter(readings, summary, "before").drop("kwh_before"), "holdings"
    )
    readings.remove_meters(former_meters)
    summary.remove_meters(former_meters)

    flagged_df = counts_before.join(
        former_meters.withColumn("former", F.lit(True)), "meter_id", "left"
    )
    prefixes = ("readings", "summaries")
    receipt = flagged_df.join(
        _count_rows_by_meter(readings, summary, "left"), "meter_id", "left"
    ).select(
        "meter_id",
        F.col("former").isNotNull().alias("former"),
        *(
            (F.col(f"{prefix}_before") - F.zeroifnull(f"{prefix}_left")).alias(
                f"{prefix}_erased"
            )
            for prefix in prefixes
        ),
        *(
            F.zeroifnull(f"{prefix}_left").alias(f"{prefix}_left")
            for prefix in prefixes
        ),
        coalesce_zero(F.col("kwh_left")).alias("kwh_left"),
    )
    to_purge = (*readings.superseded_folders(), *summary.superseded_folders())
    log.warning(
        "Erased rows stay on the storage until these folders are deleted: %s",
        ", ".join(to_purge),
    )
    return ErasureResult(receipt, to_purge)


def _count_rows_by_meter(
    readings: KeyedTable, summary: KeyedTable, suffix: str
) -> DataFrame:
    """Return each meter's current row counts in both tables and total kWh, in columns ending in `suffix`."""
    count_cols = f"readings_{suffix}", f"summaries_{suffix}"
    reading_stats = (
        readings.read()
        .groupBy("meter_id")
        .agg(F.count("*").alias(count_cols[0]), F.sum("kwh").alias(f"kwh_{suffix}"))
    )
    summary_counts = (
        summary.read().groupBy("meter_id").agg(F.count("*").alias(count_cols[1]))
    )
    return reading_stats.join(summary_counts, "meter_id", "full").fillna(0, count_cols)
