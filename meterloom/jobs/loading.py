"""Load input files into the stored tables."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.operators.readings import (
    METER_DAY,
    LineCounts,
    current_readings,
    daily_totals,
    file_readings,
    line_counts,
)
from meterloom.operators.records import (
    INTERVAL_RECORD,
    SUMMARY_RECORD,
    count_records_per_date,
    rejected,
    valid_records,
)
from meterloom.operators.screening import QUARANTINE_VERDICTS, delivery_verdicts
from meterloom.operators.summary import file_summaries
from meterloom.session import run_concurrently
from meterloom.sources.lines import Delivery, read_lines
from meterloom.sources.tables import Store
from meterloom.workspace import written

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IntervalLoadResult(LineCounts):
    """The result of loading interval lines.

    `skipped_files` lists unreadable input files. `outcomes` contains the key of each updated or inserted reading.
    """

    skipped_files: tuple[str, ...]
    outcomes: DataFrame = field(repr=False, compare=False)


def load_history(raw_records: DataFrame, store: Store) -> None:
    """Backfill the readings table with the current readings from archived records sequenced by load_seq."""
    valid_df = valid_records(raw_records.drop("received_at"))
    store.readings.recover()
    if store.readings.dates():
        store.readings.upsert(current_readings(valid_df))
    else:
        store.readings.fill(valid_df, "load_seq", count_records_per_date(raw_records))


def load_interval_files(delivery: Delivery | str, store: Store) -> IntervalLoadResult:
    """Load a directory of interval CSV files. File names must sort in delivery order."""
    validated_df = read_lines(store.spark, delivery, INTERVAL_RECORD.checked_lines)
    return load_validated_lines(
        validated_df, store, Delivery.of(delivery).hidden_files(store.spark)
    )


def load_interval_lines(lines: DataFrame, store: Store) -> IntervalLoadResult:
    """Store invalid lines as rejects and upsert the rest. New readings overwrite existing ones regardless of flags."""
    return load_validated_lines(validate_interval_lines(lines), store)


def validate_interval_lines(lines: DataFrame) -> DataFrame:
    """Validate lines and materialize the result. Needs no table access, so it can run while another job is writing."""
    return written(INTERVAL_RECORD.checked_lines(lines), "checked")


def load_validated_lines(
    validated_df: DataFrame, store: Store, skipped_files: Iterable[str] = ()
) -> IntervalLoadResult:
    """Upsert valid readings and store rejects. `skipped_files` lists the input files missing from `validated_df`."""
    outcomes, _, counts = run_concurrently(
        store.spark,
        lambda: store.readings.upsert(file_readings(validated_df)),
        lambda: store.interval_rejects.add(rejected(validated_df)),
        lambda: line_counts(validated_df).first(),
    )
    result = IntervalLoadResult(
        **counts.asDict(), skipped_files=tuple(skipped_files), outcomes=outcomes
    )
    log.info("Loaded into %s: %s", store.readings.path, result)
    return result


def screen_interval_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Load meter-days that are consistent with the meter's stored history, and quarantine the rest for review.

    Returns each incoming meter-day with its `verdict` and its `stored_kwh` after the load.
    """
    validated_df = validate_interval_lines(lines)
    store.interval_rejects.add(rejected(validated_df))
    incoming_df = written(file_readings(validated_df), "delivered")
    store.readings.recover()
    verdicts = written(
        delivery_verdicts(incoming_df, store.readings.read()), "verdicts"
    )
    screened_df = incoming_df.join(verdicts, METER_DAY)
    is_quarantined = F.col("verdict").isin(*QUARANTINE_VERDICTS)
    store.quarantine.upsert(screened_df.filter(is_quarantined))
    store.readings.upsert(screened_df.filter(~is_quarantined))
    stored_totals = daily_totals(store.readings.read_near(verdicts))
    return verdicts.join(
        stored_totals.select(*METER_DAY, F.col("usage_kwh").alias("stored_kwh")),
        METER_DAY,
        "left",
    )


def load_summary_files(delivery: Delivery | str, store: Store) -> DataFrame:
    """Load a directory of daily-summary CSV files. File names must sort in delivery order.

    Invalid lines are stored as rejects and the rest are upserted as full summary rows. Returns the outcome per key.
    """
    validated_df = read_lines(store.spark, delivery, SUMMARY_RECORD.checked_lines)
    store.summary_rejects.add(rejected(validated_df))
    return store.daily_summary.upsert(file_summaries(validated_df))
