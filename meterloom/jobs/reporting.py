"""Generate the usage report, either recomputed from readings or exported from the stored summary."""

import logging
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.jobs.loading import IntervalLoadResult, load_interval_lines
from meterloom.jobs.searching import fetch_summary
from meterloom.jobs.summarizing import (
    build_lookback_summary,
    filter_lookback_weather,
    summarize_with_weather,
)
from meterloom.operators.customers import MeterSelection, listed_meters, filter_meters
from meterloom.operators.lookback import LookBack
from meterloom.operators.summary import (
    STANDARD_LAYOUT,
    SUMMARY_COLUMNS,
    ReportLayout,
    apply_temperatures,
    forward_fill,
)
from meterloom.operators.weather import daily_temperatures
from meterloom.sources.reports import (
    write_account_csvs,
    write_usage_csv,
    write_usage_file,
)
from meterloom.sources.tables import Store
from meterloom.workspace import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """The result of a successful export, including its summary `rows`. A failed export raises instead."""

    output_folder: str
    lines_saved: int
    rows: DataFrame = field(repr=False, compare=False)


def run_usage_report(
    readings: DataFrame,
    customers: DataFrame,
    weather: DataFrame,
    lookback: LookBack,
    store: Store,
    output_folder: str,
    meters: MeterSelection = None,
    layout: ReportLayout = STANDARD_LAYOUT,
) -> Report:
    """Compute lookback usage for each listed meter, merge weather data, then upsert and export the summary rows."""
    usage = build_lookback_summary(readings, customers, lookback, meters)
    temperatures = filter_meters(
        daily_temperatures(filter_lookback_weather(weather, customers, lookback)),
        meters,
    )
    summary = checkpoint(
        apply_temperatures(usage, temperatures).select(SUMMARY_COLUMNS)
    )
    store.daily_summary.upsert(summary)
    return _export(summary, output_folder, layout)


def run_stepped_report(
    readings: DataFrame,
    customers: DataFrame,
    weather: DataFrame,
    lookback: LookBack,
    store: Store,
    output_folder: str,
    meters: MeterSelection = None,
    layout: ReportLayout = STANDARD_LAYOUT,
) -> Report:
    """Like `run_usage_report`, but export all summary rows in the lookback window, including dates between steps.

    For dates that have only a temperature, the export forward-fills step, usage and account from the previous row.
    The stored and returned rows keep their nulls.
    """
    summarize_with_weather(readings, customers, weather, lookback, store, meters)
    summary = fetch_summary(
        store, *lookback.span, filter_meters(listed_meters(customers), meters)
    )
    return replace(_export(forward_fill(summary), output_folder, layout), rows=summary)


def load_and_report(
    lines: DataFrame,
    customers: DataFrame,
    weather: DataFrame,
    lookback: LookBack,
    store: Store,
    output_folder: str,
    layout: ReportLayout = STANDARD_LAYOUT,
) -> tuple[IntervalLoadResult, Report]:
    """Upsert new interval lines into the readings table, then generate the usage report from the updated table."""
    load_result = load_interval_lines(lines, store)
    readings = store.readings.read()
    return load_result, run_usage_report(
        readings, customers, weather, lookback, store, output_folder, layout=layout
    )


def export_summary(
    summary: DataFrame,
    start_date: date,
    end_date: date,
    output_folder: str,
    meters: MeterSelection = None,
    layout: ReportLayout = STANDARD_LAYOUT,
) -> Report:
    """Export stored summary rows unchanged, including their step numbers."""
    return _export(
        _get_reportable_rows(filter_meters(summary, meters), start_date, end_date),
        output_folder,
        layout,
    )


def export_account_files(
    summary: DataFrame,
    start_date: date,
    end_date: date,
    output_folder: str,
    layout: ReportLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Export stored summary rows as one report per account, and return the delivery manifest."""
    return write_account_csvs(
        _get_reportable_rows(summary, start_date, end_date), output_folder, layout
    )


def _get_reportable_rows(
    summary: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return rows in the date range with a non-null account_id, which every report line requires."""
    return summary.filter(
        F.col("period_date").between(start_date, end_date)
        & F.col("account_id").isNotNull()
    )


def _export(summary: DataFrame, output_folder: str, layout: ReportLayout) -> Report:
    if layout.file_name is None:
        report = Report(
            output_folder, write_usage_csv(summary, output_folder, layout), summary
        )
    else:
        report = Report(
            output_folder,
            write_usage_file(summary, output_folder, layout.file_name, layout),
            summary,
        )
    log.info("Saved %d report lines in %s", report.lines_saved, output_folder)
    return report
