"""Transformations for the daily summary (one row per meter and date) and the usage report derived from it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.numbers import format_decimal
from meterloom.functions.text import format_report_date
from meterloom.operators.joins import date_range_join, hint_shuffle_join
from meterloom.operators.lookback import request_span, valid_requests
from meterloom.operators.ordering import latest_rows
from meterloom.operators.records import LINE_ORDER, SUMMARY_RECORD, accepted
from meterloom.operators.weather import (
    METER_PERIOD,
    temperature_or_null,
    temperature_or_sentinel,
)

SUMMARY_COLUMNS = list(SUMMARY_RECORD.fields)

# Column headers and field delimiter of the usage report.
REPORT_LABELS = ("DateKey", "PeriodDate", "Usage", "AvgTemp", "AccountID")
REPORT_SEPARATOR = ", "


@dataclass(frozen=True)
class ReportLayout:
    """Report format options: the five column labels and an optional Spark date pattern (default yyyy/MM/dd).

    If `file_name` is set, the report is written as a single file sorted by account instead of a folder of part files.
    """

    labels: tuple[str, ...] = REPORT_LABELS
    date_format: str | None = None
    file_name: str | None = None

    def __post_init__(self):
        if len(self.labels) != len(REPORT_LABELS):
            raise ValueError(
                f"The report has {len(REPORT_LABELS)} columns, but {len(self.labels)} labels were given."
            )

    def date_text(self, date_col: Column) -> Column:
        """Format a date column for the report."""
        return (
            F.date_format(date_col, self.date_format)
            if self.date_format
            else format_report_date(date_col)
        )


STANDARD_LAYOUT = ReportLayout()


def clean_summary(summary: DataFrame) -> DataFrame:
    """Replace the unknown-temperature sentinel with null, as the operators expect."""
    return summary.withColumn("avg_temp", temperature_or_null(F.col("avg_temp")))


def file_summaries(checked_lines: DataFrame) -> DataFrame:
    """Return the latest valid summary line for each meter and date."""
    return latest_rows(accepted(checked_lines), METER_PERIOD, LINE_ORDER).select(
        SUMMARY_COLUMNS
    )


def apply_temperatures(
    summary: DataFrame, temperatures: DataFrame, how: str = "left"
) -> DataFrame:
    """Update avg_temp where a temperature is available, keeping the previous value as old_avg_temp.

    With `how="full"`, a temperature with no matching summary row adds a row whose other non-key columns are null.
    """
    existing = summary.withColumnRenamed("avg_temp", "old_avg_temp")
    merged = existing.join(hint_shuffle_join(temperatures), METER_PERIOD, how)
    return merged.withColumn("avg_temp", F.coalesce("avg_temp", "old_avg_temp")).select(
        *SUMMARY_COLUMNS, "old_avg_temp"
    )


def forward_fill(summary: DataFrame, *extra_cols: Column) -> DataFrame:
    """Forward-fill date_key, usage_kwh and account_id per meter, flagging filled rows as `carried`.

    `extra_cols` are evaluated before the fill.
    """
    window = (
        Window.partitionBy("meter_id")
        .orderBy("period_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = {
        name: F.last(name, ignorenulls=True).over(window)
        for name in ("date_key", "usage_kwh", "account_id")
    }
    is_filled = F.greatest(
        *(F.col(name).isNull() & value.isNotNull() for name, value in filled.items())
    )
    return summary.select(*SUMMARY_COLUMNS, *extra_cols).withColumns(
        {**filled, "carried": is_filled}
    )


def summary_ranges(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """For each valid look-back request, return its meter's summary rows over the request's full date range."""
    first_date, last_date = request_span()
    date_ranges = valid_requests(requests).withColumns(
        {"first_date": first_date, "last_date": last_date}
    )
    return date_range_join(date_ranges, summary, "period_date").select(
        "request_id", *SUMMARY_COLUMNS
    )


def fill_unknown_temperature(summary: DataFrame) -> DataFrame:
    """Replace null temperatures with the sentinel used in the report."""
    return summary.withColumn("avg_temp", temperature_or_sentinel(F.col("avg_temp")))


def report_fields(layout: ReportLayout = STANDARD_LAYOUT) -> list[Column]:
    """Return the five usage report fields as string columns. A null date_key or usage becomes an empty string."""
    fields = (
        F.col("date_key").cast("string"),
        layout.date_text(F.col("period_date")),
        format_decimal(F.col("usage_kwh")),
        format_decimal(temperature_or_sentinel(F.col("avg_temp"))),
        F.col("account_id").cast("string"),
    )
    return [F.coalesce(field, F.lit("")) for field in fields]


def report_line(layout: ReportLayout = STANDARD_LAYOUT) -> Column:
    """Format a summary row as a delimited usage report line."""
    return F.concat_ws(REPORT_SEPARATOR, *report_fields(layout))


def report_lines(summary: DataFrame) -> DataFrame:
    """Return each meter's report lines, numbered in ascending date order."""
    line_no = F.row_number().over(Window.partitionBy("meter_id").orderBy("period_date"))
    return summary.select(
        "meter_id", line_no.alias("line_no"), report_line().alias("line")
    )
