"""Parse raw text into typed records: split, validate, cast and separate out rejected lines."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions import text
from meterloom.functions.clock import is_in_dates
from meterloom.operators.weather import temperature_or_null

Days = Collection[date] | None
Dayparts = Collection[int] | None

LINE_ORDER = ["file_name", "line_no"]


def _evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row. Spark would otherwise inline the expression into every filter that uses it."""
    return F.explode(F.array(expr))


def _all_non_empty(fields: Collection[str]) -> Column:
    return reduce(and_, (F.col(name) != "" for name in fields))


@dataclass(frozen=True)
class RecordLayout:
    """Schema and validation rules for a comma-separated record. Fields are positional, unquoted and trimmed.

    All fields must be non-empty. Fields in `free_text` have no other validation.

    The three callables reference the trimmed fields by name. `day` parses the record's date, which the other
    two can read from the `day` column. `checks` maps each additional rejection reason to the condition a valid
    record must meet, in evaluation order. `values` returns the typed columns.
    """

    fields: tuple[str, ...]
    free_text: tuple[str, ...]
    day: Callable[[], Column]
    checks: Callable[[], dict[str, Column]]
    values: Callable[[], list[Column]]

    def valid(self, records: DataFrame) -> DataFrame:
        """Filter to valid records and cast their string fields. Other columns pass through."""
        return (
            self._prepared(records)
            .filter(self._is_valid)
            .select(*self._values, *self._others(records))
        )

    def checked(self, records: DataFrame) -> DataFrame:
        """Validate and cast all records, adding the first failed check as `reason`.

        `reason` is null for valid records. The typed columns are only meaningful for those records.
        """
        validated = self._prepared(records).withColumn("reason", self._reason)
        return validated.select(*self._values, *self._others(records), "reason")

    def checked_lines(self, lines: DataFrame) -> DataFrame:
        """Split numbered lines and apply `checked`. Extra fields are ignored; only rejected lines keep their text."""
        split_lines = lines.withColumn(
            "pieces", _evaluate_once(F.split("line", ",", len(self.fields) + 1))
        )
        fields = (
            F.get("pieces", index).alias(name) for index, name in enumerate(self.fields)
        )
        validated = self.checked(split_lines.select(*lines.columns, *fields))
        return validated.withColumn(
            "line", F.when(F.col("reason").isNotNull(), F.col("line"))
        )

    def _others(self, records: DataFrame) -> list[str]:
        return [name for name in records.columns if name not in self.fields]

    def _prepared(self, records: DataFrame) -> DataFrame:
        trimmed = records.withColumns({name: F.trim(name) for name in self.fields})
        return trimmed.withColumn("day", _evaluate_once(self.day()))

    @cached_property
    def _conditions(self) -> dict[str, Column]:
        return {"bad_date": F.col("day").isNotNull(), **self.checks()}

    @cached_property
    def _is_valid(self) -> Column:
        return reduce(and_, self._conditions.values(), _all_non_empty(self.free_text))

    @cached_property
    def _reason(self) -> Column:
        checks = {"missing_field": _all_non_empty(self.fields), **self._conditions}
        failures = (
            F.when(~condition.eqNullSafe(True), reason)
            for reason, condition in checks.items()
        )
        return _evaluate_once(F.coalesce(*failures))

    @cached_property
    def _values(self) -> list[Column]:
        return self.values()


INTERVAL_RECORD = RecordLayout(
    fields=("meter_id", "usage_date", "start_time", "end_time", "kwh", "read_flag"),
    free_text=("meter_id", "read_flag"),
    day=lambda: text.to_reading_date("usage_date"),
    checks=lambda: {
        "bad_time": text.is_quarter_hour("start_time") & text.is_end_time("end_time"),
        "bad_kwh": text.is_plain_number("kwh", decimals=6),
    },
    values=lambda: [
        F.col("meter_id"),
        F.col("day").alias("usage_date"),
        text.to_minute("start_time").alias("start_minute"),
        text.to_end_minute("end_time").alias("end_minute"),
        F.col("kwh").try_cast("decimal(18,6)").alias("kwh"),
        F.col("read_flag"),
    ],
)

SUMMARY_RECORD = RecordLayout(
    fields=(
        "meter_id",
        "period_date",
        "date_key",
        "usage_kwh",
        "avg_temp",
        "account_id",
    ),
    free_text=("meter_id",),
    day=lambda: text.to_report_date("period_date"),
    checks=lambda: {
        "bad_step": text.is_whole_number("date_key", digits=9),
        "bad_usage": text.is_plain_number("usage_kwh", decimals=3),
        "bad_temperature": (
            text.is_plain_number("avg_temp", decimals=3)
            & F.col("avg_temp").try_cast("decimal(7,3)").isNotNull()
        ),
        "bad_account": text.is_whole_number("account_id", digits=18),
    },
    values=lambda: [
        F.col("meter_id"),
        F.col("day").alias("period_date"),
        F.col("date_key").try_cast("int").alias("date_key"),
        F.col("usage_kwh").try_cast("decimal(18,3)").alias("usage_kwh"),
        temperature_or_null(F.col("avg_temp").try_cast("decimal(7,3)")).alias(
            "avg_temp"
        ),
        F.col("account_id").try_cast("bigint").alias("account_id"),
    ],
)


def accepted(checked_lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed records, with their file_name and line_no."""
    return checked_lines.filter(F.col("reason").isNull()).drop("line", "reason")


def rejected(checked_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their original text and rejection reason."""
    return checked_lines.filter(F.col("reason").isNotNull()).select(
        *LINE_ORDER, "line", "reason"
    )


def valid_records(
    raw: DataFrame, days: Days = None, dayparts: Dayparts = None
) -> DataFrame:
    """Parse the string fields of `raw` into typed interval records, dropping invalid ones.

    Passing `days` or `dayparts` is cheaper than filtering afterwards, because a prefilter on the raw strings
    skips other records before validation.
    """
    if days is not None:
        raw = raw.filter(text.may_match_dates("usage_date", days))
    if dayparts is not None:
        raw = raw.filter(text.is_daypart_start("start_time", dayparts))
    records = INTERVAL_RECORD.valid(raw)
    return records if days is None else records.filter(is_in_dates("usage_date", days))


def count_records_per_date(raw: DataFrame) -> dict[date, int]:
    """Count `raw` interval records per date without validating them. Only one row per date is collected."""
    raw_date_counts = (
        raw.groupBy("usage_date").count().withColumn("usage_date", F.trim("usage_date"))
    )
    counts = raw_date_counts.groupBy(INTERVAL_RECORD.day()).sum("count")
    return {day: count for day, count in counts.collect() if day}
