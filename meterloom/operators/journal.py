"""Load journal: each ingested file's changes to the readings table and the resulting control totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.numbers import coalesce_zero
from meterloom.operators.joins import lookup_join, prefilter_by_spans
from meterloom.operators.ordering import latest_rows, running_totals
from meterloom.operators.readings import FLAG_COUNTS, READING_KEY, line_count_columns
from meterloom.operators.records import LINE_ORDER, accepted

_COUNT_COLUMNS = ("lines_read", "rejected", *FLAG_COUNTS, "added_count")
_KWH_TYPE = "decimal(38,6)"

JOURNAL_SCHEMA = (
    f"file_name string, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, change_kwh {_KWH_TYPE}, "
    f"table_readings bigint, table_kwh {_KWH_TYPE}, last_line_no bigint, entry_no bigint"
)


def file_deltas(validated_lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute each file's inserted reading count and net kWh change when upserted into `existing`.

    `existing` includes the file_name and line_no of each streamed reading; lines at or before that position are
    ignored. Within a file, later lines overwrite earlier ones for the same reading, so only the last is kept. This
    leaves one row per file and reading, even for heavily duplicated readings.
    """
    position = F.struct(*LINE_ORDER)
    spans = accepted(validated_lines).withColumns(
        dict.fromkeys(["first_date", "last_date"], F.col("usage_date"))
    )
    prior_readings = prefilter_by_spans(existing, spans).select(
        *READING_KEY, F.col("kwh").alias("stored_kwh"), position.alias("held")
    )
    latest_lines = latest_rows(
        accepted(validated_lines), [*READING_KEY, "file_name"], ["line_no"]
    )
    previous_kwh = F.coalesce(
        F.lag("kwh").over(Window.partitionBy(*READING_KEY).orderBy("file_name")),
        "stored_kwh",
    )
    return (
        latest_lines.join(prior_readings, READING_KEY, "left")
        .filter(F.col("held").isNull() | (position > F.col("held")))
        .withColumn("replaced", previous_kwh)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("replaced").isNull()).alias("added_count"),
            F.sum(F.col("kwh") - coalesce_zero("replaced")).alias("change_kwh"),
        )
    )


def control_totals(readings: DataFrame) -> DataFrame:
    """Return a single row with the table's reading count and total kWh."""
    return readings.agg(
        F.count("*").alias("table_readings"),
        coalesce_zero(F.sum("kwh")).cast(_KWH_TYPE).alias("table_kwh"),
    )


def latest_entry(journal: DataFrame) -> DataFrame:
    """Return the latest entry, which holds the table's current control totals, or no rows if the journal is empty."""
    return journal.orderBy(F.desc("entry_no")).limit(1)


def extend_journal(
    journal: DataFrame,
    validated_lines: DataFrame,
    existing: DataFrame,
    opening_totals: DataFrame,
) -> DataFrame:
    """Return the journal updated for an upsert of `validated_lines` into `existing`, applied in file name order.

    `existing` only needs the readings that the lines refer to. `opening_totals` holds the full table's control
    totals before the load. Lines from a file already in the journal are merged into its entry. They must arrive
    in order, and replayed lines are not counted twice.
    """
    file_offsets = journal.select("file_name", "last_line_no")
    new_lines = lookup_join(
        validated_lines.dropDuplicates(LINE_ORDER), file_offsets, ["file_name"], "left"
    ).filter(
        F.col("last_line_no").isNull() | (F.col("line_no") > F.col("last_line_no"))
    )
    line_counts = new_lines.groupBy("file_name").agg(
        *line_count_columns(), F.max("line_no").alias("last_line_no")
    )
    file_stats = line_counts.join(
        file_deltas(validated_lines, existing), "file_name", "full"
    )
    increments = {
        "entry_no": F.lit(1),
        "table_readings": coalesce_zero("added_count"),
        "table_kwh": coalesce_zero("change_kwh"),
    }
    initial_values = {
        **opening_totals.first().asDict(),
        "entry_no": journal.agg(coalesce_zero(F.max("entry_no"))).first()[0],
    }
    entries = running_totals(file_stats, ["file_name"], increments).withColumns(
        {
            name: F.lit(initial_values[name]) + F.col(f"running_{name}")
            for name in increments
        }
    )
    return (
        journal.unionByName(entries.select(journal.columns))
        .groupBy("file_name")
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in (*_COUNT_COLUMNS, "change_kwh")
            ),
            *(
                F.max_by(name, "entry_no").alias(name)
                for name in ("table_readings", "table_kwh")
            ),
            *(F.max(name).alias(name) for name in ("last_line_no", "entry_no")),
        )
    )
