"""Deduplicate records into current readings and compute daily totals. The latest version is kept regardless of flag."""

from collections.abc import Callable
from dataclasses import dataclass, fields

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import DAYPART_MINUTES, DAYPARTS, daypart
from meterloom.functions.numbers import coalesce_zero, round_amount, total
from meterloom.operators.joins import broadcast_if_small
from meterloom.operators.ordering import latest_rows
from meterloom.operators.parcels import latest_per_key, serialize_groups, regroup
from meterloom.operators.records import LINE_ORDER, accepted

METER_DAY = ["meter_id", "usage_date"]
INTERVAL_KEY = ["usage_date", "start_minute"]
READING_KEY = ["meter_id", *INTERVAL_KEY]

# Read flags for actual and estimated readings, plus a catch-all code for any other flag.
ACTUAL, ESTIMATED, OTHER = FLAG_CLASSES = ("A", "E", "O")
FLAG_COUNTS = ("actual_count", "estimated_count", "other_count")

_BLOCK_DAYPARTS = 8
_PIVOT_CHUNK_DAYPARTS = 16


@dataclass(frozen=True)
class LineCounts:
    """Counts of lines read, accepted and rejected, plus flag counts for accepted lines before deduplication."""

    lines_read: int
    accepted: int
    rejected: int
    actual_count: int
    estimated_count: int
    other_count: int


LINE_COUNTS = tuple(field.name for field in fields(LineCounts))


def flag_class(flag: Column) -> Column:
    """Map a read flag to its index in `FLAG_CLASSES`. Matching is case-sensitive."""
    return (
        F.when(flag == ACTUAL, 0).when(flag == ESTIMATED, 1).when(flag.isNotNull(), 2)
    )


def flag_counts(flag_index: Column) -> list[Column]:
    """Return aggregate expressions that count the rows in each flag class."""
    return [
        F.count_if(flag_index == index).alias(name)
        for index, name in enumerate(FLAG_COUNTS)
    ]


def current_readings(records: DataFrame) -> DataFrame:
    """Return the full record with the highest load_seq for each meter and interval.

    Each date's meters are hashed into one bucket per core. Records are also deduplicated map-side before the shuffle.
    """

    def deduplicate(table: pa.Table) -> pa.Table:
        return latest_per_key(
            table, ["usage_date", "meter_id", "start_minute"], ["load_seq"]
        )

    num_buckets = records.sparkSession.sparkContext.defaultParallelism
    group_id = F.unix_date("usage_date").cast("long") * num_buckets + F.pmod(
        F.xxhash64("meter_id"), F.lit(num_buckets)
    )
    return regroup(
        serialize_groups(records, coalesce_zero(group_id), deduplicate),
        records.schema,
        deduplicate,
    )


def file_readings(checked_lines: DataFrame) -> DataFrame:
    """Return the last valid line for each meter and interval, ordered by file name and line number."""
    return latest_rows(accepted(checked_lines), READING_KEY, LINE_ORDER)


def aggregate_per_interval(
    records: DataFrame,
    by_meter: bool = False,
    tasks: int | None = None,
    **measures: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate records to one row per meter and interval, shuffling far fewer rows than a plain groupBy.

    Meters send adjacent intervals together, so each two-hour block is aggregated into arrays in a single row and
    exploded after the shuffle. Each measure takes a predicate selecting one interval's records and returns an
    aggregate expression. The first measure must be null only for intervals with no records.

    `by_meter` also repartitions by meter before exploding, so downstream windows and list aggregations per meter
    or meter-day need no extra shuffle. Set `tasks` for large inputs: Spark would otherwise size the partitions
    from the block rows, which use far less memory than the exploded rows.
    """
    slot_filters = [F.col("slot") == slot for slot in range(_BLOCK_DAYPARTS)]
    block_start = F.col("start_minute") - F.col("slot") * DAYPART_MINUTES
    blocks = (
        records.withColumn("slot", daypart() % _BLOCK_DAYPARTS)
        .groupBy(*METER_DAY, block_start.alias("block_start"))
        .agg(
            *(
                F.array(*map(measure, slot_filters)).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    if by_meter:
        blocks = (
            blocks.repartition(tasks, "meter_id")
            if tasks
            else blocks.repartition("meter_id")
        )
    first_col, *other_cols = measures
    slots = blocks.select(
        *METER_DAY,
        "block_start",
        *other_cols,
        F.posexplode(first_col).alias("slot", "value"),
    )
    return slots.filter(F.col("value").isNotNull()).select(
        *METER_DAY,
        (F.col("block_start") + F.col("slot") * DAYPART_MINUTES).alias("start_minute"),
        F.col("value").alias(first_col),
        *(F.col(name)[F.col("slot")].alias(name) for name in other_cols),
    )


def current_usage(
    records: DataFrame, by_meter: bool = False, tasks: int | None = None
) -> DataFrame:
    """Return current readings for usage calculations, dropping the end time and mapping nonstandard flags to 'O'.

    Without free-text columns, Spark can deduplicate by hash aggregation and avoid the sorts in `current_readings`.
    """
    readings = aggregate_per_interval(
        records.withColumn("flag_place", flag_class(F.col("read_flag"))),
        by_meter,
        tasks,
        kwh=lambda in_slot: F.max_by("kwh", F.when(in_slot, F.col("load_seq"))),
        read_flag=lambda in_slot: F.max_by(
            "flag_place", F.when(in_slot, F.col("load_seq"))
        ),
    )
    return readings.withColumn(
        "read_flag", F.lit(list(FLAG_CLASSES))[F.col("read_flag")]
    )


def daily_totals(readings: DataFrame) -> DataFrame:
    """Compute the unrounded usage and reading count for each meter-day that has readings."""
    return readings.groupBy(*METER_DAY).agg(
        total("kwh").alias("usage_kwh"), F.count("*").cast("int").alias("reading_count")
    )


def rounded_daily_totals(readings: DataFrame) -> DataFrame:
    """Compute daily totals, rounded for storage and reporting."""
    return daily_totals(readings).withColumn("usage_kwh", round_amount("usage_kwh"))


def complete_days(daily: DataFrame) -> DataFrame:
    """Filter to meter-days with no missing intervals."""
    return daily.filter(F.col("reading_count") == DAYPARTS).drop("reading_count")


def day_arrays(readings: DataFrame, **values: Column) -> DataFrame:
    """Pivot to one row per meter-day, with each numeric value as an array indexed by daypart, null where missing.

    Pivots a few hours at a time and concatenates the chunks. This stays within whole-stage codegen, unlike running
    96 aggregates at once or collecting and sorting individual readings.
    """
    slot_filters = [F.col("slot") == slot for slot in range(_PIVOT_CHUNK_DAYPARTS)]
    chunks = (
        readings.withColumns({**values, "slot": daypart() % _PIVOT_CHUNK_DAYPARTS})
        .groupBy(*METER_DAY, (daypart() - F.col("slot")).alias("piece"))
        .agg(
            *(
                F.array(
                    *(F.max(F.when(cond, F.col(name))) for cond in slot_filters)
                ).alias(name)
                for name in values
            )
        )
    )
    nulls = F.array_repeat(F.lit(None), _PIVOT_CHUNK_DAYPARTS)

    def concat_chunks(name: str) -> Column:
        chunk_map = F.map_from_entries(F.collect_list(F.struct("piece", name)))
        return F.concat(
            *(
                F.coalesce(chunk_map[start], nulls)
                for start in range(0, DAYPARTS, _PIVOT_CHUNK_DAYPARTS)
            )
        )

    return chunks.groupBy(*METER_DAY).agg(
        *(concat_chunks(name).alias(name) for name in values)
    )


def day_curves(readings: DataFrame) -> DataFrame:
    """Build each meter-day's load `curve`: 96 kWh values in time order, null where missing."""
    return day_arrays(readings, curve=F.col("kwh").cast("double"))


def complete_curves(readings: DataFrame) -> DataFrame:
    """Return the load curves of meter-days with no missing intervals."""
    return day_curves(readings).filter(F.forall("curve", F.isnotnull))


def daypart_matrix(readings: DataFrame) -> DataFrame:
    """Build one wide row per meter-day with 96 values and 96 flag codes in time order (null and '-' where missing)."""
    daily = day_arrays(
        readings,
        kwh_by_daypart=F.col("kwh").cast("double"),
        flags=flag_class(F.col("read_flag")),
    )
    flag_indices = F.array_join(F.col("flags").cast("array<string>"), "", "-")
    return daily.withColumn(
        "flags", F.translate(flag_indices, "012", "".join(FLAG_CLASSES))
    )


def line_count_columns() -> list[Column]:
    """Return the aggregate expressions that compute `LineCounts` from validated lines."""
    is_accepted = F.col("reason").isNull()
    return [
        F.count("*").alias("lines_read"),
        F.count_if(is_accepted).alias("accepted"),
        F.count("reason").alias("rejected"),
        *flag_counts(F.when(is_accepted, flag_class(F.col("read_flag")))),
    ]


def line_counts(checked_lines: DataFrame, *by: str) -> DataFrame:
    """Compute the `LineCounts` metrics, optionally grouped by the `by` columns."""
    return checked_lines.groupBy(*by).agg(*line_count_columns())


def file_load_counts(checked_lines: DataFrame) -> DataFrame:
    """Compute line counts per file, plus `stored_count`, the number of valid lines left after deduplication."""
    stored_counts = (
        file_readings(checked_lines)
        .groupBy("file_name")
        .agg(F.count("*").alias("stored_count"))
    )
    counts = line_counts(checked_lines, "file_name").join(
        stored_counts, "file_name", "left"
    )
    return counts.withColumn("stored_count", coalesce_zero("stored_count"))


def affected_daily_totals(readings: DataFrame, new_readings: DataFrame) -> DataFrame:
    """Compute totals with `new_readings` upserted, for affected meter-days only, and count each day's new readings."""
    updates = new_readings.select(*READING_KEY, F.col("kwh").alias("new_kwh"))
    existing = readings.join(
        broadcast_if_small(updates.select(METER_DAY).distinct()), METER_DAY, "left_semi"
    )
    return (
        existing.join(updates, READING_KEY, "full")
        .groupBy(*METER_DAY)
        .agg(
            round_amount(total(F.coalesce("new_kwh", "kwh"))).alias("usage_kwh"),
            F.count("*").cast("int").alias("reading_count"),
            F.count("new_kwh").cast("int").alias("file_readings"),
        )
    )
