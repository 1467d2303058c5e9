"""Tables maintained by the jobs, stored as plain Parquet directories that any Spark application can read."""

import hashlib
import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterloom.functions.clock import DAYPARTS, is_in_dates
from meterloom.operators.joins import broadcast_if_small
from meterloom.operators.parcels import (
    TableTransform,
    argsort_by_key,
    latest_per_key,
    serialize_groups,
    regroup,
)
from meterloom.operators.records import LINE_ORDER
from meterloom.sources import folders
from meterloom.sources.catalog import LINES_SCHEMA, SCHEMAS
from meterloom.workspace import written

READINGS_SCHEMA = "meter_id string, usage_date date, start_minute int, end_minute int, kwh decimal(18,6), read_flag string"
DAILY_USAGE_SCHEMA = (
    "meter_id string, usage_date date, usage_kwh decimal(18,3), reading_count int"
)
WEEKDAY_AVERAGES_SCHEMA = (
    "meter_id string, account_id bigint, as_of_date date, day_name string, days_found int, "
    "average_kwh decimal(18,3)"
)
HOURLY_ARCHIVE_SCHEMA = (
    "meter_id string, usage_date date, start_minute int, kwh decimal(24,6), max_kwh decimal(18,6), "
    "reading_count int, estimated_count int, quarters array<struct<kwh: decimal(18,6), estimated: boolean>>"
)
HOURLY_LOAD_SCHEMA = (
    "account_id bigint, usage_date date, hour_of_day int, metered_meters bigint, profiled_meters bigint, "
    "metered_kwh decimal(24,6), profiled_kwh double"
)

# Each task sorts its entire output, using about 200 bytes for a row that takes only two or three on disk.
_ROWS_PER_FILE = 2_000_000
_BYTES_PER_FILE = 5 * 2**20

_HOURS_PER_DAY = 24
_CORES_PER_READINGS_BUCKET = 4

# Each write's directory moves through these subdirectories of the table, which Spark readers ignore.
_WRITING = "_writing"
_STAGED = "_staged"
_REPLACED = "_replaced"


@dataclass(frozen=True)
class Table:
    """A Parquet directory with a fixed schema, created on first write."""

    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return _column_names(self.schema)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return folders.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return the current rows. Call again after a write. Fails if the table does not exist."""
        return self._scan(self.schema).select(self.columns)

    def _scan(
        self, schema: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        reader = self.spark.read.schema(schema)
        if partitions is None:
            return reader.parquet(self.path)
        paths = [
            f"{self.path}/{name}"
            for name in folders.filter_existing_paths(self.spark, self.path, partitions)
        ]
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )


@dataclass(frozen=True)
class RejectsTable(Table):
    """An append-only table of lines that failed to load, with the rejection reason."""

    schema: str = f"{LINES_SCHEMA}, reason string"

    def add(self, rejects: DataFrame) -> None:
        """Append only the rejects that are not already stored, so that reloading is idempotent."""
        if self.exists():
            if rejects.isEmpty():
                return
            rejects = rejects.join(self.read(), [*LINE_ORDER, "line"], "left_anti")
        rejects.select(self.columns).hint("rebalance").write.mode("append").parquet(
            self.path
        )


@dataclass(frozen=True)
class PartitionOverwriteTable(Table):
    """A table that is updated by overwriting whole partitions. Assumes a single writer.

    New partitions are written to a staging directory and then moved into place. Spark's dynamic partition overwrite
    does the same, but deletes the old partitions first and loses them if interrupted at that point. This class deletes
    nothing: old partitions are moved to `_replaced`, which is never read and can be expired by a retention policy.
    """

    def recover(self) -> None:
        """Finish committing any staged write whose partitions have not all been moved into place."""
        for write_id in folders.names(self.spark, f"{self.path}/{_STAGED}", ""):
            staging_dir = f"{self.path}/{_STAGED}/{write_id}"
            partitions = folders.list_visible_paths(
                self.spark, f"{staging_dir}/new", depth=int(write_id.partition("-")[0])
            )
            folders.move(
                self.spark,
                folders.filter_existing_paths(self.spark, self.path, partitions),
                self.path,
                f"{staging_dir}/old",
            )
            folders.move(self.spark, partitions, f"{staging_dir}/new", self.path)
            folders.move(
                self.spark,
                [write_id],
                f"{self.path}/{_STAGED}",
                f"{self.path}/{_REPLACED}",
            )

    def superseded_folders(self) -> list[str]:
        """Return the directories holding replaced files and failed writes. They are safe to delete between writes."""
        return [
            f"{self.path}/{name}"
            for name in folders.filter_existing_paths(
                self.spark, self.path, [_REPLACED, _WRITING]
            )
        ]

    def _require_settled(self) -> None:
        if folders.names(self.spark, f"{self.path}/{_STAGED}", ""):
            raise RuntimeError(
                f"A write to {self.path} is running or was stopped. Wait for it, or run it again."
            )

    def _scan(
        self, schema: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        self._require_settled()
        df = super()._scan(schema, partitions)
        self._require_settled()
        return df

    def _replace(self, write_fn: Callable[[str], None], depth: int) -> None:
        """Overwrite the partitions that `write_fn` creates `depth` levels below the directory passed to it."""
        write_id = f"{depth}-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{_WRITING}/{write_id}/new")
        folders.move(
            self.spark, [write_id], f"{self.path}/{_WRITING}", f"{self.path}/{_STAGED}"
        )
        self.recover()


@dataclass(frozen=True)
class FullOverwriteTable(PartitionOverwriteTable):
    """A table that is fully overwritten on every write. Its data files are in the `rows` subdirectory."""

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        return self._scan(self.schema, ["rows"])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self.recover()
        self._replace(
            lambda output_dir: rows.to(StructType.fromDDL(self.schema)).write.parquet(
                f"{output_dir}/rows"
            ),
            1,
        )


@dataclass(frozen=True)
class KeyedTable(PartitionOverwriteTable):
    """A table with a unique key starting with date and meter, partitioned like `usage_date=2012-03-01/bucket=5of16`.

    Meters are bucketed by a hash of their ID, so an upsert rewrites only the affected buckets of each date, and a
    lookup reads only the matching ones. Each bucket is a single file unless it exceeds the target size. Files are
    sorted by key and follow Spark's naming for bucketed tables. A single-bucket table is partitioned by date only.

    A new table gets `new_buckets` buckets; an existing one keeps the count in its partition names. Besides the schema's
    columns, files store the `version` columns, given as DDL, and each row's `outcome` from its bucket's last upsert.
    """

    key: tuple[str, ...]
    new_buckets: int = 1
    version: str | None = None

    def __post_init__(self):
        if self.new_buckets < 1:
            raise ValueError(
                f"A table needs at least one bucket, not {self.new_buckets}."
            )

    @property
    def date_column(self) -> str:
        return self.key[0]

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return sorted(
            date.fromisoformat(name.partition("=")[2]) for name in self._date_folders()
        )

    def bucket_count(self) -> int:
        """Return the number of buckets per date."""
        if not (date_dir := self._any_date_folder()):
            return self.new_buckets
        bucket_dir = folders.find_any_name(
            self.spark, f"{self.path}/{date_dir}", "bucket="
        )
        return int(bucket_dir.partition("of")[2]) if bucket_dir else 1

    def read_with_versions(self) -> DataFrame:
        """Read the table with its version columns, which are null for rows not written by `merge_versions`."""
        return self._scan(self._versioned).select(_column_names(self._versioned))

    def read_meters(self, meters: Collection[str]) -> DataFrame:
        """Read the rows for a small set of meters, scanning only their buckets."""
        df = self._scan(f"{self.schema}, bucket string")
        buckets = self.bucket_count()
        if buckets > 1:
            df = df.filter(
                F.col("bucket").isin(
                    [_bucket_name(F.lit(meter_id), buckets) for meter_id in meters]
                )
            )
        return df.filter(F.col(self.key[1]).isin(list(meters))).select(self.columns)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the (date, bucket) partitions matching `rows`, with versions. Empty if the table does not exist."""
        return self._scan(self._versioned, self._folders_of(rows)).select(
            _column_names(self._versioned)
        )

    def read_for_join(self, rows: DataFrame) -> DataFrame:
        """Read the (date, bucket) partitions matching `rows` as a bucketed table.

        Spark can then join on the meter, or group by keys that include it, without shuffling this table. Bucketing
        metadata comes only from the catalog, so this registers an external table named after a hash of the path.
        """
        buckets = self.bucket_count()
        if buckets == 1:
            return self.read().filter(self.on_dates_of(rows))
        self._require_settled()
        location = folders.qualified_path(self.spark, self.path)
        table_name = (
            f"meterloom_{hashlib.sha256(location.encode()).hexdigest()[:16]}_{buckets}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}, bucket string) USING parquet LOCATION '{escaped_location}' "
            f"PARTITIONED BY ({self.date_column}, bucket) CLUSTERED BY ({self.key[1]}) INTO {buckets} BUCKETS"
        )
        self.spark.sql(f"MSCK REPAIR TABLE {table_name} SYNC PARTITIONS")
        return (
            self.spark.table(table_name)
            .filter(self._lies_in(self._folders_of(rows), buckets))
            .select(self.columns)
        )

    def read_with_outcomes(self, outcomes: DataFrame) -> DataFrame:
        """Read the table with each row's outcome from the last upsert: 'kept', 'replaced' or 'added'."""
        is_affected = self._lies_in(self._folders_of(outcomes), self.bucket_count())
        outcome = F.when(
            F.col("outcome") != "kept", F.when(is_affected, F.col("outcome"))
        )
        df = self._scan(f"{self.schema}, outcome string, bucket string")
        return df.select(
            *self.columns, F.coalesce(outcome, F.lit("kept")).alias("outcome")
        )

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert whole rows, one per key. No data is lost if the write is interrupted.

        Returns each input row's key and `outcome` ('replaced' or 'added'). The result is valid until the next write.
        """
        affected_partitions = self._merge(rows.to(StructType.fromDDL(self.schema)), [])
        rewritten_df = self._scan(f"{self.schema}, outcome string", affected_partitions)
        return rewritten_df.filter(F.col("outcome") != "kept").select(
            *self.key, "outcome"
        )

    def fill(
        self, versions: DataFrame, order: str, per_date: Mapping[date, int]
    ) -> None:
        """Bulk-load an empty table, keeping the row with the highest `order` per key. Safe to interrupt.

        Deduplication shares the shuffle that partitions the output, so the input is not materialized first. `per_date`
        gives estimated input row counts, which affect task sizing but not the stored data.
        """
        self.recover()
        if self._any_date_folder():
            raise ValueError(f"{self.path} has rows already. Upsert into it instead.")
        key = self.key
        buckets = self.new_buckets
        schema = StructType.fromDDL(self.schema)
        bucket_suffixes = (
            [f"/bucket={bucket_id}of{buckets}" for bucket_id in range(buckets)]
            if buckets > 1
            else [""]
        )
        file_counts = {
            f"{self.date_column}={day}{suffix}": count / buckets / _ROWS_PER_FILE
            for day, count in per_date.items()
            for suffix in bucket_suffixes
        }

        def deduplicate(rows: pa.Table) -> pa.Table:
            return latest_per_key(rows, key, [order])

        typed_df = versions.to(StructType([*schema, versions.schema[order]]))
        partitioned_df = self._dealt(
            typed_df,
            file_counts,
            buckets,
            lambda table: deduplicate(table).drop_columns(order),
            schema,
            deduplicate,
        )
        self._replace(
            lambda output_dir: self._write(
                partitioned_df.withColumn("outcome", F.lit("added")),
                buckets,
                output_dir,
            ),
            1,
        )

    def merge_versions(self, rows: DataFrame) -> None:
        """Upsert versioned rows, keeping the existing row if its version is higher."""
        self._merge(
            rows.to(StructType.fromDDL(self._versioned)), _column_names(self.version)
        )

    def remove_meters(self, meters: DataFrame) -> None:
        """Delete these meters' rows by rewriting the affected partitions. All-or-nothing if interrupted.

        As with every write, the old files are moved to the `superseded_folders`.
        """
        self.recover()
        meter_col = self.key[1]
        buckets = self.bucket_count()
        meters, partition_cols = broadcast_if_small(
            meters.select(meter_col).distinct()
        ), self._levels(buckets)
        affected_partitions = self._folders_of(
            self.read().join(meters, meter_col, "left_semi")
        )

        def write_remaining_rows(output_dir: str) -> None:
            existing_df = self._scan(self._versioned, affected_partitions).select(
                _column_names(self._versioned)
            )
            remaining_df = existing_df.join(meters, meter_col, "left_anti")
            self._write(
                self._dealt(
                    remaining_df,
                    self._files(dict.fromkeys(affected_partitions, 0)),
                    buckets,
                ),
                buckets,
                output_dir,
            )
            # A partition with no remaining rows must still be overwritten, so create an empty directory for it.
            folders.create_missing_subfolders(
                self.spark, output_dir, affected_partitions
            )

        if affected_partitions:
            self._replace(write_remaining_rows, len(partition_cols))
        sizes = folders.sizes(self.spark, self.path, self._date_folders())
        self._retire([name for name, size in sizes.items() if not size])

    def rebucket(self, buckets: int) -> None:
        """Rewrite the whole table with a new bucket count, for example after the meter fleet has grown."""
        if buckets < 1:
            raise ValueError(f"A table needs at least one bucket, not {buckets}.")
        self.recover()
        self._replace_dates(self.read_with_versions(), buckets)

    def retire_before(self, cutoff: date) -> None:
        """Remove the date partitions before `cutoff` from the table, one at a time."""
        self.recover()
        self._retire(
            [
                name
                for name in self._date_folders()
                if name < f"{self.date_column}={cutoff}"
            ]
        )

    def on_dates_of(self, rows: DataFrame) -> Column:
        """Return a filter for the dates in `rows`. Distinct dates are few enough to collect to the driver."""
        days = rows.select(self.date_column).distinct().collect()
        return is_in_dates(self.date_column, [day for (day,) in days])

    @property
    def _versioned(self) -> str:
        return f"{self.schema}, {self.version}" if self.version else self.schema

    def _retire(self, partitions: list[str]) -> None:
        folders.move(
            self.spark,
            partitions,
            self.path,
            f"{self.path}/{_REPLACED}/{uuid.uuid4().hex}/old",
        )

    def _date_folders(self) -> list[str]:
        return folders.names(self.spark, self.path, f"{self.date_column}=")

    def _any_date_folder(self) -> str | None:
        return folders.find_any_name(self.spark, self.path, f"{self.date_column}=")

    def _levels(self, buckets: int) -> list[str]:
        return [self.date_column, "bucket"] if buckets > 1 else [self.date_column]

    def _with_bucket(self, rows: DataFrame, buckets: int) -> DataFrame:
        return (
            rows.withColumn("bucket", _bucket_name(F.col(self.key[1]), buckets))
            if buckets > 1
            else rows
        )

    def _folder_sql(self, buckets: int) -> str:
        return " || '/' || ".join(
            f"'{column}=' || {column}" for column in self._levels(buckets)
        )

    def _folders_of(
        self, rows: DataFrame, buckets: int | None = None
    ) -> dict[str, int]:
        """Count `rows` by partition path. The result is bounded by the number of partitions a write would create."""
        buckets = buckets or self.bucket_count()
        counts_df = (
            self._with_bucket(rows, buckets).groupBy(self._levels(buckets)).count()
        )
        return dict(counts_df.selectExpr(self._folder_sql(buckets), "count").collect())

    def _lies_in(self, partitions: Collection[str], buckets: int) -> Column:
        return F.expr(
            f"{self._folder_sql(buckets)} IN ({', '.join(map(repr, partitions))})"
            if partitions
            else "false"
        )

    def _merge(self, rows: DataFrame, version: Sequence[str]) -> Collection[str] | None:
        """Upsert `rows` unless the stored `version` is higher. Return the rewritten partitions, or None for all."""
        self.recover()
        rows = written(rows, "upsert")
        buckets = self.bucket_count()
        if not self._any_date_folder():
            self._replace_dates(rows, buckets, outcome=F.lit("added"))
            return None
        affected_partitions = self._folders_of(rows)
        key = self.key
        existing_df = self._scan(self._versioned, affected_partitions).select(
            *_column_names(self._versioned), F.lit(False).alias("is_new")
        )
        combined_df = existing_df.unionByName(
            rows.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        if affected_partitions:
            # The shuffle that partitions the output also co-locates each key's old and new rows, so no join is needed.
            output_schema = StructType.fromDDL(f"{self._versioned}, outcome string")
            merged_df = self._dealt(
                combined_df,
                self._files(affected_partitions),
                buckets,
                lambda table: _select_latest_versions(table, key, version),
                output_schema,
            )
            self._replace(
                lambda output_dir: self._write(merged_df, buckets, output_dir),
                len(self._levels(buckets)),
            )
        return affected_partitions

    def _files(self, new_row_counts: Mapping[str, int]) -> dict[str, float]:
        """Estimate each partition's file count from its current size and its number of new rows."""
        sizes = folders.sizes(self.spark, self.path, new_row_counts)
        return {
            name: count / _ROWS_PER_FILE + sizes.get(name, 0) / _BYTES_PER_FILE
            for name, count in new_row_counts.items()
        }

    def _dealt(
        self,
        rows: DataFrame,
        file_counts: Mapping[str, float],
        buckets: int,
        post_shuffle: TableTransform | None = None,
        schema: StructType | None = None,
        pre_shuffle: TableTransform | None = None,
    ) -> DataFrame:
        """Repartition `rows` to at most one file's worth of data per task, applying the optional transforms."""
        partition_cols = self._levels(buckets)
        task_ranges = _places(file_counts, self.spark.sparkContext.defaultParallelism)
        plan_schema = pa.schema(
            {
                **dict.fromkeys(partition_cols, pa.string()),
                "_task": pa.int64(),
                "_lanes": pa.int64(),
            }
        )
        plan_rows = (
            [*(part.partition("=")[2] for part in name.split("/")), *task_range]
            for name, task_range in task_ranges.items()
        )
        plan_df = self.spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(plan_schema.names, row)) for row in plan_rows], plan_schema
            )
        )
        plan_df = plan_df.withColumn(
            self.date_column, F.col(self.date_column).cast("date")
        )
        assigned_df = self._with_bucket(rows, buckets).join(
            F.broadcast(plan_df), partition_cols, "left"
        )
        task_id = F.coalesce(
            F.col("_task") + F.pmod(F.xxhash64(self.key[1]), F.col("_lanes")), F.lit(0)
        )
        serialized_df = serialize_groups(
            assigned_df.select(*rows.columns, task_id.alias("_group")),
            F.col("_group"),
            pre_shuffle,
        )
        num_tasks = max(map(sum, task_ranges.values()), default=1)
        return self._with_bucket(
            regroup(serialized_df, schema or rows.schema, post_shuffle, num_tasks),
            buckets,
        )

    def _replace_dates(
        self, rows: DataFrame, buckets: int, **constant_cols: Column
    ) -> None:
        file_counts = {
            name: count / _ROWS_PER_FILE
            for name, count in self._folders_of(rows, buckets).items()
        }
        partitioned_df = self._dealt(rows, file_counts, buckets).withColumns(
            constant_cols
        )
        self._replace(
            lambda output_dir: self._write(partitioned_df, buckets, output_dir), 1
        )

    def _write(self, partitioned_df: DataFrame, buckets: int, output_dir: str) -> None:
        if buckets == 1:
            partitioned_df.sortWithinPartitions(*self.key).write.partitionBy(
                self.date_column
            ).parquet(output_dir)
            return
        # Bucketed writes require a catalog table. It is external, so dropping it leaves the files in place.
        table_name = f"meterloom_write_{uuid.uuid4().hex}"
        writer = (
            partitioned_df.write.partitionBy(self._levels(buckets))
            .bucketBy(buckets, self.key[1])
            .sortBy(*self.key[1:])
        )
        writer.saveAsTable(
            table_name, "parquet", path=folders.qualified_path(self.spark, output_dir)
        )
        self.spark.sql(f"DROP TABLE {table_name}")


def _places(
    file_counts: Mapping[str, float], num_cores: int
) -> dict[str, tuple[int, int]]:
    """Map each partition to (first task ID, task count), bin-packing small ones while keeping all cores busy."""
    task_ranges = {}
    task_id = 0
    load = 0.0
    load_per_core = sum(file_counts.values()) / num_cores
    for name in sorted(filter(None, file_counts)):
        if load and (load >= load_per_core or load + file_counts[name] > 1):
            task_id, load = task_id + 1, 0.0
        num_tasks = max(math.ceil(file_counts[name]), 1)
        task_ranges[name] = task_id, num_tasks
        task_id = task_id + num_tasks - 1
        load = load + file_counts[name] / num_tasks
    return task_ranges


def _select_latest_versions(
    table: pa.Table, key: Sequence[str], version: Sequence[str]
) -> pa.Table:
    """Return the highest-version row per key with its `outcome`, preferring the `is_new` row on ties."""
    sort_indices, is_last_in_group = argsort_by_key(table, key, [*version, "is_new"])
    latest = table.take(sort_indices[is_last_in_group])
    is_only_version = np.append(True, is_last_in_group[:-1])[is_last_in_group]
    outcome = pa.array(["kept", "replaced", "added"]).take(
        latest["is_new"].to_numpy() * (1 + is_only_version)
    )
    return latest.drop_columns("is_new").append_column("outcome", outcome)


def _column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def _bucket_name(meter_id: Column, buckets: int) -> Column:
    """Return a meter's bucket name. The bucket ID matches the one Spark assigns in a bucketed table."""
    return F.concat(
        F.pmod(F.hash(meter_id), F.lit(buckets)).cast("string"), F.lit(f"of{buckets}")
    )


def default_bucket_count(spark: SparkSession, rows_per_meter_day: int) -> int:
    """Return a bucket count proportional to cores and row volume, assuming the cluster is sized for the fleet."""
    num_cores = spark.sparkContext.defaultParallelism
    return math.ceil(
        num_cores / _CORES_PER_READINGS_BUCKET * rows_per_meter_day / DAYPARTS
    )


def open_hourly_archive(spark: SparkSession, path: str) -> KeyedTable:
    """Open the archive table for old readings, which can be on cheaper storage than the `Store`."""
    key = "usage_date", "meter_id", "start_minute"
    return KeyedTable(
        spark,
        path,
        HOURLY_ARCHIVE_SCHEMA,
        key,
        default_bucket_count(spark, _HOURS_PER_DAY),
    )


class Store:
    """All maintained tables under one root directory. New tables get `buckets` buckets per date.

    About one bucket per 50,000 meters gives a good file size for the readings table.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root

        def open_table(
            name: str,
            schema: str,
            rows_per_meter_day: int,
            *key: str,
            version: str | None = None,
        ) -> KeyedTable:
            num_buckets = (
                default_bucket_count(spark, rows_per_meter_day)
                if buckets is None
                else buckets
            )
            return KeyedTable(
                spark, f"{root}/{name}", schema, key, num_buckets, version
            )

        reading_key = "usage_date", "meter_id", "start_minute"
        self.readings = open_table(
            "readings",
            READINGS_SCHEMA,
            DAYPARTS,
            *reading_key,
            version="file_name string, line_no bigint",
        )
        self.quarantine = open_table(
            "quarantine", f"{READINGS_SCHEMA}, verdict string", 1, *reading_key
        )
        self.daily_usage = open_table(
            "daily_usage", DAILY_USAGE_SCHEMA, 1, "usage_date", "meter_id"
        )
        self.daily_summary = open_table(
            "daily_summary", SCHEMAS["daily_summary"], 1, "period_date", "meter_id"
        )
        self.weekday_averages = open_table(
            "weekday_averages", WEEKDAY_AVERAGES_SCHEMA, 1, "as_of_date", "meter_id"
        )
        self.hourly_load = open_table(
            "hourly_load",
            HOURLY_LOAD_SCHEMA,
            _HOURS_PER_DAY,
            "usage_date",
            "account_id",
            "hour_of_day",
        )
        self.interval_rejects = RejectsTable(spark, f"{root}/interval_rejects")
        self.summary_rejects = RejectsTable(spark, f"{root}/summary_rejects")
