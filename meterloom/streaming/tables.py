"""Streaming file sources and the tables that are incrementally maintained from them.

A streaming query appends its changes to Spark's file sink, which commits each micro-batch exactly once, partitioned by
batch timestamp. A separate batch job (`LiveTable.fold`) then merges those changes into the table. It stores the last
merged batch ID in a column, which the next merge uses to prune the sink's partitions. Readers see only the table.
"""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from meterloom.operators.ordering import latest_rows
from meterloom.session import apply_defaults
from meterloom.sources import folders
from meterloom.sources.catalog import SCHEMAS
from meterloom.sources.tables import (
    KeyedTable,
    FullOverwriteTable,
    default_bucket_count,
)

Transform = Callable[[DataFrame], DataFrame]

# Use RocksDB because the state is too large for Spark's default on-heap state store.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 0.2

# When batches are merged as they complete, the sink can expire entries this old to keep its metadata log small.
_SINK_RETENTION = "7d"


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the schema of the named input table."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def get_last_batch_id(table: FullOverwriteTable) -> int:
    """Recover any interrupted write, then return the last merged batch ID, or 0 if there is none."""
    table.recover()
    row = table.read().select("batch").first() if table.exists() else None
    return row.batch if row else 0


class LiveTable(ABC):
    """A table maintained from a stream of `changes`. The sink, checkpoint and merged rows are stored under `path`.

    `folded` is a small table holding the `folded_schema` columns and the last merged `batch`. Both are updated in a
    single write, so an interruption at any point neither loses a batch nor applies one twice.
    """

    def __init__(self, changes: DataFrame, path: str, folded_schema: str):
        self.spark = changes.sparkSession
        self.changes = changes
        self.path = path
        self.folded = FullOverwriteTable(
            self.spark, f"{path}/folded", f"{folded_schema}, batch bigint"
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last merge. The result is only valid until the next merge."""

    @abstractmethod
    def _store(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Apply the changes up to `batch_id` and return the new contents of `folded`, which must not be empty.

        Any other writes must be idempotent.
        """

    def follow(self, **trigger) -> Iterator[StreamingQueryProgress]:
        """Resume the stream from its checkpoint and yield each batch's progress once it has been merged.

        Accepts the arguments of `DataStreamWriter.trigger`. The stream keeps running during a merge, and batches that
        complete in the meantime are merged together in the next one. Nothing is merged while the generator is
        suspended, so the caller must not block for days: the sink expires batches after a week. Closing the iterator
        stops the stream.
        """
        self.fold()
        query = self._start(trigger, retention=_SINK_RETENTION)
        last_reported_id = -1
        terminated = False
        try:
            while not terminated:
                terminated = query.awaitTermination(_POLL_SECONDS)
                if new_progress := _get_progress_since(query, last_reported_id):
                    self.fold()
                    last_reported_id = new_progress[-1].batchId
                    yield from new_progress
        finally:
            query.stop()

    def catch_up(self) -> DataFrame:
        """Process all available data in micro-batches, then stop and return the table."""
        for _ in self.follow(availableNow=True):
            pass
        return self.read()

    def start(self, **trigger) -> StreamingQuery:
        """Start only the stream, for use when `fold` is scheduled separately. Accepts Spark's `trigger` arguments."""
        return self._start(trigger)

    def fold(self) -> None:
        """Merge all committed batches into the table. This is a write, but the stream may keep running."""
        self._fold_up_to(None)

    def _fold_up_to(self, max_batch_id: int | None) -> None:
        if not folders.exists(self.spark, self._sink):
            return
        sink_df = self.spark.read.schema(
            f"{_schema_ddl(self.changes)}, batch bigint"
        ).parquet(self._sink)
        pending_df = sink_df.filter(F.col("batch") > get_last_batch_id(self.folded))
        pending_df = (
            pending_df
            if max_batch_id is None
            else pending_df.filter(F.col("batch") <= max_batch_id)
        )
        (batch_id,) = pending_df.agg(F.max("batch")).first()
        if batch_id is not None:
            self.folded.replace(
                self._store(pending_df.drop("batch"), batch_id).withColumn(
                    "batch", F.lit(batch_id)
                )
            )

    @property
    def _sink(self) -> str:
        return f"{self.path}/changes"

    def _start(self, trigger: dict, **options: str) -> StreamingQuery:
        """Start the streaming query, defaulting the session's state store to RocksDB if none is configured."""
        if time.time() * 1000 <= get_last_batch_id(self.folded):
            raise RuntimeError(
                f"The clock is behind the last batch in {self.path}, so new batches would seem folded."
            )
        apply_defaults(self.spark, _STATE_DEFAULTS)
        # In a streaming query, current_timestamp() is the batch timestamp and does not change when a batch is replayed.
        writer = self.changes.withColumn(
            "batch", F.unix_millis(F.current_timestamp())
        ).writeStream
        return (writer.trigger(**trigger) if trigger else writer).start(
            self._sink,
            "parquet",
            partitionBy="batch",
            checkpointLocation=f"{self.path}/progress",
            **options,
        )


class AggregatedTable(LiveTable):
    """A live table that `combine` keeps small enough to overwrite on each merge. `show` is applied on read.

    `combine` must preserve the columns of `changes` and give the same result on raw and partially aggregated input.
    """

    def __init__(
        self, path: str, changes: DataFrame, combine: Transform, show: Transform
    ):
        super().__init__(changes, path, _schema_ddl(changes))
        self._combine, self._show = combine, show

    def read(self) -> DataFrame:
        return self._show(self.folded.read().drop("batch"))

    def _store(self, changes: DataFrame, batch_id: int) -> DataFrame:
        return self._combine(self.folded.read().drop("batch").unionByName(changes))


def build_sum_table(
    path: str, increments: DataFrame, key: Sequence[str], show: Transform
) -> AggregatedTable:
    """Build a live table that groups by `key` and sums all other columns."""
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in key]
    return AggregatedTable(
        path, increments, lambda df: df.groupBy(*key).agg(*sums), show
    )


class UpsertTable(LiveTable):
    """A live table that upserts the highest `revision` of each key (date and meter) into the keyed table `rows`.

    `enrich` joins the revisions to static tables during each merge. `show` is applied on read.
    """

    def __init__(
        self,
        path: str,
        revisions: DataFrame,
        key: Sequence[str],
        enrich: Transform = lambda df: df,
        show: Transform = lambda df: df,
    ):
        super().__init__(revisions, path, "revisions bigint")
        self._enrich, self._show = enrich, show
        self._no_rows = (
            enrich(self.spark.read.schema(revisions.schema).parquet())
            .drop("revision")
            .limit(0)
        )
        schema = _schema_ddl(self._no_rows)
        num_buckets = default_bucket_count(self.spark, 1)
        self.rows = KeyedTable(
            self.spark,
            f"{path}/rows",
            schema,
            tuple(key),
            num_buckets,
            "revision bigint",
        )

    def read(self) -> DataFrame:
        return self._show(self.rows.read() if self.rows.exists() else self._no_rows)

    def _store(self, changes: DataFrame, batch_id: int) -> DataFrame:
        self.rows.merge_versions(
            latest_rows(self._enrich(changes), self.rows.key, ["revision"])
        )
        return changes.agg(F.count("*").alias("revisions"))


def _get_progress_since(
    query: StreamingQuery, batch_id: int
) -> list[StreamingQueryProgress]:
    """Return the progress of batches run after `batch_id`, excluding the updates that an idle stream reports."""
    last = query.lastProgress
    if last is None or last.batchId <= batch_id:
        return []
    recent = [last] if last.batchId == batch_id + 1 else query.recentProgress
    return [
        progress
        for progress in recent
        if progress.batchId > batch_id and "addBatch" in progress.durationMs
    ]


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
