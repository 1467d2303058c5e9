"""Streaming ingestion of readings into a store, from numbered lines or from incoming CSV files."""

import logging
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from meterloom.operators import journal
from meterloom.operators.readings import (
    LINE_COUNTS,
    LineCounts,
    file_readings,
    line_count_columns,
    line_counts,
)
from meterloom.operators.records import INTERVAL_RECORD, LINE_ORDER, accepted, rejected
from meterloom.session import run_concurrently
from meterloom.sources.catalog import LINES_SCHEMA
from meterloom.sources.lines import Delivery, list_files, add_line_numbers, stream_lines
from meterloom.sources.tables import FullOverwriteTable, Store
from meterloom.streaming.tables import LiveTable, get_last_batch_id

log = logging.getLogger(__name__)

_OBSERVATION_NAME = "line_counts"


def batch_counts(progress: StreamingQueryProgress) -> LineCounts:
    """Return a micro-batch's observed line counts, or zeros if it was skipped as already stored."""
    metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
    return LineCounts(*(metrics[name] if metrics else 0 for name in LINE_COUNTS))


class LiveReadings(LiveTable):
    """Updates a store's readings and rejects from a stream of numbered interval lines.

    The stream is stateless: each line's position in the delivery order is stored as the reading's version, so an
    older line arriving in a later batch cannot overwrite a newer one. Line counts are observed for each batch. A store
    can have several feeds, each with a unique `name`, but only one may run at a time.
    """

    _FILE_COLUMNS = "file_name string"

    def __init__(self, lines: DataFrame, store: Store, name: str = "feed"):
        validated_df = INTERVAL_RECORD.checked_lines(lines).observe(
            _OBSERVATION_NAME, *line_count_columns()
        )
        counts_schema = ", ".join(f"{column} bigint" for column in LINE_COUNTS)
        super().__init__(
            validated_df,
            f"{store.root}/{name}",
            f"{self._FILE_COLUMNS}, {counts_schema}",
        )
        self.store = store

    def read(self) -> DataFrame:
        return self.store.readings.read()

    def file_counts(self) -> DataFrame:
        """Return the line and flag counts for each file ingested by this feed."""
        return (
            self.folded.read()
            .groupBy("file_name")
            .agg(*(F.sum(name).alias(name) for name in LINE_COUNTS))
        )

    def traced_lines(self) -> DataFrame:
        """Return all stored readings and rejects with their source file_name and line_no."""
        rejects_df = self.store.interval_rejects.read().select(*LINE_ORDER, "reason")
        return rejects_df.unionByName(
            self.store.readings.read_with_versions(), allowMissingColumns=True
        )

    def follow(self, **trigger) -> Iterator[StreamingQueryProgress]:
        """See `LiveTable.follow`. Logs each batch's counts, which `batch_counts` extracts from its progress."""
        with closing(super().follow(**trigger)) as batches:
            for progress in batches:
                log.info(
                    "Loaded batch %d into %s: %s",
                    progress.batchId,
                    self.store.root,
                    batch_counts(progress),
                )
                yield progress
        if not self.folded.exists():
            # Create the tables even if the feed was empty, so that they can be read.
            self._load(
                INTERVAL_RECORD.checked_lines(
                    self.spark.read.schema(LINES_SCHEMA).parquet()
                )
            )

    def _load(self, validated_df: DataFrame) -> None:
        run_concurrently(
            self.spark,
            lambda: self.store.readings.merge_versions(file_readings(validated_df)),
            lambda: self.store.interval_rejects.add(rejected(validated_df).distinct()),
        )

    def _store(self, changes: DataFrame, batch_id: int) -> DataFrame:
        self._load(changes)
        previous_df = self.folded.read().drop("batch")
        file_cols = previous_df.drop(*LINE_COUNTS).columns
        combined_df = previous_df.unionByName(line_counts(changes, *file_cols))
        return combined_df.groupBy(*file_cols).agg(
            *(F.sum(name).alias(name) for name in LINE_COUNTS)
        )


class WatchedFolder(LiveReadings):
    """Ingests raw interval CSV files as they arrive in a directory.

    The result matches a single batch load of all files, regardless of arrival order or batching. Move a file into the
    directory only once it is fully written, and never reuse a file name.
    """

    _FILE_COLUMNS = "file_name string, modified bigint"

    def __init__(
        self,
        delivery: Delivery | str,
        store: Store,
        files_per_batch: int = 1000,
        name: str = "watched",
    ):
        self.delivery = Delivery.of(delivery)
        self._reported = set()
        self._report(self.delivery.hidden_files(store.spark))
        super().__init__(
            stream_lines(store.spark, self.delivery, files_per_batch), store, name
        )

    def skipped_files(self) -> list[str]:
        """Return the files that will not be loaded: hidden files and files modified after ingestion."""
        loaded_df = self.folded.read()
        known_files_df = list_files(self.spark, self.delivery).join(
            loaded_df, "file_name", "left_semi"
        )
        modified_df = (
            known_files_df.join(loaded_df, ["file_name", "modified"], "left_anti")
            .select("file_name")
            .distinct()
        )
        return sorted(
            [
                *self.delivery.hidden_files(self.spark),
                *(name for (name,) in modified_df.collect()),
            ]
        )

    def follow(self, **trigger) -> Iterator[StreamingQueryProgress]:
        """See `LiveReadings.follow`. Reports skipped files once: hidden ones after each batch, the rest at the end."""
        with closing(super().follow(**trigger)) as batches:
            for progress in batches:
                self._report(self.delivery.hidden_files(self.spark))
                yield progress
        self._report(self.skipped_files())

    def _report(self, skipped: list[str]) -> None:
        hint = "To load it, give it a new name without a leading dot or underscore."
        self.delivery.report_skipped(
            [name for name in skipped if name not in self._reported], hint
        )
        self._reported.update(skipped)

    def _store(self, changes: DataFrame, batch_id: int) -> DataFrame:
        return super()._store(add_line_numbers(changes, self.delivery), batch_id)


class JournaledReadings(LiveReadings):
    """Loads readings and keeps an audit journal of each file's counts, changes and resulting control totals.

    Lines should arrive ordered by file_name and line_no. The table is aggregated once, when the journal is created.
    Totals are then updated incrementally, and `discrepancy` shows whether another job has written to the table since.

    Each batch is journaled before it is loaded, while the readings it overwrites are still available. After a restart,
    batches that were journaled but not loaded are therefore applied before any new ones are journaled.
    """

    def __init__(self, lines: DataFrame, store: Store, name: str = "journaled"):
        super().__init__(lines, store, name)
        self._entries = FullOverwriteTable(
            self.spark,
            f"{self.path}/journal",
            f"{journal.JOURNAL_SCHEMA}, batch bigint",
        )

    def journal(self) -> DataFrame:
        """Return the stored journal, with one row per file."""
        return self._entries.read().drop("last_line_no", "entry_no", "batch")

    def discrepancy(self) -> DataFrame:
        """Return one row with the table's reading count and energy minus the journal's latest control totals."""
        actual_totals = journal.control_totals(self.read())
        negated_journal_totals = journal.latest_entry(self._entries.read()).select(
            *(-F.col(name) for name in actual_totals.columns)
        )
        return actual_totals.union(negated_journal_totals).agg(
            *(F.sum(name).alias(name) for name in actual_totals.columns)
        )

    def fold(self) -> None:
        if (last_journaled_id := get_last_batch_id(self._entries)) > get_last_batch_id(
            self.folded
        ):
            self._fold_up_to(last_journaled_id)
        super().fold()

    def _store(self, changes: DataFrame, batch_id: int) -> DataFrame:
        if (last_journaled_id := get_last_batch_id(self._entries)) < batch_id:
            readings = self.store.readings
            entries_df = self._entries.read().drop("batch")
            readings.recover()
            existing_df = readings.read_near(accepted(changes))
            if last_journaled_id:
                opening_totals = journal.latest_entry(entries_df)
            else:
                opening_totals = journal.control_totals(
                    readings.read() if readings.exists() else existing_df
                )
            updated_entries_df = journal.extend_journal(
                entries_df, changes, existing_df, opening_totals
            )
            self._entries.replace(
                updated_entries_df.withColumn("batch", F.lit(batch_id))
            )
        return super()._store(changes, batch_id)
