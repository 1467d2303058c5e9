"""A live table of hourly record counts for the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import DAYPARTS, DAYPARTS_PER_HOUR, interval_start
from meterloom.operators.readings import FLAG_COUNTS, flag_class
from meterloom.operators.records import INTERVAL_RECORD
from meterloom.sources.tables import KeyedTable, default_bucket_count
from meterloom.streaming.tables import LiveTable

# A valid record's kind is its flag class index. Invalid records use the index after the last flag class.
_KIND_COUNT_COLUMNS = (*FLAG_COUNTS, "invalid_count")
_INVALID_KIND = len(FLAG_COUNTS)

_COUNT_KEY_SCHEMA = "arrival_date date, hour int, kind int"
_WORD_BITS = 64


class LiveFlagCounts(LiveTable):
    """Deduplicated record counts per arrival hour: total, invalid, and valid by flag.

    The stream is stateless. `fold` sets one bit per record in the `seen` bitmap table, where each word covers 64
    consecutive load_seq values, then recounts the set bits for the affected dates. Setting a bit is idempotent.
    """

    def __init__(self, raw_records: DataFrame, path: str):
        kind = F.when(
            F.col("reason").isNull(), flag_class(F.col("read_flag"))
        ).otherwise(_INVALID_KIND)
        arrivals_df = INTERVAL_RECORD.checked(raw_records).select(
            F.col("received_at").cast("date").alias("arrival_date"),
            F.shiftright("load_seq", _WORD_BITS.bit_length() - 1).alias("word"),
            F.hour("received_at").alias("hour"),
            kind.alias("kind"),
            F.expr(f"shiftleft(1L, int(pmod(load_seq, {_WORD_BITS})))").alias("bits"),
        )
        super().__init__(arrivals_df, path, f"{_COUNT_KEY_SCHEMA}, records bigint")
        key = tuple(arrivals_df.drop("bits").columns)
        buckets = default_bucket_count(self.spark, DAYPARTS // _WORD_BITS + 1)
        self.seen = KeyedTable(
            self.spark,
            f"{path}/seen",
            f"{_COUNT_KEY_SCHEMA}, word bigint, bits bigint",
            key,
            buckets,
        )

    def read(self) -> DataFrame:
        *flag_counts, invalid_count = (
            F.sum(F.when(F.col("kind") == kind, F.col("records")).otherwise(0)).alias(
                name
            )
            for kind, name in enumerate(_KIND_COUNT_COLUMNS)
        )
        hour_start = interval_start(
            F.unix_date("arrival_date").cast("long") * DAYPARTS
            + F.col("hour") * DAYPARTS_PER_HOUR
        )
        by_hour = self.folded.read().groupBy(hour_start.alias("hour_start"))
        return by_hour.agg(
            F.sum("records").alias("record_count"), invalid_count, *flag_counts
        )

    def _store(self, changes: DataFrame, batch_id: int) -> DataFrame:
        self.seen.recover()
        combined_df = self.seen.read_near(changes).unionByName(changes)
        self.seen.upsert(
            combined_df.groupBy(*self.seen.key).agg(F.bit_or("bits").alias("bits"))
        )
        is_affected = self.seen.on_dates_of(changes)
        previous_df = self.folded.read().drop("batch")
        grouped_bitmaps = (
            self.seen.read()
            .filter(is_affected)
            .groupBy(previous_df.drop("records").columns)
        )
        return previous_df.filter(~is_affected).union(
            grouped_bitmaps.agg(F.sum(F.bit_count("bits")))
        )
