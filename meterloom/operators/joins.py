"""Join strategies that handle data skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.session import shuffle_partitions

_BUCKET_DAYS = 32
_MASK_SLOTS = 2**21
_MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_FIELD = 16

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` is small, else sort-merge. Sizing assumes a flat schema and evaluates `df` once."""
    string_sizes = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    (size_bytes,) = df.agg(
        F.sum(sum(string_sizes, F.lit(_BYTES_PER_FIELD * len(df.columns))))
    ).first()
    return (
        F.broadcast(df)
        if (size_bytes or 0) <= _MAX_BROADCAST_BYTES
        else df.hint("merge")
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent broadcasting a table with one row per meter-day.

    Spark estimates from file size, about one byte per row, and would otherwise collect millions of rows on the driver.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` that has one row per join key.

    Adaptive query execution broadcasts the lookup if it is small, and otherwise splits the skewed partitions.
    Splitting requires a dedicated shuffle on both sides of the join. A lookup produced directly by an aggregation
    would reuse that aggregation's shuffle, so it is rebalanced first.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def salted_join(
    requests: DataFrame, facts: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join `requests` to `facts`, salting by request_id to distribute each join key across tasks.

    Use this when the join output is skewed but the input is not, which Spark cannot detect in advance. Each fact
    is replicated only for the salts used by matching requests.
    """
    num_salts = shuffle_partitions(requests.sparkSession) * _SALTS_PER_TASK
    salted_requests = requests.withColumn(
        "lane", F.pmod(F.xxhash64("request_id"), F.lit(num_salts))
    )
    # Requests are usually exploded, which size estimates don't reflect, so prevent broadcasting either side.
    replicated_facts = facts.hint("merge").join(
        salted_requests.select(*on, "lane").distinct(), on
    )
    return (
        salted_requests.hint("merge")
        .join(replicated_facts, [*on, "lane"], how)
        .drop("lane")
    )


def date_range_join(
    requests: DataFrame, daily: DataFrame, date_column: str
) -> DataFrame:
    """Join each request to its meter's `daily` rows between first_date and last_date, inclusive.

    Ranges are split into buckets of a few weeks and joined on meter and bucket, so each request is compared with
    nearby dates rather than the meter's full history. A reversed range or a null bound matches nothing.
    """
    day = F.col(date_column)
    candidates = salted_join(
        _explode_buckets(requests),
        daily.withColumn("bucket", _date_bucket(day)),
        ["meter_id", "bucket"],
    )
    return candidates.filter(day.between(F.col("first_date"), F.col("last_date"))).drop(
        "bucket"
    )


def prefilter_by_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Prefilter to rows whose usage_date may fall in one of their meter's `spans` (first_date to last_date).

    Spans are encoded as a bitmask of days per meter and bucket, then hashed into a fixed number of slots, so the
    semi-join can always broadcast and never shuffles `df`. Hash collisions can cause false positives, but there
    are no false negatives.
    """

    def hash_slot(bucket: Column) -> Column:
        return F.pmod(F.xxhash64("meter_id", bucket), F.lit(_MASK_SLOTS))

    def bitmask_before(epoch_day: Column) -> Column:
        num_bits = F.least(
            F.greatest(epoch_day - F.col("bucket") * _BUCKET_DAYS, F.lit(0)),
            F.lit(_BUCKET_DAYS),
        )
        return (
            F.call_function("shiftleft", F.lit(1).cast("long"), num_bits.cast("int"))
            - 1
        )

    span_mask = bitmask_before(F.unix_date("last_date") + 1) - bitmask_before(
        F.unix_date("first_date")
    )
    masks = (
        _explode_buckets(spans)
        .groupBy(hash_slot(F.col("bucket")).alias("slot"))
        .agg(F.bit_or(span_mask).alias("mask"))
    )
    day = F.col("usage_date")
    is_covered = F.getbit("mask", F.pmod(F.unix_date(day), F.lit(_BUCKET_DAYS))) == 1
    return df.join(
        F.broadcast(masks),
        (hash_slot(_date_bucket(day)) == F.col("slot")) & is_covered,
        "left_semi",
    )


def _explode_buckets(spans: DataFrame) -> DataFrame:
    start = F.col("first_date")
    end = F.col("last_date")
    return spans.filter(start <= end).withColumn(
        "bucket", F.explode(F.sequence(_date_bucket(start), _date_bucket(end)))
    )


def _date_bucket(day: Column) -> Column:
    return F.floor(F.unix_date(day) / _BUCKET_DAYS)
