"""Document keys and shared helpers for filtering and joining a corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.operators.joins import broadcast_if_small
from meterloom.operators.ordering import top_rows
from meterloom.workspace import written

StepWriter = Callable[[DataFrame, str], DataFrame]

_MOST_HOT_GROUPS = 4096
_DOCUMENTS_PER_FILE = 5_000


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select doc_id, text_hash, text (with null as empty) and any `extra_columns`."""
    key_columns = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        text_or_empty()
    ).alias("text_hash")
    return docs.select(*key_columns, text_or_empty().alias("text"), *extra_columns)


def document_key() -> Column:
    """Combine doc_id and text_hash into a null-safe join key.

    The key is an array because a struct would make Spark reshuffle rows that are already partitioned by it.
    """
    return F.array("doc_id", "text_hash").alias("key")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` to `excluded_docs` on doc_id and text_hash."""
    keys = broadcast_if_small(
        excluded_docs.select("doc_id", "text_hash").distinct()
    ).select(document_key())
    return _wrap_rows_in_struct(docs).join(keys, "key", "left_anti").select("row.*")


def select_distinct_documents(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Return one row of `docs` per key in `selected_docs`. Duplicates are removed before any text is shuffled."""
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = top_rows(_wrap_rows_in_struct(docs), ["key"], [tiebreaker], 1)
    return deduplicated.join(
        selected_docs.select(document_key()).distinct().hint("merge"), "key"
    ).select("row.*")


def join_groups(
    members: DataFrame, groups: DataFrame, key: str, size: str
) -> DataFrame:
    """Inner join `members` to `groups` on `key`, handling skew.

    `groups` must be narrow and materialized, with one row per key and its member count in the `size` column.
    Only a bounded number of groups can exceed a given fraction of all members. These hot groups are broadcast, so their
    members stay spread across partitions; the rest are small enough for a sort-merge join. If one join is sufficient,
    the other is skipped, since the driver retains metadata for every stage and task.
    """
    n_groups, total_size, max_size = groups.agg(
        F.count("*"), F.sum(size), F.max(size)
    ).first()
    if n_groups <= _MOST_HOT_GROUPS:
        return members.join(F.broadcast(groups), key)
    if max_size <= total_size / _MOST_HOT_GROUPS:
        return members.hint("merge").join(groups, key)
    is_hot = F.col(size) > total_size / _MOST_HOT_GROUPS
    hot_groups = F.broadcast(groups.filter(is_hot))
    cold_rows = (
        members.join(hot_groups.select(key), key, "left_anti")
        .hint("merge")
        .join(groups.filter(~is_hot), key)
    )
    return members.join(hot_groups, key).unionByName(cold_rows)


def compute_rare_count_threshold(counted: DataFrame, row_budget: int) -> int:
    """Return a `count` threshold exceeded by at most `row_budget` rows, or 0 if all rows fit.

    Only a histogram with power-of-two buckets is collected to the driver.
    """
    histogram = (
        counted.groupBy(F.length(F.bin("count")).alias("digits"))
        .agg(F.count("*"))
        .collect()
    )
    for bit_length, n_rows in sorted(histogram, reverse=True):
        row_budget -= n_rows
        if row_budget < 0:
            return 2**bit_length - 1
    return 0


def make_step_writer(stored_docs: DataFrame) -> StepWriter:
    """Wrap `written` for multi-step jobs so that file counts scale with corpus size rather than shuffle partitions."""
    parallelism = stored_docs.sparkSession.sparkContext.defaultParallelism
    n_files = max(stored_docs.count() // _DOCUMENTS_PER_FILE, parallelism)
    return lambda df, purpose: written(df.coalesce(n_files), purpose)


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct alongside its key to avoid column name collisions."""
    return select_keyed_texts(docs, F.struct("*").alias("row")).select(
        document_key(), "row"
    )
