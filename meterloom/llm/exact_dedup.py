"""Find exact duplicates by merging sorted runs of digests up a binomial tree, using only built-in Spark functions.

Input partitions are the tree's leaves. Each holds its digests as sorted runs, one per range of the digest space.
In every round, a node merges its runs with those of its siblings and keeps one entry per text. Ranges are merged
in parallel, so even the root's work is distributed across the cluster.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm.corpus import (
    document_key,
    join_groups,
    select_keyed_texts,
    select_distinct_documents,
)
from meterloom.operators.joins import broadcast_if_small
from meterloom.session import shuffle_partitions
from meterloom.workspace import written

Keep = Literal["smallest", "largest"]

# Digests are uniformly distributed and unique within a run, so runs don't grow much beyond this, even with skew.
_ENTRIES_PER_RUN = 2048
_RANGES_PER_TASK = 4


def find_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", fan_in: int = 4, rounds: int = 3
) -> DataFrame:
    """Return each row's doc_id, text_hash, SHA-256 `digest`, `group_size`, canonical `keep_id` and `kept` flag.

    Texts are compared byte for byte, with null treated as empty. A null id is kept only if its text has no other id.
    Repeated rows count towards the group size and get the same result. The tree has `fan_in ** rounds` leaves.
    Every merge compares the digest, length and a second hash; a final check compares the full texts in each group.
    """
    if keep not in ("smallest", "largest") or fan_in < 2 or rounds < 1:
        raise ValueError(
            "Keep the 'smallest' or 'largest' id, and merge at least two runs in at least one round."
        )
    # Bitwise NOT reverses the order of ids without overflow, and applying it again restores them.
    rank = F.bitwise_not if keep == "largest" else F.col
    fingerprint = F.struct(
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("length"),
        "text_hash",
    )
    leaf_id = F.spark_partition_id() % fan_in**rounds
    entries = written(
        select_keyed_texts(docs).select(
            "doc_id", fingerprint.alias("identity"), leaf_id.alias("holder")
        ),
        "digests",
    )

    runs = _build_leaf_runs(entries, rank("doc_id"))
    for level in range(1, rounds + 1):
        parent_id = F.col("holder") - F.col("holder") % fan_in**level
        grouped_runs = runs.groupBy(parent_id.alias("holder"), "range").agg(
            F.collect_list("run").alias("runs")
        )
        merged = grouped_runs.select(
            "holder", "range", F.sort_array(F.flatten("runs")).alias("run")
        )
        runs = _merge_adjacent_duplicates(merged)
    # Runs are never empty. Plain inline would add a non-empty filter that re-evaluates the merge, sorting per entry.
    groups = runs.select(F.inline_outer("run")).select(
        "identity", rank("rank").alias("keep_id"), "group_size"
    )

    report = join_groups(
        entries, written(groups, "winners"), "identity", "group_size"
    ).select(
        "doc_id",
        "identity.text_hash",
        "identity.digest",
        "group_size",
        "keep_id",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )
    report = written(report, "copies")
    _check_hash_collisions(docs, report)
    return report


def drop_exact_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Return exactly one row per distinct text, even when entire rows are duplicated."""
    return select_distinct_documents(
        docs, find_exact_duplicates(docs, keep).filter("kept")
    )


def _build_leaf_runs(entries: DataFrame, rank: Column) -> DataFrame:
    """Build each leaf's sorted runs. Duplicates within a leaf are pre-aggregated before the first shuffle."""
    n_ranges = max(
        entries.count() // _ENTRIES_PER_RUN,
        shuffle_partitions(entries.sparkSession) * _RANGES_PER_TASK,
    )
    leading_bits = F.conv(F.hex(F.substring("identity.digest", 1, 4)), 16, 10).cast(
        "long"
    )
    entry = F.struct(
        "identity", F.col("rank").isNull().alias("unnamed"), "rank", "group_size"
    )
    return (
        entries.groupBy("holder", "identity")
        .agg(F.min(rank).alias("rank"), F.count("*").alias("group_size"))
        .groupBy("holder", F.shiftright(leading_bits * n_ranges, 32).alias("range"))
        .agg(F.sort_array(F.collect_list(entry)).alias("run"))
    )


def _merge_adjacent_duplicates(sorted_runs: DataFrame) -> DataFrame:
    """Deduplicate each run by `identity`, keeping the first (smallest-rank) entry and summing the group sizes."""
    run, group_starts = F.col("run"), F.col("heads")

    def is_group_start(index: Column) -> Column:
        return ~run[index]["identity"].eqNullSafe(F.get(run, index - 1)["identity"])

    def merge_group(start: Column, group_index: Column) -> Column:
        duplicates = F.slice(
            run,
            start + 1,
            F.coalesce(F.get(group_starts, group_index + 1), F.size(run)) - start,
        )
        group_size = F.aggregate(
            duplicates["group_size"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return run[start].withField("group_size", group_size)

    indexed_runs = sorted_runs.withColumn(
        "heads", F.filter(F.sequence(F.lit(0), F.size(run) - 1), is_group_start)
    )
    return indexed_runs.select(
        "holder", "range", F.transform(group_starts, merge_group).alias("run")
    )


def _check_hash_collisions(docs: DataFrame, report: DataFrame) -> None:
    """Raise RuntimeError if a duplicate group contains different texts, which indicates a SHA-256 collision."""
    duplicates = report.filter(F.col("group_size") > 1).select(
        "doc_id", "text_hash", F.hex("digest").alias("digest")
    )
    members = broadcast_if_small(duplicates.distinct()).select(document_key(), "digest")
    member_texts = (
        select_keyed_texts(docs)
        .select(document_key(), "text")
        .join(members, "key")
        .select("digest", "text")
    )
    if (
        not member_texts.distinct()
        .groupBy("digest")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        raise RuntimeError("Two different texts have the same digest.")
