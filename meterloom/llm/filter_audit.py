"""Measure how many documents each filter removes, for every permutation of the filters.

The filters are modelled as players in a cooperative game, where a coalition's value is the number of documents it
removes. Each step of a permutation removes its filter's marginal contribution to the preceding filters. A filter's
Shapley value, its mean marginal contribution over all permutations, is computed from the game's potential (Hart and
Mas-Colell, "Potential, Value, and Consistency", 1989): P(S) = (v(S) + sum of P(S - {i}) for i in S) / |S|. The
Shapley value of i is P(N) - P(N - {i}), where N is the set of all filters.

Documents are pre-aggregated to counts per set of failed filters before the first shuffle. Those sets and the
coalitions are encoded as bitmasks, so a game is an array and no permutation needs its own scan of the documents.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm.corpus import join_groups, text_or_empty
from meterloom.workspace import written

# The audit emits one row per permutation step for each part: 35,280 rows at this limit.
MAX_FILTERS = 7

_STEPS_TYPE = "array<struct<filter_order: string, step: int, player: int, before: int>>"


def evaluate_filters(
    docs: DataFrame,
    rules: Mapping[str, Column],
    dedup_filter_name: str,
    *passthrough_cols: Column,
) -> DataFrame:
    """Return doc_id, `passthrough_cols` and one boolean column per filter, true where the row fails that filter.

    Each rule is a predicate on `text` (null is treated as empty) and `words` (the text split on ASCII whitespace).
    A rule that evaluates to null counts as a pass. A row fails the filter named `dedup_filter_name` if another row
    has the same text, by SHA-256, and a smaller id. Repeated rows therefore get the same result, and a null id is
    never flagged as a duplicate and never causes another row to be. The texts are read once and never shuffled.
    """
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    texts = docs.select(
        F.struct("doc_id", *passthrough_cols).alias("row"),
        text_or_empty().alias("text"),
    )
    failure_flags = (
        F.array(*(rule.eqNullSafe(True) for rule in rules.values()))
        .cast("array<boolean>")
        .alias("fails")
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    rule_results = written(
        texts.withColumn("words", words).select("row", failure_flags, digest),
        "verdicts",
    )
    digest_groups = rule_results.groupBy("digest").agg(
        F.min("row.doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    return join_groups(
        rule_results, written(digest_groups, "originals"), "digest", "copies"
    ).select(
        "row.*",
        *(F.col("fails")[i].alias(name) for i, name in enumerate(rules)),
        (F.col("first_id") < F.col("row.doc_id"))
        .eqNullSafe(True)
        .alias(dedup_filter_name),
    )


def audit_filters(
    filter_results: DataFrame,
    filters: Sequence[str],
    group_col: Column,
    loss_conditions: Mapping[str, Column],
    separator: str = "",
) -> DataFrame:
    """Return removal statistics for each `part` (value of `group_col`), `filter_order` and 1-based `step`.

    `filters` names the boolean columns to permute. Each output row counts the group's rows that remain after the
    step (`kept`), are dropped by it (`removed`), fail its filter but were already dropped (`redundant`), and fail
    only its filter (`unique_fails`). Each entry in `loss_conditions` adds a count of the removed rows that match
    it. `shapley` is the filter's removal count summed over all permutations.

    Null filter results and conditions are treated as false, a null group key forms its own group, and duplicate
    rows are counted each time. An empty input has no groups and produces no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or len(set(filters)) < len(filters):
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} different filters.")
    full_mask = 2 ** len(filters) - 1
    failed_mask = sum(
        F.when(F.col(name), 2**bit).otherwise(0) for bit, name in enumerate(filters)
    )
    counts = F.array(F.count("*"), *map(F.count_if, loss_conditions.values()))
    games = (
        filter_results.groupBy(group_col.alias("part"), failed_mask.alias("failed"))
        .agg(counts.alias("tallies"))
        .groupBy("part")
        .agg(
            F.collect_list(F.struct("failed", "tallies")).alias("cases"),
            F.sum(F.col("tallies")[0]).alias("rows"),
        )
        .withColumn(
            "worth",
            F.array(
                *(
                    _coalition_values(F.col("cases"), i, full_mask)
                    for i in range(len(loss_conditions) + 1)
                )
            ),
        )
        .withColumn("potential", _coalition_potentials(F.col("worth")[0], len(filters)))
    )
    removed_counts = F.col("worth")[0]
    potential = F.col("potential")
    player = F.col("player")
    before = F.col("before")

    def marginal_contribution(values: Column, coalition: Column) -> Column:
        return values[coalition + player] - values[coalition]

    return games.select(
        "*", F.inline(_build_permutation_steps(filters, separator))
    ).select(
        "part",
        "filter_order",
        "step",
        (F.col("rows") - removed_counts[before + player]).alias("kept"),
        marginal_contribution(removed_counts, before).alias("removed"),
        (removed_counts[player] - marginal_contribution(removed_counts, before)).alias(
            "redundant"
        ),
        marginal_contribution(removed_counts, full_mask - player).alias("unique_fails"),
        *(
            marginal_contribution(F.col("worth")[i], before).alias(name)
            for i, name in enumerate(loss_conditions, 1)
        ),
        marginal_contribution(potential, full_mask - player).alias("shapley"),
    )


def _coalition_values(
    failure_counts: Column, metric_index: int, full_mask: int
) -> Column:
    """For each coalition, sum the count at `metric_index` over the rows that fail any of its filters."""

    def coalition_value(coalition: Column) -> Column:
        removed = F.filter(
            failure_counts, lambda entry: entry["failed"].bitwiseAND(coalition) != 0
        )
        return F.aggregate(
            removed,
            F.lit(0).cast("long"),
            lambda acc, entry: acc + entry["tallies"][metric_index],
        )

    return F.transform(F.sequence(F.lit(0), F.lit(full_mask)), coalition_value)


def _coalition_potentials(values: Column, num_players: int) -> Column:
    """Return each coalition's potential, multiplied by the number of permutations to keep it an integer.

    A coalition's mask is larger than those of its proper subsets, so ascending order visits every subset first.
    """

    def append_potential(potentials: Column, coalition: Column) -> Column:
        subset_potentials = (
            F.when(
                F.getbit(coalition, F.lit(bit)) == 1, potentials[coalition - 2**bit]
            ).otherwise(0)
            for bit in range(num_players)
        )
        total = sum(subset_potentials, values[coalition] * math.factorial(num_players))
        return F.array_append(
            potentials, F.call_function("div", total, F.bit_count(coalition))
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(2**num_players - 1)),
        F.array(F.lit(0)).cast("array<long>"),
        append_potential,
    )


def _build_permutation_steps(filters: Sequence[str], separator: str) -> Column:
    """Build an array of all permutation steps, with bitmasks of the current (`player`) and prior (`before`) filters."""
    steps = [
        {
            "filter_order": separator.join(filters[i] for i in order),
            "step": step_index + 1,
            "player": 2 ** order[step_index],
            "before": sum(2**i for i in order[:step_index]),
        }
        for order in permutations(range(len(filters)))
        for step_index in range(len(filters))
    ]
    return F.from_json(F.lit(json.dumps(steps)), _STEPS_TYPE)
