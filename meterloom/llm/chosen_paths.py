"""A chosen-path similarity join (Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018).

All sets start at a tree's root. Each node samples 1 / threshold signature positions on average and routes its sets
to child nodes keyed by their MinHash tokens at those positions. A pair at the threshold therefore shares one child
in expectation, while less similar pairs tend to be separated. Small nodes are compared exhaustively, and independent
trees recover the pairs that a single tree misses. Only connectivity is needed, so most edges that would close a cycle
are omitted, and a cluster of n near-duplicates yields about n edges. Nodes that stay large after branching are first
split into random leaves, and only the sets still unconnected are compared with all other members, in blocks.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.llm.batches import map_texts, release_memory, find_run_starts
from meterloom.llm.corpus import StepWriter, document_key, join_groups
from meterloom.llm.shingles import (
    SIGNATURE_TOKENS,
    TOKEN_BYTES,
    compute_intersection_sizes,
    build_shingle_sets,
)
from meterloom.operators.account_groups import connected_components
from meterloom.operators.joins import broadcast_if_small
from meterloom.operators.ordering import top_rows
from meterloom.workspace import written

# Computing node sizes requires a shuffle, so trees grow several levels between size checks.
_LEVELS_PER_STEP = 3
_NUM_STEPS = 3

_CROWD_SHARE_OF_PATHS = 0.3
_RARE_SHINGLE_MAX_SETS = 8
_RANDOM_SAMPLE_SLOTS = 4

# Sentinel label for sets that are too dissimilar to be compared with each other. Never a valid set ID.
_UNASSIGNED = -1

_LEAF_SETS = 256
_LEAF_SHINGLES = 2**20
_SHINGLES_PER_TILE = 2**20
_ROW_COST_IN_SHINGLES = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching sets of `width`-word shingles with a Jaccard similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with higher probability.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999

    def __post_init__(self):
        if self.width < 1 or not 0.5 <= self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "The width must be positive, the threshold from 0.5 to 1 and the recall below 1."
            )

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def trees(self) -> int:
        """Return the number of trees needed to reach `recall`, even for pairs that must collide at maximum depth."""
        n, p = SIGNATURE_TOKENS, self.threshold
        match_rate = np.arange(n + 1) / n
        binomial_pmf = [
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        ]
        min_children, extra_child_prob = divmod(1 / p, 1)
        miss_prob = np.zeros(n + 1)
        for _ in range(_NUM_STEPS * _LEVELS_PER_STEP):
            child_miss_prob = 1 - match_rate * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        return next(
            trees
            for trees in itertools.count(1)
            if np.dot(binomial_pmf, miss_prob**trees) <= 1 - self.recall
        )


@dataclass(frozen=True)
class ChosenPathJoin:
    """Similarity self-join over materialized `sets`.

    Each set has a set_id, n_shingles and signature, plus the doc_id and text_hash of a row in `texts`.
    """

    sets: DataFrame
    texts: DataFrame
    similarity: SimilarityConfig
    store: StepWriter

    def links(self) -> DataFrame:
        """Return edges (`one`, `other`) of set IDs that connect all similar sets, each verified on the full sets."""
        roots = self.sets.withColumn(
            "node", F.explode(F.sequence(F.lit(1), F.lit(self.similarity.trees())))
        )
        leaves, large_nodes = self._descend(roots)
        if large_nodes.isEmpty():
            return self._compare(leaves, self._fetch(leaves))

        with_centres = self._with_centres(large_nodes)
        clusters, large_nodes = self._merge_crowds(with_centres)
        for _ in range(_NUM_STEPS - 1):
            if large_nodes.isEmpty():
                break
            signatures = _filter_to_member_sets(
                self.sets.select("set_id", "signature"), large_nodes
            )
            new_leaves, large_nodes = self._descend(
                large_nodes.join(signatures, "set_id")
            )
            leaves = leaves.union(new_leaves)
        clusters = clusters.union(large_nodes)
        set_texts = self._fetch(
            leaves.select("set_id").union(clusters.select("set_id"))
        )
        centre_edges, labelled = self._link_to_centres(
            clusters, with_centres, set_texts
        )
        rare_leaves, unresolved = self._thin_out(labelled, set_texts)
        leaves = leaves.unionByName(rare_leaves).unionByName(
            self._random_leaves(unresolved)
        )
        edges = centre_edges.union(self._compare(leaves, set_texts))
        blocks = self._block_leaves(self._contracted(unresolved, edges))
        return (
            edges if blocks.isEmpty() else edges.union(self._compare(blocks, set_texts))
        )

    def _descend(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Grow the trees by one step. Returns the members of small nodes (leaves) and the members of large nodes."""
        for _ in range(_LEVELS_PER_STEP):
            members = _assign_child_nodes(members, self.similarity.threshold)
        members = members.select("node", "set_id", "n_shingles")
        nodes = members.groupBy("node").agg(
            F.count("*").alias("size"),
            (F.sum(_leaf_fraction()) <= 1).alias("is_small"),
            # Derive the leaf ID from its members so the many nodes with identical members are compared only once.
            F.bit_xor(F.xxhash64("set_id")).alias("leaf"),
            F.min("set_id").alias("anchor"),
        )
        non_singletons = self.store(nodes.filter(F.col("size") > 1), "nodes")
        with_stats = self.store(
            join_groups(members, non_singletons, "node", "size"), "members"
        )
        leaves = with_stats.filter("is_small").select(
            "leaf", "anchor", "set_id", "n_shingles"
        )
        return leaves, with_stats.filter(~F.col("is_small")).select(members.columns)

    def _with_centres(self, large_nodes: DataFrame) -> DataFrame:
        """Add each node's `centre`: the member that belongs to the greatest number of large nodes."""
        node_count = F.count("*").over(Window.partitionBy("set_id")).alias("nodes")
        scored = large_nodes.withColumn(
            "rating", F.struct(node_count, "set_id", "n_shingles")
        )
        nodes = scored.groupBy("node").agg(
            F.max("rating").alias("centre"), F.count("*").alias("size")
        )
        return self.store(
            join_groups(large_nodes, self.store(nodes, "nodes"), "node", "size"),
            "seated",
        )

    def _merge_crowds(self, with_centres: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge each near-duplicate cluster into one node. Returns cluster members and members of other large nodes.

        A cluster (`is_crowd`) is detected as many nodes with the same centre and mostly the same members. Further
        branching would only replicate it.
        """
        expected_paths = (
            self.similarity.trees() / self.similarity.threshold**_LEVELS_PER_STEP
        )
        centre_stats = with_centres.groupBy("centre").agg(
            F.count("*").alias("seats"),
            (
                F.count("*")
                >= _CROWD_SHARE_OF_PATHS * expected_paths * F.count_distinct("set_id")
            ).alias("is_crowd"),
        )
        flagged = join_groups(
            with_centres, self.store(centre_stats, "families"), "centre", "seats"
        )
        node = (
            F.when(F.col("is_crowd"), F.xxhash64("centre"))
            .otherwise(F.col("node"))
            .alias("node")
        )
        merged = self.store(
            flagged.select(node, "set_id", "n_shingles", "is_crowd").distinct(),
            "merged",
        )
        return merged.filter("is_crowd").drop("is_crowd"), merged.filter(
            ~F.col("is_crowd")
        ).drop("is_crowd")

    def _fetch(self, members: DataFrame) -> DataFrame:
        """Look up one text for each distinct set in `members`."""
        member_sets = self.sets.join(
            members.select("set_id").distinct(), "set_id", "semi"
        )
        keys = broadcast_if_small(
            self.store(member_sets.select("set_id", "doc_id", "text_hash"), "wanted")
        )
        matched = self.texts.select(document_key(), "text").join(
            keys.select(document_key(), "set_id"), "key"
        )
        return self.store(
            top_rows(matched, ["set_id"], ["key"], 1).select("set_id", "text"), "texts"
        )

    def _link_to_centres(
        self, clusters: DataFrame, with_centres: DataFrame, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Compare each cluster member with its top-ranked centre. Returns the edges and the clusters with a `label`.

        The label is the centre's ID if the member matches it, otherwise the member's own ID. Members with the same
        label are already connected and need not be compared.
        """
        member = F.col("set_id")
        centre = F.col("centre.set_id")
        best_centres = (
            _filter_to_member_sets(with_centres, clusters)
            .groupBy("set_id", "n_shingles")
            .agg(F.max("centre").alias("centre"))
        )
        best_centres = self.store(best_centres.filter(member != centre), "centres")
        endpoints = F.array(
            F.struct("set_id", "n_shingles"), F.col("centre").dropFields("nodes")
        )
        pairs = best_centres.select(
            member.alias("leaf"), member.alias("anchor"), F.inline(endpoints)
        )
        edges = self._compare(pairs, _filter_to_member_sets(texts, pairs))
        join_condition = [
            F.least(member, centre) == edges["one"],
            F.greatest(member, centre) == edges["other"],
        ]
        labels = best_centres.join(edges, join_condition, "semi").select(
            member, centre.alias("label")
        )
        labelled = clusters.join(labels, "set_id", "left").withColumn(
            "label", F.coalesce("label", member)
        )
        return edges, self.store(labelled, "labelled")

    def _thin_out(
        self, clusters: DataFrame, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Prune candidates. Returns leaves of members sharing a rare shingle, and members that could match without one.

        If two sets share no rare shingle, all of their rare shingles count as differences. A set's `slack` is the
        number of additional differences the threshold allows, and such a pair can match only if its slacks sum to at
        least 0. Templated pages filled with unique words are therefore pruned, or at least not compared to each other.
        """
        width, (numerator, denominator) = self.similarity.width, self.similarity.ratio()

        def extract_shingles(batch: pa.Array) -> list:
            sets = [
                shingles.view(np.int64) for shingles in build_shingle_sets(batch, width)
            ]
            return [[len(shingles) for shingles in sets], sets]

        shingled = map_texts(
            _filter_to_member_sets(texts, clusters),
            lambda: extract_shingles,
            "n_shingles long, shingle array<long>",
        )
        postings = F.col("holders")
        rare_shingles = (
            top_rows(
                shingled.withColumn("shingle", F.explode("shingle")),
                ["shingle"],
                ["set_id"],
                _RARE_SHINGLE_MAX_SETS + 1,
            )
            .groupBy("shingle")
            .agg(
                F.sort_array(F.collect_list(F.struct("set_id", "n_shingles"))).alias(
                    "holders"
                )
            )
            .filter(F.size(postings) <= _RARE_SHINGLE_MAX_SETS)
        )
        rare_shingles = self.store(rare_shingles.groupBy(postings).count(), "rare")
        leaves = rare_shingles.filter(F.size(postings) > 1).select(
            F.xxhash64(postings).alias("leaf"),
            postings[0]["set_id"].alias("anchor"),
            F.inline(postings),
        )
        rare_counts = (
            rare_shingles.select(F.inline(postings), "count")
            .groupBy("set_id")
            .agg(F.sum("count").alias("n_rare"))
        )
        slack = F.col("n_shingles") * (denominator - numerator) - F.zeroifnull(
            "n_rare"
        ) * (denominator + numerator)
        with_slack = self.store(
            clusters.join(rare_counts, "set_id", "left").withColumn("slack", slack),
            "crowds",
        )
        nodes = self.store(
            with_slack.groupBy("node").agg(
                F.max("slack").alias("most"), F.count("*").alias("size")
            ),
            "nodes",
        )
        candidates = join_groups(with_slack, nodes, "node", "size").filter(
            F.col("slack") + F.col("most") >= 0
        )
        is_unassigned = (F.col("slack") < 0) & (F.col("label") == F.col("set_id"))
        relabelled = candidates.withColumn(
            "label", F.when(is_unassigned, _UNASSIGNED).otherwise(F.col("label"))
        )
        return leaves, _skip_if_converged(
            self.store(relabelled.select(clusters.columns), "undecided")
        )

    def _random_leaves(self, clusters: DataFrame) -> DataFrame:
        """Assign each cluster member to at most `_RANDOM_SAMPLE_SLOTS` random leaves, keeping the cost linear.

        This connects nearly all of a cluster even if only 1% of its pairs are similar, as with templated pages filled
        from a small vocabulary. Nodes overlap, so each set picks its lowest node IDs to keep related sets together.
        """
        assignments = top_rows(clusters, ["set_id"], ["node"], _RANDOM_SAMPLE_SLOTS)
        nodes = assignments.groupBy("node").agg(
            F.count("*").alias("size"),
            F.ceil(F.sum(_leaf_fraction())).alias("leaves"),
            (F.min("label") < F.max("label")).alias("is_mixed"),
        )
        leaf = F.xxhash64("node", F.pmod(F.xxhash64("node", "set_id"), "leaves"))
        unresolved = join_groups(
            assignments, self.store(nodes.filter("is_mixed"), "nodes"), "node", "size"
        )
        return unresolved.select(
            leaf.alias("leaf"), leaf.alias("anchor"), "set_id", "n_shingles"
        )

    def _contracted(self, clusters: DataFrame, edges: DataFrame) -> DataFrame:
        """Relabel cluster members by their connected component in `edges`, preserving `_UNASSIGNED` labels."""
        if clusters.isEmpty():
            return clusters
        components = connected_components(edges).toDF("set_id", "component")
        label = F.when(
            F.col("label") != _UNASSIGNED, F.coalesce("component", "label")
        ).otherwise(_UNASSIGNED)
        relabelled = clusters.join(components, "set_id", "left").withColumn(
            "label", label
        )
        return _skip_if_converged(
            self.store(relabelled.select(clusters.columns), "contracted")
        )

    def _block_leaves(self, clusters: DataFrame) -> DataFrame:
        """Build leaves that pair each outlier (a set without its cluster's main label) with every other member.

        Outliers and the remaining sets are split into half-leaf blocks, and each outlier block is paired with every
        block. This covers all such pairs without overloading any task, but costs O(outliers * members).
        """
        labels = clusters.groupBy("node", "label").agg(
            F.count("*").alias("size"), F.sum(_leaf_fraction()).alias("share")
        )
        nodes = labels.groupBy("node").agg(
            F.sum("size").alias("size"),
            F.max_by("label", "share").alias("main_label"),
            F.ceil(2 * F.max("share")).alias("main_blocks"),
            F.ceil(2 * (F.sum("share") - F.max("share"))).alias("stray_blocks"),
        )
        main_blocks = F.col("main_blocks")
        outlier_blocks = F.col("stray_blocks")
        set_hash = F.xxhash64("set_id")
        is_outlier = F.col("label") != F.col("main_label")
        block = F.when(is_outlier, F.pmod(set_hash, outlier_blocks)).otherwise(
            outlier_blocks + F.pmod(set_hash, main_blocks)
        )
        paired_blocks = F.sequence(
            F.lit(0),
            F.when(is_outlier, outlier_blocks + main_blocks).otherwise(outlier_blocks)
            - 1,
        )
        leaf = F.xxhash64(
            "node",
            F.least(block, F.col("partner")),
            F.greatest(block, F.col("partner")),
        )
        return (
            join_groups(
                clusters,
                self.store(nodes.filter(outlier_blocks > 0), "nodes"),
                "node",
                "size",
            )
            .withColumn("partner", F.explode(paired_blocks))
            .select(leaf.alias("leaf"), leaf.alias("anchor"), "set_id", "n_shingles")
        )

    def _compare(self, leaves: DataFrame, set_texts: DataFrame) -> DataFrame:
        """Compare the sets within each leaf and return edges connecting the similar ones.

        Leaves with the same anchor overlap, so they are grouped into one tile, which receives each text only once.
        """
        assignments = leaves.groupBy("anchor", "set_id", "n_shingles").agg(
            F.collect_set("leaf").alias("leaves")
        )
        assignments = self.store(assignments, "seats")
        config = self.similarity
        (total_cost,) = assignments.agg(
            F.sum(F.col("n_shingles") + _ROW_COST_IN_SHINGLES)
        ).first()
        num_tiles = (
            (total_cost or 0) // _SHINGLES_PER_TILE
            + leaves.sparkSession.sparkContext.defaultParallelism
        )
        tiled = assignments.groupBy(
            F.pmod(F.xxhash64("anchor"), F.lit(num_tiles)).alias("tile"), "set_id"
        ).agg(F.flatten(F.collect_list("leaves")).alias("leaves"))

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            row_pairs = np.array(
                list(_find_spanning_edges(tile, config)), np.int64
            ).reshape(-1, 2)
            release_memory()
            endpoints = tile["set_id"].to_numpy()[row_pairs]
            return pa.table(
                {"one": endpoints.min(axis=1), "other": endpoints.max(axis=1)}
            )

        with_texts = tiled.hint("merge").join(set_texts, "set_id")
        return written(
            with_texts.groupBy("tile").applyInArrow(
                find_tile_edges, "one long, other long"
            ),
            "links",
        )


def _assign_child_nodes(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each member to its child nodes. Sampling is seeded by the node hash, so it is consistent across tasks."""
    num_children = F.floor(
        1 / threshold + F.pmod(F.xxhash64("node"), F.lit(2**20)) / 2**20
    )
    position = F.pmod(F.xxhash64("node", "child"), F.lit(SIGNATURE_TOKENS)).cast("int")
    token = F.substring("signature", position * TOKEN_BYTES + 1, TOKEN_BYTES)
    exploded = members.withColumn(
        "child", F.explode(F.sequence(F.lit(1), num_children))
    )
    return exploded.withColumn("node", F.xxhash64("node", "child", token)).drop("child")


def _leaf_fraction() -> Column:
    """Return the fraction of a leaf's capacity that a set uses."""
    return F.greatest(F.col("n_shingles") / _LEAF_SHINGLES, F.lit(1 / _LEAF_SETS))


def _skip_if_converged(clusters: DataFrame) -> DataFrame:
    """Return `clusters`, or an empty DataFrame if every cluster has a single label.

    No comparisons remain in that case, and the empty result lets Spark skip the downstream steps.
    """
    nodes = clusters.groupBy("node").agg(
        (F.min("label") < F.max("label")).alias("is_mixed")
    )
    mixed_nodes = nodes.filter("is_mixed").coalesce(
        clusters.sparkSession.sparkContext.defaultParallelism
    )
    return clusters.limit(0) if mixed_nodes.isEmpty() else clusters


def _filter_to_member_sets(rows: DataFrame, members: DataFrame) -> DataFrame:
    return rows.join(broadcast_if_small(members.select("set_id")), "set_id", "semi")


def _find_spanning_edges(
    tile: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of similar rows that share a leaf, skipping pairs already connected within the tile."""
    sets = build_shingle_sets(tile["text"].combine_chunks(), config.width)
    leaf_lists = tile["leaves"].combine_chunks()
    leaf_ids = leaf_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(leaf_lists).to_numpy()
    leaf_order = np.argsort(leaf_ids)
    numerator, denominator = config.ratio()
    component = np.arange(len(sets))
    for members in np.split(
        row_indices[leaf_order], find_run_starts(leaf_ids[leaf_order])[1:]
    ):
        if (component[members] == component[members[0]]).all():
            continue
        intersection = compute_intersection_sizes([sets[row] for row in members])
        union = (
            intersection.diagonal()[:, None] + intersection.diagonal() - intersection
        )
        pairs = members[
            np.argwhere(np.triu(denominator * intersection >= numerator * union, 1))
        ]
        while len(pairs := pairs[component[pairs[:, 0]] != component[pairs[:, 1]]]):
            src, dst = pairs[0]
            component[component == component[dst]] = component[src]
            yield src, dst
