"""Group accounts that are connected, directly or transitively, by listing the same meter."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.numbers import coalesce_zero, total
from meterloom.operators.customers import listed_meters, valid_listings
from meterloom.operators.joins import lookup_join
from meterloom.workspace import checkpoint, written

_LINKS_PER_TASK = 250_000


def account_groups(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each listed account with its group's ID (the lowest account ID in the group), size and usage."""
    meters = listed_meters(customers)
    # Linking each account that lists a meter to the meter's owner connects them without generating all pairs.
    owners = lookup_join(
        valid_listings(customers),
        meters.withColumnRenamed("account_id", "holder"),
        ["meter_id"],
    )
    edges = owners.select("account_id", "holder").where(
        F.col("account_id") != F.col("holder")
    )
    edges = written(edges.distinct(), "links")
    usage = readings.groupBy("meter_id").agg(total("kwh").alias("kwh"))
    account_totals = (
        meters.join(usage, "meter_id", "left")
        .unionByName(
            valid_listings(customers).select("account_id"), allowMissingColumns=True
        )
        .groupBy("account_id")
        .agg(F.count("meter_id").alias("meters"), total("kwh").alias("kwh"))
    )
    labelled = account_totals.join(
        connected_components(edges).toDF("account_id", "component"),
        "account_id",
        "left",
    )
    accounts = checkpoint(
        labelled.withColumn("component", F.coalesce("component", "account_id"))
    )
    groups = accounts.groupBy("component").agg(
        F.min("account_id").alias("group_id"),
        F.count("*").alias("group_accounts"),
        F.sum("meters").alias("group_meters"),
        coalesce_zero(total("kwh")).alias("group_kwh"),
    )
    return lookup_join(
        accounts.select("account_id", "component"), groups, ["component"]
    ).drop("component")


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each `node` with the root of its `component`, given materialised `edges` with two bigint columns.

    Each task runs union-find on its own partition. Nodes that appear in several partitions connect their local
    roots, forming a smaller graph that is solved recursively. Roots are chosen by a hash seeded with `depth`,
    so even a long chain shrinks by a steady factor and the recursion depth is logarithmic.
    """
    src, dst = edges.columns
    n_partitions = edges.count() // _LINKS_PER_TASK + 1
    bidirectional = edges.select(
        F.explode(F.array(F.array(src, dst), F.array(dst, src))).alias("ends")
    )
    adjacency = bidirectional.select(
        F.col("ends")[0].alias("node"), F.col("ends")[1].alias("neighbour")
    )
    partitioned = (
        adjacency.hint("rebalance", "node")
        .sortWithinPartitions("node")
        .coalesce(n_partitions)
    )
    roots = written(
        partitioned.mapInPandas(
            lambda batches: _roots_by_part(batches, depth), "node bigint, root bigint"
        ),
        "roots",
    )
    min_roots = roots.groupBy("node").agg(F.min("root").alias("chosen"))
    conflicts = lookup_join(roots, min_roots, ["node"]).where(
        F.col("root") != F.col("chosen")
    )
    contracted_edges = written(
        conflicts.select("root", "chosen").distinct().coalesce(n_partitions), "links"
    )
    if contracted_edges.isEmpty():
        return min_roots.toDF("node", "component")
    root_components = connected_components(contracted_edges, depth + 1).toDF(
        "chosen", "component"
    )
    nodes = lookup_join(min_roots, root_components, ["chosen"], "left")
    return written(
        nodes.select("node", F.coalesce("component", "chosen").alias("component")),
        "components",
    )


def _roots_by_part(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    """Find a partition's local roots, processing its edges in chunks if a high-degree node makes it too large."""
    buffer = []
    for batch in batches:
        buffer.append(batch.to_numpy(np.int64))
        if sum(map(len, buffer)) >= 4 * _LINKS_PER_TASK:
            yield _local_roots(np.concatenate(buffer), seed)
            buffer = []
    if buffer:
        yield _local_roots(np.concatenate(buffer), seed)


def _local_roots(edges: np.ndarray, seed: int) -> pd.DataFrame:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    priority_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
    )
    left, right = np.argsort(priority_order)[endpoints.reshape(-1, 2)].T
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame(
        {"node": nodes[priority_order], "root": nodes[priority_order][root]}
    )
