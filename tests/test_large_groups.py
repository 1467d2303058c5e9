"""Test the distributed operators for groups too large for one task against plain Python results."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterloom.operators.account_groups import connected_components
from meterloom.operators.joins import broadcast_if_small, lookup_join, salted_join
from meterloom.operators.ordering import (
    exact_medians,
    with_row_number,
    with_rank,
    with_previous,
)
from tests.support import make_df, get_query_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "id bigint, team string, value bigint"
_rng = random.Random(3)
ROWS = [
    (i, _rng.choice("aaaab"), _rng.choice([0, _rng.randint(-40, 40)]))
    for i in range(-100, 500)
]
ROWS += [(500, "single", 1), (501, "pair", 1), (502, "pair", 4)]
VALUES_BY_TEAM = {
    team: [row[2] for row in ROWS if row[1] == team] for _, team, _ in ROWS
}


def test_row_numbers_are_consecutive(spark):
    result = with_row_number(make_df(spark, SCHEMA, ROWS), [F.desc("value"), "id"])
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert collect_sorted_rows(result, "position", "id") == [
        (pos, row[0]) for pos, row in enumerate(sorted_rows, 1)
    ]
    assert "SinglePartition" not in get_query_plan(result)


def test_ties_share_a_rank(spark):
    result = with_rank(make_df(spark, SCHEMA, ROWS), "value", within=["team"])
    assert collect_sorted_rows(result, "id", "rank", "running_sum") == [
        (
            i,
            1 + sum(other > value for other in VALUES_BY_TEAM[team]),
            sum(v for v in VALUES_BY_TEAM[team] if v >= value),
        )
        for i, team, value in ROWS
    ]


def test_medians_are_exact(spark):
    medians = dict(
        collect_sorted_rows(
            exact_medians(make_df(spark, SCHEMA, ROWS), "value", ["team"])
        )
    )
    assert medians == {
        team: statistics.median(values) for team, values in VALUES_BY_TEAM.items()
    }


@pytest.mark.parametrize("cuts", [[], [-3.0, 1.0, 2.0, 4.0, 77.0, 77.0, 501.5]])
def test_with_previous_lags_across_range_boundaries(spark, cuts):
    last_by_team, expected = {}, []
    for i, team, value in ROWS:
        expected.append((i, last_by_team.get(team)))
        last_by_team[team] = value
    result = with_previous(
        make_df(spark, SCHEMA, ROWS), ["team"], "id", F.col("value"), cuts
    )
    assert collect_sorted_rows(result, "id", "previous") == expected


def test_connected_components_handle_long_chains_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr("meterloom.operators.account_groups._LINKS_PER_TASK", 20)
    chain = list(range(150))
    star = list(range(1000, 1200))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[77]) for leaf in star),
        (-5, -5),
        (2**63 - 1, -(2**63)),
    ]
    members = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [[-(2**63), 2**63 - 1], [-5], chain, star]


def test_lookup_join_supports_aqe_skew_handling(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(50_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 10 = 0, id, -1)")
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 50_000
    assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize(
    "id_length, join", [(20, "BroadcastHashJoin"), (100_000, "SortMergeJoin")]
)
def test_broadcasts_only_small_dataframes(spark, id_length, join):
    meters_df = spark.range(1000).select(
        F.lpad(F.col("id").cast("string"), id_length, "0").alias("meter_id")
    )
    assert join in get_query_plan(
        meters_df.join(broadcast_if_small(meters_df), "meter_id")
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    requests_df = spark.range(400).select(
        F.col("id").alias("request_id"), (F.col("id") > 0).alias("key")
    )
    facts_df = spark.range(6).select((F.col("id") > 2).alias("key"))
    counts_df = (
        salted_join(requests_df, facts_df, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [count for _, count in counts_df.collect()]
    assert sum(partition_sizes) == 1200 and max(partition_sizes) < 600
