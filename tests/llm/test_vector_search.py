import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.llm import queries
from meterloom.llm.hilbert import compute_hilbert_keys
from meterloom.llm.vector_search import CurveSearchConfig, nearest_neighbours
from tests.support import collect_sorted_rows


def make_vectors_df(spark, rows):
    """Build a vector DataFrame with extra columns whose names collide with the operator's internal columns."""
    conflicting_columns = dict.fromkeys(
        ["point", "vector", "asked", "score", "rank", "position"], F.lit("x")
    )
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).withColumns(conflicting_columns)


def brute_force_search(rows, is_query, k) -> list[tuple]:
    neighbours = []
    for i, (query_id, query) in enumerate(rows):
        if is_query(query_id):
            candidates = sorted(
                (math.dist(query, vector), vec_id)
                for vec_id, vector in rows[:i] + rows[i + 1 :]
            )
            neighbours += [
                (query_id, rank, vec_id, score)
                for rank, (score, vec_id) in enumerate(candidates[:k], 1)
            ]
    return sorted(neighbours)


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in compute_hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_search_on_sample_data_has_exact_scores_and_high_recall(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    rows = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    result = queries.nearest_vectors(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = collect_sorted_rows(result)
    expected = brute_force_search(rows, lambda vec_id: vec_id % 100 == 0, 10)
    by_id = dict(rows)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(by_id[row[0]], by_id[row[2]]) for row in actual], 1e-14
    )
    assert recall(actual, expected) >= 0.9


def test_narrow_windows_give_high_recall_on_clustered_vectors_including_unprobed_queries(
    spark, many_tasks
):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((200, 32)).repeat(
        30, axis=0
    ) + 0.1 * rng.standard_normal((6000, 32))
    rows = list(enumerate(matrix.tolist()))
    result = nearest_neighbours(
        make_vectors_df(spark, rows),
        F.col("vec_id") % 25 == 0,
        search=CurveSearchConfig(probes=20),
    )
    assert result.reach <= 60 and result.recall >= 0.98
    assert (
        recall(
            result.rows.collect(),
            brute_force_search(rows, lambda vec_id: vec_id % 25 == 0, 10),
        )
        >= 0.95
    )


def test_breaks_ties_by_smallest_id_with_many_duplicate_vectors(spark):
    lattice = [
        list(map(float, cell)) for cell in itertools.product(range(1, 6), repeat=3)
    ]
    vectors = lattice + [[3.0, 3.0, 3.0]] * 300
    rows = list(
        zip(np.random.default_rng(0).permutation(len(vectors)).tolist(), vectors)
    )
    result = nearest_neighbours(
        make_vectors_df(spark, rows), F.lit(True), 4, CurveSearchConfig(recall=1)
    )
    assert collect_sorted_rows(result.rows) == brute_force_search(
        rows, lambda vec_id: True, 4
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, -math.inf],
    ]
    valid_rows = [
        (1, [3.0]),
        (1, [3.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 12.0]),
        (-(2**63), [3.0, 0.0]),
    ]
    vectors = make_vectors_df(
        spark, [*valid_rows, (None, [3.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    is_query = F.when(F.col("vec_id") != 2, F.col("vec_id") > 0)
    assert collect_sorted_rows(nearest_neighbours(vectors, is_query).rows) == [
        (1, 1, -(2**63), 0),
        (1, 2, 2, 4),
        (1, 3, 2, 12),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_empty_result_without_candidates(spark, rows):
    result = nearest_neighbours(make_vectors_df(spark, rows), F.lit(True)).rows
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"] and result.isEmpty()
    )
