import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from meterloom.llm import queries
from meterloom.llm.filter_audit import audit_filters, evaluate_filters
from tests.llm.support import EDGE_CASE_ROWS, VOCABULARY, documents, write_corpus
from tests.support import assert_matches_sql, get_query_plan, collect_sorted_rows

BOUNDARY_TEXTS = [
    " ".join(VOCABULARY[:99]),
    " ".join(VOCABULARY[:100]),
    " ".join(VOCABULARY[:80] + VOCABULARY[:20]),
    " ".join(VOCABULARY[:79] + VOCABULARY[:21]),
    "\xa0".join(VOCABULARY[:200]),
    "A" + "🙂" * 9,
    "A" + "🙂" * 8,
    "É|",
]


def test_sample_audit_matches_sql_for_all_filter_orders(spark, sample_tables):
    audit = queries.filter_interactions(spark, sample_tables)
    assert_matches_sql(audit, queries.FILTER_INTERACTIONS_SQL, sample_tables)


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, *enumerate(BOUNDARY_TEXTS, 100)], []],
    ids=["odd", "empty"],
)
def test_audit_handles_edge_case_rows_and_conflicting_labels(spark, tmp_path, rows):
    labels = [
        (7, 1, 0),
        (7, 1, 0),
        (8, 0, 1),
        (8, 1, None),
        (4, None, 1),
        (None, 1, 1),
        (999, 1, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    folder = write_corpus(tmp_path, documents=documents(spark, rows), labels=labels_df)
    assert_matches_sql(
        queries.filter_interactions(spark, folder),
        queries.FILTER_INTERACTIONS_SQL,
        folder,
    )


def test_flags_duplicate_only_if_same_text_has_smaller_id(spark):
    docs = documents(
        spark,
        [
            (2, "a"),
            (2, "a"),
            (3, "a"),
            (None, "a"),
            (None, "b"),
            (9, "b"),
            (5, None),
            (6, ""),
        ],
    )
    flags_df = evaluate_filters(
        docs, {"opens_with_b": F.get("words", 0) == "b"}, "copy", F.col("digest")
    )
    assert collect_sorted_rows(flags_df.filter("copy"), "doc_id") == [(3,), (6,)]
    assert collect_sorted_rows(flags_df.filter("opens_with_b"), "doc_id", "digest") == [
        (None, "digest"),
        (9, "digest"),
    ]
    assert flags_df.dropna(subset=["copy", "opens_with_b"]).count() == 8


@pytest.mark.parametrize("names", [["only"], ["short", "spam", "rude", "old"]])
def test_shapley_values_match_removal_counts_over_all_filter_orders(
    spark, many_tasks, names
):
    rng = random.Random(1)
    rows = [
        {name: rng.choice([True, False, False, None]) for name in names}
        for _ in range(300)
    ]
    flags_df = spark.createDataFrame(
        rows, ", ".join(f"{name} boolean" for name in names)
    )
    removal_counts = Counter(
        next(filter(row.get, order), None)
        for order in permutations(names)
        for row in rows
    )
    audit = audit_filters(
        flags_df, names, F.lit(None).cast("string"), {}, separator=">"
    )
    assert {
        (row.filter_order.split(">")[row.step - 1], row.shapley)
        for row in audit.collect()
    } == {(name, removal_counts[name]) for name in names}
    assert "Join" not in get_query_plan(audit) and "partial_count" in get_query_plan(
        audit
    )


@pytest.mark.parametrize("names", ["", "AA", "ABCDEFGH"])
def test_rejects_empty_duplicate_or_too_many_filters(no_docs, names):
    with pytest.raises(ValueError):
        audit_filters(no_docs, list(names), F.col("lang"), {})
