import re
from collections import Counter

import duckdb
import pytest

from meterloom.llm import queries
from meterloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import get_query_plan


def brute_force_dedup(rows, choose):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = Counter()
    for group in ids_by_text.values():
        keep_id = choose(
            (doc_id for doc_id in group if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, keep_id, len(group), doc_id == keep_id) for doc_id in group
        )
    return expected


def verdicts(report):
    return Counter(
        map(tuple, report.select("doc_id", "keep_id", "group_size", "kept").collect())
    )


def test_sample_matches_sql(spark, sample_tables):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_tables}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(
        map(tuple, queries.exact_duplicates(spark, sample_tables).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_edge_case_rows_match_brute_force(odd_docs, keep, choose):
    assert verdicts(find_exact_duplicates(odd_docs, keep)) == brute_force_dedup(
        EDGE_CASE_ROWS, choose
    )


def test_binary_tree_aggregation_handles_skewed_groups(spark, many_tasks):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else str(doc_id % 7001))
        for doc_id in range(18_000)
    ]
    report = find_exact_duplicates(
        documents(spark, rows).repartition(19), fan_in=2, rounds=4
    )
    assert verdicts(report) == brute_force_dedup(rows, min)


def test_drop_exact_duplicates_keeps_one_complete_row_per_text(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == odd_docs.columns and set(rows) <= set(
        odd_docs.collect()
    )
    assert sorted(row.text or "" for row in rows) == sorted(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )


def test_drop_exact_duplicates_shuffles_texts_once_without_python_udfs(
    spark, sample_tables
):
    plan = get_query_plan(
        drop_exact_duplicates(queries.read_table(spark, sample_tables))
    )
    assert len(re.findall(r"Exchange\nInput .*\brow#", plan)) == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_handles_empty_corpus(no_docs):
    assert drop_exact_duplicates(no_docs).isEmpty()
