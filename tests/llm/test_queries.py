from collections import Counter

import pytest

from meterloom.llm import queries
from tests.llm.support import EDGE_CASE_ROWS, write_corpus


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.exact_duplicates,
        queries.license_notices,
        queries.language_model_scores,
        queries.secret_spans,
    ],
)
def test_report_has_one_row_per_edge_case_row(spark, tmp_path, odd_docs, query):
    report = query(spark, write_corpus(tmp_path, documents=odd_docs)).collect()
    assert Counter(row.doc_id for row in report) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
