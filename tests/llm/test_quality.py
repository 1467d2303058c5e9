from collections import Counter

import numpy as np
import pytest

from meterloom.llm import queries
from meterloom.llm.quality import drop_low_quality, resample_by_quality
from tests.llm.support import EDGE_CASE_ROWS, documents, prose


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    words = prose(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 100)][
        seed % 3
    ]


def test_sample_accuracy_on_held_out_labels(spark, sample_tables):
    labels_df = queries.read_table(spark, sample_tables, "labels")
    report_df = resample_by_quality(
        queries.read_table(spark, sample_tables), labels_df.where("doc_id % 2 = 0")
    )
    held_out = report_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert (held_out["kept"] == (held_out["quality"] == 1)).mean() >= 0.95
    assert held_out[held_out["quality"] == 1]["kept"].mean() >= 0.97


def test_quality_filter_generalizes_to_unlabelled_documents(spark):
    docs_df = documents(
        spark,
        [(i, make_corrupted_text(i) if i % 5 == 0 else prose(i)) for i in range(400)],
    )
    labels_df = make_labels_df(
        spark,
        [(i, int(i % 5 > 0)) for i in range(150)] + [(0, 1), (1, None), (None, 0)],
    )
    filtered_df = drop_low_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(400) if i % 5
    ]


def test_resampling_keeps_top_k_keys_with_gumbel_noise(spark, many_tasks):
    docs_df = documents(spark, [(i, prose(i % 50, 3)) for i in range(4000)])
    report = resample_by_quality(
        docs_df, make_labels_df(spark, [(1, 1), (2, 1)]), keep=1234
    ).toPandas()
    assert set(report[report["kept"]].index) == set(
        report.nlargest(1234, "sample_key").index
    )
    noise = report["sample_key"] - report["log_weight"]
    assert (noise.mean(), noise.std()) == pytest.approx(
        (np.euler_gamma, np.pi / np.sqrt(6)), abs=0.07
    )


@pytest.mark.parametrize("labels", [[], [(7, 1), (7, 1), (13, 1)]])
def test_keeps_all_edge_case_rows_when_no_labels_are_negative(spark, odd_docs, labels):
    report = resample_by_quality(odd_docs, make_labels_df(spark, labels)).collect()
    assert [row.kept for row in report] == [True] * len(EDGE_CASE_ROWS)
    assert {
        row.log_weight for row in report if row.doc_id in (1, 2, 3) or not labels
    } == {0}


def test_keeps_all_documents_when_no_positive_label_matches(spark):
    docs_df = documents(spark, [(i, prose(i)) for i in range(20)])
    assert (
        drop_low_quality(docs_df, make_labels_df(spark, [(1, 0), (999, 1)])).count()
        == 20
    )


def test_weights_match_reference_ngram_counts_across_text_lengths(spark):
    texts = ["ab cd ab", "AB ab ab 12", "cd AB " * 100, "12"]

    def ngrams(text: str) -> list[tuple]:
        words = text.split()
        shapes = [
            (word.islower(), word.isdigit(), word == prev_word)
            for prev_word, word in zip([None, *words], words)
        ]
        feature_specs = enumerate([(words, 1), (words, 2), (shapes, 1), (shapes, 3)])
        return [
            (kind, *sequence[: i + 1][-n:])
            for kind, (sequence, n) in feature_specs
            for i in range(len(sequence))
        ]

    target = Counter(ngrams(texts[0]))
    raw = Counter(ngram for text in texts for ngram in ngrams(text))
    log_ratios = {
        ngram: np.log(
            (target[ngram] + 5) / (raw[ngram] * target.total() / raw.total() + 5)
        )
        for ngram in raw
    }
    expected = [
        sum(map(log_ratios.get, ngrams(text))) * 128 / len(text.split())
        for text in texts
    ]
    report_df = resample_by_quality(
        documents(spark, enumerate(texts)), make_labels_df(spark, [(0, 1)])
    )
    assert [
        row.log_weight for row in report_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected)


def test_handles_empty_input(spark, no_docs):
    assert drop_low_quality(no_docs, make_labels_df(spark, [(1, 1)])).isEmpty()
