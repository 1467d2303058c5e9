from collections import Counter

import pytest

import corpus_pipeline
from meterloom.llm import decontamination
from meterloom.llm.latent_search import fit_space
from tests.llm.support import EDGE_CASE_ROWS, documents, replace_random_words, prose


def write_corpus(spark, corpus_dir, rows, labels, benchmark_rows):
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # The low-quality documents, duplicates and benchmark item are synthetic.
    clean = [(i, prose(i, 200)) for i in range(100, 300)]
    low_quality = [(i, " | ".join(prose(i).split())) for i in range(20, 60)]
    injected = [
        (1, prose(100, 200)),
        (301, replace_random_words(prose(101, 200), 2, 0)),
        (302, f"{prose(302)} {prose(999, 30)}"),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in (clean + low_quality)[::2]]
    corpus_dir = write_corpus(
        spark, tmp_path, clean + low_quality + injected, labels, [(0, prose(999, 30))]
    )

    docs_df, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        result_df = spark.read.parquet(f"{corpus_dir}/{name}")
        assert result_df.columns == docs_df.columns or name == "packing"
        removed_ids.append(
            {
                row.doc_id
                for row in docs_df.select("doc_id")
                .subtract(result_df.select("doc_id"))
                .collect()
            }
        )
        docs_df = result_df
    assert removed_ids == [set(range(20, 60)), {1}, {301}, {302}, set()]


def test_decontamination_fits_on_all_documents(spark, tmp_path, monkeypatch):
    spaces = []
    monkeypatch.setattr(
        decontamination,
        "fit_space",
        lambda *args: spaces.append(fit_space(*args)) or spaces[0],
    )
    # The benchmark item is synthetic.
    corpus_dir = write_corpus(spark, tmp_path, [], [], [(0, "zorbic flanges")])
    docs_df = spark.range(40_000, numPartitions=2).selectExpr(
        "id AS doc_id", "concat('word', id % 4) AS text"
    )
    assert corpus_pipeline.decontamination(spark, docs_df, corpus_dir).count() == 40_000
    # Each word is an axis whose eigenvalue is its document count. The benchmark has the same weight as the corpus.
    scales = spaces[0].scales
    assert scales[scales > 0] ** -2 == pytest.approx([40_000] + [10_000] * 4, rel=1e-3)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    labels = [(7, 1), (7, 1), (8, None), (None, 0)]
    benchmark_rows = [(None, None), (1, prose(10))]
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, EDGE_CASE_ROWS, labels, benchmark_rows)
    )
    packed_ids = Counter(row.doc_id for row in pieces_df.filter("piece = 0").collect())
    assert packed_ids == Counter([2, 3, 4, 6, 8, 9, None, 2**63 - 1, 13, 14])


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
