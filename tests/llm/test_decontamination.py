"""Tests for benchmark decontamination. All benchmark items defined here are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterloom.llm import decontamination, queries
from meterloom.llm.corpus import select_keyed_texts
from meterloom.llm.decontamination import (
    LeakSearchConfig,
    common_subsequence_weight,
    drop_contaminated,
    find_leaks,
)
from meterloom.llm.latent_search import (
    CosineSearch,
    split_passages,
    fit_space,
    extract_normalized_words,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, replace_random_words, prose


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def extract_passage_terms(texts):
    return split_passages(extract_normalized_words(pa.array(texts))).terms


def tf_idf_matrix(space, terms):
    """Return a dense TF-IDF matrix with one row per passage and one column per term in the latent space."""
    matrix = np.zeros((len(terms), len(space.basis)), np.float32)
    np.put_along_axis(matrix, space.rows[terms], space.weights(terms), axis=1)
    return matrix[:, 1:]


def test_max_weight_common_subsequence():
    matches = np.array(list("abcd"))[:, None] == np.array(list("dxabxc"))
    assert common_subsequence_weight(matches, np.ones(4)) == 3
    assert common_subsequence_weight(matches, np.array([1, 1, 1, 5])) == 5


def test_sample_leaks_match_substring_search(spark, sample_tables):
    items = queries.read_table(spark, sample_tables, "benchmark").collect()
    texts = [
        (row.doc_id, row.text.upper())
        for row in queries.read_table(spark, sample_tables).collect()
    ]
    expected = [
        (doc_id, item.item_id)
        for doc_id, text in texts
        for item in items
        if item.text.upper() in text
    ]
    leaks = queries.benchmark_leaks(spark, sample_tables).select("doc_id", "item_id")
    assert expected and sorted(leaks.collect()) == sorted(expected)


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(rank=64), LeakSearchConfig(block_bytes=30_000)],
    ids=["low rank", "blocks"],
)
def test_detects_paraphrased_items_without_false_positives(spark, search):
    items = {item_id: prose(5000 + item_id, 15 + item_id) for item_id in range(80)}
    edits = [
        lambda words: [word.upper() + "," for word in words],
        lambda words: replace_random_words(" ".join(words), len(words) // 5, 0).split(),
        lambda words: [
            f"“{word}” indeed" if i % 4 == 0 else word for i, word in enumerate(words)
        ],
        lambda words: words[len(words) // 2 :] + words[: len(words) // 2],
    ]
    rows = [(doc_id, prose(doc_id, 400)) for doc_id in range(100, 400)]
    for item_id, item in items.items():
        rows.append(
            (
                item_id,
                " ".join(
                    [
                        prose(item_id, 7 * item_id),
                        *edits[item_id % 4](item.split()),
                        prose(900),
                    ]
                ),
            )
        )
    leaks = find_leaks(
        documents(spark, rows), make_benchmark_df(spark, items.items()), search
    )
    assert sorted(leaks.select("doc_id", "item_id").collect()) == [
        (item_id, item_id) for item_id in items
    ]


def test_reordered_question_requires_answer_match(spark):
    words = [f"question{i}" for i in range(20)]
    reordered = " ".join(words[10:] + words[:10])
    benchmark = spark.createDataFrame(
        [(1, " ".join(words), "forty two")], "item_id long, text string, answer string"
    )
    docs = documents(
        spark,
        [
            (1, f"{reordered} It is Forty-Two."),
            (2, f"{reordered} Nobody knows."),
            (3, prose(3)),
        ],
    )
    assert find_leaks(docs, benchmark).select("doc_id", "answer_found").collect() == [
        (1, True)
    ]


def test_detects_partial_quotes_but_ignores_short_overlaps_and_boilerplate(spark):
    boilerplate = "read the question below with care and then choose the one answer that fits it best"
    medium = prose(6001, 48).split()
    long = prose(6002, 200).split()
    quotes = [medium[:24], medium[12:36], long[80:112], long[101:114], long[101:113]]
    rows = [
        (doc_id, f"{prose(doc_id, 37)} so {' '.join(quote)} so {prose(50)}")
        for doc_id, quote in enumerate(quotes)
    ]
    rows += [(10, " ".join(long[:7])), (11, " ".join(long[7:14]))]
    rows += [
        (doc_id, f"{boilerplate} {prose(doc_id, 40)}") for doc_id in range(100, 200)
    ]
    benchmark = make_benchmark_df(
        spark,
        [
            (1, " ".join(medium)),
            (2, " ".join(long)),
            (3, f"{boilerplate} {prose(6003, 30)}"),
        ],
    )
    leaks = find_leaks(documents(spark, rows), benchmark).collect()
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert all(0 < leak.in_order < 1 and leak.cosine > 0 for leak in leaks)


def test_quoted_short_items_require_answer_match_or_rare_words(spark):
    items = [
        (1, "Who wrote the blue book?", "Ada Quill"),
        (2, "Zorbic flanges quiver wetly", None),
        (3, "book", None),
    ]
    rows = [
        (1, f"{prose(1)} WHO wrote the blue book? It was Ada Quill."),
        (2, "The blue book: who wrote it? Ada Quill."),
        (3, f"{prose(3)} zorbic flanges, quiver wetly"),
        *(
            (doc_id, f"Who wrote the blue book? {prose(doc_id)}")
            for doc_id in range(100, 200)
        ),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    leaks = find_leaks(documents(spark, rows), benchmark).select(
        "doc_id", "item_id", "answer_found"
    )
    assert sorted(leaks.collect()) == [(1, 1, True), (3, 2, False)]


def test_latent_space_approximates_exact_svd_and_search_has_high_recall(spark):
    items = [prose(7000 + i, 48) for i in range(150)]
    texts = [
        f"{prose(seed, seed % 40)} {replace_random_words(item, seed % 30, seed)}"
        for seed, item in enumerate(items * 3)
    ]
    query_terms = extract_passage_terms(items)
    doc_terms = extract_passage_terms(texts)
    space = fit_space(
        select_keyed_texts(documents(spark, enumerate(texts))),
        make_benchmark_df(spark, enumerate(items)),
        128,
    )

    matrix = np.vstack(
        [
            tf_idf_matrix(space, query_terms)
            * (len(doc_terms) / len(query_terms)) ** 0.5,
            tf_idf_matrix(space, doc_terms),
        ]
    )
    optimal_energy = np.linalg.eigvalsh(matrix @ matrix.T)[-128:].sum()
    assert np.square(matrix @ space.basis[1:]).sum() >= 0.85 * optimal_energy

    cosines = tf_idf_matrix(space, doc_terms) @ tf_idf_matrix(space, query_terms).T
    hits = list(CosineSearch(space, query_terms, 0.3).hits(doc_terms))
    assert [cosine for _, _, cosine in hits] == pytest.approx(
        [cosines[i, j] for i, j, _ in hits], abs=1e-5
    )
    assert len(hits) >= 0.9 * (cosines >= 0.3).sum() > 1000


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    spaces = []
    monkeypatch.setattr(
        decontamination,
        "fit_space",
        lambda *args: spaces.append(fit_space(*args)) or spaces[0],
    )
    docs = spark.range(50_000).selectExpr(
        "id AS doc_id", "concat('left', id % 5, ' right', id % 7) AS text"
    )
    find_leaks(docs, make_benchmark_df(spark, [(1, "zorbic flanges")]))
    # Passage vectors have unit norm, so the corpus contributes its passage count to the sum of squared singular values.
    # The benchmark contributes the same amount.
    scales = spaces[0].scales
    assert (scales[scales > 0] ** -2).sum() == pytest.approx(2 * 50_000, rel=1e-3)


def test_fit_space_scans_texts_twice_regardless_of_matrix_product_count(spark):
    texts_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            texts_read.add(len(batch))
            yield batch

    texts = select_keyed_texts(
        documents(spark, [(doc_id, prose(doc_id, 60)) for doc_id in range(40)])
    )
    fit_space(
        texts.mapInArrow(count_rows, texts.schema),
        make_benchmark_df(spark, [(1, prose(99, 40))]),
        16,
    )
    assert texts_read.value == 2 * 40


def test_word_normalization_is_consistent_for_ascii_and_non_ascii_text():
    words = extract_normalized_words(
        pa.array(["skipped", "STRASSE, Nine", "“Straße” NINE", "strasse nine"]).slice(1)
    )
    assert words.bounds.tolist() == [0, 2, 4, 6]
    assert words.hashes.tolist() == words.hashes[:2].tolist() * 3


def test_detects_edited_short_items_and_items_without_spaces(spark):
    cjk_text = "在下面四个选项里哪一个最能说明河流上游的森林减少以后下游城市为什么更容易发生洪水"
    items = [
        (1, "Which zorbic flange quivers wetly?", "The seventh"),
        (2, f"{cjk_text}？", None),
    ]
    rows = [
        (
            1,
            f"{prose(1)} Which zorbic old flange quivers wetly? The seventh. {prose(2)}",
        ),
        (2, cjk_text),
        (
            3,
            f"{prose(3)}问题：{cjk_text[:11]}啊{cjk_text[12:23]}呢{cjk_text[23:31]}吗{cjk_text[32:]}",
        ),
        (4, f" {prose(4, 15)} ".join(["Which zorbic", "flange", "quivers", "wetly"])),
        *((doc_id, prose(doc_id)) for doc_id in range(100, 200)),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    leaks = find_leaks(documents(spark, rows), benchmark)
    assert sorted(leaks.select("doc_id", "item_id").collect()) == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_cosine_search_alone_finds_paraphrases_in_large_benchmark_with_few_candidates(
    spark,
):
    items = [prose(10_000 + i, 40) for i in range(3000)]
    clean = [prose(seed, 400) for seed in range(200)]
    contaminated = [
        f"{prose(seed, seed % 50)} {replace_random_words(items[seed], 8, seed)} {prose(-seed, 30)}"
        for seed in range(200)
    ]
    docs = documents(spark, enumerate(contaminated + clean))
    benchmark = make_benchmark_df(spark, enumerate(items))
    leaks = find_leaks(
        docs, benchmark, LeakSearchConfig(look_up_quotes=False)
    ).collect()
    assert len(leaks) >= 0.9 * len(contaminated)
    assert all(
        leak.doc_id == leak.item_id and leak.found_by == "search" for leak in leaks
    )

    space = fit_space(select_keyed_texts(docs), benchmark, LeakSearchConfig.rank)
    query_terms = extract_passage_terms(items)
    doc_terms = extract_passage_terms(clean[:40])
    candidates, _ = CosineSearch(
        space, query_terms, LeakSearchConfig.min_cosine
    ).candidates(doc_terms)
    assert len(candidates) / len(doc_terms) < 0.01 * len(query_terms)


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    tail = " ".join(prose(13, 120_000).split()[-30:])
    items = [
        (1, prose(7)),
        (1, prose(7)),
        (None, prose(11)),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, tail),
    ]
    leaks = (
        find_leaks(odd_docs, make_benchmark_df(spark, items))
        .select("doc_id", "item_id")
        .collect()
    )
    assert Counter(leaks) == Counter([(7, 1), (7, 1), (8, 1), (None, None), (13, 5)])


def test_drop_contaminated_distinguishes_texts_with_same_id(spark, odd_docs):
    clean_df = drop_contaminated(odd_docs, make_benchmark_df(spark, [(1, prose(9))]))
    assert clean_df.columns == odd_docs.columns
    assert Counter(clean_df.select("doc_id", "text").collect()) == Counter(
        row for row in EDGE_CASE_ROWS if row[1] != prose(9)
    )


def test_handles_empty_corpus_and_empty_benchmark(spark, odd_docs, no_docs):
    assert drop_contaminated(
        no_docs, make_benchmark_df(spark, [(1, prose(1))])
    ).isEmpty()
    assert drop_contaminated(odd_docs, make_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
