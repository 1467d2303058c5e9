import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterloom.llm import chosen_paths, queries
from meterloom.llm.chosen_paths import ChosenPathJoin, SimilarityConfig
from meterloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    tokenize_lowercase,
    prose,
)


def brute_force_components(rows, width):
    """Return a Counter of (doc_id, shingle count, component ID) by comparing all pairs that share a shingle."""
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in (tokenize_lowercase(text) for _, text in rows)
    ]
    groups = [{i} for i in range(len(rows))]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if (
                100 * overlap >= 80 * (len(shingles) + len(shingle_sets[j]) - overlap)
                and j not in groups[i]
            ):
                for member in (merged := groups[i] | groups[j]):
                    groups[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(i)
    component_ids = (
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    )
    return Counter(
        zip((doc_id for doc_id, _ in rows), map(len, shingle_sets), component_ids)
    )


def components(report_df):
    return Counter(
        map(tuple, report_df.select("doc_id", "n_shingles", "component_id").collect())
    )


def test_sample_matches_brute_force(spark, sample_tables):
    rows = queries.read_table(spark, sample_tables).select("doc_id", "text").collect()
    report_df = queries.near_duplicates(spark, sample_tables)
    assert components(report_df) == brute_force_components(rows, 4)
    assert report_df.filter("kept != (doc_id = component_id)").isEmpty()


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair in range(300):
        words = [f"w{pair}-{i}" for i in range(104)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 - pair % 2])),
        ]
    chain = [f"link{i}" for i in range(500)]
    rows += [
        (2000 - step, " ".join(chain[10 * step : 10 * step + 104]))
        for step in range(40)
    ]
    expected = brute_force_components(rows, 5)
    assert len({component for _, _, component in expected}) == 150 + 300 + 1
    assert components(find_near_duplicates(documents(spark, rows))) == expected


@pytest.mark.parametrize(
    "crowd_share", [0.1, 2], ids=["merged", "left at the last level"]
)
def test_buckets_exceeding_leaf_size_preserve_components(
    spark, many_tasks, monkeypatch, crowd_share
):
    monkeypatch.setattr(chosen_paths, "_CROWD_SHARE_OF_PATHS", crowd_share)
    monkeypatch.setattr(chosen_paths, "_LEAF_SETS", 8)
    base_text = prose(1, 150)
    variant_text = replace_random_words(prose(1, 150), 5, 0)
    rows = [(i, replace_random_words(base_text, i % 7, i)) for i in range(200)]
    rows += [(i, replace_random_words(variant_text, i % 3, i)) for i in range(200, 250)]
    assert components(
        find_near_duplicates(documents(spark, rows))
    ) == brute_force_components(rows, 5)


def test_finds_duplicates_among_templated_pages_without_block_comparison(
    spark, monkeypatch
):
    pages = [
        prose(1, 400) + "".join(f" own{page}-{word}" for word in range(130))
        for page in range(700)
    ]
    rows = list(
        enumerate(
            [
                *pages,
                *(
                    replace_random_words(page, 2, seed)
                    for seed, page in enumerate(pages[:20])
                ),
            ]
        )
    )
    original_block_leaves = ChosenPathJoin._block_leaves
    block_input_counts = []

    def block_leaves_spy(join, oversized_df):
        block_input_counts.append(oversized_df.count())
        return original_block_leaves(join, oversized_df)

    monkeypatch.setattr(ChosenPathJoin, "_block_leaves", block_leaves_spy)
    report_df = find_near_duplicates(documents(spark, rows))
    assert dict(report_df.select("doc_id", "component_id").collect()) == {
        i: i % 700 for i in range(720)
    }
    assert block_input_counts == [0]


def test_connects_templated_pages_with_low_cardinality_slots_without_block_comparison(
    spark, monkeypatch
):
    rng = random.Random(0)
    pages = [
        [f"w{i}-{rng.randrange(10) if i % 25 == 12 else 0}" for i in range(400)]
        for _ in range(2000)
    ]
    original_block_leaves = ChosenPathJoin._block_leaves
    block_output_counts = []

    def block_leaves_spy(join, oversized_df):
        block_output_counts.append(
            (blocks_df := original_block_leaves(join, oversized_df)).count()
        )
        return blocks_df

    monkeypatch.setattr(ChosenPathJoin, "_block_leaves", block_leaves_spy)
    report_df = find_near_duplicates(
        documents(spark, enumerate(map(" ".join, pages))), SimilarityConfig(width=4)
    )
    # Each differing slot changes 4 of 397 shingles, so pages are similar if at least 5 of the 16 slots match.
    slots = np.array([page[12::25] for page in pages])
    adjacency = sum(slot[:, None] == slot for slot in slots.T) >= 5
    reachable = np.arange(len(pages)) == 0
    for _ in range(6):
        reachable = adjacency[reachable].any(axis=0)
    assert reachable.all() and {row.component_id for row in report_df.collect()} == {0}
    assert block_output_counts == [0]


def test_edge_case_rows_match_brute_force(odd_docs):
    assert components(find_near_duplicates(odd_docs)) == brute_force_components(
        EDGE_CASE_ROWS, 5
    )


def test_deduplication_keeps_one_row_per_component_and_all_blank_texts(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert id_counts == Counter([1, 2, 3, 4, 6, 7, 9, 9, None, None, -(2**63), 13, 14])


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


def test_higher_recall_requires_more_trees():
    assert SimilarityConfig(threshold=1).trees() == 1
    assert SimilarityConfig(recall=0.9).trees() < SimilarityConfig(recall=0.999).trees()
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1)
