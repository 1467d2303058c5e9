import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm import queries
from meterloom.llm.packing import ID_TYPE, pack_sequences, assign_pieces_to_sequences
from meterloom.llm.packing_plan import pack_best_fit, plan_patterns
from meterloom.llm.tokenizing import tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents


def cut(token_ids, capacity):
    return [
        token_ids[start : start + capacity]
        for start in range(0, len(token_ids), capacity)
    ]


def assert_gapless(assignments, capacity):
    assignments = assignments.sort_values(["sequence_id", "offset"])
    end_offsets = assignments.groupby("sequence_id")["length"].cumsum()
    assert (end_offsets - assignments["length"]).tolist() == assignments[
        "offset"
    ].tolist() and end_offsets.max() <= capacity


def test_planner_outperforms_best_fit_on_greedy_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert pack_best_fit(histogram, 100, {}).total() == 1100
    assert plan_patterns(histogram, 100) == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11), max_size=12
    )
)
def test_plan_includes_every_piece_exactly_once(histogram):
    plan = plan_patterns(histogram, 40)
    planned_counts = Counter()
    for pattern, count in plan.items():
        assert 0 < sum(pattern) <= 40 and count > 0
        for length in pattern:
            planned_counts[length] += count
    assert planned_counts == histogram


def test_sample_is_tokenized_correctly_and_packed_within_one_sequence_of_lower_bound(
    spark, sample_tables, plain_ids
):
    assignments = queries.packed_pieces(spark, sample_tables).toPandas()
    expected = [
        [
            row.doc_id,
            piece_index,
            piece_index * 2048,
            len(piece),
            zlib.crc32(np.array(piece, "<u4").tobytes()),
        ]
        for row in queries.read_table(spark, sample_tables).collect()
        for piece_index, piece in enumerate(
            cut([*plain_ids(queries.TOKENIZER, row.text), 0], 2048)
        )
    ]
    assert sorted(
        assignments[["doc_id", "piece", "start", "length", "ids_crc32"]].values.tolist()
    ) == sorted(expected)
    assert_gapless(assignments, 2048)
    assert (
        assignments["sequence_id"].nunique()
        <= math.ceil(assignments["length"].sum() / 2048) + 1
    )


def test_edge_case_rows_round_trip_through_packing(odd_docs, plain_ids):
    unpacked = Counter()
    for sequence in pack_sequences(
        odd_docs, tokenizer_path(queries.TOKENIZER), 300, 7
    ).collect():
        token_ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert len(token_ids) == sum(part.length for part in sequence.pieces) <= 300
        for part in sequence.pieces:
            unpacked[
                part.doc_id,
                part.piece,
                *token_ids[part.offset : part.offset + part.length],
            ] += 1
    assert unpacked == Counter(
        (doc_id, piece_index, *piece)
        for doc_id, text in EDGE_CASE_ROWS
        for piece_index, piece in enumerate(
            cut([*plain_ids(queries.TOKENIZER, text), 7], 300)
        )
    )


def test_identical_pieces_get_unique_positions(spark, many_tasks):
    assignments = assign_pieces_to_sequences(
        spark.createDataFrame([(3,)] * 4000 + [(4,)] * 2000, "length long"), 10
    ).toPandas()
    assert_gapless(assignments, 10)
    assert (len(assignments), assignments["sequence_id"].nunique()) == (6000, 2000)


def test_handles_empty_input_and_rejects_invalid_lengths(spark, no_docs):
    assert queries.build_packing_manifest(no_docs).isEmpty()
    with pytest.raises(ValueError):
        assign_pieces_to_sequences(
            spark.createDataFrame([(11,), (None,)], "length long"), 10
        )


def test_special_token_in_text_is_encoded_as_one_token(spark):
    (piece,) = queries.build_packing_manifest(
        documents(spark, [(1, "a <|endoftext|> b")])
    ).collect()
    assert piece.length == 4
