import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterloom.llm import context_mixing, queries
from meterloom.llm.context_mixing import (
    MixingModel,
    train_and_score_corpus,
    score_documents,
    train_mixing_model,
)
from meterloom.llm.unigram import unigram_scores
from tests.llm.support import EDGE_CASE_ROWS, documents, tokenize_lowercase, prose


def reference_unigram_scores(texts, train_texts):
    """Return (token count, known token count, training token count, log10 probability) for each text."""
    counts = Counter(
        token for text in train_texts for token in [*tokenize_lowercase(text), None]
    )
    total = counts.total()
    frequencies = [
        [counts[token] for token in [*tokenize_lowercase(text), None]] for text in texts
    ]
    return [
        (
            len(row),
            np.count_nonzero(row),
            total,
            sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in row),
        )
        for row in frequencies
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_mixing_model(
        documents(spark, [(i, prose(i, 300)) for i in range(100)])
    )


def bits_per_byte(spark, model, texts):
    scores_df = score_documents(documents(spark, enumerate(texts)), model)
    return [row.bits_per_byte for row in scores_df.orderBy("doc_id").collect()]


def predict_windows(spark, model, windows):
    df = spark.createDataFrame(
        [(int.from_bytes(window, "big"), 1) for window in windows],
        "window long, count long",
    )
    joined = context_mixing._with_match_counts(df, model.counts).toArrow()
    (batch,) = joined.sort_by("window").combine_chunks().to_batches()
    return context_mixing._predict(
        batch["window"].to_numpy(),
        context_mixing._get_match_counts(batch),
        model.parameters,
    )


def test_language_model_scores_on_sample_data(spark, sample_tables):
    docs = queries.read_table(spark, sample_tables).orderBy("doc_id").toPandas()
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in docs["doc_id"]]
    )
    scores = (
        queries.language_model_scores(spark, sample_tables).orderBy("doc_id").toPandas()
    )
    assert scores["held_out"].tolist() == held_out.tolist()
    expected = reference_unigram_scores(docs["text"], docs["text"][~held_out])
    np.testing.assert_allclose(
        scores[["n_tokens", "n_known", "train_tokens", "base_score"]],
        expected,
        rtol=1e-10,
    )
    bits = scores["bits_per_byte"] * [len(text.encode()) + 1 for text in docs["text"]]
    np.testing.assert_allclose(scores["score"], -bits * math.log10(2))
    assert scores["bits_per_byte"][held_out].median() < 2.5


@pytest.mark.parametrize("broadcast_tokens", [0, 40, 10**6])
def test_unigram_edge_case_scores_match_reference_at_any_broadcast_limit(
    spark, odd_docs, broadcast_tokens
):
    scores_df = unigram_scores(
        odd_docs, documents(spark, EDGE_CASE_ROWS[:10]), broadcast_tokens
    ).drop("doc_id", "text_hash")
    texts = [text for _, text in EDGE_CASE_ROWS]
    np.testing.assert_allclose(
        sorted(scores_df.collect()),
        sorted(reference_unigram_scores(texts, texts[:10])),
        rtol=1e-10,
    )


def test_next_byte_probabilities_sum_to_one(spark, model):
    for context in (b"baba", b"\xff" * 4, b"?!?!"):
        predictions = predict_windows(
            spark, model, [context + bytes([byte]) for byte in range(256)]
        )
        bit_probs = 1 / (
            1
            + np.exp(
                np.where(predictions.bits, -predictions.refined, predictions.refined)
            )
        )
        assert bit_probs.prod(axis=1).sum() == pytest.approx(1, abs=1e-4)


def test_unseen_prose_costs_fewer_bits_than_shuffled_and_untrained_baselines(
    spark, model
):
    text = prose(1000, 2000)
    shuffled_text = "".join(random.Random(0).sample(text, len(text)))
    prose_cost, shuffled_cost, duplicate_cost = bits_per_byte(
        spark, model, [text, shuffled_text, text]
    )
    (untrained_cost,) = bits_per_byte(
        spark, MixingModel(model.counts, context_mixing._initial_parameters()), [text]
    )
    assert (
        prose_cost == duplicate_cost
        and 3 * prose_cost < shuffled_cost
        and prose_cost < 0.97 * untrained_cost
    )


def compute_forecasts(spark, model, texts):
    windows_df = context_mixing._aggregate_window_counts(
        documents(spark, enumerate(texts))
    )
    table = (
        context_mixing._predict_windows(windows_df, model)
        .select("window", "forecast")
        .toArrow()
    )
    return context_mixing._Forecasts.of(*(column.combine_chunks() for column in table))


def test_text_cost_is_independent_of_block_boundaries(spark, model, monkeypatch):
    texts = pa.array(["", "a", prose(1), "", "ab", prose(2)])
    forecasts = compute_forecasts(spark, model, texts.to_pylist())
    partial_forecasts = context_mixing._Forecasts(
        forecasts.windows[::2], forecasts.values[::2]
    )

    def compute_bits(batch, frequent_forecasts):
        return context_mixing._compute_text_bits(
            batch, frequent_forecasts, forecasts, adapt=False
        ).tolist()

    expected = [compute_bits(texts[i : i + 1], forecasts)[0] for i in range(6)]
    monkeypatch.setattr(context_mixing, "FRAME_BYTES", 7)
    assert (
        compute_bits(texts, forecasts)
        == compute_bits(texts, partial_forecasts)
        == expected
    )


def reference_adapted_bits(text, forecasts, frame_bytes):
    """Compute the adaptive coding cost bit by bit, using a context dictionary and a weight vector."""
    encoded, total_bits = text.encode() + b"\xff", 0.0
    padded = b"\xff" * 4 + encoded
    for start in range(0, len(encoded), frame_bytes):
        frame, history_by_context = encoded[start : start + frame_bytes], {}
        weights, curvatures, gradient = (
            np.array([0.1, 0.3, 0.2, 0.6, 2, 3]),
            np.full(6, 8.0),
            np.zeros(6),
        )
        for i, byte in enumerate(frame):
            if i >= 64 and i % 2 ** (i.bit_length() - 3) == 0:
                weights, gradient = weights + np.clip(
                    gradient / curvatures, -1, 1
                ), np.zeros(6)
            prev_word_start = [0, 0, *(j + 1 for j in range(i) if frame[j] <= 32)][-2]
            contexts = enumerate(
                [
                    frame[prev_word_start:i],
                    frame[max(i - 6, 0) : i],
                    frame[max(i - 24, 0) : i],
                ]
            )
            histories = [
                history_by_context.setdefault(context, []) for context in contexts
            ]
            predictions = {
                2 * k + (hist[-2:] == hist[-1:] * 2): hist[-1]
                for k, hist in enumerate(histories)
                if hist
            }
            base_logits = forecasts.values[
                forecasts.windows.get_loc(
                    int.from_bytes(padded[start + i : start + i + 5])
                )
            ]
            for shift in range(7, -1, -1):
                bit = byte >> shift & 1
                matching = {
                    idx: pred
                    for idx, pred in predictions.items()
                    if pred >> shift + 1 == byte >> shift + 1
                }
                signs = {
                    idx: 2 * (pred >> shift & 1) - 1 for idx, pred in matching.items()
                }
                logit = base_logits[7 - shift] * (2 * bit - 1) + sum(
                    weights[idx] * sign for idx, sign in signs.items()
                )
                prob_one = 1 / (1 + math.exp(-logit))
                total_bits -= math.log2(prob_one if bit else 1 - prob_one)
                for idx, sign in signs.items():
                    gradient[idx] += (bit - prob_one) * sign
                    curvatures[idx] += prob_one * (1 - prob_one) * len(signs)
            for hist in histories:
                hist.append(byte)
    return total_bits


@pytest.mark.parametrize("frame_bytes", [context_mixing.FRAME_BYTES, 300])
def test_adaptive_costs_match_bitwise_reference(spark, model, monkeypatch, frame_bytes):
    texts = [
        "",
        "a",
        prose(1, 60) * 3,
        prose(1, 60),
        "é é\n\n" * 90,
        "x" * 700,
        prose(2, 200),
    ]
    forecasts = compute_forecasts(spark, model, texts)
    monkeypatch.setattr(context_mixing, "FRAME_BYTES", frame_bytes)
    expected = [reference_adapted_bits(text, forecasts, frame_bytes) for text in texts]
    assert context_mixing._compute_text_bits(
        pa.array(texts), forecasts, None, adapt=True
    ) == pytest.approx(expected, rel=1e-5)


def test_adaptive_costs_are_independent_of_batching_and_hash_collisions(
    spark, model, monkeypatch
):
    texts = pa.array([prose(i, 5 + i**2) * (1 + i % 3) for i in range(40)])
    forecasts = compute_forecasts(spark, model, texts.to_pylist())
    expected = [
        context_mixing._compute_text_bits(
            texts[i : i + 1], forecasts, None, adapt=True
        )[0]
        for i in range(len(texts))
    ]
    monkeypatch.setattr(context_mixing, "_SLOT_BITS", 3)
    colliding_forecasts = context_mixing._Forecasts(forecasts.windows, forecasts.values)
    assert (
        context_mixing._compute_text_bits(
            texts, colliding_forecasts, None, adapt=True
        ).tolist()
        == expected
    )


def test_adaptation_reduces_repetition_cost_only_within_a_document(spark, model):
    passage = prose(2000, 300)
    docs_df = documents(
        spark, enumerate([passage, f"{passage} {passage}", passage])
    ).coalesce(1)
    static, adaptive = (
        score_documents(docs_df, model, adapt=adapt).orderBy("doc_id").collect()
        for adapt in (False, True)
    )
    single_bits, doubled_bits, duplicate_bits = (row.bits for row in adaptive)
    assert single_bits == duplicate_bits and single_bits < 1.01 * static[0].bits
    assert (
        doubled_bits - single_bits < 0.2 * single_bits
        and static[1].bits > 1.9 * static[0].bits
    )


def test_training_is_independent_of_batch_size_and_stable_across_learner_counts(
    spark, model, configure
):
    train_df = documents(spark, [(i, prose(i, 300)) for i in range(100)])
    texts = [prose(1000, 2000)]
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "77"})
    np.testing.assert_allclose(
        train_mixing_model(train_df).parameters, model.parameters, atol=1e-6
    )
    baseline_model = train_mixing_model(train_df, learners=1, rounds=1)
    assert bits_per_byte(spark, model, texts) == pytest.approx(
        bits_per_byte(spark, baseline_model, texts), rel=0.03
    )


def test_context_counts_do_not_collide_at_high_cardinality(spark):
    # Train on random letters so that nearly every context is rare.
    train_text = "".join(
        random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=60_000)
    )
    texts = [train_text[500:530], "qzjx never seen", "UNKNOWN é"]

    def extract_windows(text):
        padded = np.frombuffer(b"\xff" * 4 + text.encode() + b"\xff", np.uint8).astype(
            int
        )
        return np.lib.stride_tricks.sliding_window_view(padded, 5)

    def iter_bit_costs(window, observed):
        contexts = [], [3], [2, 3], [1, 2, 3], [0, 1, 3], [0, 1, 2, 3]
        next_bytes = [
            observed[(observed[:, offsets] == window[offsets]).all(axis=1), 4]
            for offsets in contexts
        ]
        for shift in range(8):
            differences = [
                (candidates ^ window[4]) >> shift for candidates in next_bytes
            ]
            odds = [
                ((diff == 0).sum() + 0.4) / ((diff == 1).sum() + 0.4)
                for diff in differences
            ]
            yield math.log2(1 + math.exp(-np.log(odds).mean()))

    observed = extract_windows(train_text)
    expected = [
        np.mean(
            [sum(iter_bit_costs(window, observed)) for window in extract_windows(text)]
        )
        for text in texts
    ]
    counts = train_mixing_model(documents(spark, [(1, train_text)])).counts
    equal_weight_model = MixingModel(counts, context_mixing._initial_parameters())
    assert bits_per_byte(spark, equal_weight_model, texts) == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("adapt", [False, True])
def test_mixing_edge_case_scores_are_independent_of_broadcast_limit(
    odd_docs, model, adapt
):
    score_dfs = (
        score_documents(odd_docs, model, broadcast_limit, adapt)
        for broadcast_limit in (0, 40, 10**6)
    )
    no_broadcast, partial_broadcast, full_broadcast = (
        Counter(df.collect()) for df in score_dfs
    )
    assert (
        no_broadcast == partial_broadcast == full_broadcast
        and full_broadcast.total() == len(EDGE_CASE_ROWS)
    )


def test_train_and_score_corpus_matches_separate_steps(odd_docs):
    held_out = F.when(F.col("doc_id") % 3 != 1, F.col("doc_id") % 3 == 0)
    separate_df = score_documents(
        odd_docs,
        train_mixing_model(odd_docs.where(~held_out.eqNullSafe(True))),
        adapt=True,
    )
    combined_df = train_and_score_corpus(odd_docs, held_out, adapt=True)
    expected, actual = (
        [row.bits for row in df.sort("doc_id", "text_hash").collect()]
        for df in (separate_df, combined_df)
    )
    assert actual == pytest.approx(expected, rel=1e-6) and len(actual) == len(
        EDGE_CASE_ROWS
    )


def test_empty_training_set_gives_eight_bits_per_byte_and_zero_unigram_cost(
    odd_docs, no_docs
):
    scores = score_documents(odd_docs, train_mixing_model(no_docs)).collect()
    assert [row.bits_per_byte for row in scores] == pytest.approx(
        [8] * len(EDGE_CASE_ROWS)
    )
    assert {
        row.log10_probability for row in unigram_scores(odd_docs, no_docs).collect()
    } == {0}


def test_handles_edge_case_training_rows_and_empty_scoring_input(odd_docs, no_docs):
    trained_model = train_mixing_model(odd_docs)
    assert all(
        0 < row.bits < math.inf
        for row in score_documents(odd_docs, trained_model).collect()
    )
    assert (
        score_documents(no_docs, trained_model).isEmpty()
        and unigram_scores(no_docs, odd_docs).isEmpty()
    )
