"""Select high-quality documents by importance resampling (Xie et al., "Data Selection for Language Models", 2023).

Two bag-of-hashed-n-grams models are fitted: a target model on documents labelled good and a raw model on the whole
corpus. A text's importance weight is the ratio of its probabilities under the two. The method assumes fixed-length
examples, so a text's log weight is its per-word mean times that fixed length, regardless of its actual length.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement, in proportion
to their weights.
"""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.batches import (
    aggregate_to_array,
    map_texts,
    sum_segments,
    slice_text_batches,
)
from meterloom.llm.corpus import select_keyed_texts, exclude_documents
from meterloom.llm.words import (
    CASE_PRESERVING_TABLE,
    TokenizedTexts,
    ngram_hashes,
    mix64,
    split_words,
)
from meterloom.operators.ordering import value_distribution
from meterloom.workspace import written

_NUM_BUCKETS = 2**14
_WORD_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (1, 3)

# Smooths the target model towards the raw model, so sparse buckets have a log ratio near zero.
_PRIOR_COUNT = 5.0

_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,",
)
_CHARACTER_CLASS = np.array(
    [
        sum(
            class_id * (byte in members) for class_id, members in enumerate(_CLASSES, 1)
        )
        for byte in range(256)
    ],
    np.uint64,
)


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep: int | None = None,
    max_labels: int = 500_000,
    seed: int = 0,
    words_per_example: int = 128,
) -> DataFrame:
    """Return doc_id, text_hash, `log_weight`, the Gumbel-perturbed `sample_key` and a `kept` flag for each row.

    `labels` has doc_id and `quality` (1 for good, 0 for bad). Null labels are ignored and conflicts resolve to the
    lowest label. At most `max_labels` labelled ids are used, sampled by hash; the raw model uses all documents.

    The top `keep` keys are kept, including ties, so duplicate rows get the same result. `keep` defaults to the
    number of documents above the weight threshold that best fits the labels, or to all documents unless both good
    and bad labels exist. The log weight is 0 for texts without words, and for all texts if none is labelled good.
    Otherwise it is the mean log ratio per word times `words_per_example`.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    label_sample = F.broadcast(
        written(
            doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels),
            "labels",
        )
    )
    texts = select_keyed_texts(docs)
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        _fit_log_ratios(texts.join(label_sample, "doc_id", "left"))
    )

    def score_batch(batch: pa.Array) -> list[np.ndarray]:
        words = split_words(batch, CASE_PRESERVING_TABLE)
        word_scores = sum(
            ratios[buckets]
            for ratios, buckets in zip(log_ratios.value, _hash_ngram_features(words))
        )
        return [
            sum_segments(word_scores, words.bounds)
            * words_per_example
            / np.maximum(np.diff(words.bounds), 1)
        ]

    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    scored = map_texts(texts, lambda: score_batch, "log_weight double")
    scored = written(
        scored.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))),
        "weights",
    )
    keep = _calibrate_sample_size(scored, label_sample) if keep is None else keep
    top_keys = value_distribution(scored, "sample_key").filter(
        F.col("running_rows") - F.col("ties") < keep
    )
    (threshold,) = top_keys.agg(F.min("sample_key")).first()
    return scored.withColumn(
        "kept", F.col("sample_key") >= (np.inf if threshold is None else threshold)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, keep: int | None = None
) -> DataFrame:
    """Return the rows selected by `resample_by_quality`."""
    return exclude_documents(
        docs, resample_by_quality(docs, labels, keep).filter(~F.col("kept"))
    )


def _hash_ngram_features(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the hash bucket of the n-gram ending at each word, as one array per feature type.

    Features cover both words and word shapes. A shape encodes the classes of the first and last characters and
    whether the word repeats the previous one. Shapes generalize to low-quality text made of unseen words.
    """
    positions = words.places()
    is_repeat = (words.hashes == np.roll(words.hashes, 1)) & (positions > 0)
    first_class = _CHARACTER_CLASS[words.data[words.starts]]
    last_class = _CHARACTER_CLASS[words.data[words.ends - 1]]
    shapes = mix64(
        (first_class * np.uint64(8) + last_class) * np.uint64(2)
        + is_repeat
        + np.uint64(1)
    )
    ngrams = [ngram_hashes(words.hashes, positions, length) for length in _WORD_NGRAMS]
    ngrams += [ngram_hashes(shapes, positions, length) for length in _SHAPE_NGRAMS]
    return [hashes.view(np.int64) & (_NUM_BUCKETS - 1) for hashes in ngrams]


def _fit_log_ratios(labelled: DataFrame) -> np.ndarray:
    """Compute log(target probability / raw probability) per feature type and bucket in one pass over the texts."""

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in slice_text_batches([batch]):
            words = split_words(chunk["text"], CASE_PRESERVING_TABLE)
            is_target = np.repeat(
                chunk["good"].fill_null(False).to_numpy(zero_copy_only=False),
                np.diff(words.bounds),
            )
            for histogram, buckets in zip(counts, _hash_ngram_features(words)):
                histogram += np.bincount(
                    2 * buckets + is_target, minlength=histogram.size
                ).reshape(histogram.shape)

    counts = aggregate_to_array(
        labelled.select("text", "good"),
        update_counts,
        (len(_WORD_NGRAMS + _SHAPE_NGRAMS), _NUM_BUCKETS, 2),
    )
    target, raw = counts[..., 1], counts.sum(axis=2)
    expected = raw * target.sum() / max(raw.sum(), 1)
    return np.log((target + _PRIOR_COUNT) / (expected + _PRIOR_COUNT))


def _calibrate_sample_size(scored: DataFrame, label_sample: DataFrame) -> int:
    """Count the documents above the lowest weight threshold that minimizes misclassified labels.

    Candidate thresholds are the edges of log-scale bins. The weights span at most a few hundred bins.
    """
    gain_if_dropped = F.count_if(~F.col("good")) - F.count_if(F.col("good"))
    by_bin = scored.join(label_sample, "doc_id", "left").groupBy(
        F.floor(F.asinh("log_weight") * 8)
    )
    bins = sorted(
        by_bin.agg(F.count("*"), gain_if_dropped, F.count_if("good")).collect()
    )
    has_target = any(num_good for *_, num_good in bins)
    cutoff_idx = (
        np.argmax(np.cumsum([0, *(gain for _, _, gain, _ in bins)]))
        if has_target
        else 0
    )
    return sum(count for _, count, *_ in bins[cutoff_idx:])
