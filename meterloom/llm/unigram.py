"""A word unigram model with add-one smoothing, used as a baseline for evaluating other language models."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.batches import (
    sizes_to_offsets,
    map_batches,
    map_texts,
    sum_segments,
    slice_text_batches,
)
from meterloom.llm.corpus import select_keyed_texts, compute_rare_count_threshold
from meterloom.llm.words import LOWERCASE_TABLE, split_words
from meterloom.workspace import written

_END = 0
_BLOCK_BYTES = 2**24


def unigram_scores(
    docs: DataFrame, training_docs: DataFrame, broadcast_tokens: int = 2**20
) -> DataFrame:
    """Return doc_id, text_hash, n_tokens, n_known, train_tokens and log10_probability for each row of `docs`.

    Texts are split on ASCII whitespace, A-Z are lowercased, and an end token is appended. A null or empty text has only
    the end token. Tokens are compared by 64-bit hash. Given N training tokens and vocabulary size V, a token seen c times
    has probability (c + 1) / (N + V + 1), which is 1 for an empty training set. Rows are not deduplicated.

    Vocabulary size is unbounded. Up to `broadcast_tokens` frequent tokens are broadcast for map-side lookup, and
    only the rest are joined, so that common words never become skewed shuffle keys.
    """
    partial_counts_df = map_batches(
        select_keyed_texts(training_docs).select("text"),
        _count_tokens,
        "token long, count long",
    )
    counts_df = written(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count")),
        "vocabulary",
    )
    total_tokens, vocab_size = counts_df.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    rare_threshold = compute_rare_count_threshold(counts_df, broadcast_tokens)
    frequent_pdf = (
        counts_df.where(F.col("count") > rare_threshold).toArrow().to_pandas()
    )
    log_counts_broadcast = docs.sparkSession.sparkContext.broadcast(
        np.log10(frequent_pdf.set_index("token")["count"] + 1)
    )

    def make_lookup() -> Callable[[pa.Array], list]:
        return lambda texts: _look_up(texts, log_counts_broadcast.value)

    schema = "n_tokens long, n_known long, log_counts double, others array<long>"
    partial_scores_df = map_texts(
        select_keyed_texts(docs), make_lookup, schema
    ).withColumn("row", F.monotonically_increasing_id())
    partial_scores_df = written(partial_scores_df, "lookups")
    rare_scores_df = (
        partial_scores_df.select("row", F.explode("others").alias("token"))
        .hint("merge")
        .join(counts_df.where(F.col("count") <= rare_threshold), "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
    return partial_scores_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens") * F.log10(F.lit(total_tokens + vocab_size + 1))
        ).alias("log10_probability"),
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes, including end tokens, and each text's offsets into it."""
    words = split_words(texts, LOWERCASE_TABLE)
    return np.insert(
        words.hashes.view(np.int64), words.bounds[1:], _END
    ), words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in slice_text_batches(batches, _BLOCK_BYTES):
        tokens = np.concatenate(
            [_tokens(batch["text"])[0] for batch in slice_text_batches([block])]
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "count"]
        )


def _look_up(texts: pa.Array, log_counts: pd.Series) -> list:
    tokens, offsets = _tokens(texts)
    indices = log_counts.index.get_indexer(tokens)
    is_found = indices >= 0
    n_tokens = np.diff(offsets)
    n_found = sum_segments(is_found, offsets)
    log_count_sums = sum_segments(
        log_counts.to_numpy()[indices[is_found]], sizes_to_offsets(n_found)
    )
    return [
        n_tokens,
        n_found,
        log_count_sums,
        pa.ListArray.from_arrays(
            sizes_to_offsets(n_tokens - n_found), tokens[~is_found]
        ),
    ]
