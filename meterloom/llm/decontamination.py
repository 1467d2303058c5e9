"""Detect benchmark contamination in documents, including paraphrased items.

Every corpus passage is searched against the benchmark's passages in a latent semantic space. For each similar
pair, the document's words are compared with the item's, weighted by IDF so that common words contribute little.
An item has leaked if most of its weight matches in order, as a common subsequence, or if most of its weight
matches, some of it in order, and the item's answer is also found.

Similarity search can miss partial quotes and very short items, which make up too little of a passage. Each item's
word n-grams are therefore also looked up by exact match and verified with the same checks. A long n-gram match is
enough on its own to count as a leak.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterloom.llm.batches import map_batches, release_memory, slice_text_batches
from meterloom.llm.corpus import select_keyed_texts, text_or_empty, exclude_documents
from meterloom.llm.latent_search import (
    PASSAGE_WORDS,
    STRIDE,
    CosineSearch,
    LatentSpace,
    split_passages,
    fit_space,
    extract_passage_terms,
    extract_normalized_words,
    hashes_to_terms,
)
from meterloom.llm.quotes import QuoteIndex
from meterloom.llm.words import TokenizedTexts
from meterloom.workspace import written

_SUFFIX_WORDS = 5
_MIN_RUN_WORDS = 2

# Maximum length of a paraphrase, as a multiple of the length of the word sequence it is compared with.
_MAX_SPAN_FACTOR = 3
_ITEM_OVERHEAD_BYTES = 100

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "in_order": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
        "found_by": pa.string(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    A single latent space of `rank` dimensions is fitted on the benchmark and every corpus passage; IDF and search
    cover the same data. The benchmark is broadcast in blocks of about `block_bytes`, with one corpus scan per block.
    Block size does not affect the result. `most` and `some` are the fractions of an item's weight described in the
    module docstring. Unless every word matches in order and the explicit answer is found, the matched words must
    also total at least `min_weight`: words whose IDFs sum to w co-occur by chance in about one in e ** w passages.

    With `look_up_quotes`, an exact n-gram match covering half an item is a candidate, and a match of `run_words`
    words is a leak. Common phrases, whose mean word weight is below `most` times the item's mean, are excluded.
    """

    rank: int = 128
    block_bytes: int = 2**21
    min_cosine: float = 0.3
    most: float = 0.6
    some: float = 0.3
    run_words: int = 13
    min_weight: float = 20.0
    look_up_quotes: bool = True


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best match for each row of `docs` and each benchmark item it contains.

    The output columns are doc_id, text_hash, item_id, `in_order` (the fraction of the item matched in order),
    `answer_found`, `cosine` and `found_by` ('search', or 'quote' if only the exact lookup found the match).

    `benchmark` has item_id, text and an optional `answer`, which defaults to the item's last words. Items of any
    length and script are handled the same way. Null and empty texts never match, and items are deduplicated.
    The corpus is never shuffled.
    """
    texts = select_keyed_texts(docs)
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None)
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        text_or_empty().alias("text"),
        F.coalesce(answer, F.lit("")).alias("answer"),
    ).distinct()
    (total_bytes,) = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("answer") + _ITEM_OVERHEAD_BYTES)
    ).first()
    num_blocks = (total_bytes or 0) // search.block_bytes + 1
    items = written(items, "items")
    if extract_passage_terms(items).isEmpty():
        return docs.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())
    space = fit_space(texts, items, search.rank)
    broadcast_space = docs.sparkSession.sparkContext.broadcast(astuple(space))
    release_memory()
    block_id_col = F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks))
    block_leaks = (
        _search_block(
            texts,
            items.where(block_id_col == block_id).toArrow(),
            broadcast_space,
            search,
        )
        for block_id in range(num_blocks)
    )
    return reduce(DataFrame.union, block_leaks)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark item."""
    return exclude_documents(docs, find_leaks(docs, benchmark, search))


def common_subsequence_weight(matches: np.ndarray, weights: np.ndarray) -> float:
    """Return the maximum weight of a common subsequence, given a boolean word match matrix and per-row weights."""
    matched_rows, (rows, columns) = np.flatnonzero(
        matches.any(axis=1)
    ), np.unravel_index(np.flatnonzero(matches), matches.shape)
    # Fast path: in an exact quote, all matched words lie on one diagonal and are therefore already in order.
    if len(matched_rows) and np.bincount(columns - rows + len(matches)).max() == len(
        matched_rows
    ):
        return weights[matched_rows].cumsum()[-1]
    scores = np.zeros(matches.shape[1] + 1)
    for row in matched_rows:
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weights[row] * matches[row])
        )
    return scores[-1]


def _search_block(
    texts: DataFrame,
    items: pa.Table,
    broadcast_space: Broadcast,
    search: LeakSearchConfig,
) -> DataFrame:
    """Scan the texts for leaks of one benchmark block. Materialize the result so only one block is held in memory."""
    spark = texts.sparkSession
    if not len(extract_normalized_words(items["text"].combine_chunks()).hashes):
        return spark.createDataFrame(_LEAK_SCHEMA.empty_table())
    broadcast_items = spark.sparkContext.broadcast(items)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = _LeakDetector(
            broadcast_items.value, LatentSpace(*broadcast_space.value), search
        )
        for batch in slice_text_batches(batches):
            rows = [
                (batch["doc_id"][row].as_py(), batch["text_hash"][row].as_py(), *leak)
                for row, *leak in detector.leaks(
                    extract_normalized_words(batch["text"])
                )
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_LEAK_SCHEMA))
            )

    leaks = written(
        map_batches(texts, scan_batches, from_arrow_schema(_LEAK_SCHEMA)), "leaks"
    )
    broadcast_items.destroy()
    return leaks


class _LeakDetector:
    """Indexes one benchmark block and detects its items in documents."""

    def __init__(self, items: pa.Table, space: LatentSpace, search: LeakSearchConfig):
        self._ids = items["item_id"].to_pylist()
        self._idf = space.idf
        self._settings = search
        self._items, self._answers = (
            extract_normalized_words(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        self._queries = split_passages(self._items)
        self._search = CosineSearch(space, self._queries.terms, search.min_cosine)
        items_to_index = range(len(items) if search.look_up_quotes else 0)
        self._runs = QuoteIndex(
            ngram for item in items_to_index for ngram in self._distinctive_runs(item)
        )

    def leaks(self, words: TokenizedTexts) -> list[tuple]:
        """Return the text index, item ID and strongest evidence for each item found in each text."""
        passages, best = split_passages(words), {}
        for passage, query, cosine in self._search.hits(passages.terms):
            row, item = passages.owners[passage], self._queries.owners[query]
            offset, item_offset = (
                passages.offsets[passage],
                self._queries.offsets[query],
            )
            if evidence := self._evidence(
                _get_word_hashes(words, row), offset, item, item_offset
            ):
                best[row, item] = max(
                    best.get((row, item), ()), (*evidence, cosine, "search")
                )
        quote_candidates = {
            (row, offset - offset % STRIDE, *hit)
            for row, offset, hit in self._runs.find(words)
            if (row, hit[0]) not in best
        }
        for row, offset, item, item_offset, is_long_quote in quote_candidates:
            text = _get_word_hashes(words, row)
            if evidence := self._evidence(
                text, offset, item, item_offset, is_long_quote
            ):
                cosine = _passage_cosine(
                    self._idf,
                    text[offset:],
                    _get_word_hashes(self._items, item)[item_offset:],
                )
                best[row, item] = max(
                    best.get((row, item), ()), (*evidence, cosine, "quote")
                )
        return [
            (row, self._ids[item], *evidence) for (row, item), evidence in best.items()
        ]

    def _distinctive_runs(
        self, item: int
    ) -> Iterator[tuple[np.ndarray, tuple[int, int, bool]]]:
        """Yield the n-grams to index, each with (item index, offset of a containing passage, long-quote flag)."""
        item_words = _get_word_hashes(self._items, item)
        long_length = self._settings.run_words
        weights = self._idf[hashes_to_terms(item_words)].astype(float)
        short_length = min(
            max(len(item_words) // 2, _MIN_RUN_WORDS), len(item_words), long_length
        )
        for length in {short_length, long_length}:
            if 0 < length <= len(item_words):
                mean_weights = np.lib.stride_tricks.sliding_window_view(
                    weights, length
                ).mean(axis=1)
                for offset in np.flatnonzero(
                    mean_weights >= self._settings.most * weights.mean()
                ).tolist():
                    yield item_words[offset : offset + length], (
                        item,
                        offset - offset % STRIDE,
                        length == long_length,
                    )

    def _evidence(
        self,
        text: np.ndarray,
        offset: int,
        item: int,
        item_offset: int,
        is_confirmed: bool = False,
    ) -> tuple[float, bool] | None:
        """Return (ordered match ratio, answer found) if the text around `offset` leaks the item, otherwise None."""
        item_words = _get_word_hashes(self._items, item)
        answer = _get_word_hashes(self._answers, item)
        settings = self._settings
        item_window = item_words[
            max(item_offset - STRIDE, 0) : item_offset + PASSAGE_WORDS + STRIDE
        ]
        weights, matches = self._matches(
            item_window,
            text[max(offset - 3 * STRIDE, 0) : offset + PASSAGE_WORDS + 3 * STRIDE],
        )
        matched_weight = weights[matches.any(axis=1)].sum()
        if not is_confirmed and matched_weight < settings.most * weights.sum():
            return None
        ordered_ratio = _ordered_match_ratio(weights, matches)
        start = max(offset - item_offset - PASSAGE_WORDS, 0)
        answer_window = text[
            start : start + len(item_words) + len(answer) + 3 * PASSAGE_WORDS
        ]
        expected_answer = answer if len(answer) else item_words[-_SUFFIX_WORDS:]
        has_answer = len(answer) > 0 or len(item_words) > _SUFFIX_WORDS
        answer_found = (
            has_answer
            and _ordered_match_ratio(*self._matches(expected_answer, answer_window))
            >= settings.most
        )
        is_similar = ordered_ratio >= (settings.some if answer_found else settings.most)
        is_significant = matched_weight >= settings.min_weight or (
            answer_found and len(answer) and np.isclose(ordered_ratio, 1)
        )
        return (
            (ordered_ratio, answer_found)
            if is_confirmed or (is_similar and is_significant)
            else None
        )

    def _matches(
        self, query_words: np.ndarray, doc_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query words' weights and match matrix, limited to the windows with the highest matched weight."""
        weights = self._idf[hashes_to_terms(query_words)].astype(float)
        matches = query_words[:, None] == doc_words
        window_size = _MAX_SPAN_FACTOR * len(query_words)
        if window_size >= len(doc_words):
            return weights, matches
        prefix_counts = np.zeros((len(query_words), len(doc_words) + 1), np.int32)
        matches.cumsum(axis=1, out=prefix_counts[:, 1:])
        window_weights = weights @ (
            prefix_counts[:, window_size:] > prefix_counts[:, :-window_size]
        )
        return (
            weights,
            matches[
                :,
                np.convolve(
                    window_weights == window_weights.max(), np.ones(window_size)
                )
                > 0,
            ],
        )


def _ordered_match_ratio(weights: np.ndarray, matches: np.ndarray) -> float:
    return float(common_subsequence_weight(matches, weights) / weights.sum())


def _passage_cosine(idf: np.ndarray, text: np.ndarray, item_words: np.ndarray) -> float:
    """Return the TF-IDF cosine similarity between the first passages of two word sequences."""
    doc_terms, item_terms = (
        np.unique(hashes_to_terms(words[:PASSAGE_WORDS]))
        for words in (text, item_words)
    )
    shared_norm, *norms = (
        np.linalg.norm(idf[terms].astype(float))
        for terms in (np.intersect1d(doc_terms, item_terms), doc_terms, item_terms)
    )
    return float(shared_norm**2 / max(np.prod(norms), 1e-9))


def _get_word_hashes(words: TokenizedTexts, text: int) -> np.ndarray:
    return words.hashes[words.bounds[text] : words.bounds[text + 1]]
