"""Latent semantic search over passages, using TF-IDF vectors reduced by a distributed randomized SVD.

The SVD follows Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.batches import (
    aggregate_to_array,
    sizes_to_offsets,
    map_batches,
    concat_ranges,
    find_run_starts,
    slice_text_batches,
)
from meterloom.llm.words import TokenizedTexts, concat_utf8, split_words
from meterloom.workspace import written

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2

# Number of hash buckets for words. Term 0 is reserved for padding passages and has zero weight.
_NUM_TERMS = 2**20
_NUM_FREQUENT_TERMS = 8192
_OVERSAMPLING = 8
_POWER_ITERATIONS = 2
_PASSAGE_BATCH_SIZE = 512
_PASSAGES_PER_PRODUCT = 16 * _PASSAGE_BATCH_SIZE
_SIGNATURE_SLOTS = 2048

# Small enough that the gathered basis rows are still in the CPU cache when they are summed.
_ROW_BATCH_SIZE = 768

# Components whose eigenvalue is below this fraction of the largest are treated as rounding noise.
_MIN_ENERGY = 1e-5

_LETTERS_AND_DIGITS = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()
_WIDE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
_UNSPACED_LETTER = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
)


class Passages(NamedTuple):
    """Overlapping word windows, each with its distinct `terms`, text index (`owners`) and start word (`offsets`)."""

    terms: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray


class SparseVectors(NamedTuple):
    """A sparse passage-term matrix.

    Passage i has `sizes[i]` entries, all equal to `factors[i]`, and `rows` holds their basis row indices.
    Multiplying each entry by its term's IDF gives the passages' TF-IDF vectors.
    """

    rows: np.ndarray
    sizes: np.ndarray
    factors: np.ndarray

    def times(self, basis: np.ndarray) -> np.ndarray:
        """Multiply the matrix by `basis`, returning one projection per passage."""
        projections = _sum_rows_by_segment(basis, self.rows, self.sizes)
        projections *= self.factors[:, None]
        return projections

    def add_transposed(self, projections: np.ndarray, out: np.ndarray) -> None:
        """Multiply the transposed matrix by `projections` and add the result to `out` in place."""
        passage_indices = np.repeat(np.arange(len(projections)), self.sizes).take(
            np.argsort(self.rows, kind="stable")
        )
        out += _sum_rows_by_segment(
            projections * self.factors[:, None],
            passage_indices,
            np.bincount(self.rows, minlength=len(out)),
        )


@dataclass
class LatentSpace:
    """A latent semantic space: the `idf` of every term, and a `basis` with one row per vocabulary term in `terms`.

    `rows` maps each term to its basis row. Out-of-vocabulary terms map to row 0, which is all zeros. `scales` holds
    the inverse singular values.
    """

    idf: np.ndarray
    terms: np.ndarray
    basis: np.ndarray
    scales: np.ndarray | float = 1.0

    def __post_init__(self):
        self.rows = np.zeros(_NUM_TERMS, np.min_scalar_type(len(self.terms)))
        self.rows[self.terms] = np.arange(len(self.terms))
        self._weighted_basis = self.idf[self.terms, None] * self.basis

    def weights(self, terms: np.ndarray) -> np.ndarray:
        """Return the passages' L2-normalized TF-IDF weights. Each term counts once per passage."""
        weights = self.idf.take(terms).astype(np.float32)
        return weights / np.maximum(
            np.linalg.norm(weights, axis=1, keepdims=True), 1e-9
        )

    def vectors(self, terms: np.ndarray) -> SparseVectors:
        """Return the passages' sparse TF-IDF vectors, excluding out-of-vocabulary terms."""
        weights = self.idf.take(terms).astype(np.float32)
        rows = self.rows.take(terms)
        norms = np.sqrt(np.einsum("ij,ij->i", weights, weights))
        in_vocabulary = rows > 0
        return SparseVectors(
            rows.compress(in_vocabulary.ravel()),
            in_vocabulary.sum(axis=1, dtype=np.uint8),
            1 / np.maximum(norms, 1e-9),
        )

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project the passages into the latent space."""
        return self.vectors(terms).times(self._weighted_basis)

    def directions(self, terms: np.ndarray) -> np.ndarray:
        """Return whitened, L2-normalized embeddings. Whitening stops common words from making all passages similar."""
        embeddings = self.embed(terms)
        embeddings *= self.scales
        embeddings /= np.maximum(
            np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings)), 1e-20
        )[:, None]
        return embeddings


def extract_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into case-folded alphanumeric words. In scripts without spaces, each character is a word."""
    is_non_ascii = pc.invert(pc.string_is_ascii(texts))
    folded = pc.replace_substring(pc.utf8_lower(texts.filter(is_non_ascii)), "ß", "ss")
    folded = pc.replace_substring_regex(folded, _UNSPACED_LETTER, r" \1 ")
    folded = pc.replace_substring_regex(folded, _WIDE_PUNCTUATION, " ")
    return split_words(
        pc.replace_with_mask(texts, is_non_ascii, folded) if len(folded) else texts,
        _LETTERS_AND_DIGITS,
    )


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids."""
    return np.maximum(hashes.astype(np.int32) & (_NUM_TERMS - 1), 1)


def split_passages(words: TokenizedTexts) -> Passages:
    """Split each text into passages that overlap by half and cover every word."""
    lengths = np.diff(words.bounds)
    passage_counts = np.maximum(-(-lengths // STRIDE) - 1, lengths > 0)
    stride_offsets = sizes_to_offsets(passage_counts + 1)
    strides = np.zeros((stride_offsets[-1], STRIDE), np.int32)
    strides.ravel()[concat_ranges(stride_offsets[:-1] * STRIDE, lengths)] = (
        hashes_to_terms(words.hashes)
    )
    passage_starts = concat_ranges(stride_offsets[:-1], passage_counts)
    terms = np.sort(
        np.hstack([strides[passage_starts], strides[passage_starts + 1]]), axis=1
    )
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    return Passages(
        terms,
        np.repeat(np.arange(len(lengths)), passage_counts),
        concat_ranges(0, passage_counts) * STRIDE,
    )


def count_passage_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the passages that contain each term. Index 0 holds the total number of passages."""

    def add_batch(frequencies: np.ndarray, batch: pa.RecordBatch) -> None:
        for terms in _iter_passage_terms([batch]):
            np.add.at(frequencies, terms[terms > 0], 1.0)
            frequencies[0] += len(terms)

    return aggregate_to_array(texts.select("text"), add_batch, (_NUM_TERMS,))


def extract_passage_terms(texts: DataFrame) -> DataFrame:
    """Return one row of `terms` for each passage of each text."""
    return map_batches(
        texts.select("text"),
        lambda batches: map(_to_record_batch, _iter_passage_terms(batches)),
        "terms array<int>",
    )


def fit_space(texts: DataFrame, queries: DataFrame, rank: int) -> LatentSpace:
    """Compute the leading right singular vectors of the TF-IDF matrix of all passages in `texts` and `queries`.

    Queries are upweighted to match the corpus's total weight, so that the space can distinguish them. The vocabulary
    is the query terms plus the most frequent corpus terms. The matrix is materialized once and stays distributed;
    only its products with the basis are aggregated, in one pass each.
    """
    idf, terms, query_weight = _build_vocabulary(texts, queries)
    weighted_texts = texts.select("text", F.lit(1.0).alias("emphasis")).union(
        queries.select("text", F.lit(query_weight))
    )
    matrix = _materialize_vectors(weighted_texts, idf, terms)
    weights = idf[terms, None]

    def add_moments(
        vectors: SparseVectors, projections: np.ndarray, moments: np.ndarray
    ) -> None:
        moments += projections.T @ projections

    basis = _orthonormalize(
        np.random.default_rng(0).standard_normal((len(terms), rank + _OVERSAMPLING))
    )
    for _ in range(_POWER_ITERATIONS):
        basis = _orthonormalize(
            weights
            * _aggregate_projections(
                matrix, weights * basis, SparseVectors.add_transposed, len(basis)
            )
        )
    moments = _aggregate_projections(
        matrix, weights * basis, add_moments, basis.shape[1]
    )
    eigenvalues, rotation = (
        array[..., ::-1][..., :rank] for array in np.linalg.eigh(moments)
    )
    min_eigenvalue = _MIN_ENERGY * eigenvalues[0]
    scales = (eigenvalues > min_eigenvalue) / np.sqrt(
        np.maximum(eigenvalues, min_eigenvalue)
    )
    return LatentSpace(
        idf, terms, (basis @ rotation).astype(np.float32), scales.astype(np.float32)
    )


class CosineSearch:
    """Match passages to queries: find candidates by latent cosine similarity, then verify with exact TF-IDF cosine."""

    def __init__(self, space: LatentSpace, queries: np.ndarray, min_cosine: float):
        self._space = space
        self._queries = queries
        self._min_cosine = min_cosine
        self._weights = space.weights(queries)
        self._slots = queries % _SIGNATURE_SLOTS
        self._probes = np.concatenate(
            [space.directions(queries[batch]) for batch in _iter_slices(len(queries))]
        ).T
        self._folded = np.zeros(_PASSAGE_BATCH_SIZE * _SIGNATURE_SLOTS, np.float32)

    def candidates(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and query indices of pairs whose latent cosine similarity meets the threshold."""
        return self._near(self._space.directions(terms))

    def hits(self, terms: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, query index, TF-IDF cosine) for candidates whose exact cosine meets the threshold."""
        embedding_blocks = (
            self._space.directions(terms[block])
            for block in _iter_slices(len(terms), _PASSAGES_PER_PRODUCT)
        )
        embedding_batches = (
            embeddings[batch]
            for embeddings in embedding_blocks
            for batch in _iter_slices(len(embeddings))
        )
        for batch, directions in zip(
            _iter_slices(len(terms)), embedding_batches, strict=True
        ):
            passages = terms[batch]
            weights = self._space.weights(terms[batch])
            candidate_pairs = self._contenders(
                passages, weights, *self._near(directions)
            )
            for pair_batch in _iter_slices(len(candidate_pairs)):
                passage_indices, query_indices = candidate_pairs[pair_batch].T
                term_matches = (
                    passages[passage_indices][:, :, None]
                    == self._queries[query_indices][:, None, :]
                )
                pair_indices, passage_pos, query_pos = np.unravel_index(
                    np.flatnonzero(term_matches), term_matches.shape
                )
                products = (
                    weights[passage_indices[pair_indices], passage_pos]
                    * self._weights[query_indices[pair_indices], query_pos]
                )
                cosines = np.bincount(pair_indices, products, len(passage_indices))
                is_hit = cosines >= self._min_cosine
                yield from zip(
                    (batch.start + passage_indices[is_hit]).tolist(),
                    query_indices[is_hit].tolist(),
                    cosines[is_hit].tolist(),
                )

    def _near(self, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(
            np.flatnonzero(directions @ self._probes >= self._min_cosine),
            len(self._queries),
        )

    def _contenders(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        passage_indices: np.ndarray,
        query_indices: np.ndarray,
    ) -> np.ndarray:
        """Prune candidate pairs with a cheap upper bound on the cosine, computed by hashing terms into fewer slots."""
        slots = np.arange(len(terms))[:, None] * _SIGNATURE_SLOTS + (
            terms & (_SIGNATURE_SLOTS - 1)
        )
        np.add.at(self._folded, slots.ravel(), weights.ravel())
        meets_threshold = np.zeros(len(passage_indices), bool)
        for batch in _iter_slices(len(passage_indices)):
            slot_weights = self._folded.take(
                passage_indices[batch, None] * _SIGNATURE_SLOTS
                + self._slots.take(query_indices[batch], axis=0)
            )
            meets_threshold[batch] = (
                np.einsum("ij,ij->i", slot_weights, self._weights[query_indices[batch]])
                >= self._min_cosine - 1e-5
            )
        self._folded[slots] = 0
        return np.column_stack(
            [passage_indices[meets_threshold], query_indices[meets_threshold]]
        )


def _build_vocabulary(
    texts: DataFrame, queries: DataFrame
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return every term's IDF, the vocabulary, and the weight of a query passage relative to a corpus passage."""
    corpus_counts = count_passage_frequencies(texts)
    query_counts = count_passage_frequencies(queries)
    idf = np.log((corpus_counts[0] + 2) / (corpus_counts + 1)).astype(np.float16)
    idf[0] = 0
    terms = np.union1d(
        np.flatnonzero(query_counts),
        np.argsort(idf, kind="stable")[:_NUM_FREQUENT_TERMS],
    )
    return idf, terms, float(max(corpus_counts[0] / query_counts[0], 1))


def _materialize_vectors(
    texts: DataFrame, idf: np.ndarray, terms: np.ndarray
) -> DataFrame:
    """Materialize one row per text with its passages' packed `SparseVectors`, scaled by sqrt(`emphasis`)."""
    broadcast_space_args = texts.sparkSession.sparkContext.broadcast(
        (idf, terms, np.zeros((len(terms), 0)))
    )

    def pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = LatentSpace(*broadcast_space_args.value)
        for batch in slice_text_batches(batches):
            passages = split_passages(extract_normalized_words(batch["text"]))
            rows, sizes, factors = space.vectors(passages.terms)
            factors *= np.sqrt(batch["emphasis"].to_numpy())[passages.owners]
            offsets = np.searchsorted(passages.owners, np.arange(len(batch) + 1))
            columns = [
                _pack_segments(rows, sizes_to_offsets(sizes)[offsets]),
                _pack_segments(sizes, offsets),
                _pack_segments(factors, offsets),
            ]
            yield pa.record_batch(columns, names=SparseVectors._fields)

    matrix = written(
        map_batches(texts, pack_vectors, "rows binary, sizes binary, factors binary"),
        "passages",
    )
    broadcast_space_args.destroy()
    return matrix


def _pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _aggregate_projections(
    matrix: DataFrame,
    basis: np.ndarray,
    accumulate: Callable[[SparseVectors, np.ndarray, np.ndarray], None],
    num_rows: int,
) -> np.ndarray:
    """Project all stored vectors onto `basis` and `accumulate` them into a (`num_rows`, basis width) array."""
    broadcast_basis = matrix.sparkSession.sparkContext.broadcast(basis)
    dtypes = np.min_scalar_type(len(basis)), np.uint8, np.float32

    def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        rows, sizes, factors = (
            np.frombuffer(concat_utf8(column)[0], dtype)
            for column, dtype in zip(batch.columns, dtypes)
        )
        starts = sizes_to_offsets(sizes)[_PASSAGES_PER_PRODUCT::_PASSAGES_PER_PRODUCT]
        for block, block_rows in zip(
            _iter_slices(len(sizes), _PASSAGES_PER_PRODUCT), np.split(rows, starts)
        ):
            vectors = SparseVectors(block_rows, sizes[block], factors[block])
            accumulate(vectors, vectors.times(broadcast_basis.value), total)

    total = aggregate_to_array(
        matrix, add_batch, (num_rows, basis.shape[1]), np.float32
    )
    broadcast_basis.destroy()
    return total


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, with row 0 zeroed. Columns in excess of the rank are zero."""
    matrix = matrix.astype(float)
    matrix[0] = 0
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    tolerance = len(eigenvalues) * np.spacing(eigenvalues[-1])
    return (
        matrix
        @ (
            eigenvectors
            * (eigenvalues > tolerance)
            / np.sqrt(np.maximum(eigenvalues, tolerance))
        )
    ).astype(np.float32)


def _sum_rows_by_segment(
    matrix: np.ndarray, row_indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum the matrix rows selected by each segment of `row_indices`. Equal-sized segments are batched together."""
    sums = np.zeros((len(sizes), matrix.shape[1]), np.float32)
    starts = sizes_to_offsets(sizes)
    size_order = np.argsort(sizes)
    run_starts = find_run_starts(sizes[size_order])
    for size, segments in zip(
        sizes[size_order[run_starts]].tolist(), np.split(size_order, run_starts[1:])
    ):
        if size:
            gather_indices = row_indices.take(
                starts[segments] + np.arange(size)[:, None]
            )
            ones = np.ones(size, np.float32)
            for batch in _iter_slices(len(segments), _ROW_BATCH_SIZE // size + 1):
                gathered = matrix.take(gather_indices[:, batch], axis=0)
                sums[segments[batch]] = np.dot(
                    ones, gathered.reshape(size, -1)
                ).reshape(gathered.shape[1:])
    return sums


def _iter_passage_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        split_passages(extract_normalized_words(batch["text"])).terms
        for batch in slice_text_batches(batches)
    )


def _to_record_batch(terms: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(terms) + 1) * PASSAGE_WORDS
    return pa.record_batch({"terms": pa.ListArray.from_arrays(offsets, terms.ravel())})


def _iter_slices(count: int, batch_size: int = _PASSAGE_BATCH_SIZE) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))
