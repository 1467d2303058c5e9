"""Align the output of two tokenizers, A and B, on the same texts for cross-tokenizer distillation.

Each token is a byte range. An as-of join over a batch of texts matches each A token's start to the B token that
contains it; a second join does the reverse. Two ranges overlap if and only if one contains the other's start, so the
union of both joins gives all overlaps. A link is an overlap whose tokens share an end offset. Each link ends a group.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterloom.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_batches,
    map_texts,
    sum_segments,
)
from meterloom.llm.corpus import select_keyed_texts
from meterloom.llm.spelling import TokenBytesEncoder, broadcast_token_bytes_encoder

_BATCH_BYTES = 2**19
_MAX_PENDING_PAIRS = 2**19

# Delimiters in the `groups` column: between ids on one side, after a group's A side, and after its B side.
_SEPARATORS = ",|;"

_ALIGNMENT_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, a_overlaps array<int>, b_overlaps array<int>, "
    "a_linked array<int>, b_linked array<int>, groups string"
)


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Return each row's doc_id and token alignment for two byte-level or SentencePiece tokenizer files.

    A space is prepended to each text before tokenization.

    - `a_ids` and `b_ids`: token ids. Special tokens are not added, and their names are encoded as plain text.
    - `a_overlaps` and `b_overlaps`: zero-based indices of all token pairs that share a byte.
    - `a_linked` and `b_linked`: ids of the token pairs that end at the same offset.
    - `groups`: the ids between those shared offsets, formatted as `a1,a2|b1;a3|b2,b3`.

    These columns are empty if the text is null or empty, or if either side's tokens do not reproduce it exactly.
    Texts are never truncated, duplicate rows are preserved, and no shuffle is required.
    """
    encoder_factories = [
        broadcast_token_bytes_encoder(docs.sparkSession, path)
        for path in (tokenizer_a, tokenizer_b)
    ]

    def make_aligner() -> Callable[[pa.Array], list]:
        return _TokenAligner(
            *(get_encoder() for get_encoder in encoder_factories)
        ).align

    return map_texts(
        select_keyed_texts(docs).drop("text_hash"),
        make_aligner,
        _ALIGNMENT_SCHEMA,
        _BATCH_BYTES,
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count `links` per (`a_id`, `b_id`) pair across all rows, pre-aggregating in each task before the shuffle."""

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(counts)
            .group_by("pair", use_threads=False)
            .aggregate([("links", "sum")])
        )
        return sums.select(["pair", "links_sum"]).rename_columns(["pair", "links"])

    def count_partition(batches: Batches) -> Batches:
        counts = []
        for batch in batches:
            counts.append(
                pa.table(
                    pc.value_counts(_pack_linked_pairs(batch)).flatten(),
                    ["pair", "links"],
                )
            )
            if sum(map(len, counts[1:])) > _MAX_PENDING_PAIRS:
                counts = [merge_counts(counts)]
        if counts:
            yield from merge_counts(counts).to_batches()

    partial_counts_df = map_batches(
        aligned_df.select("a_linked", "b_linked"),
        count_partition,
        "pair long, links long",
    )
    id_cols = F.shiftright("pair", 32).cast("int").alias("a_id"), (
        F.col("pair") % 2**32
    ).cast("int").alias("b_id")
    return partial_counts_df.groupBy(*id_cols).agg(F.sum("links").alias("links"))


def score_links(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Replace each row's linked ids with frequency scores based on `counts_df`, the output of `count_links`.

    `count_sum` is the sum of the row's link counts, and `n_best` is the number of links with the highest count for
    their B id, including ties. An unseen pair has a count of 0 and never contributes to `n_best`.

    The counts are broadcast. When two tokens end at the same offset, one is a suffix of the other, so the number of
    pairs is bounded by the total bytes in the two vocabularies, regardless of corpus size.
    """
    counts_pdf = counts_df.toArrow().to_pandas()
    is_best = counts_pdf["links"] == counts_pdf.groupby("b_id")["links"].transform(
        "max"
    )
    # Append a row of zeros for unseen pairs, which get index -1.
    scores = np.pad(
        np.column_stack([is_best, counts_pdf["links"]]).astype(np.int64),
        ((0, 1), (0, 0)),
    )
    scores_broadcast = aligned_df.sparkSession.sparkContext.broadcast(
        (_pack_pairs(counts_pdf["a_id"], counts_pdf["b_id"]), scores)
    )
    score_schema = StructType.fromDDL("n_best long, count_sum long")
    input_df = aligned_df.drop(*score_schema.names)

    def score_partition(batches: Batches) -> Batches:
        pairs, scores = scores_broadcast.value
        pair_index = pd.Index(pairs)
        for batch in batches:
            indices = pair_index.get_indexer(_pack_linked_pairs(batch))
            offsets = sizes_to_offsets(batch["a_linked"].value_lengths())
            result = batch.drop_columns(["a_linked", "b_linked"])
            for name, values in zip(score_schema.names, scores.T):
                result = result.append_column(
                    name, pa.array(sum_segments(values[indices], offsets))
                )
            yield result

    return map_batches(
        input_df,
        score_partition,
        StructType([*input_df.drop("a_linked", "b_linked").schema, *score_schema]),
    )


class _Tokens(NamedTuple):
    """One tokenizer's output for a batch. The token ids of text i are `ids[bounds[i] : bounds[i + 1]]`."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray
    starts: pd.DataFrame

    @classmethod
    def of(
        cls, encoded: pa.ListArray, lengths: np.ndarray, is_aligned: np.ndarray
    ) -> "_Tokens":
        """Build from the texts selected by `is_aligned`. Byte offsets are cumulative across texts, so they are sorted."""
        counts = encoded.value_lengths().to_numpy()
        ids = encoded.flatten().to_numpy()[np.repeat(is_aligned, counts)]
        counts = counts * is_aligned
        byte_offsets = sizes_to_offsets(lengths[ids])
        starts = {
            "document": np.repeat(np.arange(len(counts)), counts),
            "start": byte_offsets[:-1],
        }
        return cls(
            ids,
            sizes_to_offsets(counts),
            byte_offsets[1:],
            pd.DataFrame(starts, copy=False),
        )

    def covering(self, other: "_Tokens") -> np.ndarray:
        """For each token in `other`, return the index of the token in `self` that contains its first byte."""
        indexed_starts = self.starts.assign(token=np.arange(len(self.ids)))
        return pd.merge_asof(other.starts, indexed_starts, on="start", by="document")[
            "token"
        ].to_numpy(np.int64)


class _TokenAligner:
    def __init__(self, *encoders: TokenBytesEncoder):
        self._spellers = encoders
        self._lengths = [
            pc.binary_length(encoder.spellings).to_numpy() for encoder in encoders
        ]
        token_ids = range(max(map(len, self._lengths)))
        self._written_ids = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in token_ids
                for separator in _SEPARATORS
            ]
        )

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Align a batch of texts and return the columns of `_ALIGNMENT_SCHEMA`."""
        a, b = self._tokens(texts)
        a_overlaps, b_overlaps = _find_overlaps(a, b)
        is_link = a.ends[a_overlaps] == b.ends[b_overlaps]
        a_linked = a_overlaps[is_link]
        b_linked = b_overlaps[is_link]
        overlap_offsets = np.searchsorted(a_overlaps, a.bounds)
        link_offsets = np.searchsorted(a_linked, a.bounds)
        return [
            _to_list_array(a.bounds, a.ids),
            _to_list_array(b.bounds, b.ids),
            _to_list_array(
                overlap_offsets,
                a_overlaps - np.repeat(a.bounds[:-1], np.diff(overlap_offsets)),
            ),
            _to_list_array(
                overlap_offsets,
                b_overlaps - np.repeat(b.bounds[:-1], np.diff(overlap_offsets)),
            ),
            _to_list_array(link_offsets, a.ids[a_linked]),
            _to_list_array(link_offsets, b.ids[b_linked]),
            self._groups(a, b, a_linked, b_linked),
        ]

    def _tokens(self, texts: pa.Array) -> list[_Tokens]:
        prefixed_texts = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        encoded = [encoder.encode(prefixed_texts) for encoder in self._spellers]
        is_aligned = pc.binary_length(texts).to_numpy() > 0
        for encoder, ids in zip(self._spellers, encoded):
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(
                    ids.offsets, encoder.spellings.take(ids.values)
                ),
                b"",
            )
            is_aligned &= pc.equal(decoded, prefixed_texts.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
        return [
            _Tokens.of(ids, lengths, is_aligned)
            for ids, lengths in zip(encoded, self._lengths)
        ]

    def _groups(
        self, a: _Tokens, b: _Tokens, a_linked: np.ndarray, b_linked: np.ndarray
    ) -> pa.Array:
        group_sizes = np.diff(np.column_stack([a_linked, b_linked]), axis=0, prepend=-1)
        is_b_token = np.repeat(
            np.tile([False, True], len(group_sizes)), group_sizes.ravel()
        )
        lookup_indices = np.empty(len(is_b_token), np.int32)
        for side, linked, mask, terminator in (
            (a, a_linked, ~is_b_token, "|"),
            (b, b_linked, is_b_token, ";"),
        ):
            side_indices = side.ids * len(_SEPARATORS)
            side_indices[linked] += _SEPARATORS.index(terminator)
            lookup_indices[mask] = side_indices
        formatted_ids = pa.ListArray.from_arrays(
            a.bounds + b.bounds, self._written_ids.take(lookup_indices)
        )
        return pc.ascii_rtrim(pc.binary_join(formatted_ids, ""), ";")


def _find_overlaps(a: _Tokens, b: _Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of every overlapping pair, in text order."""
    a_pairs = _pack_pairs(np.arange(len(a.ids)), b.covering(a))
    b_pairs = _pack_pairs(a.covering(b), np.arange(len(b.ids)))
    # Both arrays are sorted, so a stable sort just merges them. Pairs with the same start appear in both and need deduplication.
    all_pairs = np.sort(np.concatenate([a_pairs, b_pairs]), kind="stable")
    unique_pairs = all_pairs[np.diff(all_pairs, prepend=-1) > 0]
    return unique_pairs >> 32, unique_pairs & (2**32 - 1)


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return np.asarray(high, np.int64) << 32 | np.asarray(low, np.int64)


def _pack_linked_pairs(batch: pa.RecordBatch) -> np.ndarray:
    return _pack_pairs(
        batch["a_linked"].flatten().to_numpy(), batch["b_linked"].flatten().to_numpy()
    )


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, values.astype(np.int32))
