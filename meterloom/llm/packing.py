"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed capacity."""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.llm.batches import map_batches, concat_ranges, slice_text_batches
from meterloom.llm.corpus import select_keyed_texts
from meterloom.llm.packing_plan import Pattern, plan_patterns
from meterloom.llm.tokenizing import BLOCK_BYTES, broadcast_encoder
from meterloom.workspace import written

ID_TYPE = np.dtype("<u4")

_PIECES_PER_SALT_BUCKET = 1_000_000
_MIN_SALT_BUCKETS = 256


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id` and split into pieces of `capacity` tokens. The last piece may be shorter.

    Returns doc_id, piece, start, length and `ids` (little-endian uint32). Null or empty text yields one piece
    containing only `end_id`. Duplicate rows yield duplicate pieces. `tokenizer_path` points to a JSON file.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BLOCK_BYTES):
            encoded = get_encoder().encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                ID_TYPE
            )
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": [
                        piece.tobytes()
                        for piece in np.split(ids, np.cumsum(lengths)[:-1])
                    ],
                }
            )

    texts = select_keyed_texts(docs).drop("text_hash")
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace the `sequence_id` and `offset` columns. Every `length` must be between 1 and `capacity`.

    Only the length histogram is collected to the driver. The number of patterns in the resulting plan is bounded
    by the capacity. Each pattern slot covers a range of ranks, and pieces are joined to slots by their rank among
    pieces of the same length.
    """
    materialized = written(
        pieces.select(F.struct("*").alias("row"), "length"), "pieces"
    )
    histogram = dict(
        materialized.groupBy(
            F.when(F.col("length").between(1, capacity), F.col("length"))
        )
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    slots = pieces.sparkSession.createDataFrame(
        _slots(plan_patterns(histogram, capacity))
    )
    copy_idx = F.col("rank") - F.col("first_rank")
    row = (
        F.col("row")
        .withField("sequence_id", F.col("first_sequence") + copy_idx)
        .withField("offset", F.col("offset"))
    )
    assigned = (
        _rank_within_length(materialized, histogram)
        .join(F.broadcast(slots), "length")
        .filter(copy_idx.between(0, F.col("copies") - 1))
    )
    return assigned.select(row.alias("row")).select("row.*")


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per sequence: sequence_id, `ids` (encoded as in `tokenize_into_pieces`) and ordered `pieces`."""
    assigned = assign_pieces_to_sequences(
        tokenize_into_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return assigned.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "pieces"
        ),
    )


def _slots(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build one row per pattern slot. Pieces ranked from `first_rank` onward fill the slot in consecutive sequences."""
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, count in sorted(plan.items()):
        offset = 0
        for length in pattern:
            rows.append((length, next_rank[length], count, next_sequence_id, offset))
            next_rank[length] += count
            offset += length
        next_sequence_id += count
    columns = ["length", "first_rank", "copies", "first_sequence", "offset"]
    return pa.table(
        dict(zip(columns, np.array(rows, np.int64).reshape(-1, len(columns)).T))
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank materialized pieces from 0 within each length, salting lengths in proportion to frequency to avoid skew."""
    bucket_size = min(
        _PIECES_PER_SALT_BUCKET, sum(histogram.values()) // _MIN_SALT_BUCKETS + 1
    )
    num_buckets = np.ones(max(histogram, default=0) + 1, np.int64)
    num_buckets[list(histogram)] += (
        np.fromiter(histogram.values(), np.int64) // bucket_size
    )
    # The row index within a file distinguishes duplicate rows and is stable across reads.
    row_hash = F.xxhash64("row", "_metadata.row_index")
    num_buckets_col = F.from_json(F.lit(str(num_buckets.tolist())), "array<long>")
    salted = pieces.select("row", "length", row_hash.alias("spread")).withColumn(
        "lane", F.pmod("spread", num_buckets_col[F.col("length")])
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset.alias("earlier"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("spread")) - 1
    )
    return (
        salted.hint("merge")
        .join(offsets, ["length", "lane"])
        .withColumn("rank", F.col("earlier") + local_rank)
    )
