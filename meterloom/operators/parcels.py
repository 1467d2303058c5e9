"""Shuffle many narrow rows as a few compressed Arrow IPC payloads, stored in a `parcel` column.

A reading takes about 15 bytes in a row-based shuffle and over 100 in the surrounding sorts, which causes spills. In a
compressed payload it takes only a few bytes, and Spark sorts the payloads instead of individual rows.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TableTransform = Callable[[pa.Table], pa.Table]

_CHUNK_ROWS = 500_000
_BATCH_ROWS = 20_000

# String offsets compress poorly. At or above this row count, dictionary encoding saves more than it costs.
_DICTIONARY_ROWS = 500


def chunks(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[pa.Table]:
    """Concatenate whole batches into tables large enough to process efficiently but small enough for task memory."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(pa.table(batch))
        num_rows += len(batch)
        if num_rows >= _CHUNK_ROWS:
            yield pa.concat_tables(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_tables(buffer)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    table = table.combine_chunks()
    if len(table) >= _DICTIONARY_ROWS:
        table = _recode_columns(table, pa.types.is_string, pc.dictionary_encode)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_tables(payloads: Iterable[bytes]) -> pa.Table:
    """Deserialize one or more Arrow IPC payloads into a single table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = (
        pa.ipc.open_stream(bytes(payload), options=options).read_all()
        for payload in payloads
    )
    decoded = [
        _recode_columns(
            table, pa.types.is_dictionary, lambda col: col.cast(pa.string())
        )
        for table in tables
    ]
    return pa.concat_tables(decoded)


def argsort_by_key(
    table: pa.Table, keys: Sequence[str], order_by: Sequence[str] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by `keys` and then `order_by`, and a mask of each key's last sorted position.

    Nulls compare equal and sort first.
    """
    sort_codes = [_ordinal_codes(table[name]) for name in (*keys, *order_by)]
    indices = np.lexsort(sort_codes[::-1])
    is_last = np.arange(len(table)) == len(table) - 1
    for codes in sort_codes[: len(keys)]:
        is_last[:-1] |= np.diff(codes[indices]) != 0
    return indices, is_last


def latest_per_key(
    table: pa.Table, keys: Sequence[str], version_cols: Sequence[str]
) -> pa.Table:
    """Deduplicate by key, keeping the row with the highest version. The result is sorted by key."""
    indices, is_last = argsort_by_key(table, keys, version_cols)
    return table.take(indices[is_last])


def serialize_groups(
    df: DataFrame, group_id: Column, prefilter: TableTransform | None = None
) -> DataFrame:
    """Serialize each partition into one `parcel` payload per group and chunk. `group_id` must be a non-null number.

    `prefilter` runs on each chunk before serialization to drop unneeded rows, such as superseded versions.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            filtered = prefilter(chunk) if prefilter else chunk
            indices, is_last = argsort_by_key(filtered, ["_group"])
            ordered, offsets = filtered.drop_columns("_group").take(indices), [
                0,
                *(np.flatnonzero(is_last) + 1),
            ]
            payloads = [
                serialize_table(ordered.slice(start, end - start))
                for start, end in itertools.pairwise(offsets)
            ]
            group_ids = filtered["_group"].to_numpy()[indices[is_last]]
            yield pa.record_batch(
                {"group": group_ids, "parcel": pa.array(payloads, pa.binary())}
            )

    return df.withColumn("_group", group_id.cast("long")).mapInArrow(
        serialize_partition, "group bigint, parcel binary"
    )


def regroup(
    df: DataFrame,
    schema: StructType,
    transform: TableTransform | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Shuffle serialized payloads by group, deserialize them and apply the optional `transform`.

    `transform` receives one or more complete groups at a time, so each group must fit in memory. If `tasks` is set,
    it is the number of partitions, and the group ID is used as the partition ID.
    """

    def deserialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        tables = (
            deserialize_tables(map(itemgetter(1), group))
            for _, group in itertools.groupby(pairs, itemgetter(0))
        )
        for chunk in chunks(tables):
            yield from (
                transform(chunk) if transform else chunk.combine_chunks()
            ).to_batches(_BATCH_ROWS)

    partitioned = (
        df.repartitionById(tasks, F.col("group").cast("int"))
        if tasks
        else df.repartition("group")
    )
    return partitioned.sortWithinPartitions("group").mapInArrow(
        deserialize_partition, schema
    )


def _recode_columns(
    table: pa.Table,
    matches_type: Callable[[pa.DataType], bool],
    recode: Callable[[pa.ChunkedArray], pa.ChunkedArray],
) -> pa.Table:
    for index, field in enumerate(table.schema):
        if matches_type(field.type):
            column = recode(table[index])
            table = table.set_column(index, field.with_type(column.type), column)
    return table


def _ordinal_codes(column: pa.ChunkedArray) -> np.ndarray:
    """Encode values as order-preserving integers, using a narrow dtype because NumPy sorts those much faster."""
    if pa.types.is_int64(column.type) and not column.null_count:
        values = column.to_numpy()
        offsets = (values - values.min(initial=2**63 - 1)).view(np.uint64)
        return offsets.astype(np.min_scalar_type(offsets.max(initial=0)))
    encoded = column.combine_chunks().dictionary_encode()
    cardinality = len(encoded.dictionary)
    ranks = np.zeros(cardinality + 1, np.min_scalar_type(cardinality))
    ranks[pc.sort_indices(encoded.dictionary).to_numpy()] = np.arange(
        1, cardinality + 1
    )
    return ranks[encoded.indices.fill_null(cardinality).to_numpy()]
