"""Detect when meters stop reporting and when they resume.

A session is a sequence of records separated by no more than the maximum gap. For each meter, the state stores the
session boundaries in `edges` as alternating start and end times in microseconds. Reporting gaps are the periods between
sessions. Per-key state access overhead far outweighs the cost of the data, so a group of meters shares one state entry.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meterloom.functions.clock import from_epoch_micros
from meterloom.operators.ordering import latest_rows
from meterloom.operators.parcels import chunks, deserialize_tables, serialize_table
from meterloom.operators.records import valid_records
from meterloom.streaming.state import combine_locally, meter_group, unpack_arrays
from meterloom.streaming.tables import AggregatedTable, LiveTable

_HOUR_MICROS = 3_600_000_000

# Timeouts only work from 1970 to pandas' maximum timestamp. A meter seen outside that range is immediately `quiet`.
_MAX_TIMEOUT_MICROS = pd.Timestamp("2262-01-01").value // 1000

# Sentinel meter ID for the whole feed. Real meter IDs are never empty.
_GLOBAL_FEED_KEY = ""


def build_live_gaps_table(
    raw_records: DataFrame, path: str, hours: int = 36
) -> LiveTable:
    """Build a live table of gaps longer than `hours` in each meter's valid records. Ongoing gaps have no end time.

    The current time is the feed's event time: the maximum received_at so far. A timeout opens a gap once that is far
    enough past a meter's last record, and the meter's next record closes it.
    """
    max_gap_micros = hours * _HOUR_MICROS
    state_updates_df = (
        _sessionize(valid_records(raw_records), max_gap_micros)
        .withWatermark("feed_time", f"{hours} hours")
        .groupBy("group")
        .applyInPandasWithState(
            lambda key, pdf_iter, state: _update_session_state(
                pdf_iter, state, max_gap_micros
            ),
            "meter_id string, revision bigint, quiet boolean, packed binary",
            "revision bigint, parcel binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    revisions_df = unpack_arrays(state_updates_df, ["edges"])
    return AggregatedTable(
        path,
        revisions_df,
        lambda df: latest_rows(df, ["meter_id"], ["revision"]),
        lambda df: _find_session_gaps(df, max_gap_micros),
    )


def _sessionize(records: DataFrame, max_gap_micros: int) -> DataFrame:
    """Return partial sessions, from `first` to `last`, for each meter and for the whole feed."""
    key = ["meter_id", "stretch"]

    # A tumbling window of `max_gap_micros` cannot contain a longer gap, so only its first and last timestamps matter.
    def aggregate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            timestamps = chunk["received_at"].cast(pa.int64()).to_numpy()
            table = pa.table(
                {
                    "meter_id": chunk["meter_id"],
                    "stretch": timestamps // max_gap_micros,
                    "moment": timestamps,
                }
            )
            bounds = table.group_by(key, use_threads=False).aggregate(
                [("moment", "min"), ("moment", "max")]
            )
            yield from bounds.select([*key, "moment_min", "moment_max"]).to_batches()

    arrivals_df = records.select(
        "meter_id", F.col("received_at").cast("timestamp_ntz")
    ).dropna()
    windows_df = arrivals_df.mapInArrow(
        aggregate_windows, "meter_id string, stretch bigint, first bigint, last bigint"
    )
    with_feed_key_df = windows_df.withColumn(
        "meter_id", F.explode(F.array("meter_id", F.lit(_GLOBAL_FEED_KEY)))
    )
    sessions_df = combine_locally(
        with_feed_key_df, key, {"first": "min", "last": "max"}
    ).withColumn("group", meter_group())
    # Only feed-level rows have an event time. They advance the watermark, and meter rows are never treated as late.
    clamped_micros = F.greatest(F.least("last", F.lit(_MAX_TIMEOUT_MICROS)), F.lit(0))
    return sessions_df.withColumn(
        "feed_time",
        F.when(
            F.col("meter_id") == _GLOBAL_FEED_KEY, F.timestamp_micros(clamped_micros)
        ),
    )


def _update_session_state(
    pdf_iter: Iterator[pd.DataFrame], state: GroupState, max_gap_micros: int
) -> Iterator[pd.DataFrame]:
    """Merge a batch's sessions into the group state and emit the meters whose gaps may have changed."""
    revision, serialized_state = state.getOption or (0, None)
    old_states = (
        {
            meter["meter_id"]: meter
            for meter in deserialize_tables([serialized_state]).to_pylist()
        }
        if serialized_state
        else {}
    )
    new_sessions = defaultdict(list)
    for pdf in pdf_iter:
        for meter_id, start, end in zip(
            *(pdf[name].tolist() for name in ("meter_id", "first", "last"))
        ):
            new_sessions[meter_id].append((start, end))

    watermark_ms = max(state.getCurrentWatermarkMs(), 1)
    new_states = []
    timeouts = []
    changes = []
    for meter_id in sorted(old_states.keys() | new_sessions.keys()):
        was_inactive, old_bounds = (
            (old_states[meter_id]["quiet"], old_states[meter_id]["edges"])
            if meter_id in old_states
            else (False, [])
        )
        bounds = _merge_sessions(
            [*zip(old_bounds[::2], old_bounds[1::2]), *new_sessions[meter_id]],
            max_gap_micros,
        )
        # The watermark has only millisecond precision, so set the timeout to fire slightly early rather than late.
        timeout_ms = bounds[-1] // 1000 - 1
        is_inactive = (
            timeout_ms < watermark_ms
            or bounds[-1] + max_gap_micros > _MAX_TIMEOUT_MICROS
        )
        new_states.append({"meter_id": meter_id, "quiet": is_inactive, "edges": bounds})
        if not is_inactive:
            timeouts.append(timeout_ms)
        output_slice = slice(
            1, None if is_inactive or meter_id == _GLOBAL_FEED_KEY else -1
        )
        if (
            is_inactive != was_inactive
            or bounds[output_slice] != old_bounds[output_slice]
        ):
            changes.append(
                (meter_id, revision, is_inactive, np.array(bounds, "<i8").tobytes())
            )

    state.update((revision + 1, serialize_table(pa.Table.from_pylist(new_states))))
    if timeouts:
        state.setTimeoutTimestamp(min(timeouts))
    if changes:
        yield pd.DataFrame(changes, columns=["meter_id", "revision", "quiet", "packed"])


def _merge_sessions(
    sessions: Iterable[tuple[int, int]], max_gap_micros: int
) -> list[int]:
    """Merge sessions at most `max_gap_micros` apart and return their start and end times as a flat list."""
    bounds = []
    for start, end in sorted(sessions):
        if bounds and start - bounds[-1] <= max_gap_micros:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += [start, end]
    return bounds


def _find_session_gaps(states_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Return the gaps after each meter's sessions. `quiet` only marks a possible open gap; exact times confirm it."""
    bounds = F.col("edges")
    is_feed_row = F.col("meter_id") == _GLOBAL_FEED_KEY
    max_event_time = (
        states_df.where(is_feed_row).agg(F.max(F.element_at(bounds, -1))).scalar()
    )
    gap_start = F.get(bounds, "end")
    gap_end = F.get(bounds, F.col("end") + 1)
    gap_micros = F.coalesce(gap_end, F.when(F.col("quiet"), max_event_time)) - gap_start
    return (
        states_df.where(~is_feed_row)
        .withColumn(
            "end", F.explode(F.sequence(F.lit(1), F.size(bounds) - 1, F.lit(2)))
        )
        .where(gap_micros > max_gap_micros)
        .select(
            "meter_id",
            from_epoch_micros(gap_start).alias("last_heard"),
            from_epoch_micros(gap_end).alias("heard_again"),
            (gap_micros / _HOUR_MICROS).alias("silent_hours"),
        )
    )
