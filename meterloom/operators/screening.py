"""Check incoming meter-days for anomalies against each meter's history before loading."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.numbers import sorted_median, total
from meterloom.operators.joins import broadcast_if_small
from meterloom.operators.parcels import argsort_by_key, serialize_groups, regroup
from meterloom.operators.readings import METER_DAY

QUARANTINE_VERDICTS = ("spike", "high", "low")

# Each group of meters is held in memory with its full history, so use many more groups than cores.
_GROUPS_PER_CORE = 64


def delivery_verdicts(
    incoming: DataFrame, history: DataFrame, factor: int = 2, min_samples: int = 7
) -> DataFrame:
    """Return each incoming meter-day's total, its expected total and a `verdict`.

    The expected total is the sum of the historical medians for the same dayparts. The first matching rule applies:
    'unchecked' if any daypart has fewer than `min_samples` historical readings; 'spike' if a reading exceeds `factor`
    times the historical maximum, both in absolute value; 'high' or 'low' if the total differs from a positive
    expected total by a ratio greater than `factor`; otherwise 'passed'.

    Each median has at most one input value per day of history, which bounds the array sizes.
    """
    meter_history = history.join(
        broadcast_if_small(incoming.select("meter_id").distinct()),
        "meter_id",
        "left_semi",
    )
    values = F.col("values")
    max_abs_kwh = F.max(F.greatest(F.array_max(values), -F.array_min(values))).over(
        Window.partitionBy("meter_id")
    )
    baseline = (
        _daypart_values(meter_history)
        .withColumn("values", F.sort_array(values))
        .withColumn(
            "median",
            F.when(
                F.size(values) >= min_samples,
                sorted_median(values).cast("decimal(19,7)"),
            ),
        )
        .select("meter_id", "start_minute", "median", max_abs_kwh.alias("largest"))
    )
    daily = (
        incoming.join(baseline, ["meter_id", "start_minute"], "left")
        .groupBy(*METER_DAY)
        .agg(
            total("kwh").alias("delivered_kwh"),
            F.when(F.count("median") == F.count("*"), F.sum("median")).alias(
                "expected_kwh"
            ),
            F.bool_or(F.abs("kwh") > F.col("largest") * factor).alias("spikes"),
        )
    )
    delivered_kwh = F.col("delivered_kwh")
    expected_kwh = F.col("expected_kwh")
    verdict = (
        F.when(expected_kwh.isNull(), "unchecked")
        .when(F.col("spikes"), "spike")
        .when((expected_kwh > 0) & (delivered_kwh > expected_kwh * factor), "high")
        .when((expected_kwh > 0) & (delivered_kwh * factor < expected_kwh), "low")
        .otherwise("passed")
    )
    return daily.select(
        *METER_DAY, delivered_kwh, expected_kwh, verdict.alias("verdict")
    )


def _daypart_values(history: DataFrame) -> DataFrame:
    """Collect the kWh readings for each meter and start_minute into a `values` array.

    The values are spread across files for different dates, so map-side aggregation cannot combine them.
    """
    keys = ["meter_id", "start_minute"]

    def collect_values(table: pa.Table) -> pa.Table:
        indices, is_last = argsort_by_key(table, keys)
        offsets = np.append(0, np.flatnonzero(is_last) + 1)
        kwh = table["kwh"].take(indices).combine_chunks()
        return (
            table.select(keys)
            .take(indices[is_last])
            .append_column("values", pa.ListArray.from_arrays(offsets, kwh))
        )

    readings = history.select(*keys, "kwh").dropna(subset="kwh")
    n_groups = history.sparkSession.sparkContext.defaultParallelism * _GROUPS_PER_CORE
    schema = readings.select(*keys, F.array("kwh").alias("values")).schema.toNullable()
    return regroup(
        serialize_groups(readings, F.pmod(F.xxhash64("meter_id"), F.lit(n_groups))),
        schema,
        collect_values,
    )
