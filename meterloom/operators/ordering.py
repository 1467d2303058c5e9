"""Ordered window operations for groups that are too large for a single task.

A standard window function processes each group in one task. These operators produce the same results while
splitting each group across partitions.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.operators.joins import lookup_join
from meterloom.session import shuffle_partitions
from meterloom.workspace import checkpoint


def top_rows(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, numbered in `place`. Spark applies the per-key limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def latest_rows(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version."""
    return top_rows(df, key_cols, [F.desc(name) for name in version_cols], 1).drop(
        "place"
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<name>` (inclusive cumulative sum) and `overall_<name>` (group total) for each measure.

    `order_by` must be unique within a group. Rows are range-partitioned and summed within each partition, so only
    the subtotals, one per shuffle partition, go through a per-group window.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*within, *order_by).withColumns(
            {
                "_group": F.struct(F.lit(0).alias("all"), *within),
                "_slice": F.spark_partition_id(),
            }
        )
    )
    by_group = Window.partitionBy("_group")
    subtotals = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets = subtotals.select(
        "_group",
        "_slice",
        *(
            (F.sum(name).over(by_group.orderBy("_slice")) - F.col(name)).alias(
                f"running_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(by_group).alias(f"overall_{name}") for name in measures),
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": F.col(f"running_{name}")
        + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumns(running_cols)
        .drop("_group", "_slice")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a consecutive 1-based row number within each group, and `group_size`."""
    numbered = running_totals(df, order_by, {"rows": F.lit(1)}, within)
    return numbered.withColumnsRenamed(
        {"running_rows": "position", "overall_rows": "group_size"}
    )


def value_distribution(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct value, with its frequency (`ties`) and cumulative totals in descending order.

    `running_rows` and `running_sum` cover rows with at least this value; `overall_rows` and `overall_sum` cover
    the whole group. Pre-aggregating by value prevents a very common value from skewing a partition.
    """
    value_counts = df.groupBy(*within, value_col).agg(
        F.count("*").alias("ties"), F.sum(value_col).alias("tied_sum")
    )
    measures = {"rows": F.col("ties"), "sum": F.col("tied_sum")}
    return running_totals(value_counts, [F.desc(value_col)], measures, within).drop(
        "tied_sum"
    )


def with_rank(df: DataFrame, value_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Add `rank` (1 plus the number of rows with a strictly higher value) and the `value_distribution` columns."""
    df = checkpoint(df)
    joined = lookup_join(
        df, value_distribution(df, value_col, within), [*within, value_col]
    )
    return joined.withColumn("rank", F.col("running_rows") - F.col("ties") + 1)


def exact_medians(df: DataFrame, value_col: str, within: Sequence[str]) -> DataFrame:
    """Compute each group's exact `median`, averaging the two middle values when the row count is even."""
    running_count = F.col("running_rows")
    group_size = F.col("overall_rows")
    middle_values = value_distribution(df, value_col, within).filter(
        (2 * running_count >= group_size)
        & (2 * (running_count - F.col("ties")) <= group_size)
    )
    return middle_values.groupBy(*within).agg(F.avg(value_col).alias("median"))


def quantile_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return boundaries that split a numeric column into roughly equal-sized buckets, one per shuffle partition."""
    num_buckets = shuffle_partitions(df.sparkSession)
    return df.approxQuantile(
        column, [i / num_buckets for i in range(num_buckets)], 0.25 / num_buckets
    )


def with_previous(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    value: Column,
    splits: Sequence[float],
) -> DataFrame:
    """Add `previous`, the lag of a non-null `value` per key, ordered by `order_col`. It is null on a key's first row.

    The lag is first computed within the buckets defined by `splits`. Only the first and last row of each bucket
    then share a window, which carries values across bucket boundaries. The result does not depend on `splits`.
    """
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *splits, math.inf}),
        inputCol=order_col,
        outputCol="_slice",
    )
    bucket_window = Window.partitionBy(*key_cols, "_slice").orderBy(order_col)
    is_interior = (
        F.lag(order_col).over(bucket_window).isNotNull()
        & F.lead(order_col).over(bucket_window).isNotNull()
    )
    return (
        bucketizer.transform(df)
        .withColumn("_slice", F.col("_slice").cast("int"))
        .withColumns(
            {"previous": F.lag(value).over(bucket_window), "_inside": is_interior}
        )
        .withColumn("_slice", F.when(F.col("_inside"), F.col("_slice")))
        .withColumn(
            "previous", F.coalesce("previous", F.lag(value).over(bucket_window))
        )
        .drop("_slice", "_inside")
    )
