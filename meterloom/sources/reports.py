"""Read and write the usage report as CSV files.

Each export type has its own subfolder or file in the output folder. A new export overwrites the previous one at
that location and leaves the rest of the output folder untouched.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterloom.operators.ordering import running_totals
from meterloom.operators.summary import (
    REPORT_SEPARATOR,
    STANDARD_LAYOUT,
    ReportLayout,
    report_fields,
    report_line,
)
from meterloom.session import shuffle_partitions
from meterloom.sources.joining import write_concatenated_file
from meterloom.sources.lines import Delivery, read_lines
from meterloom.workspace import checkpoint

USAGE_FOLDER = "usage_report"
ACCOUNTS_FOLDER = "account_reports"

_PIECE_BYTES = 2**20

_FILE_OPTIONS = {
    "lineSep": "\n",
    "compression": "none",
    "maxRecordsPerFile": 0,
    "partitionOverwriteMode": "static",
}


def write_usage_csv(
    summary: DataFrame, output_folder: str, layout: ReportLayout = STANDARD_LAYOUT
) -> int:
    """Write summary rows as the usage report and return the line count, excluding headers.

    Every file has a header. Each meter's lines are contiguous within one file, in ascending date order.
    """
    observation = Observation()
    (
        summary.repartition("meter_id")
        .sortWithinPartitions("meter_id", "period_date")
        .select(report_fields(layout))
        .toDF(*layout.labels)
        .observe(observation, F.count("*").alias("lines"))
        .write.options(**_FILE_OPTIONS, sep=REPORT_SEPARATOR, emptyValue="")
        .csv(f"{output_folder}/{USAGE_FOLDER}", mode="overwrite", header=True)
    )
    return observation.get["lines"]


def write_usage_file(
    summary: DataFrame,
    output_folder: str,
    file_name: str,
    layout: ReportLayout = STANDARD_LAYOUT,
) -> int:
    """Write summary rows to a single file with one header and return the number of data lines.

    Rows are range-partitioned and sorted by account, meter and date. Tasks format and write the partitions in
    parallel, and the part files are then concatenated in order.
    """
    observation = Observation()
    sort_cols = ["account_id", "meter_id", "period_date"]
    lines = (
        summary.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(report_line(layout))
    )
    writer = lines.observe(observation, F.count("*").alias("lines")).write.options(
        **_FILE_OPTIONS
    )
    header = f"{REPORT_SEPARATOR.join(layout.labels)}\n".encode()
    write_concatenated_file(
        summary.sparkSession, output_folder, file_name, header, writer.text
    )
    return observation.get["lines"]


def read_usage_file(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` of a report file, including the header, with its `file_name`, `line_no` and `byte_offset`."""
    lines = read_lines(spark, Delivery(path, "\n"))
    line_bytes = F.octet_length("line") + 1
    offset = (F.col("running_bytes") - line_bytes).alias("byte_offset")
    return running_totals(lines, ["line_no"], {"bytes": line_bytes}).select(
        "file_name", "line_no", offset, "line"
    )


def write_account_csvs(
    summary: DataFrame, output_folder: str, layout: ReportLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Write one file per account to `report=<account>`, sorted by meter and date, and return the delivery manifest.

    A large account's lines are sorted, formatted and concatenated into numbered chunks in parallel, so the single
    task that writes the account's file only has to copy those chunks in order.
    """
    meter_reports = (
        summary.withColumn("text", report_line(layout))
        .groupBy("account_id", "meter_id")
        .agg(
            _concat_lines_ordered_by("period_date"),
            F.count("*").alias("lines"),
            F.min("period_date").alias("first_date"),
            F.max("period_date").alias("last_date"),
        )
    )
    meter_reports = checkpoint(meter_reports)
    text_bytes = F.octet_length("text") + 1
    cumulative_df = running_totals(
        meter_reports, ["meter_id"], {"bytes": text_bytes}, within=["account_id"]
    )
    chunk_index = F.floor(F.col("running_bytes") / _PIECE_BYTES).alias("piece")
    header = REPORT_SEPARATOR.join(layout.labels)
    (
        cumulative_df.groupBy("account_id", chunk_index)
        .agg(_concat_lines_ordered_by("meter_id"))
        .union(meter_reports.select("account_id", F.lit(-1), F.lit(header)).distinct())
        .repartition(shuffle_partitions(summary.sparkSession), "account_id")
        .sortWithinPartitions("account_id", "piece")
        .select(F.col("account_id").alias("report"), F.explode(F.split("text", "\n")))
        # Write each formatted line as one field, using a separator that never occurs in the data to avoid quoting.
        .write.options(
            **_FILE_OPTIONS,
            sep="\x1f",
            escapeQuotes=False,
            ignoreLeadingWhiteSpace=False,
        )
        .partitionBy("report")
        .csv(f"{output_folder}/{ACCOUNTS_FOLDER}", mode="overwrite")
    )
    return meter_reports.groupBy("account_id").agg(
        F.count("*").alias("meter_count"),
        F.sum("lines").alias("line_count"),
        (F.sum(text_bytes) + len(header.encode()) + 1).alias("byte_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def _concat_lines_ordered_by(order: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order, "text")))["text"], "\n"
    ).alias("text")
