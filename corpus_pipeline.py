"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory of the other input tables.
Filter stages return rows unchanged, including any extra columns. Null text is treated as empty, so exact deduplication
keeps one row across all null and empty texts, as it does for duplicate rows. Empty tables produce an empty result.
Text is never truncated. Exact deduplication keeps the largest id, and near-deduplication keeps the smallest.
The quality filter keeps all ties at the threshold, and keeps every document unless both good and bad labels exist.
"""

from pyspark.sql import DataFrame, SparkSession

from meterloom.llm.decontamination import drop_contaminated
from meterloom.llm.exact_dedup import drop_exact_duplicates
from meterloom.llm.near_dedup import drop_near_duplicates
from meterloom.llm.quality import drop_low_quality
from meterloom.llm.queries import DEDUP_KEEP_POLICY, build_packing_manifest, read_table
from meterloom.workspace import written


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled as good as the target distribution."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(docs, DEDUP_KEEP_POLICY)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a minimum similarity of 0.8."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
