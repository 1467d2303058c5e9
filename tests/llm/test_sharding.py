import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterloom.llm import queries
from meterloom.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents


def test_assigns_rows_to_shards_by_byte_midpoint(spark):
    df = spark.createDataFrame(
        [(4, 10), (1, 30), (3, 50), (2, 10), (5, 20)], "doc_id long, bytes long"
    )
    assert sorted(assign_shards(df, 3, F.col("bytes")).drop("bytes").collect()) == [
        (1, 0, 0),
        (2, 0, 1),
        (3, 1, 0),
        (4, 2, 0),
        (5, 2, 1),
    ]


def test_sample_shards_are_contiguous_balanced_and_gapless(
    spark, sample_tables, many_tasks
):
    result = (
        queries.balanced_shards(spark, sample_tables).toPandas().sort_values("doc_id")
    )
    texts = [
        row.text.encode()
        for row in queries.read_table(spark, sample_tables).orderBy("doc_id").collect()
    ]
    assert result["size"].tolist() == [len(text) + 16 for text in texts]
    assert result["text_crc32"].tolist() == [zlib.crc32(text) for text in texts]
    doubled_midpoints = 2 * result["size"].cumsum() - result["size"]
    assert (
        result["shard"].tolist()
        == (doubled_midpoints * 40 // (2 * result["size"].sum())).tolist()
    )
    assert result["slot"].tolist() == result.groupby("shard").cumcount().tolist()
    shard_sizes = result.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 40
        and (shard_sizes - shard_sizes.mean()).abs().max() <= result["size"].max()
    )


def test_distributes_identical_rows_across_all_shards(spark, many_tasks):
    assigned_df = assign_shards(
        documents(spark, [(None, "same")] * 60), 4, record_size()
    )
    assert sorted(assigned_df.select("shard", "slot").collect()) == [
        divmod(i, 15) for i in range(60)
    ]


def test_write_shards_preserves_all_edge_case_rows(spark, odd_docs, tmp_path):
    write_shards(odd_docs, str(tmp_path / "shards"), 5)
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(map(tuple, shards_df.select("doc_id", "text").collect())) == Counter(
        EDGE_CASE_ROWS
    )
    assert shards_df.select("shard", "slot").distinct().count() == len(EDGE_CASE_ROWS)
    assert shards_df.select("size", "row", "slice").distinct().collect() == [
        ("size", "row", "slice")
    ]


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 3, record_size()).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(no_docs, 0, record_size())
