"""Cluster documents that are near-duplicates of each other, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.batches import map_texts
from meterloom.llm.chosen_paths import ChosenPathJoin, SimilarityConfig
from meterloom.llm.corpus import (
    join_groups,
    select_keyed_texts,
    select_distinct_documents,
    make_step_writer,
)
from meterloom.llm.shingles import build_shingle_sets, compute_minhash_sketches
from meterloom.operators.account_groups import connected_components
from meterloom.workspace import written


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's doc_id, text_hash, `n_shingles`, `component_id` (its cluster's smallest id) and `kept` flag.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than the shingle width forms
    a single shingle. Null, empty and blank texts have no shingles and match nothing. One document is kept per
    cluster: the first by id, with nulls last and ties broken by the lowest text_hash. Repeated rows get the same
    result. Identical shingle sets are deduplicated before the similarity join.
    """
    schema = "n_shingles long, digest binary, signature binary"
    texts = select_keyed_texts(docs)
    sketches = map_texts(
        texts,
        lambda: lambda batch: compute_minhash_sketches(
            build_shingle_sets(batch, config.width)
        ),
        schema,
    )
    sketches = written(sketches, "sketches")
    write_step = make_step_writer(sketches)
    is_blank = F.col("n_shingles") == 0
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )

    distinct_sketches = (
        sketches.filter(~is_blank)
        .groupBy("digest", "n_shingles")
        .agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("senior"),
            F.first("signature").alias("signature"),
        )
    )
    shingle_sets = write_step(
        distinct_sketches.select(
            "*", "senior.*", F.monotonically_increasing_id().alias("set_id")
        ),
        "sets",
    )
    edges = ChosenPathJoin(shingle_sets, texts, config, write_step).links()
    components = connected_components(edges).toDF("set_id", "component")
    clustered_sets = shingle_sets.join(components, "set_id", "left").select(
        "digest",
        "copies",
        "senior",
        F.coalesce("component", "set_id").alias("component"),
    )
    clustered_sets = write_step(clustered_sets, "groups")
    representatives = clustered_sets.groupBy("component").agg(
        F.min("senior").alias("keeper"), F.sum("copies").alias("size")
    )

    members = join_groups(
        sketches.filter(~is_blank), clustered_sets, "digest", "copies"
    )
    clustered_docs = join_groups(
        members, write_step(representatives, "keepers"), "component", "size"
    )
    blank_docs = sketches.filter(is_blank).withColumn("keeper", sort_key)
    return (
        clustered_docs.select(*blank_docs.columns)
        .union(blank_docs)
        .select(
            "doc_id",
            "text_hash",
            "n_shingles",
            F.col("keeper.doc_id").alias("component_id"),
            (F.col("keeper") == sort_key).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per near-duplicate cluster, even if the input contains identical rows."""
    return select_distinct_documents(
        docs, find_near_duplicates(docs, config).filter("kept")
    )
