"""Predefined corpus queries over a folder containing `documents`, `labels`, `benchmark` and `embeddings` tables.

Queries that can be expressed in SQL are followed by the DuckDB reference query used in tests.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.chosen_paths import SimilarityConfig
from meterloom.llm.context_mixing import train_and_score_corpus
from meterloom.llm.corpus import document_key, text_or_empty
from meterloom.llm.decontamination import find_leaks
from meterloom.llm.exact_dedup import find_exact_duplicates
from meterloom.llm.filter_audit import audit_filters, evaluate_filters
from meterloom.llm.license_scan import find_licenses
from meterloom.llm.near_dedup import find_near_duplicates
from meterloom.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from meterloom.llm.quality import resample_by_quality
from meterloom.llm.secret_scan import find_secrets
from meterloom.llm.sharding import assign_shards, record_size
from meterloom.llm.token_alignment import align_tokens, count_links, score_links
from meterloom.llm.tokenizing import tokenizer_path
from meterloom.llm.unigram import unigram_scores
from meterloom.llm.vector_search import nearest_neighbours
from meterloom.operators.joins import lookup_join
from meterloom.workspace import written

NUM_SHARDS = 40
DEDUP_KEEP_POLICY = "largest"
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
NUM_NEIGHBOURS = 10
QUERY_SPACING = 100
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by bytes and ordered by doc_id."""
    records = read_table(spark, folder).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(records, NUM_SHARDS, F.col("size"), records.columns).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the retained document."""
    return find_exact_duplicates(read_table(spark, folder), DEDUP_KEEP_POLICY).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest for the three generic kinds."""
    generic_kinds = ["assign", "access", "hex"]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses, with the location and coverage of each notice."""
    return find_licenses(read_table(spark, folder)).select(
        "doc_id",
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        F.array_max("notices.coverage").alias("best_coverage"),
        "notices",
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight, targeting those labelled good, and whether resampling keeps it."""
    return resample_by_quality(
        read_table(spark, folder), read_table(spark, folder, "labels")
    ).drop("text_hash")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document piece with its training sequence and offset."""
    return build_packing_manifest(read_table(spark, folder))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the sequence assignment of each document piece, with its token ids replaced by a checksum."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contaminated document with the benchmark items it contains."""
    return find_leaks(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    ).drop("text_hash")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, based on four-word shingles, and whether the document is kept."""
    return find_near_duplicates(
        read_table(spark, folder), SimilarityConfig(width=4, threshold=0.8)
    ).drop("text_hash")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log10 probability under context-mixing and unigram models, holding out 1/7 of the ids."""
    docs = read_table(spark, folder)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(
        2
    )
    train_docs = docs.filter(~held_out)
    mixing_scores = (
        train_and_score_corpus(docs, held_out, adapt=True)
        .groupBy(document_key())
        .agg(
            (-math.log10(2) * F.min("bits")).alias("score"),
            F.min("bits_per_byte").alias("bits_per_byte"),
        )
    )
    return lookup_join(
        unigram_scores(docs, train_docs).select("*", document_key()),
        mixing_scores,
        ["key"],
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("log10_probability").alias("base_score"),
        "score",
        "bits_per_byte",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents (total, good and toxic) removed by five filters, per language, filter order and step.

    The filters reject short texts (A), repetition (B), excessive uppercase (C), symbols (D) and duplicates (E).
    """
    text = F.col("text")
    word_count = F.size("words").cast("long")
    rules = {
        "A": word_count < 100,
        "B": 100 * F.size(F.array_distinct("words")).cast("long") < 80 * word_count,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 10 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }
    filter_results = evaluate_filters(
        read_table(spark, folder), rules, "E", F.col("lang")
    )
    labels = (
        read_table(spark, folder, "labels")
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.col("quality") == 1).alias("good"),
            F.bool_or(F.col("toxic") == 1).alias("toxic"),
        )
    )
    labelled = lookup_join(filter_results, labels, ["doc_id"], "left")
    loss_conditions = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return audit_filters(
        labelled, [*rules, "E"], F.coalesce("lang", F.lit("")), loss_conditions
    )


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           concat(if(len(words) < 100, 'A', ''),
                  if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
),
steps AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_min([place FOR place IN range(1, 6) IF contains(fails, filter_order[place])]), 6) AS removed_at
    FROM judged, orders, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, CAST(step AS INT) AS step,
       count(*) FILTER (removed_at > step) AS kept, count(*) FILTER (removed_at = step) AS removed,
       count(*) FILTER (removed_at < step AND contains(fails, letter)) AS redundant,
       count(*) FILTER (fails = letter) AS unique_fails,
       count(*) FILTER (removed_at = step AND good) AS good_lost,
       count(*) FILTER (removed_at = step AND toxic) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM steps
GROUP BY part, filter_order, step, letter
"""


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find ten approximate nearest neighbours for every hundredth embedding, searching all other embeddings."""
    is_query = F.col("vec_id") % QUERY_SPACING == 0
    return nearest_neighbours(
        read_table(spark, folder, "embeddings"), is_query, NUM_NEIGHBOURS
    ).rows


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align the output of two tokenizers for each document and score the links by corpus-wide frequency."""
    aligned = align_tokens(
        read_table(spark, folder), *map(tokenizer_path, ALIGNED_TOKENIZERS)
    )
    count_cols = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_linked",
        "n_links": "a_linked",
    }
    sizes = (
        F.size(array_col).cast("long").alias(name)
        for name, array_col in count_cols.items()
    )
    digest = (
        F.when(F.col("groups") != "", F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    links = written(
        aligned.select("doc_id", *sizes, digest, "a_linked", "b_linked"), "links"
    )
    return score_links(links, count_links(links)).select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )
