"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "ré",
    "sta",
    "tor",
    "ung",
    "vi",
    "wel",
    "zo",
]
_ENDINGS = [
    third + fourth for fourth in ["", *_SYLLABLES[:3]] for third in ["", *_SYLLABLES]
]
VOCABULARY = [
    first + second + ending
    for ending in _ENDINGS
    for second in _SYLLABLES
    for first in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(3, len(VOCABULARY) + 3)]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key text_hash kept size place slice shard slot rank digest count node length lane good tokens secrets"
).split()


def prose(seed: int, length: int = 120) -> str:
    """Generate a text of `length` words sampled from a Zipf distribution."""
    return " ".join(random.Random(seed).choices(VOCABULARY, _ZIPF_WEIGHTS, k=length))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace `num_replacements` randomly chosen words with random words from the vocabulary."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = rng.choice(VOCABULARY)
    return " ".join(words)


def tokenize_lowercase(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "ONE\n"),
    (6, "Éa éa ß 🙂 \x00 日本語"),
    (7, prose(7)),
    (7, prose(7)),
    (8, prose(7)),
    (9, prose(9)),
    (9, prose(10)),
    (None, prose(9)),
    (None, prose(11)),
    (None, None),
    (-(2**63), prose(12)),
    (2**63 - 1, prose(12)),
    (13, prose(13, 120_000)),
    (14, "x" * 70_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of documents with often-null `lang` and `source` and conflicting columns."""
    conflicting_ddl = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    full_rows = [
        (
            doc_id,
            text,
            "en" if (doc_id or 0) % 2 else None,
            "web" if (doc_id or 0) % 3 else None,
            *CONFLICTING_COLUMNS,
            1,
        )
        for doc_id, text in rows
    ]
    schema = f"doc_id long, text string, lang string, source string, {conflicting_ddl}, `dotted.name` int"
    return spark.createDataFrame(full_rows, schema).coalesce(3)


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    """Write each table as a Parquet file for the predefined queries to read, and return the folder path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)
