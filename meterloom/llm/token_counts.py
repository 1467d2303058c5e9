"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

All totals are additive, so a corpus update only requires tokenizing the changed documents: inserts add their counts,
deletes subtract them, and updates do both.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.batches import map_texts
from meterloom.llm.corpus import select_keyed_texts, text_or_empty
from meterloom.llm.tokenizing import BLOCK_BYTES, broadcast_encoder
from meterloom.sources.folders import iter_paths, create_marker_file

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("documents", "tokens", "bytes")

_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, bytes long"


def tokenizer_version(path: str) -> str:
    """Return the tokenizer file's stem and content hash, so that a changed vocabulary is counted separately."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:8]}"
    )


def count_tokens(docs: DataFrame, tokenizer_paths: Sequence[str]) -> DataFrame:
    """Return doc_id, source, lang, tokenizer, tokens and bytes for each input row and tokenizer file.

    `docs` must have `source` and `lang` columns, which may be null. A null or empty text has 0 tokens and 0 bytes.
    """
    encoder_factories = {
        tokenizer_version(path): broadcast_encoder(docs.sparkSession, path)
        for path in tokenizer_paths
    }

    def make_counter() -> Callable[[pa.Array], list]:
        encoders = [get_encoder() for get_encoder in encoder_factories.values()]
        return lambda texts: [
            np.column_stack(
                [np.diff(encoder.encode(texts).offsets) for encoder in encoders]
            ).tolist()
        ]

    texts_df = select_keyed_texts(
        docs,
        "source",
        "lang",
        F.octet_length(text_or_empty()).cast("long").alias("bytes"),
    )
    counts_df = map_texts(
        texts_df.drop("text_hash"), make_counter, "counts array<long>", BLOCK_BYTES
    )
    tokens_by_version = F.explode(
        F.map_from_arrays(F.lit(list(encoder_factories)), "counts")
    ).alias("tokenizer", "tokens")
    return counts_df.select("doc_id", "source", "lang", tokens_by_version, "bytes")


def to_insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Convert `count_tokens` rows to positive deltas. Rows are not deduplicated."""
    return _to_signed_deltas(counts_df, 1)


def to_delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Convert `count_tokens` rows to negative deltas. The rows must match those originally inserted."""
    return _to_signed_deltas(counts_df, -1)


def revisions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return deltas for rows whose counts, source or language were updated."""
    return to_delete_deltas(before_df).unionByName(to_insert_deltas(after_df))


@dataclass(frozen=True)
class TokenRollup:
    """Token totals stored under `path`. Concurrent writers are not supported.

    Each batch writes its updated totals to a new directory, then commits them with an empty marker file whose name
    encodes the commit number, batch and directory. A run that fails before committing leaves the totals unchanged.
    """

    spark: SparkSession
    path: str

    def commit(self, batch_id: str, deltas_df: DataFrame) -> bool:
        """Apply a batch of deltas idempotently. Return False without writing if the batch was already committed."""
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()[:32]
        commits = self._commits()
        if any(batch_hash == committed_hash for _, committed_hash, _ in commits):
            return False
        attempt_id = uuid.uuid4().hex
        totals_df = (
            self.totals()
            .unionByName(deltas_df)
            .groupBy(*GROUP_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in MEASURE_COLUMNS))
        )
        totals_df.filter(F.greatest(*map(F.abs, MEASURE_COLUMNS)) > 0).write.parquet(
            f"{self.path}/totals-{attempt_id}"
        )
        create_marker_file(
            self.spark,
            f"{self.path}/commit-{len(commits):012}-{batch_hash}-{attempt_id}",
        )
        return True

    def totals(self) -> DataFrame:
        """Return the latest committed totals, or an empty DataFrame before the first commit.

        A null source or language forms its own group. Groups whose rows were all deleted are dropped. Groups with
        more deletes than inserts stay negative until the inserts arrive, so batches can be applied in any order.
        """
        if not (commits := self._commits()):
            return self.spark.createDataFrame([], _SCHEMA).limit(0)
        _, _, attempt_id = max(commits)
        return self.spark.read.schema(_SCHEMA).parquet(
            f"{self.path}/totals-{attempt_id}"
        )

    def _commits(self) -> list[list[str]]:
        return [
            marker.rsplit("-", 3)[1:]
            for marker in iter_paths(self.spark, self.path, "commit-")
        ]


def _to_signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    measures = (F.lit(1), F.zeroifnull("tokens"), F.zeroifnull("bytes"))
    return counts_df.select(
        *(F.col(name).cast("string") for name in GROUP_COLUMNS),
        *(
            (sign * measure).cast("long").alias(name)
            for name, measure in zip(MEASURE_COLUMNS, measures)
        ),
    )
