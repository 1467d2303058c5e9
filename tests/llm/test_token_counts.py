from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterloom.llm import tokenizing
from meterloom.llm.token_counts import (
    TokenRollup,
    count_tokens,
    to_delete_deltas,
    to_insert_deltas,
    revisions,
)
from meterloom.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, prose

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"ab.,'sZ1 \n\t\x1f\x85\xa0\u2003\u3000\u0301éΣİ🙂",
    "  ",
    "word",
    "<|endoftext|>",
]


@cache
def encoder_for(name):
    return Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def counts(spark, *rows):
    return spark.createDataFrame(
        rows, "source string, lang string, tokenizer string, tokens long, bytes long"
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(plain_ids, name, texts):
    assert encoder_for(name).encode(pa.array(texts)).to_pylist() == [
        plain_ids(name, text) for text in texts
    ]


def test_words_are_reencoded_after_cache_eviction(plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 1000)
    for text in map(prose, [1, 2, 1]):
        assert encoder_for(TOKENIZERS[0]).encode(pa.array([text])).to_pylist() == [
            plain_ids(TOKENIZERS[0], text)
        ]


def test_count_tokens_handles_edge_cases_for_each_tokenizer(
    odd_docs, no_docs, plain_ids
):
    paths = [tokenizer_path(name) for name in TOKENIZERS]
    token_counts = count_tokens(odd_docs, paths).collect()
    assert Counter(
        (row.doc_id, row.tokenizer.split("@")[0], row.tokens, row.bytes)
        for row in token_counts
    ) == Counter(
        (
            doc_id,
            Path(name).stem,
            len(plain_ids(name, text)),
            len((text or "").encode()),
        )
        for doc_id, text in EDGE_CASE_ROWS
        for name in TOKENIZERS
    )
    assert count_tokens(no_docs, paths).isEmpty()


def test_rollup_applies_inserts_updates_and_deletes_and_ignores_replays(
    spark, tmp_path
):
    rollup = TokenRollup(spark, str(tmp_path / "token-totals"))
    assert rollup.totals().isEmpty()
    english = ("web", "en", "v1", 10, 40)
    unknown = (None, None, "v1", None, 0)
    book = ("book", "de", "v1", 7, 30)
    first_batch = to_insert_deltas(counts(spark, english, english, unknown, book))
    assert rollup.commit("day/1", first_batch)
    assert rollup.commit(
        "day/2",
        revisions(counts(spark, english), counts(spark, ("web", "fr", "v2", 12, 40))),
    )
    assert rollup.commit("day/3", to_delete_deltas(counts(spark, book)))
    assert rollup.commit("day/4", to_insert_deltas(counts(spark)))
    assert not TokenRollup(spark, rollup.path).commit("day/1", first_batch)
    assert set(rollup.totals().collect()) == {
        ("web", "en", "v1", 1, 10, 40),
        ("web", "fr", "v2", 1, 12, 40),
        (None, None, "v1", 1, 0, 0),
    }


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    counts_df = counts(spark, ("web", "en", "v1", 10, 40))
    rollup.commit("early delete", to_delete_deltas(counts_df))
    with pytest.raises(PySparkException):
        rollup.commit(
            "insert",
            to_insert_deltas(
                counts_df.withColumn(
                    "tokens", F.raise_error(F.col("source")).cast("long")
                )
            ),
        )
    assert rollup.totals().collect() == [("web", "en", "v1", -1, -10, -40)]
    assert (
        rollup.commit("insert", to_insert_deltas(counts_df))
        and rollup.totals().isEmpty()
    )
