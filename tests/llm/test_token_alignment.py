import base64
import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterloom.llm import queries
from meterloom.llm.token_alignment import align_tokens, count_links, score_links
from meterloom.llm.tokenizing import tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, write_corpus
from tests.support import get_query_plan, collect_sorted_rows

FRAGMENTS = [
    *"ab.,;'sZ1 \n\r\t\x00\x1f\x85\xa0\u2003\u3000\u0301\ufffdéΣﬁ🙂語",
    *("  ", " " * 20, "word", " the", "...", "<|endoftext|>", "<s>", "<unk>", "<0x41>"),
]


def scrambled(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    rng = random.Random(seed)
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 30)))


@cache
def tokenizers():
    a_path, b_path = map(tokenizer_path, queries.ALIGNED_TOKENIZERS)
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    # The tiktoken file has the same vocabulary but lists each token's bytes explicitly.
    ranks = map(
        str.split, Path(a_path).with_suffix(".tiktoken").read_text().splitlines()
    )
    return (
        a_tokenizer,
        {int(rank): base64.b64decode(token) for token, rank in ranks},
        SentencePieceProcessor(model_file=b_path),
    )


def reference_tokens(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Return a list of (token ID, start byte, end byte) tuples for each tokenizer."""
    a_tokenizer, a_bytes_by_id, b_tokenizer = tokenizers()

    def decode_b_token(token_id: int) -> bytes:
        piece = b_tokenizer.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    sides = []
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    for ids, decode_token in (
        (a_ids, a_bytes_by_id.get),
        (b_tokenizer.encode(text or ""), decode_b_token),
    ):
        decoded = list(map(decode_token, ids))
        if not text or b"".join(decoded) != f" {text}".encode():
            return [[], []]
        sides.append(
            [
                (token_id, *span)
                for token_id, span in zip(
                    ids, pairwise(accumulate(map(len, decoded), initial=0))
                )
            ]
        )
    return sides


def reference_groups(
    a_tokens: list[tuple], b_tokens: list[tuple]
) -> list[tuple[list[int], list[int]]]:
    shared_boundaries = {end for *_, end in a_tokens} & {end for *_, end in b_tokens}

    def split_at_boundaries(tokens: list[tuple]) -> list[list[int]]:
        split_indices = [
            0,
            *(i for i, (*_, end) in enumerate(tokens, 1) if end in shared_boundaries),
        ]
        return [
            [token_id for token_id, *_ in tokens[start:end]]
            for start, end in pairwise(split_indices)
        ]

    return list(
        zip(split_at_boundaries(a_tokens), split_at_boundaries(b_tokens), strict=True)
    )


def reference_report(rows) -> Counter:
    doc_tokens = [reference_tokens(text) for _, text in rows]
    doc_groups = [reference_groups(*sides) for sides in doc_tokens]
    counts = Counter((a[-1], b[-1]) for groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    report = Counter()
    for (doc_id, _), sides, groups in zip(rows, doc_tokens, doc_groups):
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        scores = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        report[
            (doc_id, *map(len, sides), len(groups), len(links), *scores, digest)
        ] += 1
    return report


def align_texts(spark, texts):
    return align_tokens(
        documents(spark, enumerate(texts)),
        *map(tokenizer_path, queries.ALIGNED_TOKENIZERS),
    )


def test_sample_report_matches_reference(spark, sample_tables):
    rows = queries.read_table(spark, sample_tables).select("doc_id", "text").collect()
    report_df = queries.token_alignments(spark, sample_tables)
    assert {dtype for _, dtype in report_df.drop("groups_sha256").dtypes} == {"bigint"}
    assert Counter(map(tuple, report_df.collect())) == reference_report(rows)


@pytest.mark.parametrize(
    "rows",
    [
        [
            *EDGE_CASE_ROWS,
            (20, "a▁ b"),
            (21, " "),
            *((seed, scrambled(seed)) for seed in range(2000)),
        ],
        [(1, None)],
        [],
    ],
    ids=["odd", "no tokens", "empty"],
)
def test_edge_case_report_matches_reference(spark, tmp_path, rows):
    corpus_dir = write_corpus(tmp_path, documents=documents(spark, rows))
    assert Counter(
        map(tuple, queries.token_alignments(spark, corpus_dir).collect())
    ) == reference_report(rows)


def test_overlaps_are_all_token_pairs_sharing_a_byte(spark):
    texts = [None, "not▁spelt", *map(scrambled, range(300))]
    alignments_df = align_texts(spark, texts)
    assert "Exchange" not in get_query_plan(alignments_df)
    for row in alignments_df.collect():
        a_tokens, b_tokens = reference_tokens(texts[row.doc_id])
        assert [row.a_ids, row.b_ids] == [
            [token_id for token_id, *_ in side] for side in (a_tokens, b_tokens)
        ]
        assert list(zip(row.a_overlaps, row.b_overlaps)) == [
            (a_index, b_index)
            for a_index, (_, a_start, a_end) in enumerate(a_tokens)
            for b_index, (_, b_start, b_end) in enumerate(b_tokens)
            if a_start < b_end and b_start < a_end
        ]


def test_links_missing_from_reference_corpus_score_zero(spark):
    counts = count_links(align_texts(spark, ["the the", "the"]))
    assert collect_sorted_rows(
        score_links(align_texts(spark, ["the cat", "dog"]), counts),
        "n_best",
        "count_sum",
    ) == [(0, 0), (1, 3)]
