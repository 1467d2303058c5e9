import random
import re

from hypothesis import given
from hypothesis import strategies as st

from meterloom.llm import queries
from meterloom.llm.license_scan import find_licenses, patience_alignment, plain_words
from meterloom.llm.license_templates import TEMPLATES
from tests.llm.support import EDGE_CASE_ROWS, documents, prose


def collect_license_notices(spark, texts):
    return [
        row.notices
        for row in find_licenses(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_aligns_repeated_words_between_anchors():
    text = "z the cat the odd dog the".split()
    template = "the cat the dog z the".split()
    assert patience_alignment(text, template) == [
        (1, 0),
        (2, 1),
        (3, 2),
        (5, 3),
        (6, 5),
    ]


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_is_a_common_subsequence(text, template):
    pairs = patience_alignment(text, template)
    assert all(text[left] == template[right] for left, right in pairs)
    assert all(a < b and c < d for (a, c), (b, d) in zip(pairs, pairs[1:]))
    assert len(patience_alignment(text, text)) == len(text)


def test_each_template_matches_only_its_own_license(spark):
    results = collect_license_notices(
        spark, [f"{prose(1)}\n{template.text}\n{prose(2)}" for template in TEMPLATES]
    )
    assert [
        [(notice.license, notice.coverage) for notice in notices] for notices in results
    ] == [[(template.license, 1.0)] for template in TEMPLATES]


def test_detects_altered_and_repeated_notices_but_ignores_mentions(spark):
    reworded_text = (
        TEMPLATES[0]
        .text.replace("any person", "each and every one")
        .replace("merge, publish,", "")
        .upper()
    )
    repeated_text = "é All rights reserved. All rights reserved."
    long_text = prose(3, 50_000) + " Released under the terms of the MIT License."
    mention_text = "She studied at MIT, reserved all seats and wrote on GNU, the Apache people and public rights."
    texts = [reworded_text, repeated_text, long_text, mention_text, reworded_text[:250]]
    altered, repeated, trailing, mentioned, truncated = collect_license_notices(
        spark, texts
    )
    assert [notice.license for notice in altered] == ["MIT"] and 0.9 < altered[
        0
    ].coverage < 1
    assert [(notice.start, notice.end) for notice in repeated] == [(2, 21), (23, 42)]
    assert [long_text[notice.start : notice.end] for notice in trailing] == [
        "Released under the terms of the MIT License"
    ]
    assert mentioned == truncated == []


def test_paragraph_match_requires_only_distinguishing_words(spark):
    paragraphs = {template.license: template.text for template in reversed(TEMPLATES)}
    changes = [
        ("MIT", "hereby", ""),
        ("MIT", "hereby", "here-by"),
        ("ISC", "hereby", ""),
        ("ISC", "fee", "charge"),
        ("BSD-2-Clause", "Redistribution", "Re-distribution"),
        ("BSD-3-Clause", "Redistribution", "Re-distribution"),
        ("MPL-2.0", "Mozilla", ""),
        ("GPL-2.0", "GNU", ""),
        ("LGPL-3.0", "GNU", ""),
    ]
    results = collect_license_notices(
        spark,
        [
            f"{prose(1)} {paragraphs[name].replace(*edit)} {prose(2)}"
            for name, *edit in changes
        ],
    )
    assert [[notice.license for notice in notices] for notices in results] == [
        [name] for name, _, _ in changes
    ]


def test_paragraph_missing_longest_words_matches_down_to_min_coverage(spark):
    words = re.findall(r"\w+", TEMPLATES[0].text)
    longest_indices = sorted(range(len(words)), key=lambda i: -len(words[i]))
    mask_counts = len(words) // 5, len(words) // 5 + 1
    texts = [
        " ".join(
            "x" if i in longest_indices[:n] else word for i, word in enumerate(words)
        )
        for n in mask_counts
    ]
    assert [
        [notice.license for notice in notices]
        for notices in collect_license_notices(spark, texts)
    ] == [["MIT"], []]


def test_distinguishes_similar_licenses_versions_and_spdx_expressions(spark):
    header = (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."
    )
    cases = {
        header.format("Lesser"): ["LGPL-2.0"],
        header.format("Library"): ["LGPL-2.0"],
        header.format(""): ["GPL-2.0"],
        header.format("Affero"): [],
        "Licensed under the GNU General Public License, version 3.0": ["GPL-3.0"],
        "Licenced under the GNU General Public Licence v3.0": ["GPL-3.0"],
        "SPDX-License-Identifier: MIT OR Apache-2.0\nAND more": ["MIT", "Apache-2.0"],
        "// SPDX-License-Identifier: MIT-0.": ["MIT-0"],
        "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) AND Zlib */": [
            "GPL-2.0+",
            "Zlib",
        ],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT": [
            "CC0-1.0"
        ],
    }
    assert [
        [notice.license for notice in notices]
        for notices in collect_license_notices(spark, cases)
    ] == list(cases.values())


def test_scan_matches_brute_force_alignment(spark):
    rng = random.Random(0)
    template_words = plain_words(TEMPLATES[1].text)

    def make_corrupted_notice(seed: int) -> str:
        words = [
            rng.choices([word, "", "x", f"{word} y"], [26, 2, 3, 2])[0]
            for word in template_words
        ]
        return " ".join([prose(seed, 40), *words, prose(-seed, 40)])

    def best_coverage(words: list[str]) -> float:
        windows = (
            words[start : start + len(template_words) * 3 // 2]
            for start in range(len(words))
        )
        return max(
            len(patience_alignment(window, template_words)) for window in windows
        ) / len(template_words)

    texts = list(map(make_corrupted_notice, range(100)))
    expected = [
        [coverage] if coverage >= 0.8 else []
        for coverage in map(best_coverage, map(plain_words, texts))
    ]
    assert 20 < expected.count([]) < 80
    assert [
        [notice.coverage for notice in notices]
        for notices in collect_license_notices(spark, texts)
    ] == expected


def test_detects_all_notices_in_sample_data(spark, sample_tables):
    phrases = {
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc",
        "GPL-3.0": "gnu general",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "mit license",
    }
    rows = queries.read_table(spark, sample_tables).select("doc_id", "text").collect()
    expected = {
        doc_id: ",".join(name for name in phrases if phrases[name] in text.lower())
        for doc_id, text in rows
    }
    assert (
        dict(
            queries.license_notices(spark, sample_tables)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert [row.notices for row in find_licenses(odd_docs).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert find_licenses(no_docs).isEmpty()
