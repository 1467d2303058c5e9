"""Detect license notices in texts by patience alignment against templates."""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterloom.llm.batches import map_texts
from meterloom.llm.corpus import select_keyed_texts
from meterloom.llm.license_templates import QUALIFIERS, TEMPLATES, LicenseTemplate

_WORD = re.compile(r"\d+(?:\.\d+)+|[vV](?=\d)|[^\W_]+")
_WORD_ALIASES = {"v": "version", "licence": "license", "licenced": "licensed"}

# An SPDX tag is followed by identifiers joined by AND or OR. WITH introduces an exception, which is not a license.
_SPDX_KEYWORD = "spdx"
_IDENTIFIER = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?"
_SPDX_TAG = re.compile(
    rf"SPDX-License-Identifier:[ \t(]*(?P<name>{_IDENTIFIER})", re.IGNORECASE
)
_SPDX_OPERAND = re.compile(
    rf"[ \t)]+(?P<operator>AND|OR|WITH)[ \t(]+(?P<name>{_IDENTIFIER})"
)
_MIN_SLACK_WORDS = 3


class LicenseNotice(NamedTuple):
    """A template match in a text. `coverage` is the fraction of template words aligned, and `words` is their count."""

    license: str
    coverage: float
    words: int
    start: int
    end: int


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's doc_id, text_hash and `notices` in text order, with end-exclusive spans in code points.

    Matching ignores case, punctuation, line breaks and version formatting. A notice may exceed its template's length
    by half or by three words, whichever is greater, but may not add a qualifier that indicates a different license.
    Overlaps are resolved in favour of the most aligned words, then the highest coverage, then the first license by
    name. Each license in an SPDX expression is reported under its stated identifier. Null, empty and unmatched texts
    have no notices. Requires no shuffle.
    """

    def make_scanner() -> Callable[[pa.Array], list]:
        matcher = _LicenseMatcher(templates, min_coverage)
        return lambda texts: [matcher.scan(texts)]

    schema = "notices array<struct<license: string, coverage: double, words: int, start: long, end: long>>"
    return map_texts(select_keyed_texts(docs), make_scanner, schema)


def patience_alignment(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the (text, template) positions of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest increasing subsequence is aligned.
    The gaps between anchors are aligned in the same way, since a word can be unique within a gap. A gap without
    anchors falls back to matching its first or last words.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        if not text_range or not template_range:
            continue
        template_positions = _unique_positions(template, template_range)
        unique_matches = [
            (pos, template_positions[word])
            for word, pos in _unique_positions(text, text_range).items()
            if word in template_positions
        ]
        edge_matches = [
            (text_range[end], template_range[end])
            for end in (0, -1)
            if text[text_range[end]] == template[template_range[end]]
        ]
        if (
            anchors := _longest_increasing_subsequence(unique_matches)
            or edge_matches[:1]
        ):
            pairs += anchors
            boundaries = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            gaps += [
                (range(a + 1, b), range(c + 1, d))
                for (a, c), (b, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def _unique_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence increasing in the second element, by patience sorting.

    `pairs` must already be sorted by the first element.
    """
    pile_tops, pile_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _normalize_word(word: str) -> str:
    """Return the canonical spelling of a word, so that `v3.0` matches `version 3`."""
    word = word.lower().removesuffix(".0")
    return _WORD_ALIASES.get(word, word)


def plain_words(text: str) -> list[str]:
    """Tokenize a text into normalized words for alignment."""
    words = list(map(_normalize_word, _WORD.findall(text)))
    # The GNU Lesser GPL was originally the GNU Library GPL. Elsewhere, "library" just refers to the licensed work.
    return [
        "lesser" if pair == ("gnu", "library") else pair[1]
        for pair in zip(["", *words], words)
    ]


def _find_spdx_licenses(text: str) -> Iterator[LicenseNotice]:
    for operand in _SPDX_TAG.finditer(text):
        while operand:
            if operand.groupdict().get("operator") != "WITH":
                yield LicenseNotice(
                    operand["name"],
                    1.0,
                    len(plain_words(operand["name"])),
                    *operand.span("name"),
                )
            operand = _SPDX_OPERAND.match(text, operand.end())


def _count_slack_words(template_words: Sequence[str]) -> int:
    return max(len(template_words) // 2, _MIN_SLACK_WORDS)


def _select_keyword_positions(
    template_words: Sequence[str], required: Sequence[str], min_coverage: float
) -> list[int]:
    """Select template positions such that every valid match aligns at least one of them.

    A required word that starts with a letter is sufficient. Otherwise, select one more word than a match may omit,
    preferring longer words because they are rarer.
    """
    if keywords := [word for word in required if word[0].isalpha()]:
        return [pos for pos, word in enumerate(template_words) if word == keywords[0]]
    max_missing = sum(
        num_matched / len(template_words) >= min_coverage
        for num_matched in range(len(template_words))
    )
    return sorted(
        range(len(template_words)), key=lambda pos: -len(template_words[pos])
    )[: max_missing + 1]


class _LicenseMatcher:
    """Align each template with the text around every occurrence of its keywords."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._min_coverage = min_coverage
        self._templates = []
        self._by_cue = defaultdict(list)
        for template_id, template in enumerate(templates):
            template_words = plain_words(template.text)
            required = plain_words(template.required)
            self._templates.append((template.license, template_words, set(required)))
            for offset in _select_keyword_positions(
                template_words, required, min_coverage
            ):
                self._by_cue[template_words[offset]].append((template_id, offset))

    def scan(self, texts: pa.Array) -> list[list[LicenseNotice]]:
        keywords = [
            _SPDX_KEYWORD,
            *self._by_cue,
            *(word for word in _WORD_ALIASES if _normalize_word(word) in self._by_cue),
        ]
        keyword_pattern = rf"(^|[^a-z])({'|'.join(map(re.escape, keywords))})($|[^a-z])"
        keyword_mask = pc.match_substring_regex(
            texts, keyword_pattern, ignore_case=True
        ).to_pylist()
        return [
            self._best_notices(text.as_py()) if has_keyword else []
            for text, has_keyword in zip(texts, keyword_mask)
        ]

    def _best_notices(self, text: str) -> list[LicenseNotice]:
        selected, covered_mask = [], bytearray(len(text))
        for notice in sorted(
            self._all_notices(text),
            key=lambda match: (-match.words, -match.coverage, match),
        ):
            if not any(covered_mask[notice.start : notice.end]):
                covered_mask[notice.start : notice.end] = b"\1" * (
                    notice.end - notice.start
                )
                selected.append(notice)
        return sorted(selected, key=lambda match: match.start)

    def _all_notices(self, text: str) -> Iterator[LicenseNotice]:
        yield from _find_spdx_licenses(text)
        spans = [match.span() for match in _WORD.finditer(text)]
        words = plain_words(text)
        candidates = {
            (template_id, pos - offset)
            for pos, word in enumerate(words)
            for template_id, offset in self._by_cue.get(word, ())
        }
        for template_id, expected_start in candidates:
            license_id, template_words, required = self._templates[template_id]
            # Try the unpadded window too, since a neighbouring notice in the padded one can make anchors non-unique.
            for slack in (0, _count_slack_words(template_words)):
                window_start = max(expected_start - slack, 0)
                window = words[
                    window_start : window_start + len(template_words) + 2 * slack
                ]
                if aligned := self._aligned(window, template_words, required):
                    start = spans[window_start + aligned[0]][0]
                    end = spans[window_start + aligned[-1]][1]
                    yield LicenseNotice(
                        license_id,
                        len(aligned) / len(template_words),
                        len(aligned),
                        start,
                        end,
                    )

    def _aligned(
        self, window: list[str], template_words: list[str], required: set[str]
    ) -> list[int]:
        """Return the aligned window positions, or an empty list if they do not form a valid match."""
        window_words = set(window)
        if (
            not required <= window_words
            or sum(word in window_words for word in template_words)
            / len(template_words)
            < self._min_coverage
        ):
            return []
        aligned = [pos for pos, _ in patience_alignment(window, template_words)]
        is_covered = len(aligned) / len(
            template_words
        ) >= self._min_coverage and required <= {window[pos] for pos in aligned}
        if not is_covered or aligned[-1] - aligned[0] >= len(
            template_words
        ) + _count_slack_words(template_words):
            return []
        return (
            []
            if QUALIFIERS.intersection(window[aligned[0] : aligned[-1]]).difference(
                template_words
            )
            else aligned
        )
