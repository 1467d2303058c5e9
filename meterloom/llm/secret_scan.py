"""Detect credentials with a single Aho-Corasick keyword pass, then validate hits with regexes and checksums."""

import heapq
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from meterloom.llm.batches import map_texts
from meterloom.llm.corpus import select_keyed_texts
from meterloom.llm.secret_rules import RULES, SecretRule

Span = tuple[str, int, int]

# Map every hexadecimal digit to 0 so the automaton can also find hex strings, which have no keyword.
_NORMALIZATION_TABLE = bytes.maketrans(
    string.hexdigits.encode(), b"0" * len(string.hexdigits)
).lower()


class SecretScanner:
    """Keyword-prefiltered scanner that finds the same spans as running every rule's pattern over the full text."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        rules_by_keyword = defaultdict(set)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[_folded(keyword)].add(rule_idx)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_indices))
        self._automaton.make_automaton()
        self._longest = max(map(len, rules_by_keyword))

    def spans(self, text: str) -> list[Span]:
        """Return (kind, start, end) for each secret, sorted by start offset and then by rule order."""
        secrets, resume_at = [], [0] * len(self._rules)
        for start, rule_idx in self._keyword_hits(text):
            rule = self._rules[rule_idx]
            if start >= resume_at[rule_idx] and (
                match := rule.pattern.match(text, start)
            ):
                resume_at[rule_idx] = match.end()
                if rule.accepts(match):
                    secrets.append((rule.kind, *match.span()))
        return secrets

    def redacted(self, text: str) -> str:
        """Replace each secret with `[kind]`. Overlapping secrets are merged and take the kind of the first."""
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind}]"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def _keyword_hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield sorted (start, rule index) hits. The automaton emits hits by end offset, so a heap reorders them."""
        heap = []
        for end_idx, (length, rule_indices) in self._automaton.iter(_folded(text)):
            for rule_idx in rule_indices:
                heapq.heappush(heap, (end_idx + 1 - length, rule_idx))
            while heap[0][0] <= end_idx - self._longest:
                yield heapq.heappop(heap)
        yield from sorted(heap)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return doc_id, text_hash and `secrets`, an array of (kind, start, end) spans, for each row.

    Offsets are in code points, end exclusive. Spans of the same kind never overlap; spans of different kinds may.
    The array is empty for null, empty or secret-free text. Does not trigger a shuffle.
    """
    return _scan_documents(
        docs,
        rules,
        SecretScanner.spans,
        "secrets array<struct<kind: string, start: long, end: long>>",
    )


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return doc_id, the original text_hash and the redacted `text` for each row. Null text becomes an empty string."""
    return _scan_documents(docs, rules, SecretScanner.redacted, "text string")


def _scan_documents(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    scan_fn: Callable[[SecretScanner, str], object],
    output_schema: str,
) -> DataFrame:
    def make_batch_scanner() -> Callable[[pa.Array], list]:
        scanner = SecretScanner(rules)
        return lambda texts: [[scan_fn(scanner, text) for text in texts.to_pylist()]]

    return map_texts(select_keyed_texts(docs), make_batch_scanner, output_schema)


def _folded(text: str) -> str:
    """Normalize text for keyword matching, using one ASCII character per code point to preserve offsets."""
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()
