"""Detect and redact secrets in text, including credential parts that look harmless in isolation.

*Strong* parts are always reported. A username, an address or a high-entropy token is a *weak*
candidate: it is reported only if a complementary part occurs in the same scope. A secret
complements an identifier or an endpoint, and vice versa. Scopes never cross document boundaries,
so the interval join between parts runs inside the scan, without a shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from rowkeeper.llm.batches import derive_struct_column, with_struct_fields

REDACTION_MARKER = "[REDACTED]"
SCAN_BYTES = 16 << 20
IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialRule(NamedTuple):
    """A detection rule. The value captured by `pattern` must satisfy `min_length` and `accepts`."""

    kind: str
    role: str
    pattern: str
    min_length: int
    accepts: Callable[[str], bool] = bool


class Part(NamedTuple):
    kind: str
    role: str
    start: int
    end: int
    linked: bool = False
    prefix_length: int = 0


def _looks_random(value: str) -> bool:
    """Check for mixed case, a digit, and Shannon entropy comparable to random base64."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_all_classes = all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_classes and -sum(p * math.log2(p) for p in probabilities) >= 3.7


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_WEAK_SECRET_NAMES = (
    f"{_SECRET_NAMES}|pwd|pass|passphrase|(?:access|secret|account|private)_?key"
)
_LOGIN_NAMES = "user|user_?name|uid|login|(?:user|client|app|account|tenant|key)_?s?id"
_HOST_NAMES = "host|hostname|server|endpoint"
_AUTHORITY = r"[^\s/:@\"'<>]"

STRONG_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i:{_SECRET_NAMES}){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    CredentialRule("access", IDENTIFIER, r"(AKIA[A-Z0-9]+)", 16),
    CredentialRule("hex", SECRET, r"([0-9a-f]{32,})", 32),
)
# When two candidates overlap, the earlier rule takes precedence.
WEAK_RULES = (
    CredentialRule("password", SECRET, rf"://{_AUTHORITY}*:([^\s/@]+)@", 1),
    CredentialRule("login", IDENTIFIER, rf"://({_AUTHORITY}+)(?::[^\s/@]*)?@", 1),
    CredentialRule("endpoint", ENDPOINT, r"://(?:[^\s/@]*@)?([\w.-]*\w(?::\d+)?)", 2),
    CredentialRule(
        "endpoint",
        ENDPOINT,
        rf"(?i:{_HOST_NAMES}){_ASSIGNMENT_PATTERN}([\w.-]++(?::\d+)?)(?!:/)",
        2,
    ),
    CredentialRule(
        "password",
        SECRET,
        rf"(?i:(?<![a-z])(?:{_WEAK_SECRET_NAMES})){_ASSIGNMENT_PATTERN}([^\s\"',;\[<$]+)",
        4,
    ),
    CredentialRule(
        "login",
        IDENTIFIER,
        rf"(?i:(?<![a-z])(?:{_LOGIN_NAMES})){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
        2,
    ),
    CredentialRule(
        "opaque", SECRET, r"(?<![\w+/.?&%#-])([\w+/-]{20,}={0,2})", 20, _looks_random
    ),
)
# Nothing is reported without an access key or a secret, so other texts skip the Python scan.
PREFILTER_PATTERN = rf"(?i:{_WEAK_SECRET_NAMES}){_ASSIGNMENT_PATTERN}|AKIA[A-Z0-9]{{12}}|://\S*@|[A-Za-z0-9_+/-]{{20}}"
# Blank lines and section headings such as "[production]" end a scope.
SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?:\[[\w .-]+\][ \t\r]*)?(?=\n)")
URL_PATH = re.compile(r"://[^\s/]*(/\S*)")

PART_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "role": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "linked": pa.bool_(),
        "prefix_length": pa.int64(),
    }
)


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add a `secrets` column with the result of `find_secrets` on each full `text`.

    Null or empty text yields an empty array. All rows, including duplicates, and all other columns
    are preserved. An existing `secrets` column is replaced.
    """
    scan = partial(_scan_texts, find_secrets, ())
    findings = derive_struct_column(
        docs, "text", scan, pa.schema({"secrets": pa.list_(PART_TYPE)}), SCAN_BYTES
    )
    return with_struct_fields(docs, findings)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace each detected span in `text` with a marker. Clean and null texts are unchanged."""
    scan = partial(_scan_texts, _redact_text, None)
    redacted = derive_struct_column(
        docs, "text", scan, pa.schema({"text": pa.string()}), SCAN_BYTES
    )
    return docs.withColumn("text", coalesce(redacted["text"], "text"))


def find_secrets(text: str) -> list[Part]:
    """Return all strong parts, plus weak parts with a complement anywhere in the same scope.

    Spans are end-exclusive code point offsets, ordered by start and then by rule. For an
    assignment, the span covers only the value; the full match, including the name, begins
    `prefix_length` code points earlier. `linked` indicates whether a part has a complement.
    """
    strong_parts = [part for rule in STRONG_RULES for part in _find_matches(rule, text)]
    parts = list(strong_parts)
    # Exclude URL paths: their high-entropy ids are not secrets, but would always pair with the host.
    url_paths = [
        Part("path", ENDPOINT, *match.span(1)) for match in URL_PATH.finditer(text)
    ]
    for rule in WEAK_RULES:
        if candidates := list(_find_matches(rule, text)):
            has_overlap = _build_overlap_predicate(parts + url_paths)
            parts += [part for part in candidates if not has_overlap(part)]
    parts.sort(key=lambda part: part.start)
    scope_breaks = (
        [match.start() for match in SCOPE_BREAK.finditer(text)] if parts else []
    )
    findings, strong_set = [], set(strong_parts)
    for _, group in groupby(parts, lambda part: bisect_right(scope_breaks, part.start)):
        scope_parts = list(group)
        roles = {part.role for part in scope_parts}
        linked = SECRET in roles and len(roles) > 1
        findings += [
            part._replace(linked=linked)
            for part in scope_parts
            if linked or part in strong_set
        ]
    return findings


def _find_matches(rule: CredentialRule, text: str) -> Iterator[Part]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        if len(match[1]) >= rule.min_length and rule.accepts(match[1]):
            start, end = match.span(1)
            yield Part(
                rule.kind, rule.role, start, end, prefix_length=start - match.start()
            )


def _build_overlap_predicate(parts: list[Part]) -> Callable[[Part], bool]:
    """Return a predicate that uses binary search to check for overlap with any of `parts`."""
    parts = sorted(parts, key=lambda part: part.start)
    starts = [part.start for part in parts]
    max_ends = list(accumulate((part.end for part in parts), max, initial=-math.inf))
    return lambda part: max_ends[bisect_right(starts, part.end - 1)] > part.start


def _redact_text(text: str) -> str | None:
    segments, end = [], 0
    for part in find_secrets(text):
        if part.start >= end:
            segments += text[end : part.start], REDACTION_MARKER
        end = max(end, part.end)
    return "".join(segments) + text[end:] if segments else None


def _scan_texts(
    examine: Callable[[str], object], otherwise: object, texts: pa.Array
) -> list[list]:
    results = [otherwise] * len(texts)
    for row_idx in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
        results[row_idx] = examine(texts[row_idx].as_py())
    return [results]
