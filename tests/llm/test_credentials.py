"""Tests for regex detection of strong secrets and context-dependent detection of weak secrets.

All credentials in this module are fake.
"""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from rowkeeper.llm import credentials, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import values

FAKE_ACCESS_KEY = "AKIA" + "MADEUP23" * 2
FAKE_OPAQUE_SECRET = "mAd3Up/F0rTh1sT3st+zQ9xK7vB2nLwY"
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "to\u212aen",
        "pwd",
        "user",
        "host",
    ],
    *[
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "\n\n",
        "é😀",
        "abcd",
        "x1/y.z-w",
        "AKIA",
        "@",
    ],
    *[
        "https://",
        "a:b",
        FAKE_ACCESS_KEY,
        FAKE_OPAQUE_SECRET,
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:20],
    ],
]


def random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)]


def base_spans(text):
    key_pattern = "(?i:password|passwd|secret|token|api_?key)"
    patterns = [
        (
            "assign",
            rf"""{key_pattern}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in patterns
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "text, expected",
    [
        (f"the build id is {FAKE_OPAQUE_SECRET}", []),
        ("user: ada\nhost: db.example.com", []),
        ("pwd=hunter2", []),
        (
            f"see https://example.com/watch/{FAKE_OPAQUE_SECRET}?v={FAKE_OPAQUE_SECRET}",
            [],
        ),
        (
            f"{FAKE_ACCESS_KEY} and {FAKE_OPAQUE_SECRET}",
            [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_OPAQUE_SECRET)],
        ),
        (f"{FAKE_ACCESS_KEY}\n\n{FAKE_OPAQUE_SECRET}", [("access", FAKE_ACCESS_KEY)]),
        (
            f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_OPAQUE_SECRET}",
            [("access", FAKE_ACCESS_KEY)],
        ),
        (
            f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_OPAQUE_SECRET}",
            [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_OPAQUE_SECRET)],
        ),
        (
            f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_OPAQUE_SECRET}",
            [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_OPAQUE_SECRET)],
        ),
        (
            "Server=db.example.com;Uid=ada;Pwd=hunter2;",
            [("endpoint", "db.example.com"), ("login", "ada"), ("password", "hunter2")],
        ),
        (
            "postgres://ada:s3cr3t@db.example.com:5432/shop",
            [
                ("login", "ada"),
                ("password", "s3cr3t"),
                ("endpoint", "db.example.com:5432"),
            ],
        ),
        (
            'user="ada" password="long-enough"',
            [("login", "ada"), ("assign", "long-enough")],
        ),
    ],
)
def test_weak_secrets_require_complementary_part_in_same_scope(text, expected):
    findings = credentials.find_secrets(text)
    assert [(part.kind, text[part.start : part.end]) for part in findings] == expected


def test_redacts_credential_parts_at_both_ends_of_long_section(spark):
    # Synthetic configuration files.
    settings = "retries = 3\n" * 500
    pairs = [
        (
            "aws_access_key_id",
            FAKE_ACCESS_KEY,
            "aws_secret_access_key",
            FAKE_OPAQUE_SECRET,
        ),
        ("user", "ada", "pwd", "hunter2"),
        ("pwd", "hunter2", "host", "db.example.com"),
    ]
    texts = [
        f"{key1}={value1}\n{settings}{key2}={value2}"
        for key1, value1, key2, value2 in pairs
    ]
    redacted = [
        f"{key1}=[REDACTED]\n{settings}{key2}=[REDACTED]" for key1, _, key2, _ in pairs
    ]
    separate_sections = f"user=ada\n{settings}[other]\npwd=hunter2"
    result_df = credentials.redact_secrets(
        documents(spark, enumerate([*texts, separate_sections]))
    )
    assert values(result_df) == list(enumerate([*redacted, separate_sections]))


def test_prefilter_has_no_false_negatives():
    texts = random_texts(20_000)
    (findings,) = credentials._scan_texts(credentials.find_secrets, [], pa.array(texts))
    assert findings == list(map(credentials.find_secrets, texts))


def test_secret_spans_match_reference_regexes(spark, tmp_path):
    texts = [
        *random_texts(3000),
        *EDGE_CASE_TEXTS,
        f"{prose(200_000, 1)} token={FAKE_HEX_SECRET}",
        "a" * 500_000,
    ]
    rows = [(None, FAKE_ACCESS_KEY), (0, texts[0]), *enumerate(texts)]
    documents(spark, rows, "secrets", "spans").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = values(queries.secret_spans(spark, str(tmp_path)))
    for (doc_id, text), (*summary, spans) in zip(rows, actual, strict=True):
        base = [":".join(map(str, span)) for span in base_spans(text)]
        counts = [
            sum(kind in span for span in base) for kind in ("assign", "access", "hex")
        ]
        assert summary == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(base).encode()).hexdigest(),
        ]
        assert set(base) <= set(spans.split(","))


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    # Each case is (text with fake credentials, expected spans, expected redacted text).
    cases = [
        ("é😀 PassWord: 12345678", "assign:3:21", "é😀 PassWord: [REDACTED]"),
        (
            f'token = "{FAKE_HEX_SECRET}"',
            "assign:0:41,hex:9:41",
            'token = "[REDACTED]"',
        ),
        (
            f'"my_apikey":"{FAKE_ACCESS_KEY}"',
            "assign:4:33,access:13:33",
            '"my_apikey":"[REDACTED]"',
        ),
        ("user=token:12345678", "assign:5:19,login:5:10", "user=[REDACTED]:[REDACTED]"),
        ("password=1234567", "", "password=1234567"),
    ]
    texts, spans, redacted = zip(*cases)
    docs = documents(spark, enumerate(texts))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, expected in zip(report, spans, strict=True):
        base = expected.partition(",login")[0]
        assert (row.spans, row.base_sha256) == (
            expected,
            hashlib.sha256(base.encode()).hexdigest(),
        )
    assert values(credentials.redact_secrets(docs)) == list(enumerate(redacted))


def test_redaction_merges_overlapping_spans(spark):
    rows = [
        (1, f'é token = "{FAKE_HEX_SECRET}" end'),
        (2, None),
        (3, "ok"),
        (4, "user=ada token=[REDACTED]"),
    ]
    assert values(credentials.redact_secrets(documents(spark, rows))) == [
        (1, 'é token = "[REDACTED]" end'),
        *rows[1:],
    ]
