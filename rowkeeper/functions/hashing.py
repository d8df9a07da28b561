"""SQL expressions for hashing rows and individual values."""

from __future__ import annotations

from collections.abc import Iterable

from rowkeeper.functions.literals import quoted
from rowkeeper.functions.times import format_iso_utc
from rowkeeper.schema import Field

NULL_DIGEST = "xxhash64(NULL)"

# Control characters that have no two-character JSON escape and whose hex code contains a letter.
_HEX_LETTER_CONTROL_CODES = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)


def row_hash(columns: Iterable[str]) -> str:
    """Return the persisted change-detection hash: SHA-256 of the values joined with '||'.

    Nulls hash as empty strings, and a '||' inside a value is indistinguishable from the delimiter.
    Both are part of the storage format; table comparisons use `row_digest` instead.
    """
    values = ", ".join(f"coalesce(CAST(`{name}` AS string), '')" for name in columns)
    return f"sha2(concat_ws('||', {values}), 256)"


def row_digest(columns: Iterable[str]) -> str:
    """Return a 64-bit row digest that is sensitive to both values and their column positions.

    `xxhash64` skips nulls, so each value is followed by a null indicator.
    """
    values = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return f"xxhash64({values})"


def cell_digest(column: str) -> str:
    """Return a 64-bit digest of a single value, or null if the value is null."""
    return f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`))"


def cell_digests(columns: Iterable[str]) -> str:
    """Return an array of 64-bit digests, one per column, with `NULL_DIGEST` for nulls."""
    return f"array({', '.join(f'xxhash64(`{name}`)' for name in columns)})"


def to_sorted_json(fields: Iterable[Field]) -> str:
    """Serialize a row as compact JSON with sorted keys, explicit nulls and ISO UTC timestamps."""
    struct_args = []
    for field in sorted(fields, key=lambda field: field.name):
        value = (
            format_iso_utc(field.name)
            if field.type == "timestamp"
            else f"`{field.name}`"
        )
        struct_args.append(f"{quoted(field.name)}, {value}")
    return f"to_json(named_struct({', '.join(struct_args)}), map('ignoreNullFields', 'false'))"


def lowercase_hex_escapes(json_text: str) -> str:
    """Lowercase the hex escapes in `to_json` output to match most other JSON serializers."""
    # Temporarily replace escaped backslashes with a raw control character, which cannot occur in
    # valid JSON, so that the characters after them are not mistaken for an escape sequence.
    expr = rf"replace({json_text}, r'\\', chr(1))"
    for code in _HEX_LETTER_CONTROL_CODES:
        expr = rf"replace({expr}, r'\u{code:04X}', r'\u{code:04x}')"
    return rf"if(contains({json_text}, r'\u00'), replace({expr}, chr(1), r'\\'), {json_text})"
