"""SQL expressions for strict, lossless JSON parsing.

When reading values as strings, Spark's JSON parser loses information that validation needs: it
cannot distinguish an object from a string containing a serialized object, and it normalizes numbers
(12.50 becomes 12.5). To avoid this, literals are first *tagged* in a single regex pass:

    {"lat": 12.50, "city": "Oslo"}   becomes   {"~lat": "12.50~", "~city": "~Oslo"}

Strings get a tilde prefix, and numbers become strings with a tilde suffix, so parsed values retain
both their JSON type and their exact text. Parameters named `marked` expect tagged JSON.
"""

from __future__ import annotations

from collections.abc import Iterable

from rowkeeper.functions.literals import quoted

# The closing quote is optional, so a match never fails and truncated input is scanned only once.
_STRING_PATTERN = r'"([^"\\]*(?:\\.[^"\\]*)*+)"?'
# Skip numbers used as object keys, so that tagging cannot turn them into valid keys.
_NUMBER_PATTERN = r"(?=[-\d])(-?(?>0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'maxStringLen', '2147483647')"
)


def tag_literals(text: str) -> str:
    """Tag every string and number in the JSON text. An invalid array remains invalid."""
    return f"""regexp_replace({text}, r'(?s){_STRING_PATTERN}|{_NUMBER_PATTERN}', '"$2~$1"')"""


def untag_literals(marked: str) -> str:
    """Convert tagged JSON back to plain JSON, preserving the original number formatting."""
    numbers_untagged = (
        rf"""regexp_replace({marked}, r'"(?<!\\")(-?\d[\d.eE+-]*+)~"', '$1')"""
    )
    return rf"""regexp_replace({numbers_untagged}, r'"~(?<!\\"~)', '"')"""


def _parse_single_value(text: str, text_to_parse: str, ddl: str) -> str:
    """Parse into a one-element array, or return null unless the text is exactly one JSON value.

    `from_json` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel, which the parser reaches only if nothing
    comes in between.
    """
    sentinel = f"CAST(xxhash64({text}) AS string)"
    pair = f"from_json(concat('[', {text_to_parse}, ',[', {sentinel}, ']]'), 'array<{ddl}>', {_STRICT_JSON_OPTIONS})"
    has_sentinel = f"size(pair) = 2 AND CAST(get(pair, 1) AS string) = concat('[', {sentinel}, ']')"
    return f"transform(array({pair}), pair -> if({has_sentinel}, slice(pair, 1, 1), NULL))[0]"


def is_json(text: str) -> str:
    """Check whether the text is exactly one strictly valid JSON value."""
    return f"({_parse_single_value(text, text, 'string')} IS NOT NULL)"


def parse_array_elements(text: str) -> str:
    """Parse a strictly valid JSON array into tagged elements, or return null for other input."""
    return f"{_parse_single_value(text, tag_literals(text), 'array<string>')}[0]"


def parse_members(marked: str, keys: Iterable[str]) -> str:
    """Parse the given `keys` of a JSON object into a struct of tagged values.

    Duplicate keys resolve to the last value. A field is null if its value is JSON null, its key is
    missing, or `marked` is not an object.
    """
    ddl = ", ".join(f"`~{key}` string" for key in keys)
    return f"from_json(if({is_object(marked)}, {marked}, NULL), {quoted(ddl)}, {_STRICT_JSON_OPTIONS})"


def get_member(parsed: str, key: str) -> str:
    """Return the tagged value for `key` from the result of `parse_members`."""
    return f"{parsed}.`~{key}`"


def has_key(marked: str, key: str) -> str:
    """Check whether an object has `key`, even with a null value. Return null for non-objects."""
    return f"array_contains({key_names(marked)}, {quoted(key)})"


def get_member_types(marked: str) -> str:
    """Return an object's keys and value types in source order, including duplicate keys."""
    entries = f"map_entries(from_json({marked}, 'map<string, string>', {_STRICT_JSON_OPTIONS}))"
    key_and_type = f"struct(substr(entry.key, 2) AS key_name, {get_json_type('entry.value')} AS json_type)"
    return f"transform({entries}, entry -> {key_and_type})"


def key_names(marked: str) -> str:
    """Return an object's distinct keys sorted by code point, or null for non-objects."""
    return f"sort_array(array_distinct(transform(json_object_keys({marked}), k -> substr(k, 2))))"


def is_object(marked: str) -> str:
    """Check whether a tagged value is an object. Return false for null."""
    return f"coalesce(startswith({marked}, '{{'), false)"


def get_json_type(marked: str) -> str:
    """Return the JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    return f"""CASE
        WHEN startswith({marked}, '~') THEN 'string'
        WHEN endswith({marked}, '~') THEN 'number'
        WHEN startswith({marked}, '{{') THEN 'object'
        WHEN startswith({marked}, '[') THEN 'array'
        WHEN {marked} IS NULL THEN 'null'
        ELSE 'boolean' END"""


def text_of(marked: str) -> str:
    """Return a string's decoded content or any other value's JSON text. Nulls are preserved."""
    # The lambda excludes this expression from whole-stage code generation, which would otherwise
    # inline all fields of a wide record into a single method too large for the JVM to compile.
    return f"""CASE
        WHEN startswith({marked}, '~') THEN substr({marked}, 2)
        WHEN endswith({marked}, '~') THEN replace({marked}, '~')
        ELSE transform(array({marked}), other -> {untag_literals("other")})[0] END"""


def integer_of(marked: str) -> str:
    """Parse quoted or unquoted digits with an optional minus sign as a bigint, or return null."""
    is_integer = rf"{marked} RLIKE r'\A(?:-?\d+~|~-?\d+)\z'"
    return f"if({is_integer}, try_cast(replace({marked}, '~') AS bigint), NULL)"
