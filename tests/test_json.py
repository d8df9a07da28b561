"""Tests for response and record parsing against Python's JSON parser. Payloads are synthetic."""

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowkeeper.operators.records import check_nested_objects, parse_records, valid_rows
from rowkeeper.operators.responses import (
    check_responses,
    key_drift,
    split_records,
    with_fetch_time,
)
from rowkeeper.tables import API_RESPONSES, DATASETS, POST_RECORDS, USER_RECORDS
from tests.samples import response, user
from tests.support import make_df, values


def _make_responses(spark, bodies, dataset="posts"):
    rows = [response(n, dataset, body) for n, body in enumerate(bodies)]
    return make_df(spark, API_RESPONSES, rows)


def _reject_constant(constant):
    raise ValueError(constant)


def _parse_strict_json(text):
    """Parse JSON, rejecting NaN and Infinity and keeping each number's source text as bytes."""
    return json.loads(
        text,
        parse_constant=_reject_constant,
        parse_float=str.encode,
        parse_int=str.encode,
    )


def _classify_payload(body):
    try:
        parsed = _parse_strict_json(body)
    except ValueError:
        return "invalid_json", None
    if not isinstance(parsed, list):
        return "not_a_list", None
    if not parsed:
        return "empty_list", 0
    return (
        "ok" if all(isinstance(e, dict) for e in parsed) else "non_object_element"
    ), len(parsed)


def _assert_matches_python_parser(spark, bodies):
    responses_df = _make_responses(spark, bodies)
    verdicts = values(
        check_responses(responses_df), "response_id", "verdict", "element_count"
    )
    assert [(bodies[n], *rest) for n, *rest in verdicts] == [
        (b, *_classify_payload(b)) for b in bodies
    ]
    records = values(
        split_records(responses_df, DATASETS), "response_id", "pos", "record"
    )
    assert [_parse_strict_json(record) for _, _, record in records] == [
        element
        for body in bodies
        if _classify_payload(body)[0] == "ok"
        for element in _parse_strict_json(body)
    ]


def test_only_strict_json_is_accepted(spark):
    bodies = r"""[{}]x [{}]] [{}],[{}] [{}],[1]] [{},] [,{}] [{'a':1}] [{a:1}] [{1:2}] [{"a":NaN}]
        [{"a":Infinity}] [{"a":01}] [{"a":+1}] [{"a":.5}] [{"a":1.}] [{"a":1e}] [{"a":-}] ["a\12]
        [{"a":"\x"}] [{"a":"\u12"}] [{"a":tru}] [{}]//c "abc "[{}]" "" 1 - null true {} [] [[]]
        [{"a":1e400,"b":-0,"c":0.10,"d":123456789012345678901234567890}]
        [null] ["{}"] [{"a":1,}]""".split()
    whitespace_cases = [
        "",
        " ",
        " [\n{ }\t]\r",
        '[{"a":"\n"}]',
        "\ufeff[{}]",
        "[{}]\x00",
        "\x0c[{}]",
    ]
    _assert_matches_python_parser(spark, [*bodies, *whitespace_cases, "[1 2]"])


def test_fuzzed_payloads_match_strict_parser(spark):
    valid_body = (
        r'[{"id":-1.5e3,"t":"a\"\\~1~","n":{"x":[true,null,0]}} ,{"":"\u00e9"}]'
    )
    rng, bodies = random.Random(7), []
    for _ in range(4000):
        text = valid_body
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text))
            replacement = rng.choice([*'"\\,:[]{}~-.e01 ', ""])
            text = text[:pos] + replacement + text[pos + rng.randrange(3) :]
        bodies.append(text)
    _assert_matches_python_parser(spark, bodies)


_texts = st.text('~"\\{[:,1-.e é\n\U0001f600', max_size=6)
_scalars = st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | _texts
_values = (
    _scalars
    | st.lists(_scalars, max_size=3)
    | st.dictionaries(_texts, _scalars, max_size=3)
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.dictionaries(_texts, _values, max_size=3), max_size=3), min_size=30
    )
)
def test_records_round_trip_through_marker_encoding(spark, payloads):
    _assert_matches_python_parser(
        spark, [json.dumps(payload, ensure_ascii=False) for payload in payloads]
    )


def _parse_posts(spark, members):
    bodies = [
        f'[{{"id":1,"userId":2,"title":"t","body":"b",{member}}}]' for member in members
    ]
    parsed_df = parse_records(_make_responses(spark, bodies), DATASETS)
    return [
        row[1:]
        for row in values(parsed_df, "response_id", "posts.id", "posts.title", "reason")
    ]


def test_non_string_values_keep_raw_json_text(spark):
    raw_values = ["12.50", "1E3", "-0", "true", '[1.0,"~2~"]', r'{"a\"~":null}']
    parsed = _parse_posts(spark, [f'"title":{value}' for value in raw_values])
    assert parsed == [(1, value, None) for value in raw_values]


def test_duplicate_keys_use_last_value(spark):
    members = [
        '"title":"later"',
        '"title":null',
        r'"ti\u0074le":"escaped"',
        '"Title":"other key"',
    ]
    assert _parse_posts(spark, members) == [
        (1, "later", None),
        (None, None, "title:null"),
        (1, "escaped", None),
        (1, "t", None),
    ]
    drift_df = key_drift(
        _make_responses(spark, ['[{"a":1,"b":"1","a":[]},{}]']), DATASETS
    )
    assert values(
        drift_df, "key_name", "json_type", "record_count", "dataset_records"
    ) == [
        ("a", "array", 1, 2),
        ("b", "string", 1, 2),
    ]


def test_ids_must_be_plain_64_bit_integers(spark):
    valid_ids = {
        '"007"': 7,
        "-0": 0,
        '"-5"': -5,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_ids = ["1.0", "1e2", '" 1"', r'"1\n"', '"+1"', '""', '"1~"', '"\u0663"']
    invalid_ids += ["true", "[1]", str(2**63)]
    assert _parse_posts(
        spark, [f'"id":{text}' for text in [*valid_ids, *invalid_ids]]
    ) == [
        *((post_id, "t", None) for post_id in valid_ids.values()),
        *[(None, None, "id:not_an_integer")] * len(invalid_ids),
    ]


def test_length_limits_count_code_points(spark):
    titles = ["\U0001f600" * 512, "x" * 512, "x" * 512 + " "]
    reasons = [
        row[2]
        for row in _parse_posts(spark, [f'"title":{json.dumps(t)}' for t in titles])
    ]
    assert reasons == [None, None, "title:too_long"]


@pytest.mark.parametrize("cut_off", [False, True])
def test_large_escaped_payload_is_parsed_unless_truncated(spark, cut_off):
    text = 'a"\\\n' * 500_000
    body = json.dumps([{"id": 1, "userId": 1, "title": "", "body": text}])
    parsed_df = parse_records(
        _make_responses(spark, [body[:-4] if cut_off else body]), DATASETS
    )
    assert values(valid_rows(parsed_df, POST_RECORDS), "body") == (
        [] if cut_off else [(text,)]
    )


def test_rejects_stringified_nested_object(spark):
    invalid_user = user() | {"address": json.dumps(user()["address"])}
    responses_df = _make_responses(spark, [[invalid_user]], "users")
    assert values(check_nested_objects(responses_df, USER_RECORDS)) == [
        (0, 0, "address", "not_an_object", None)
    ]
    assert valid_rows(parse_records(responses_df, DATASETS), USER_RECORDS).isEmpty()


def test_fetch_times_match_with_and_without_broadcast(spark):
    rows = [response(n, "posts", "[]", f"run {n % 3}", hour=n) for n in range(20)]
    responses_df = make_df(spark, API_RESPONSES, rows)
    joined = [
        values(with_fetch_time(responses_df, n), "response_id", "time_us")
        for n in (2, 3)
    ]
    assert joined[0] == joined[1] and len(joined[0]) == 20
