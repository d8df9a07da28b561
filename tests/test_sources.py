"""Tests for the API, file and database connectors. All tokens and passwords are dummy values."""

import io
import json
import urllib.error
import urllib.request
import urllib.response
import uuid
from email import message_from_string

import pytest

from rowkeeper import Field, Table, TableFolder
from rowkeeper.cli import main
from rowkeeper.errors import VerificationFailed
from rowkeeper.plans.stage import stage_in_database
from rowkeeper.sources.api import ApiClient, fetch_payloads
from rowkeeper.sources.json_files import load_payload_files
from rowkeeper.sources.layouts import validate_file_schemas, upgrade_table
from rowkeeper.tables import POST_RECORDS, STAGE
from tests.samples import post
from tests.support import make_df, save, values

TOKEN = "made-up-token"
ADDRESSES = Table("addresses", (Field("url"),))
NUMBERS = Table("numbers", (Field("id", "bigint"), Field("label")), key="id")


def test_fetch_requests_each_url_once_and_records_failures(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    landing_path = str(tmp_path / "landing")
    calls_dir.mkdir()

    def fake_transport(request):
        call_json = json.dumps([request.headers, request.timeout_seconds])
        (calls_dir / uuid.uuid4().hex).write_text(call_json)
        if request.url == "silent":
            raise TimeoutError
        if request.url == "odd":
            raise KeyError(request.headers)
        return (503, "later") if request.url == "busy" else (200, "[]")

    urls_df = make_df(
        spark, ADDRESSES, [("fine",), ("fine",), ("busy",), ("odd",), ("silent",)]
    )
    client = ApiClient(fake_transport, token=TOKEN)
    for _ in range(2):
        responses_df = fetch_payloads(urls_df, landing_path, client)
        assert values(
            responses_df, "url", "http_status", "body", "outcome", "error"
        ) == [
            ("busy", 503, "later", "http_error", None),
            ("fine", 200, "[]", "ok", None),
            ("odd", None, None, "transport_error", "KeyError"),
            ("silent", None, None, "transport_error", "TimeoutError"),
        ]
    expected_headers = {
        "Accept": "application/json",
        "User-Agent": "rowkeeper/1.0",
        "Authorization": f"Bearer {TOKEN}",
    }
    assert [json.loads(file.read_text()) for file in calls_dir.iterdir()] == [
        [expected_headers, 30]
    ] * 4
    assert TOKEN not in repr(client) + repr(responses_df.collect())


def test_http_transport_returns_errors_and_omits_token_on_redirect(monkeypatch):
    def fake_urlopen(request, timeout):
        assert timeout == 5 and list(request.unredirected_hdrs) == ["Authorization"]
        path = request.full_url.rpartition("/")[2]
        headers = message_from_string(
            "Content-Type: a/b; charset=latin-1" * (path == "latin")
        )
        if path == "gone":
            raise urllib.error.HTTPError(
                request.full_url, 410, "Gone", headers, io.BytesIO(b"gone")
            )
        if path == "down":
            raise urllib.error.URLError(ConnectionRefusedError())
        body = io.BytesIO("é".encode("utf-8" if path == "posts" else "latin-1"))
        return urllib.response.addinfourl(body, headers, request.full_url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    client = ApiClient(token=TOKEN, timeout_seconds=5)
    expected_by_path = {
        "posts": (200, "é", None),
        "latin": (200, "é", None),
        "mislabelled": (200, None, "UndecodableBody"),
        "gone": (410, "gone", None),
        "down": (None, None, "ConnectionRefusedError"),
    }
    for path, expected in expected_by_path.items():
        assert client.get({"url": f"https://api.example.test/{path}"}) == expected
    assert client.get({"url": "file:///not/an/api"}) == (None, None, "InvalidURL")


@pytest.mark.parametrize("whole_files", [False, True])
def test_payload_files_are_split_into_records_and_rejects(spark, tmp_path, whole_files):
    input_dir = tmp_path / "payloads"
    output_path = str(tmp_path / "loaded")
    input_dir.mkdir()
    payload = json.dumps(
        [post("1", title="é"), post(2.5)], indent=2 if whole_files else None
    )
    (input_dir / "good.json").write_text(payload)
    (input_dir / "bad.json").write_text("{}")
    records_df = load_payload_files(
        spark, str(input_dir), output_path, POST_RECORDS, whole_files
    )
    assert values(records_df) == [(1, 1, "é", "b1")]
    rejects_df = spark.read.parquet(f"{output_path}/rejects")
    assert values(rejects_df, "pos", "reason") == [
        (None, "not_a_list"),
        (1, "id:not_an_integer"),
    ]


def test_upgrade_table_migrates_files_with_mixed_schemas(spark, tmp_path):
    old_table = Table("people", (Field("id", "bigint"), Field("mail")))
    new_table = Table("people", (Field("id", "bigint"), Field("email"), Field("note")))
    save(tmp_path / "stored/a/old.parquet", old_table, [(1, None)])
    save(tmp_path / "stored/b/old.parquet", old_table, [(2, "two")])
    save(tmp_path / "stored/b/new.parquet", new_table, [(3, "three", "kept")])
    combined_table = Table("people", (*new_table.fields, Field("mail")))
    save(
        tmp_path / "stored/b/bo th%.parquet",
        combined_table,
        [(4, None, None, "outdated")],
    )
    save(
        tmp_path / "stored/b/short.parquet",
        new_table.narrowed("id", "email"),
        [(5, "five")],
    )
    source_path, upgraded_path, rerun_path = (
        str(tmp_path / name) for name in ("stored", "once", "twice")
    )
    upgraded_df = upgrade_table(
        spark, source_path, upgraded_path, new_table, {"mail": "email"}
    )
    expected = [
        (1, None, None, True),
        (2, "two", None, True),
        (3, "three", "kept", False),
    ]
    expected += [(4, None, None, False), (5, "five", None, True)]
    assert values(upgraded_df) == expected
    rerun_df = upgrade_table(
        spark, upgraded_path, rerun_path, new_table, {"mail": "email"}
    )
    assert values(rerun_df) == [(*row[:-1], False) for row in expected]


def test_schema_validation_rejects_mismatched_files(spark, tmp_path):
    written_table = Table("numbers", (Field("id", "int"), Field("name")))
    save(tmp_path / "numbers.parquet", written_table, [])
    validate_file_schemas(TableFolder(spark, str(tmp_path)), [written_table])
    with pytest.raises(
        VerificationFailed, match="numbers.id, numbers.label, numbers.name"
    ):
        validate_file_schemas(TableFolder(spark, str(tmp_path)), [NUMBERS])


@pytest.fixture
def database_url(spark, tmp_path):
    """Return the JDBC URL of an empty in-memory Derby database in Spark's JVM."""
    log_file = str(tmp_path / "derby.log")
    spark.sparkContext._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", log_file
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
