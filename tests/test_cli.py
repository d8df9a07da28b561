"""Tests for CLI arguments and exit codes."""

import pytest

from rowkeeper import Field, Table, Warehouse, open_tables
from rowkeeper.cli import main
from rowkeeper.tables import API_RESPONSES, POSTS, SNAPSHOT
from tests.samples import fetch, post, user
from tests.support import seed_warehouse, sample_dir, save, values


def test_load_accepts_run_id_run_time_and_paths(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    landing_dir = tmp_path / "landing"
    valid_responses = fetch("f", 1, posts=[post(1)], users=[user()])
    save(landing_dir / "good/part.parquet", API_RESPONSES, valid_responses)
    save(landing_dir / "bad/part.parquet", API_RESPONSES, fetch("g", 2, posts="[]"))
    run_args = ["--run-id", "nightly", "--run-time", "1970-01-01T01:00:01.0015+01:00"]
    assert main(["load", root, str(landing_dir / "good"), *run_args]) == 0
    assert main(["load", root, str(landing_dir / "bad")]) == 1
    snapshot_df = Warehouse(spark, root).read(SNAPSHOT)
    assert values(snapshot_df, "loaded_run_id", "loaded_at_epoch_ms") == [
        ("nightly", 1001)
    ]

    assert main(["query", "recent_runs", root]) == 0
    stdout = capsys.readouterr().out
    assert stdout.index("FAILED") < stdout.index("nightly")


def test_reconcile_fails_on_any_difference(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    assert main(["reconcile", data_dir, data_dir, "--tables", "posts_raw"]) == 0
    assert (
        main(
            [
                "reconcile",
                data_dir,
                data_dir,
                "--export",
                "--report",
                str(tmp_path / "report"),
            ]
        )
        == 1
    )
    assert (
        values(spark.read.parquet(str(tmp_path / "report")), "overall_status")
        == [("FAIL",)] * 6
    )


def test_diff_reports_drift_and_repair_fixes_it(warehouse, tmp_path, capsys):
    paths = [
        sample_dir("sf0.001"),
        seed_warehouse(warehouse, tmp_path, {POSTS: [(-1,)]}).root,
    ]
    table_args = ["--tables", "posts_raw"]
    assert main(["diff", *paths, *table_args, "--rows", "100"]) == 0
    assert "extra" in capsys.readouterr().out
    assert main(["repair", *paths, str(tmp_path / "changes"), *table_args]) == 0
    assert main(["reconcile", *paths, *table_args]) == 0


@pytest.mark.parametrize(
    "fields",
    [
        POSTS.fields[:-1],
        (*POSTS.fields, Field("extra")),
        (*POSTS.fields[:-1], Field("at", "bigint")),
    ],
    ids=["missing", "extra", "renamed"],
)
def test_schema_mismatch_in_one_file_fails_all_comparisons(warehouse, tmp_path, fields):
    save(tmp_path / "odd/posts_raw.parquet/a.parquet", POSTS, [(1,)])
    save(tmp_path / "odd/posts_raw.parquet/b.parquet", Table("posts", fields), [(2,)])
    invalid_root = Warehouse.working_copy(
        open_tables(warehouse.spark, str(tmp_path / "odd")), [POSTS]
    ).root
    valid_root = seed_warehouse(warehouse, tmp_path, {POSTS: [(1,), (2,)]}).root
    for paths in ([invalid_root, valid_root], [valid_root, invalid_root]):
        for command in (["reconcile"], ["diff"], ["repair", str(tmp_path / "changes")]):
            assert (
                main([command[0], *paths, *command[1:], "--tables", "posts_raw"]) == 1
            )


def test_failed_fetch_is_landed_then_rejected_by_backlog(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    root = str(tmp_path / "warehouse")
    assert main(["fetch", "not-http://api.example.test", landing_dir]) == 1
    assert [main(["backlog", root, landing_dir]) for _ in range(2)] == [1, 0]


def test_list_prints_description_for_every_query(capsys):
    assert main(["list"]) == 0
    assert all(len(line.split()) > 3 for line in capsys.readouterr().out.splitlines())
