"""Tests for loading a persistent warehouse: incremental runs, failures, restarts and repairs."""

from dataclasses import replace

import pytest

from rowkeeper import Warehouse
from rowkeeper.cli import main
from rowkeeper.errors import (
    ConstraintViolation,
    RejectedFetch,
    RevertConflict,
    RunAlreadyFinished,
)
from rowkeeper.operators.keyed import Patch
from rowkeeper.operators.runs import OUTCOME, Run
from rowkeeper.plans import maintenance
from rowkeeper.plans.extract import extract
from rowkeeper.plans.load import load_backlog, run_load
from rowkeeper.plans.publish import publish_run
from rowkeeper.plans.run_log import log_outcomes, log_starts
from rowkeeper.plans.stage import stage_run
from rowkeeper.tables import (
    API_RESPONSES,
    COMMENTS,
    HISTORY,
    LOAD_TABLES,
    POST_RECORDS,
    POSTS,
    QUARANTINE,
    RAW_TABLES,
    REJECTED_POSTS,
    RUN_LOG,
    RUN_RESPONSES,
    SNAPSHOT,
    STAGE,
    USERS,
)
from tests.samples import NOON, make_comment, fetch, post, response, user
from tests.support import seed_warehouse, make_df, values

# Post 3 references a missing user, and comment 3 references a missing post.
FIRST_FETCH = {
    "posts": [post(1), post(2), post(3, user_id=9)],
    "users": [user()],
    "comments": [make_comment(1, 1), make_comment(2, 1), make_comment(3, 99)],
}
RENAMED_USER_FETCH = {"users": [user(name="Bea")]}


def _load(warehouse, run_number, records, **options):
    responses_df = make_df(
        warehouse.spark, API_RESPONSES, fetch(f"r{run_number}", run_number, **records)
    )
    return run_load(
        warehouse, responses_df, Run(f"r{run_number}", run_number * 10**9), **options
    )


def _fail_at(failing_step):
    def on_step(step):
        if step == failing_step:
            raise OSError("disk full")

    return on_step


def _files(warehouse, *tables):
    return [warehouse.current().paths(table) for table in tables]


def _assert_snapshot_is_current_history(warehouse):
    columns = ("post_id", "user_name", "row_hash")
    current_df = warehouse.read(HISTORY).filter("is_current")
    assert values(warehouse.read(SNAPSHOT), *columns, "loaded_run_id") == values(
        current_df, *columns, "valid_from_run_id"
    )


@pytest.fixture(scope="module")
def after_first_run(spark, tmp_path_factory):
    initial_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first")))
    _load(initial_warehouse, 1, FIRST_FETCH)
    return initial_warehouse.current()


@pytest.fixture
def loaded(warehouse, after_first_run):
    warehouse.attach(after_first_run, [*LOAD_TABLES, RUN_RESPONSES])
    return warehouse


def test_run_log_deduplicates_starts_and_outcomes(spark, warehouse, tmp_path):
    later = NOON.replace(hour=13)
    log_rows = [(1, "old", "FAILED", NOON, NOON, "broke"), (5, "odd", "?")]
    seed_warehouse(warehouse, tmp_path, {RUN_LOG: log_rows})
    start_rows = [
        ("old", later),
        ("a", later),
        ("b", later),
        ("b", NOON),
        ("b", NOON),
        (None, NOON),
    ]
    starts_df = make_df(spark, RUN_LOG.narrowed("run_id", "started_at"), start_rows)
    outcome_rows = [
        ("b", "FAILED", NOON, "no"),
        ("b", "SUCCESS", later, "ok"),
        ("none", "FAILED", NOON),
    ]
    outcomes_df = make_df(spark, RUN_LOG.narrowed("run_id", *OUTCOME), outcome_rows * 2)
    for num_added in (2, 0):
        with warehouse.commit() as txn:
            assert log_starts(txn, starts_df) == {
                "runs_added": num_added,
                "starts_skipped": 6 - num_added,
            }
            assert list(log_outcomes(txn, outcomes_df).values()) == [1, 1]
        assert values(warehouse.read(RUN_LOG), "id", "run_id", "status", "message") == [
            (1, "old", "FAILED", "broke"),
            (5, "odd", "?", None),
            (6, "b", "SUCCESS", "ok"),
            (7, "a", "STARTED", None),
        ]


def test_rejects_reuse_of_successful_run_id(loaded):
    version = loaded.current().number
    with pytest.raises(RunAlreadyFinished):
        _load(loaded, 1, {"posts": "[]"})
    assert loaded.current().number == version


def test_late_arriving_pages_are_loaded_exactly_once(spark, warehouse):
    landed_rows = fetch("f", 1, posts=[post(1)], users=[user()])
    late_pages = {
        "f-late": response(7, "posts", "[]", "f", hour=5),
        "f-late-2": response(8, "posts", [post(2)], "f", hour=1),
    }
    assert load_backlog(warehouse, make_df(spark, API_RESPONSES, landed_rows)) == {
        "f": "SUCCESS"
    }
    for (run_id, page), status in zip(late_pages.items(), ("FAILED", "SUCCESS")):
        landed_rows += [page, page]
        assert load_backlog(warehouse, make_df(spark, API_RESPONSES, landed_rows)) == {
            run_id: status
        }
    assert load_backlog(warehouse, make_df(spark, API_RESPONSES, landed_rows)) == {}
    lineage = values(warehouse.read(SNAPSHOT), "post_id", "loaded_run_id")
    assert lineage == [(1, "f"), (2, "f-late-2")]
    assert values(warehouse.read(USERS), "ingested_run_id") == [("f",)]


def test_rejected_multi_fetch_run_leaves_fetches_in_backlog(spark, loaded):
    responses_df = make_df(
        spark,
        API_RESPONSES,
        fetch("bad", 2, posts="[]") + fetch("ok", 3, **RENAMED_USER_FETCH),
    )
    with pytest.raises(RejectedFetch):
        run_load(loaded, responses_df, Run("by hand"))
    assert load_backlog(loaded, responses_df) == {"bad": "FAILED", "ok": "SUCCESS"}


def test_first_run_enriches_and_hashes_posts_with_matching_user(loaded):
    assert values(loaded.read(SNAPSHOT), "post_id", "comment_count", "row_hash") == [
        (1, 2, "2f9ad39938dc81e345f3c1a182b9dfdd91eabde8bf1ffe717e433b134d778afa"),
        (2, 0, "6b1f4a4f26b70343f8efbeef14d121dc826ee9abc38ac2401ef00da046cf8ba8"),
    ]


def test_only_changed_rows_create_history_versions(loaded):
    runs = [
        (FIRST_FETCH | {"posts": [post(1, title="an edit, which is ignored")]}, 0),
        ({"comments": [make_comment(4, 2)]}, 1),
        (RENAMED_USER_FETCH, 2),
        ({"users": [user(name="Ada")]}, 2),
    ]
    for run_number, (records, num_changed) in enumerate(runs, 2):
        counts = _load(loaded, run_number, records)
        assert (counts["snapshot_rows"], counts["history_rows"]) == (
            num_changed,
            num_changed,
        )
        assert counts["purged_rows"] == 2
        assert values(loaded.read(STAGE), "load_run_id") == [(f"r{run_number}",)] * 2
        _assert_snapshot_is_current_history(loaded)
    assert values(loaded.read(HISTORY), "id") == [(n,) for n in range(1, 8)]
    assert values(loaded.read(RUN_LOG), "id", "status") == [
        (n, "SUCCESS") for n in range(1, 6)
    ]


def test_closed_versions_are_not_rewritten(loaded):
    def get_closed_version_files():
        closed_df = loaded.read(HISTORY).filter(
            "NOT is_current AND valid_from_run_id = 'r1'"
        )
        return values(closed_df, "id", "_metadata.file_path")

    _load(loaded, 2, RENAMED_USER_FETCH)
    before = get_closed_version_files()
    _load(loaded, 3, FIRST_FETCH)
    assert get_closed_version_files() == before and len(before) == 2


def test_revert_to_earlier_version_raises_in_error_mode(loaded):
    _load(loaded, 2, RENAMED_USER_FETCH, on_revert="error")
    before = _files(loaded, SNAPSHOT, HISTORY)
    with pytest.raises(RevertConflict):
        _load(loaded, 3, FIRST_FETCH, on_revert="error")
    assert _files(loaded, SNAPSHOT, HISTORY) == before


def test_single_invalid_record_rejects_entire_fetch(loaded):
    before = _files(loaded, *RAW_TABLES, SNAPSHOT, HISTORY)
    with pytest.raises(RejectedFetch):
        _load(
            loaded,
            2,
            RENAMED_USER_FETCH
            | {"comments": [make_comment(4, 2), make_comment(1.9, 2)]},
        )
    assert _files(loaded, *RAW_TABLES, SNAPSHOT, HISTORY) == before
    message = (
        "RejectedFetch: 0 unsound responses, 1 invalid records; first: id:not_an_integer"
        " in record 1 of response 21 from https://api.example.test/comments (HTTP 200)"
    )
    run_log_df = loaded.read(RUN_LOG).filter("id = 2")
    assert values(run_log_df, "status", "message") == [("FAILED", message)]


def test_invalid_input_is_quarantined_once(spark, warehouse):
    rows = fetch("r1", 1, posts=[post(1), {"id": "x", "title": None}], users="[{")
    for _ in range(2):
        counts = extract(
            warehouse, make_df(spark, API_RESPONSES, rows * 2), quarantine=True
        )
    assert [
        counts[f"posts_{metric}"] for metric in ("received", "inserted", "skipped")
    ] == [1, 0, 1]
    reasons = "id:not_an_integer,user_id:missing,title:null,body:missing"
    assert values(
        warehouse.read(QUARANTINE), "response_id", "pos", "text", "reason"
    ) == [
        (10, 1, '{"id":"x","title":null}', reasons),
        (11, None, "[{", "invalid_json"),
    ]


def test_keep_last_upserts_posts(spark, loaded):
    responses_df = make_df(
        spark, API_RESPONSES, fetch("r2", 2, posts=[post(1, title="edited")])
    )
    extract(loaded, responses_df, datasets=[replace(POST_RECORDS, keep="last")])
    assert values(loaded.read(POSTS), "title") == [("edited",), ("t2",), ("t3",)]


def test_failure_between_merges_commits_neither_and_retry_succeeds(loaded):
    before = _files(loaded, SNAPSHOT, HISTORY)
    with pytest.raises(OSError):
        _load(loaded, 2, RENAMED_USER_FETCH, on_step=_fail_at("snapshot written"))
    assert _files(loaded, SNAPSHOT, HISTORY) == before
    assert values(loaded.read(RUN_LOG).filter("id = 2"), "message") == [
        ("OSError: disk full",)
    ]

    _load(loaded, 2, RENAMED_USER_FETCH)
    assert values(loaded.read(RUN_LOG), "id", "status") == [
        (1, "SUCCESS"),
        (2, "SUCCESS"),
    ]
    assert values(loaded.read(STAGE), "post_id", "user_name") == [
        (1, "Bea"),
        (2, "Bea"),
    ]
    _assert_snapshot_is_current_history(loaded)


def test_backlog_resumes_from_first_unfinished_fetch(spark, loaded):
    rejected_fetch = fetch("z", 2, posts="[]")
    later_fetch = fetch("a", 3, **RENAMED_USER_FETCH)
    responses_df = make_df(
        spark,
        API_RESPONSES,
        later_fetch + rejected_fetch + fetch("r1", 1, **FIRST_FETCH),
    )
    with pytest.raises(OSError):
        load_backlog(loaded, responses_df, on_step=_fail_at("extracted"))
    assert load_backlog(loaded, responses_df) == {"a": "SUCCESS"}
    assert load_backlog(loaded, responses_df) == {}
    assert values(loaded.read(RUN_LOG), "id", "run_id", "status")[1:] == [
        (2, "z", "FAILED"),
        (3, "a", "SUCCESS"),
    ]


def test_recovery_merges_interrupted_run_exactly_once(loaded):
    with pytest.raises(OSError):
        _load(loaded, 2, RENAMED_USER_FETCH, on_step=_fail_at("staged"))
    assert [run.id for run in maintenance.recover_runs(loaded)] == ["r2"]
    assert values(loaded.read(SNAPSHOT), "user_name") == [("Bea",)] * 2
    _assert_snapshot_is_current_history(loaded)

    version = loaded.current().number
    assert maintenance.recover_runs(loaded) == []
    assert not any(publish_run(loaded, "r2").values())
    assert loaded.current().number == version


def test_undo_restores_both_tables_and_does_not_reuse_ids(loaded):
    before = [values(loaded.read(table)) for table in (SNAPSHOT, HISTORY)]
    _load(loaded, 2, RENAMED_USER_FETCH | {"posts": [post(4)]})
    assert maintenance.rollback_published_run(loaded) == "r2"
    assert [values(loaded.read(table)) for table in (SNAPSHOT, HISTORY)] == before
    publish_run(loaded, "r2")
    assert values(loaded.read(HISTORY), "id") == [(1,), (2,), (6,), (7,), (8,)]


def test_rollback_orders_runs_by_time_not_run_id(spark, loaded):
    extract(
        loaded, make_df(spark, API_RESPONSES, fetch("aa", 2, posts=[post(1), post(4)]))
    )
    assert maintenance.rollback_ingestion(loaded, skip=2) == (None, 0)
    assert maintenance.rollback_ingestion(loaded, skip=1) == ("r1", 3)
    assert maintenance.rollback_ingestion(loaded) == ("aa", 1)
    assert loaded.read(POSTS).isEmpty()


def test_rollback_of_run_without_new_posts_deletes_no_posts(loaded):
    before = [values(loaded.read(table)) for table in (POSTS, SNAPSHOT, HISTORY)]
    _load(loaded, 2, RENAMED_USER_FETCH)
    for command in ("undo", "undo", "rollback"):
        assert main([command, loaded.root, "--run-id", "r2"]) == 0
    with pytest.raises(SystemExit):
        main(["rollback", loaded.root])
    assert [
        values(loaded.read(table)) for table in (POSTS, SNAPSHOT, HISTORY)
    ] == before


def test_repair_history_is_idempotent(warehouse, tmp_path):
    rows = [
        {
            "id": n,
            "post_id": 1,
            "title": title,
            "valid_from_epoch_ms": 0,
            "is_current": n in (0, 4),
        }
        for n, title in enumerate(["a", "a", "A", "a", "a"])
    ]
    seed_warehouse(warehouse, tmp_path, {HISTORY: rows})
    assert [list(maintenance.repair_history(warehouse).values()) for _ in "12"] == [
        [2, 2],
        [0, 0],
    ]
    flags = values(warehouse.read(HISTORY), "id", "is_current")
    assert flags == [(0, False), (2, False), (3, True)]


def test_delete_reports_deleted_rows_and_missing_keys(spark, loaded):
    keys_df = make_df(spark, COMMENTS.narrowed("id"), [(1,), (1,), (None,), (8,), (9,)])
    counts = maintenance.delete_rows(loaded, COMMENTS, keys_df)
    assert counts == {"deleted_rows": 1, "keys_not_found": 2}
    assert values(loaded.read(COMMENTS), "id") == [(2,), (3,)]


def test_restaging_replaces_batch_and_reports_overlong_titles(spark, loaded):
    extract(
        loaded,
        make_df(spark, API_RESPONSES, fetch("r2", 2, posts=[post(4, title="x" * 300)])),
    )
    for time_us in (1000, 2000):
        assert stage_run(loaded, Run("manual", time_us)) == {
            "staged_rows": 3,
            "overlong_values": 1,
        }
    assert values(loaded.read(STAGE).groupBy("load_run_id").count()) == [
        ("manual", 3),
        ("r1", 2),
    ]


def test_constraint_violation_rejects_batch_or_only_invalid_rows(loaded):
    records = {"posts": [post(4, title="x" * 300), post(5)]}
    before = _files(loaded, SNAPSHOT, HISTORY)
    with pytest.raises(ConstraintViolation, match="title of post 4 breaks max_length"):
        _load(loaded, 2, records, on_violation="refuse")
    assert _files(loaded, SNAPSHOT, HISTORY) == before and loaded.read(STAGE).isEmpty()
    assert _load(loaded, 2, records, on_violation="set_aside")["rejected_rows"] == 1
    assert values(loaded.read(SNAPSHOT), "post_id") == [(1,), (2,), (5,)]
    assert values(loaded.read(REJECTED_POSTS), "title", "rule") == [
        ("x" * 300, "max_length")
    ]


def test_merge_rejects_conflicting_rows_for_same_post(loaded):
    with loaded.commit() as txn:
        txn.patch(STAGE, Patch(add=txn.read(STAGE).replace("b2", "edited")))
    with pytest.raises(ConstraintViolation, match="post 2"):
        publish_run(loaded, "r1")
