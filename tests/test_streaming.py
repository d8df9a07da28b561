"""Micro-batch tests for streaming jobs: late and duplicate data, crashes and lost checkpoints."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowkeeper.plans.replication import KEY_POSITIONS, applied_seq, catch_up
from rowkeeper.sources.partitions import BUCKET_BYTES_SETTING
from rowkeeper.streaming import (
    enrichment,
    lag,
    raw_ingest,
    replica,
    snapshot,
    user_history,
)
from rowkeeper.streaming.replay import read_landing
from rowkeeper.streaming.sink import run_available_now
from rowkeeper.tables import (
    API_RESPONSES,
    CHANGE_FEED,
    COMMENTS,
    POSTS,
    QUARANTINE,
    SNAPSHOT,
    STAGE,
    USERS,
)
from tests.samples import make_change, make_comment, post, response
from tests.support import seed_warehouse, make_df, save, settings, values


class LandingZone:
    """Test harness that writes one file at a time to a landing directory and runs a streaming job."""

    def __init__(self, warehouse, base_dir, table, job):
        self.warehouse = warehouse
        self.folder = base_dir
        self.table = table
        self.job = job
        self.delivered = 0

    def deliver(self, *rows, checkpoint="checkpoint"):
        self.delivered += 1
        save(self.folder / "landing" / f"{self.delivered}.parquet", self.table, rows)
        stream = read_landing(
            self.warehouse.spark, str(self.folder / "landing"), self.table
        )
        run_available_now(
            self.job(stream, self.warehouse), str(self.folder / checkpoint)
        )


def _replicate_posts(stream, warehouse):
    return replica.replicate(stream, warehouse, [POSTS])


def test_late_changes_do_not_overwrite_newer_or_restore_deleted_rows(
    warehouse, tmp_path
):
    seed_warehouse(
        warehouse,
        tmp_path,
        {POSTS: [(1, 1, "stored"), (2, 1, "stored"), (3, 1, "stored")]},
    )
    feed = LandingZone(warehouse, tmp_path, CHANGE_FEED, _replicate_posts)

    def read_posts():
        return values(warehouse.read(POSTS), "id", "title")

    feed.deliver(
        make_change(20, "U", POSTS, 1, title="new"),
        make_change(21, "D", POSTS, 2),
        make_change(5, "I", POSTS, 4, title="early"),
    )
    assert read_posts() == [(1, "new"), (3, "stored"), (4, "early")]
    feed.deliver(
        make_change(10, "T", POSTS),
        make_change(12, "U", POSTS, 1),
        make_change(13, "I", POSTS, 2),
    )
    assert read_posts() == [(1, "new")]
    feed.deliver(
        make_change(9, "I", POSTS, 5),
        make_change(8, "T", POSTS),
        make_change(11, "I", POSTS, 4),
    )
    assert read_posts() == [(1, "new"), (4, None)]
    feed.deliver(checkpoint="lost, so that everything comes again")
    assert read_posts() == [(1, "new"), (4, None)]
    assert applied_seq(warehouse.current(), POSTS) == 21


def test_stream_resumes_after_batch_catch_up(spark, warehouse, tmp_path):
    seed_warehouse(warehouse, tmp_path, {POSTS: []})
    insert = make_change(1, "I", POSTS, 1)
    delete = make_change(2, "D", POSTS, 1)
    catch_up(warehouse, make_df(spark, CHANGE_FEED, [insert, delete]), [POSTS])
    feed = LandingZone(warehouse, tmp_path, CHANGE_FEED, _replicate_posts)
    feed.deliver(insert, make_change(3, "I", POSTS, 2))
    assert values(warehouse.read(POSTS), "id") == [(2,)]


def test_single_key_batch_reads_one_bucket_per_table(spark, warehouse, tmp_path):
    seed_warehouse(warehouse, tmp_path, {POSTS: []})
    inserts = [make_change(key, "I", POSTS, key, title="first") for key in range(3000)]
    updates = [
        make_change(3000 + key, "U", POSTS, key, title="second") for key in range(3000)
    ]
    with settings(spark, {BUCKET_BYTES_SETTING: "4000"}):
        for changes in (inserts, updates, inserts):
            catch_up(warehouse, make_df(spark, CHANGE_FEED, changes), [POSTS])
    assert set(values(warehouse.read(POSTS), "title")) == {("second",)}

    # Corrupt all buckets except the one holding the key, so that any unpruned read fails.
    for table in (POSTS, KEY_POSITIONS):
        other_folders = [
            f for f in warehouse.current().folders(table) if not f.low <= 1500 <= f.high
        ]
        assert len(other_folders) > 1
        for folder in other_folders:
            for file in Path(folder.path.removeprefix("file:")).glob("*.parquet"):
                file.write_bytes(b"unreadable")
    feed = LandingZone(warehouse, tmp_path, CHANGE_FEED, _replicate_posts)
    feed.deliver(make_change(7000, "U", POSTS, 1500, title="third"))
    feed.deliver(make_change(6999, "U", POSTS, 1500, title="late"))
    key_df = make_df(spark, POSTS.narrowed("id"), [(1500,)])
    actual_df = warehouse.current().read_around(POSTS, key_df).join(key_df, "id")
    assert values(actual_df, "title") == [("third",)]


@pytest.mark.parametrize("published", [False, True])
def test_changes_apply_exactly_once_after_crash_during_commit(
    warehouse, tmp_path, published
):
    seed_warehouse(warehouse, tmp_path, {COMMENTS: [(1, 7), (2, 7), (3, 8)]})
    feed = LandingZone(
        warehouse, tmp_path, CHANGE_FEED, enrichment.maintain_comment_counts
    )
    feed.deliver(
        make_change(1, "I", COMMENTS, 1, post_id=7), make_change(2, "D", COMMENTS, 99)
    )
    assert values(warehouse.read(enrichment.COMMENT_COUNTS)) == [(7, 2), (8, 1)]
    original_publish = warehouse._publish

    def failing_publish(txn):
        if txn.tables != txn.base.tables:
            if published:
                original_publish(txn)
            raise OSError("machine lost")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException
    ):
        monkeypatch.setattr(warehouse, "_publish", failing_publish)
        feed.deliver(make_change(3, "U", COMMENTS, 3, post_id=7))
    feed.deliver(make_change(4, "I", COMMENTS, 4, post_id=9))
    assert values(warehouse.read(enrichment.COMMENT_COUNTS)) == [(7, 3), (9, 1)]


def test_enriched_posts_reflect_user_and_comment_changes(warehouse, tmp_path):
    seed_data = {
        POSTS: [(1, 1), (2, 1), (3, 2)],
        USERS: [(1, "Ada")],
        COMMENTS: [(1, 1), (2, 3)],
    }
    seed_warehouse(warehouse, tmp_path, seed_data)
    feed = LandingZone(
        warehouse, tmp_path, CHANGE_FEED, enrichment.maintain_enriched_posts
    )

    def read_enriched_posts():
        df = warehouse.read(enrichment.ENRICHED_POSTS)
        return values(df, "post_id", "user_name", "comment_count")

    feed.deliver(
        make_change(1, "I", USERS, 2, name="Cy"),
        make_change(2, "U", COMMENTS, 1, post_id=2),
    )
    assert read_enriched_posts() == [(1, "Ada", 0), (2, "Ada", 1), (3, "Cy", 1)]
    feed.deliver(
        make_change(3, "D", USERS, 1), make_change(4, "U", POSTS, 2, user_id=2)
    )
    assert read_enriched_posts() == [(2, "Cy", 1), (3, "Cy", 1)]
    feed.deliver(make_change(5, "T", COMMENTS))
    assert read_enriched_posts() == [(2, "Cy", 0), (3, "Cy", 0)]


def test_late_change_is_inserted_into_user_history_in_sequence_order(
    warehouse, tmp_path
):
    seed_warehouse(warehouse, tmp_path, {USERS: [(1, "Ada"), (2, "Cy")]})
    feed = LandingZone(
        warehouse, tmp_path, CHANGE_FEED, user_history.maintain_user_history
    )

    def read_versions():
        df = warehouse.read(user_history.USER_HISTORY)
        return values(df, "user_id", "from_seq", "to_seq", "name")

    feed.deliver(make_change(30, "U", USERS, 1, name="Ada"))
    assert read_versions() == [(1, None, None, "Ada"), (2, None, None, "Cy")]
    feed.deliver(make_change(20, "T", USERS))
    assert read_versions() == [
        (1, None, 20, "Ada"),
        (1, 30, None, "Ada"),
        (2, None, 20, "Cy"),
    ]
    feed.deliver(
        make_change(10, "U", USERS, 1, name="Bea"),
        make_change(30, "U", USERS, 1, name="Ada"),
    )
    assert read_versions()[:3] == [
        (1, None, 10, "Ada"),
        (1, 10, 20, "Bea"),
        (1, 30, None, "Ada"),
    ]


def test_late_batch_can_change_snapshot_lineage(warehouse, tmp_path):
    initial_row = {
        "post_id": 1,
        "row_hash": "a",
        "loaded_run_id": "at 10",
        "loaded_at_epoch_ms": 10,
    }
    seed_warehouse(warehouse, tmp_path, {SNAPSHOT: [initial_row]})
    stage = LandingZone(warehouse, tmp_path, STAGE, snapshot.maintain_snapshot)
    for epoch_ms, row_hash, expected_run_id in [
        (30, "a", "at 10"),
        (10, "b", "at 10"),
        (20, "b", "at 30"),
    ]:
        lineage = {"load_run_id": f"at {epoch_ms}", "load_at_epoch_ms": epoch_ms}
        stage.deliver({"post_id": 1, "row_hash": row_hash, **lineage})
        assert values(warehouse.read(SNAPSHOT), "row_hash", "loaded_run_id") == [
            ("a", expected_run_id)
        ]


def test_responses_apply_in_id_order_and_are_quarantined_once(warehouse, tmp_path):
    seed_warehouse(warehouse, tmp_path, {POSTS: [(1, 1, "stored")]})
    landing = LandingZone(
        warehouse, tmp_path, API_RESPONSES, raw_ingest.ingest_responses
    )
    failed_response = response(9, "users", None, status=None)
    landing.deliver(
        response(5, "posts", [post(2, title="later")]),
        response(6, "comments", [make_comment(1, 6)]),
        failed_response,
    )
    landing.deliver(
        response(3, "posts", [post(1), post(2, title="earlier"), {}]),
        response(4, "comments", [make_comment(1, 4)]),
        failed_response,
    )
    assert values(warehouse.read(POSTS), "id", "title") == [
        (1, "stored"),
        (2, "earlier"),
    ]
    assert values(warehouse.read(COMMENTS), "id", "post_id") == [(1, 6)]
    assert values(warehouse.read(QUARANTINE), "response_id", "pos") == [
        (3, 2),
        (9, None),
    ]


def test_lag_metrics_deduplicate_changes_across_restarts(warehouse, tmp_path):
    feed = LandingZone(
        warehouse, tmp_path, CHANGE_FEED, lambda s, w: lag.monitor_lag(s, w, [POSTS])
    )
    feed.deliver(make_change(3, "I", POSTS, 1))
    feed.deliver(
        make_change(3, "I", POSTS, 1),
        make_change(4, "T", POSTS),
        make_change(9, "D", POSTS),
    )
    metrics_df = warehouse.read(lag.REPLICATION_LAG).drop("hour_start")
    assert values(metrics_df) == [("posts_raw", 1, 0, 0, 1, 4_000_000, 1)]
