"""Tests for warehouse commits, patches and scratch directories."""

from itertools import batched
from pathlib import Path
from types import SimpleNamespace

import pytest

from rowkeeper import Field, Table, Warehouse, open_tables
from rowkeeper.errors import MissingTable, WriteConflict
from rowkeeper.operators.keyed import (
    Patch,
    delete_keys,
    insert_if_absent,
    overwrite,
    upsert,
)
from rowkeeper.plans.ids import next_id
from rowkeeper.plans.maintenance import recluster
from rowkeeper.runtime import ScratchSpace, run_concurrently, new_work_path
from rowkeeper.sources.partitions import BUCKET_BYTES_SETTING, FOLDERS_PER_BUCKET
from tests.support import make_df, save, settings, values

ITEMS = Table("items", (Field("label"), Field("id", "bigint")), key="id")
OTHERS = Table("others", ITEMS.fields, key="id")
BATCH = Table("batch", (*ITEMS.fields, Field("place", "int")))


def test_insert_if_absent_keeps_first_row_and_upsert_keeps_last(spark):
    target_df = make_df(spark, ITEMS, [("stored", 1), ("untouched", 3)])
    batch_df = make_df(
        spark, BATCH, [("b", 2, 1), (None, 2, 2), ("a", 2, 0), ("new", 1, 0)]
    )
    inserted_df = insert_if_absent(target_df, batch_df, ["id"], ["place"]).apply(
        target_df
    )
    assert values(inserted_df) == [("a", 2), ("stored", 1), ("untouched", 3)]
    upserted_df = upsert(batch_df, ["id"], ["place"]).apply(target_df)
    assert values(upserted_df) == [(None, 2), ("new", 1), ("untouched", 3)]


def test_delete_tolerates_null_duplicate_and_unknown_keys(spark):
    keys_df = make_df(spark, ITEMS, [("", 1), ("", 1), ("", None), ("", 9)]).select(
        "id"
    )
    assert values(
        delete_keys(keys_df).apply(make_df(spark, ITEMS, [("a", 1), ("b", 2)]))
    ) == [("b", 2)]


def test_commit_is_atomic(spark, warehouse):
    reader = Warehouse(spark, warehouse.root)
    df = make_df(spark, ITEMS, [("a", 1)])
    warehouse.create_missing([ITEMS])
    with pytest.raises(KeyboardInterrupt), warehouse.commit() as txn:
        txn.replace(ITEMS, df)
        assert values(txn.read(ITEMS)) == [("a", 1)]
        raise KeyboardInterrupt
    old_snapshot = reader.current()
    assert (
        values(old_snapshot.read(ITEMS)) == [] and len(warehouse.unused_folders()) == 1
    )

    with warehouse.commit() as txn:
        txn.replace(ITEMS, df)
        txn.replace(OTHERS, df)
    assert (
        values(reader.read(ITEMS))
        == values(reader.current().read_named("others"))
        == [("a", 1)]
    )
    assert values(open_tables(spark, warehouse.root).read(ITEMS)) == [("a", 1)]
    with pytest.raises(MissingTable):
        old_snapshot.read(OTHERS)


def test_patch_reads_and_rewrites_only_affected_buckets(spark, warehouse, tmp_path):
    source_dir = tmp_path / "100% stored"
    expected = dict.fromkeys([None, *range(1999)], "old")
    for file_index, keys in enumerate(batched(expected, 50)):
        save(
            source_dir / f"{file_index}.parquet", ITEMS, [("old", key) for key in keys]
        )
    with warehouse.commit() as txn:
        txn.attach(ITEMS, str(source_dir))

    def upsert_keys(*keys):
        updates_df = make_df(spark, ITEMS, [("new", key) for key in keys])
        expected.update(dict.fromkeys(keys, "new"))
        with warehouse.commit() as txn:
            scanned_dirs = {
                Path(file).parent
                for file in txn.read_around(ITEMS, updates_df).inputFiles()
            }
            assert txn.patch(ITEMS, overwrite(updates_df, ["id"])) == len(keys)
        return len(scanned_dirs), len(
            set(txn.paths(ITEMS)) - set(txn.base.paths(ITEMS))
        )

    with settings(spark, {BUCKET_BYTES_SETTING: str(txn.size(ITEMS) // 5)}):
        assert upsert_keys(7) == (1, 5)
    assert [upsert_keys(1000), upsert_keys(-(2**63), 2**63 - 1), upsert_keys()] == [
        (1, 1),
        (2, 2),
        (0, 0),
    ]
    paths = warehouse.current().paths(ITEMS)
    assert [Path(path.removeprefix("file:")).is_dir() for path in paths] == [True] * 5
    actual = values(warehouse.read(ITEMS), "id", "label")
    assert dict(actual) == expected and len(actual) == len(expected)
    assert len(list(source_dir.iterdir())) == 40

    recluster(warehouse, [ITEMS])
    assert values(warehouse.read(ITEMS), "id", "label") == actual
    assert len(warehouse.read(ITEMS).inputFiles()) == 1


def test_appends_keep_folder_count_bounded(spark, warehouse):
    warehouse.create_missing([ITEMS])
    for key in range(FOLDERS_PER_BUCKET + 3):
        with warehouse.commit() as txn:
            txn.patch(ITEMS, Patch(add=make_df(spark, ITEMS, [("", key)])))
        assert len(txn.paths(ITEMS)) <= FOLDERS_PER_BUCKET
        assert Warehouse(spark, warehouse.root).current().number == key + 2
    assert values(warehouse.read(ITEMS), "id") == [(n,) for n in range(key + 1)]
    assert next_id(warehouse.current(), ITEMS) == key + 1


def test_drop_groups_rewrites_only_unpartitioned_data(spark, warehouse):
    table = Table("grouped", ITEMS.fields, group_by="label")
    long_label = "x" * 300

    def drop_labels(*labels):
        with warehouse.commit() as txn:
            labels_df = make_df(spark, table, [(label,) for label in labels]).select(
                "label"
            )
            deleted_count = txn.drop_groups(table, labels_df)
        return deleted_count, len(set(txn.paths(table)) - set(txn.base.paths(table)))

    with warehouse.commit() as txn:
        labels = ["a", "a", "A", "", "é/=%", long_label, None]
        txn.replace(table, make_df(spark, table, [(label, 1) for label in labels[:5]]))
    assert drop_labels("a", "", "é/=%", "unknown") == (4, 0)
    with warehouse.commit() as txn:
        txn.patch(
            table,
            Patch(add=make_df(spark, table, [(label, 1) for label in labels[5:]])),
        )
    assert drop_labels(long_label) == (1, 1)
    assert values(warehouse.read(table), "label") == [(None,), ("A",)]


def test_attached_directory_preserves_partition_values(spark, warehouse, tmp_path):
    path = str(tmp_path / "partitioned")
    make_df(spark, ITEMS, [("a", 1), ("b", 2)]).write.partitionBy("label").parquet(path)
    with warehouse.commit() as txn:
        txn.attach(ITEMS, path)
        txn.patch(ITEMS, overwrite(make_df(spark, ITEMS, [("c", 2)]), ["id"]))
    assert values(warehouse.read(ITEMS)) == [("a", 1), ("c", 2)]


def test_concurrent_commits_conflict_only_on_same_table(spark, warehouse):
    warehouse.create_missing([ITEMS, OTHERS])
    patch = Patch(add=make_df(spark, ITEMS, [("a", 1)]))
    with warehouse.commit() as outer_txn, warehouse.commit() as inner_txn:
        outer_txn.patch(ITEMS, patch)
        inner_txn.patch(OTHERS, patch)
    with pytest.raises(
        WriteConflict
    ), warehouse.commit() as outer_txn, warehouse.commit() as inner_txn:
        outer_txn.patch(ITEMS, patch)
        inner_txn.patch(ITEMS, patch)
    assert (warehouse.read(ITEMS).count(), warehouse.read(OTHERS).count()) == (2, 1)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        saved = scratch.save(spark.range(5), {"total": "sum(id)"})
        assert saved.metrics == {"total": 10} and saved.rows.count() == 5
        assert saved.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(saved.path).parent.exists()


def test_cluster_requires_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(SimpleNamespace(conf={}, sparkContext=fake_context), "scratch")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
