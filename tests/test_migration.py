"""Tests for copying, verifying and repairing tables and safely advancing their ID sequences."""

import pytest

from rowkeeper import Field, Table, TableFolder
from rowkeeper.errors import DestinationNotEmpty, VerificationFailed
from rowkeeper.operators.changes import (
    apply_changes,
    filter_changes_for_tables,
    compact_changes,
)
from rowkeeper.operators.keyed import overwrite
from rowkeeper.operators.sequences import compute_safe_states
from rowkeeper.operators.stacked import stack
from rowkeeper.plans.cutover import validate_cutover
from rowkeeper.plans.ids import next_id
from rowkeeper.plans.initial_copy import copy_tables
from rowkeeper.plans.migration import migrate
from rowkeeper.plans.reconciliation import reconcile, repair
from rowkeeper.plans.replication import applied_seq
from rowkeeper.schema import build_export_table
from rowkeeper.tables import (
    CHANGE_FEED,
    ID_SEQUENCES,
    POSTS,
    PUBLISHED,
    RUN_LOG,
    STAGE,
    USERS,
)
from tests.awkward_tables import write_edge_case_tables
from tests.samples import NOON
from tests.support import seed_warehouse, make_df, sample_dir, values

NOTE_FIELDS = (Field("id", "bigint"), Field("a"), Field("b"), Field("at", "timestamp"))
NOTES = Table("notes", NOTE_FIELDS, key="id")
STORED_NOTES = [(1, "é", None, NOON), (2, "xy", "z", NOON)]


@pytest.fixture
def source(spark):
    return TableFolder(spark, sample_dir("sf0.001"))


def test_fingerprints_detect_subtle_changes_and_ignore_row_order(spark):
    first, second = STORED_NOTES
    targets = {
        "reordered": [second, first],
        "case": [(1, "É", None, NOON), second],
        "unicode_form": [(1, "e\u0301", None, NOON), second],
        "padding": [(1, "é ", None, NOON), second],
        "empty_for_null": [(1, "é", "", NOON), second],
        "other_column": [(1, None, "é", NOON), second],
        "moved_boundary": [first, (2, "x", "yz", NOON)],
        "swapped_rows": [(2, *first[1:]), (1, *second[1:])],
        "microsecond": [first, (2, "xy", "z", NOON.replace(microsecond=1))],
        "repeated": [first, second, second, second],
    }
    tables = [Table(name, NOTE_FIELDS, key="id") for name in targets]
    export_table = build_export_table("export", tables)
    source_df = make_df(
        spark, export_table, [(name, *row) for name in targets for row in STORED_NOTES]
    )
    target_df = make_df(
        spark, export_table, [(name, *row) for name in targets for row in targets[name]]
    )
    report_df = reconcile(source_df, target_df.repartition(3), tables)
    assert values(report_df.filter("hash_status = 'PASS'"), "table_name") == [
        ("reordered",)
    ]
    assert values(report_df.filter("count_status = 'FAIL'"), "table_name") == [
        ("repeated",)
    ]


def test_repair_is_idempotent(spark, warehouse, tmp_path):
    source_df = make_df(
        spark,
        build_export_table("export", [NOTES]),
        [("notes", *row) for row in STORED_NOTES],
    )
    seed_warehouse(
        warehouse, tmp_path, {NOTES: [(2, "cut", "z", NOON), (3, "extra", "", NOON)]}
    )
    changes_df = repair(source_df, warehouse, [NOTES], str(tmp_path / "first"))
    assert values(changes_df, "row_key", "op", "a") == [
        (1, "I", "é"),
        (2, "U", "xy"),
        (3, "D", None),
    ]
    assert repair(source_df, warehouse, [NOTES], str(tmp_path / "second")).isEmpty()


def test_migration_rejects_non_empty_destination_without_writing(
    source, warehouse, tmp_path
):
    seed_warehouse(warehouse, tmp_path, {USERS: [(1, "someone else")], POSTS: []})
    with pytest.raises(DestinationNotEmpty, match="holds users_raw$"):
        migrate(source, warehouse)
    assert warehouse.current().number == 1


def test_copy_rejects_destination_with_unmanaged_files(spark, source, warehouse):
    spark.range(1).write.parquet(f"{warehouse.root}/posts_raw.parquet")
    with pytest.raises(DestinationNotEmpty):
        copy_tables(source, warehouse, [POSTS])


def test_migration_resumes_after_interruption_and_fails_on_corrupt_target(
    source, warehouse
):
    class FailingRunLogSource(TableFolder):
        def read(self, table):
            df = super().read(table)
            return df.filter("assert_true(id < 9) IS NULL") if table == RUN_LOG else df

    tables = [USERS, RUN_LOG]
    with pytest.raises(Exception, match="is not true"):
        migrate(FailingRunLogSource(source.spark, source.root), warehouse, tables)
    partial_version = warehouse.current()
    assert partial_version.has(USERS) and not partial_version.has(RUN_LOG)
    copy_tables(source, warehouse, tables, origin=source.root)
    assert warehouse.current().paths(USERS) == partial_version.paths(USERS)

    report = values(migrate(source, warehouse, tables))
    assert values(migrate(source, warehouse, tables)) == report
    final_version = warehouse.current()
    changes_df = filter_changes_for_tables(source.read(CHANGE_FEED), [RUN_LOG])
    last_seq, last_id = changes_df.selectExpr("max(seq)", "max(row_key)").first()
    assert (
        applied_seq(final_version, RUN_LOG) == last_seq
        and next_id(final_version, RUN_LOG) > last_id
    )
    assert not final_version.has(STAGE)

    with warehouse.commit() as txn:
        edited_df = txn.read(RUN_LOG).filter("id = 1").replace("SUCCESS", "FAILED")
        txn.patch(RUN_LOG, overwrite(edited_df, ["id"]))
    with pytest.raises(VerificationFailed, match="etl_run_log"):
        migrate(source, warehouse, tables)


def test_cutover_validation_advances_sequence_without_changing_rows(
    source, warehouse, tmp_path
):
    warehouse.attach(source, PUBLISHED)
    report = validate_cutover(source, warehouse, str(tmp_path / "runs"))
    observed = dict(values(report.checks))
    assert values(warehouse.read(RUN_LOG)) == values(source.read(RUN_LOG))
    assert next_id(warehouse.current(), RUN_LOG) == observed["test_row_id"] + 1
    assert report.incomplete_runs.count() == observed["incomplete_runs"] > 0


def test_safe_sequence_states(spark):
    cases = {
        "ahead": ((10, True, 9, 9), (10, True, 11)),
        "behind": ((5, False, 3, 12), (12, True, 13)),
        "lost": ((None, True, 0, 0), (1, True, 2)),
        "unused": ((1, None, 0, 0), (1, False, 1)),
    }
    inputs = {name: case for name, (case, _) in cases.items()}
    sequences_df = make_df(
        spark, ID_SEQUENCES, [(name, "ids", *c[:2]) for name, c in inputs.items()]
    )
    max_id_table = Table("maximum", (Field("table_name"), Field("max_id", "bigint")))
    max_id_dfs = (
        make_df(spark, max_id_table, [(name, c[n]) for name, c in inputs.items()])
        for n in (2, 3)
    )
    columns = ("table_name", "safe_value", "is_called", "next_id")
    states = values(compute_safe_states(sequences_df, *max_id_dfs), *columns)
    assert states == [(name, *state) for name, (_, state) in cases.items()]


def test_compacted_change_feed_is_equivalent_to_full_feed(spark, tmp_path):
    edge_case_source = TableFolder(spark, write_edge_case_tables(tmp_path, seed=2))
    base_df = stack(edge_case_source, PUBLISHED)
    changes_df = filter_changes_for_tables(
        edge_case_source.read(CHANGE_FEED), PUBLISHED
    )
    compacted_df = compact_changes(changes_df).drop("superseded").checkpoint()
    assert values(apply_changes(base_df, compacted_df)) == values(
        apply_changes(base_df, changes_df)
    )
