"""Queries for reconciling the published tables with the target export, from table to row level."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowkeeper import Warehouse, open_tables
from rowkeeper.operators import drift, fingerprints
from rowkeeper.operators.changes import filter_changes_for_tables, get_net_changes
from rowkeeper.operators.keyed import union_all
from rowkeeper.operators.stacked import KEY, StackedTables
from rowkeeper.plans.initial_copy import copy_tables
from rowkeeper.plans.reconciliation import checked_rows, reconcile, repair
from rowkeeper.runtime import run_concurrently, new_work_path, write_result
from rowkeeper.tables import CHANGE_FEED, PUBLISHED, TARGET_ROWS


def _read_source_and_target(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    read_rows = partial(checked_rows, open_tables(spark, data_dir), PUBLISHED)
    return run_concurrently(spark, read_rows, partial(read_rows, TARGET_ROWS))


def table_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's source and target row counts and fingerprints, saved for auditing."""
    digests = (
        fingerprints.row_digests(df, PUBLISHED)
        for df in _read_source_and_target(spark, data_dir)
    )
    return write_result(
        fingerprints.side_fingerprints(*digests, PUBLISHED), "fingerprints"
    )


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report comparing source and target row counts and content per table."""
    return reconcile(
        *_read_source_and_target(spark, data_dir),
        PUBLISHED,
        new_work_path(spark, "reconciliation"),
    )


def key_range_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a SHA-256 digest per range of 1,000 source keys, reproducible in other systems."""
    reader = open_tables(spark, data_dir)
    return union_all(
        fingerprints.range_digests(reader.read(table), table) for table in PUBLISHED
    )


def locate_drift_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return progressively narrower key ranges with drift, down to ones small enough to recopy."""
    return drift.drift_ranges(*_read_source_and_target(spark, data_dir), PUBLISHED)


def row_level_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing, extra and mismatched target rows, with the columns that differ."""
    return drift.row_differences(*_read_source_and_target(spark, data_dir), PUBLISHED)


def column_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per column to distinguish systematic copy errors from isolated ones."""
    return drift.column_drift(*_read_source_and_target(spark, data_dir), PUBLISHED)


def reconcile_after_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolved and remaining differences after both sides apply the change feed."""
    changes_df = filter_changes_for_tables(
        open_tables(spark, data_dir).read(CHANGE_FEED), PUBLISHED
    )
    net_changes_df = get_net_changes(changes_df.select("seq", "op", *KEY))
    return drift.drift_after_changes(
        *_read_source_and_target(spark, data_dir), net_changes_df, PUBLISHED
    )


def repair_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal changes that sync the target to the source, verified on a target copy."""
    source_df, target_df = _read_source_and_target(spark, data_dir)
    target_copy = Warehouse(spark, new_work_path(spark, "target"))
    copy_tables(StackedTables(target_df), target_copy, PUBLISHED)
    return repair(source_df, target_copy, PUBLISHED, new_work_path(spark, "repair"))
