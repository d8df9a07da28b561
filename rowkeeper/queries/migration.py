"""Queries for migrating the published tables to another database: preparation, copy and cutover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper import Warehouse, open_tables
from rowkeeper.operators import manifest
from rowkeeper.operators.monitoring import canary_outcomes
from rowkeeper.operators.stacked import StackedTables, filter_by_tables, stack, unstack
from rowkeeper.plans.cutover import validate_cutover
from rowkeeper.plans.ids import sync_sequences
from rowkeeper.plans.initial_copy import copy_report, copy_tables
from rowkeeper.plans.migration import migrate
from rowkeeper.runtime import new_work_path
from rowkeeper.tables import (
    PUBLISHED,
    RUN_LOG,
    SCHEMA_MANIFEST,
    SYNC_STATE,
    TARGET_ROWS,
)


def _new_destination(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_path(spark, "destination"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source and target schemas and flag differences that block replication."""
    return manifest.schema_drift(open_tables(spark, data_dir).read(SCHEMA_MANIFEST))


def initial_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the published tables to an empty destination and return the copy report."""
    reader = open_tables(spark, data_dir)
    destination = _new_destination(spark)
    copy_tables(reader, destination, PUBLISHED)
    return copy_report(reader, destination.current(), PUBLISHED)


def migrate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy, catch up and verify the published tables, and return per-table metrics."""
    return migrate(open_tables(spark, data_dir), _new_destination(spark))


def sync_id_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each id sequence past all source and target ids and return the new states."""
    reader = open_tables(spark, data_dir)
    sequences_df = reader.read(SYNC_STATE).filter("sequence_name IS NOT NULL")
    table_name_rows = (
        filter_by_tables(sequences_df, PUBLISHED).select("table_name").collect()
    )
    tables = [table for table in PUBLISHED if (table.name,) in table_name_rows] or [
        RUN_LOG
    ]
    source_df = stack(reader, tables)
    target_df = reader.read(TARGET_ROWS)
    return sync_sequences(
        _new_destination(spark), sequences_df, source_df, target_df, tables
    )


def canary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the source and target run logs contain the same canary rows."""
    reader = open_tables(spark, data_dir)
    return canary_outcomes(
        reader.read(RUN_LOG), unstack(reader.read(TARGET_ROWS), RUN_LOG)
    )


def post_cutover_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test a write on a copy of the target run log, then count target rows and incomplete runs."""
    reader = open_tables(spark, data_dir)
    run_log_copy = _new_destination(spark)
    target = StackedTables(reader.read(TARGET_ROWS))
    copy_tables(target, run_log_copy, [RUN_LOG])
    report = validate_cutover(
        reader, run_log_copy, new_work_path(spark, "open-runs"), target.stacked
    )
    return report.checks
