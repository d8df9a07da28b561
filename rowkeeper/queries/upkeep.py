"""Maintenance queries: purge, delete, recovery and rollback. Each returns the updated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper import Warehouse, open_tables
from rowkeeper.operators.stacked import filter_by_tables
from rowkeeper.plans import maintenance
from rowkeeper.plans.stage import get_latest_staged_run_id, purge_stage
from rowkeeper.tables import (
    CHANGE_FEED,
    COMMENTS,
    HISTORY,
    POSTS,
    RUN_LOG,
    SNAPSHOT,
    STAGE,
)


def purge_completed_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the staged batches of successful runs, always retaining the latest batch."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse.working_copy(reader, [STAGE, RUN_LOG])
    purge_stage(warehouse, get_latest_staged_run_id(reader))
    return warehouse.read(STAGE)


def rollback_last_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the raw posts written by the latest ingestion run."""
    warehouse = Warehouse.working_copy(open_tables(spark, data_dir), [POSTS])
    maintenance.rollback_ingestion(warehouse, POSTS)
    return warehouse.read(POSTS)


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the raw comments whose key has a delete event anywhere in the change feed."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse.working_copy(reader, [COMMENTS])
    keys_df = (
        filter_by_tables(reader.read(CHANGE_FEED), [COMMENTS])
        .filter("op = 'D'")
        .select("row_key")
    )
    maintenance.delete_rows(warehouse, COMMENTS, keys_df)
    return warehouse.read(COMMENTS)


def recover_unmerged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batches of failed or incomplete runs since the last success into the history."""
    tables = [STAGE, SNAPSHOT, HISTORY, RUN_LOG]
    warehouse = Warehouse.working_copy(open_tables(spark, data_dir), tables)
    maintenance.recover_runs(warehouse)
    return warehouse.read(HISTORY)


def undo_published_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest run in the history and mark the previous versions as current."""
    warehouse = Warehouse.working_copy(
        open_tables(spark, data_dir), [SNAPSHOT, HISTORY]
    )
    maintenance.rollback_published_run(warehouse)
    return warehouse.read(HISTORY)


def rebuild_snapshot_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the snapshot from the history alone, tolerating incorrect `is_current` flags."""
    warehouse = Warehouse.working_copy(open_tables(spark, data_dir), [HISTORY])
    maintenance.rebuild_snapshot(warehouse)
    return warehouse.read(SNAPSHOT)


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consecutive history versions and leave one current version per post."""
    warehouse = Warehouse.working_copy(open_tables(spark, data_dir), [HISTORY])
    maintenance.repair_history(warehouse)
    return warehouse.read(HISTORY)
