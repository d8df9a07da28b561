"""Queries that merge the latest staged batch into the snapshot and history, in full or by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowkeeper import Table, Warehouse, open_tables
from rowkeeper.operators import merge
from rowkeeper.plans.ids import record_last_id
from rowkeeper.plans.publish import KEY, MergePlan, publish_run
from rowkeeper.plans.stage import get_latest_staged_run_id, read_staged_batch
from rowkeeper.runtime import ScratchSpace, run_concurrently, write_result
from rowkeeper.tables import HISTORY, SNAPSHOT, STAGE, SYNC_STATE


def select_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch to merge: the unmodified rows of the latest staged run."""
    reader = open_tables(spark, data_dir)
    return read_staged_batch(reader, get_latest_staged_run_id(reader))


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and count the rows it would insert, update and close."""
    reader = open_tables(spark, data_dir)
    metrics = merge.SNAPSHOT_METRICS | merge.HISTORY_METRICS
    batch = read_staged_batch(reader, get_latest_staged_run_id(reader))
    return merge.merge_actions(
        batch, KEY, reader.read(SNAPSHOT), reader.read(HISTORY)
    ).selectExpr(
        "count(*) AS staged_rows",
        *(f"{sql} AS {name}" for name, sql in metrics.items()),
    )


def publish_staged_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically merge the batch into the snapshot and history. Return the actions per post."""
    warehouse = Warehouse.working_copy(
        open_tables(spark, data_dir), [STAGE, SNAPSHOT, HISTORY]
    )
    run_id = get_latest_staged_run_id(warehouse)
    with ScratchSpace(spark) as scratch, warehouse.commit() as txn:
        plan = MergePlan.decide(txn, scratch, run_id, list_unchanged=True)
        report = plan.actions.withColumn(
            "load_run_id", lit(run_id).cast("string")
        ).select(
            KEY, "load_run_id", "snapshot_action", "versions_closed", "version_added"
        )
        return run_concurrently(
            spark, lambda: write_result(report, "merge-report"), plan.write
        )[0]


def _merge_into(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = Warehouse.working_copy(open_tables(spark, data_dir), [STAGE, table])
    publish_run(warehouse, get_latest_staged_run_id(warehouse), tables=[table])
    return warehouse.read(table)


def merge_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged posts that are new or whose row hash changed, and return the snapshot."""
    return _merge_into(spark, data_dir, SNAPSHOT)


def merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close superseded versions, insert the batch's new ones and return the SCD Type 2 history."""
    return _merge_into(spark, data_dir, HISTORY)


def close_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current history rows that the batch supersedes, marked as closed."""
    history = open_tables(spark, data_dir).read(HISTORY)
    actions = merge.merge_actions(select_run(spark, data_dir), KEY, history=history)
    return merge.close_versions(history, actions, KEY)


def assign_history_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to new versions in post order, after the highest history id or sequence value."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse.working_copy(reader, [STAGE, HISTORY])
    sync_state = reader.read(SYNC_STATE).filter(col("table_name") == HISTORY.name)
    used_ids = (
        reader.read(HISTORY).select("id").union(sync_state.select("sequence_last"))
    )
    last_id = used_ids.selectExpr("greatest(max(id), 0)").first()[0]
    with ScratchSpace(spark) as scratch, warehouse.commit() as txn:
        plan = MergePlan.decide(
            txn, scratch, get_latest_staged_run_id(txn), tables=[HISTORY]
        )
        version_count = plan.counts["history_rows"]
        ids = merge.version_ids(plan.actions, KEY, last_id + 1, version_count)
        versions = plan.actions.filter("version_added").select(
            KEY, "row_hash", ids.alias("id")
        )
        record_last_id(txn, HISTORY, last_id + version_count)
        return write_result(versions, "history-ids")


def revert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged posts that revert to an earlier version, which a strict history rejects."""
    history = open_tables(spark, data_dir).read(HISTORY)
    return merge.revert_conflicts(select_run(spark, data_dir), history, KEY)
