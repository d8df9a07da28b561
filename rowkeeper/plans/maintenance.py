"""Warehouse maintenance: run recovery, rollbacks, deletes and rebuilds."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rowkeeper.errors import VerificationFailed
from rowkeeper.operators import history as versions
from rowkeeper.operators.keyed import Patch, delete_keys
from rowkeeper.operators.runs import (
    SUCCESS,
    Run,
    drop_run,
    collect_sorted_runs,
    get_latest_run_id,
    find_pending_runs,
    select_run,
)
from rowkeeper.plans.ids import next_id, record_last_id
from rowkeeper.plans.publish import KEY, MergePlan
from rowkeeper.plans.run_log import log_finish, record_counts, format_counts
from rowkeeper.runtime import ScratchSpace, run_concurrently
from rowkeeper.schema import Table
from rowkeeper.sources.warehouse import Warehouse
from rowkeeper.tables import BUSINESS_COLUMNS, HISTORY, POSTS, RUN_LOG, SNAPSHOT, STAGE

log = logging.getLogger(__name__)


def recover_runs(warehouse: Warehouse) -> list[Run]:
    """Merge the batches of runs interrupted after staging, oldest first, and return those runs.

    Batches older than the last successful run are skipped, since they would overwrite newer data.
    Each run is marked SUCCESS in the commit that merges it, so recovery is safe to interrupt.
    """
    current_version = warehouse.current()
    staged_ids_df = current_version.read(STAGE).select(STAGE.run_column)
    runs = collect_sorted_runs(
        find_pending_runs(current_version.read(RUN_LOG), staged_ids_df)
    )
    for run in runs:
        with ScratchSpace(warehouse.spark) as scratch, warehouse.commit() as txn:
            merge = MergePlan.decide(txn, scratch, run.id)
            message = f"recovered: {format_counts(merge.counts)}"
            finished_us = max(run.time_us, time.time_ns() // 1000)
            run_concurrently(
                warehouse.spark,
                merge.write,
                partial(log_finish, txn, run.id, SUCCESS, message, finished_us),
                partial(record_counts, txn, run.id, merge.counts),
            )
        log.info("run %s %s", run.id, message)
    return runs


def rollback_published_run(
    warehouse: Warehouse, run_id: str | None = None
) -> str | None:
    """Roll back a merged run (the latest by default) in history and snapshot. Return its id."""
    with ScratchSpace(warehouse.spark) as scratch, warehouse.commit() as txn:
        history_df = txn.read(HISTORY)
        if run_id is None:
            run_id = get_latest_run_id(
                history_df, HISTORY.run_column, "valid_from_epoch_ms"
            )
        if run_id is None:
            return None
        rollback_plan_df, next_history_id = run_concurrently(
            warehouse.spark,
            lambda: scratch.save(
                versions.plan_run_rollback(history_df, KEY, run_id)
            ).rows,
            lambda: next_id(txn, HISTORY),
        )
        reopened_ids_df = rollback_plan_df.selectExpr("reopened_id AS id").dropna()
        reopened_df = history_df.join(reopened_ids_df, "id").withColumn(
            "is_current", lit(True)
        )
        snapshot_patch = Patch(
            rollback_plan_df.select(KEY), versions.as_snapshot_rows(reopened_df)
        )
        removed_ids_df = select_run(history_df, HISTORY.run_column, run_id).select("id")
        run_concurrently(
            warehouse.spark,
            lambda: txn.patch(
                HISTORY, Patch(removed_ids_df.union(reopened_ids_df), reopened_df)
            ),
            lambda: txn.patch(SNAPSHOT, snapshot_patch),
            lambda: record_last_id(txn, HISTORY, next_history_id - 1),
        )
    log.info("undid the merge of run %s", run_id)
    return run_id


def rollback_ingestion(
    warehouse: Warehouse, table: Table = POSTS, skip: int = 0, run_id: str | None = None
) -> tuple[str | None, int]:
    """Delete the raw rows that a run wrote.

    Defaults to the latest run that wrote rows to the table, after skipping `skip` such runs. Pass
    `run_id` when rolling back a bad load, since it may not have added any rows to this table.

    Returns the run id and the number of deleted rows. This is a full rollback only for
    first-write-wins tables; in other tables, versions that the run overwrote are lost.
    """
    with warehouse.commit() as txn:
        raw_df = txn.read(table)
        if run_id is None:
            run_id = get_latest_run_id(
                raw_df, table.run_column, "ingested_at_epoch_ms", skip
            )
        deleted_count, _ = run_concurrently(
            warehouse.spark,
            select_run(raw_df, table.run_column, run_id).count,
            lambda: txn.patch(
                table, drop_run(warehouse.spark, table.run_column, run_id)
            ),
        )
    log.info(
        "rolled back run %s: deleted %d rows of %s", run_id, deleted_count, table.name
    )
    return run_id, deleted_count


def delete_rows(
    warehouse: Warehouse, table: Table, keys_df: DataFrame
) -> dict[str, int]:
    """Delete the primary keys in the single-column `keys_df`, committing only if none remain."""
    spark = warehouse.spark
    with ScratchSpace(spark) as scratch, warehouse.commit() as txn:
        saved_keys = scratch.save(
            delete_keys(keys_df.toDF(table.key)).drop, {"keys": "count(*)"}
        )

        def read_matching_rows() -> DataFrame:
            return txn.read_around(table, saved_keys.rows).join(
                saved_keys.rows, table.key, "left_semi"
            )

        deleted_count, _ = run_concurrently(
            spark,
            read_matching_rows().count,
            lambda: txn.patch(table, Patch(drop=saved_keys.rows)),
        )
        if not read_matching_rows().isEmpty():
            raise VerificationFailed(f"deleted keys remain in {table.name}")
    counts = {
        "deleted_rows": deleted_count,
        "keys_not_found": saved_keys.metrics["keys"] - deleted_count,
    }
    log.info("%s: %s", table.name, format_counts(counts))
    return counts


def repair_history(warehouse: Warehouse) -> dict[str, int]:
    """Remove consecutive duplicate versions and mark each post's latest version as current.

    Both changes are committed together, and only if every post then has exactly one current row.
    """
    metrics = {
        "removed_rows": "count_if(is_repeat)",
        "changed_flags": "count_if(NOT is_repeat)",
    }
    with ScratchSpace(warehouse.spark) as scratch, warehouse.commit() as txn:
        compare_columns = [*BUSINESS_COLUMNS, "row_hash"]
        repair_plan = scratch.save(
            versions.plan_history_repair(txn.read(HISTORY), KEY, compare_columns),
            metrics,
        )
        if any(repair_plan.metrics.values()):
            flag_updates_df = repair_plan.rows.filter("NOT is_repeat")
            affected_df = txn.read_around(HISTORY, flag_updates_df).join(
                flag_updates_df, "id", "left_semi"
            )
            repaired_df = affected_df.withColumn("is_current", ~col("is_current"))
            txn.patch(HISTORY, Patch(repair_plan.rows.select("id"), repaired_df))
        if violation := versions.current_version_violations(
            txn.read(HISTORY), KEY
        ).first():
            raise VerificationFailed(
                f"post {violation[KEY]} has {violation.current_versions} current rows"
            )
    log.info("repaired the history: %s", format_counts(repair_plan.metrics))
    return repair_plan.metrics


def rebuild_snapshot(warehouse: Warehouse) -> int:
    """Rebuild the snapshot from the history's current versions and return its row count."""
    with warehouse.commit() as txn:
        return txn.replace(SNAPSHOT, versions.rebuild_snapshot(txn.read(HISTORY), KEY))


def recluster(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Rewrite tables into evenly sized buckets, which also compacts small files."""
    with warehouse.commit() as txn:
        for table in tables:
            txn.replace(table, txn.read(table).hint("rebalance"), txn.size(table))
