"""Post-cutover validation of the target warehouse."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, now

from rowkeeper.errors import VerificationFailed
from rowkeeper.functions.literals import literal_rows
from rowkeeper.operators.audits import count_rows_per_table
from rowkeeper.operators.keyed import Patch
from rowkeeper.operators.runs import STARTED, drop_run, incomplete_runs, select_run
from rowkeeper.operators.sequences import compute_safe_states
from rowkeeper.operators.stacked import filter_by_tables, stack, table_names
from rowkeeper.plans.ids import record_last_id
from rowkeeper.runtime import run_concurrently, write_table
from rowkeeper.schema import TableReader
from rowkeeper.sources.warehouse import Warehouse
from rowkeeper.tables import PUBLISHED, RUN_LOG, SYNC_STATE

log = logging.getLogger(__name__)

TEST_RUN_ID = "post-cutover-target-smoke-test"


@dataclass(frozen=True)
class CutoverReport:
    """Cutover validation results. `checks` has one `check_name` and `observed` value per row."""

    checks: DataFrame
    incomplete_runs: DataFrame


def next_safe_log_id(
    source_log_df: DataFrame, target_log_df: DataFrame, sync_state_df: DataFrame
) -> int:
    """Return the next run log id not used by the source, the target or the source's sequence."""
    max_id_dfs = [
        df.selectExpr(f"'{RUN_LOG.name}' AS table_name", "max(id) AS max_id")
        for df in (source_log_df, target_log_df)
    ]
    has_rows = source_log_df.select("id").union(target_log_df.select("id")).exists()
    sequence_df = (
        table_names(source_log_df.sparkSession, [RUN_LOG])
        .join(sync_state_df, "table_name", "left")
        .withColumn("sequence_called", col("sequence_called") | has_rows)
    )
    return compute_safe_states(sequence_df, *max_id_dfs).first().next_id


def run_write_smoke_test(target: Warehouse, row_id: int) -> int:
    """Insert, read back and delete a run log test row. Return the number of test rows left."""
    row = {"id": row_id, "run_id": TEST_RUN_ID, "status": STARTED}
    test_df = literal_rows(target.spark, [row], RUN_LOG.ddl).withColumn(
        "started_at", now()
    )
    with target.commit() as txn:
        run_concurrently(
            target.spark,
            lambda: txn.patch(RUN_LOG, Patch(add=test_df)),
            lambda: record_last_id(txn, RUN_LOG, row_id),
        )
    stored_rows = target.read(RUN_LOG).filter(col("id") == row_id).take(2)
    if [stored.run_id for stored in stored_rows] != [TEST_RUN_ID]:
        raise VerificationFailed(
            f"the test row was not read back as the only row with id {row_id}"
        )

    with target.commit() as txn:
        txn.patch(RUN_LOG, drop_run(target.spark, "run_id", TEST_RUN_ID))
    return select_run(target.read(RUN_LOG), "run_id", TEST_RUN_ID).count()


def validate_cutover(
    source: TableReader,
    target: Warehouse,
    runs_path: str,
    export_df: DataFrame | None = None,
) -> CutoverReport:
    """Verify that the target's run log accepts a write with a safe id, then report row counts.

    Incomplete runs are written to `runs_path`, numbered newest first. If a stacked `export_df` is
    given, the other tables are counted from it, and `target` only needs the run log.
    """
    row_id = next_safe_log_id(
        source.read(RUN_LOG), target.read(RUN_LOG), source.read(SYNC_STATE)
    )
    remaining = run_write_smoke_test(target, row_id)
    if remaining:
        raise VerificationFailed(f"{remaining} test rows remain after their delete")

    version = target.current()
    other_tables = [table for table in PUBLISHED if table != RUN_LOG]
    runs = write_table(
        incomplete_runs(version.read(RUN_LOG)), runs_path, {"rows": "count(*)"}
    )
    log.info("%d incomplete runs are listed in %s", runs.metrics["rows"], runs_path)
    check_rows = [
        {"check_name": "test_row_id", "observed": row_id},
        {"check_name": "remaining_test_rows", "observed": remaining},
        {"check_name": "incomplete_runs", "observed": runs.metrics["rows"]},
    ]
    checks_df = literal_rows(
        target.spark, check_rows, "check_name string, observed bigint"
    )
    stacked_df = (
        stack(version, other_tables)
        if export_df is None
        else filter_by_tables(export_df, other_tables)
    )
    stacked_df = stacked_df.select("table_name").union(
        stack(version, [RUN_LOG]).select("table_name")
    )
    return CutoverReport(
        checks_df.union(count_rows_per_table(stacked_df, PUBLISHED)), runs.rows
    )
