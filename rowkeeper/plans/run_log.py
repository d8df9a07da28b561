"""Record run starts and outcomes in a warehouse's run log, individually or in bulk."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_micros

from rowkeeper.errors import RunAlreadyFinished
from rowkeeper.functions.literals import literal_rows
from rowkeeper.operators.keyed import Patch, overwrite
from rowkeeper.operators.runs import (
    FAILED,
    OUTCOME,
    STARTED,
    Run,
    finish_runs,
    select_run,
    start_runs,
    find_unlogged_runs,
)
from rowkeeper.plans.ids import next_id
from rowkeeper.runtime import ScratchSpace, run_concurrently
from rowkeeper.schema import Table
from rowkeeper.sources.warehouse import Transaction, Version
from rowkeeper.tables import RUN_COUNTS, RUN_LOG

log = logging.getLogger(__name__)


def get_restart_id(version: Version, run: Run) -> int | None:
    """Return the log id of an interrupted or failed run, or None for a new run.

    Raises `RunAlreadyFinished` if the run is logged with any status but STARTED or FAILED.
    """
    entries = (
        select_run(version.read(RUN_LOG), "run_id", run.id)
        .select("id", "status")
        .collect()
    )
    for _, status in entries:
        if status not in (STARTED, FAILED):
            raise RunAlreadyFinished(
                f"run {run.id} is logged as {status}; use another id"
            )
    return entries[0].id if entries else None


def log_start(draft: Transaction, run: Run, restart_id: int | None) -> None:
    """Log a run as STARTED under a new id, or under its existing id from `get_restart_id`."""
    is_new = restart_id is None
    row = {"id": next_id(draft, RUN_LOG) if is_new else restart_id, "run_id": run.id}
    started_df = literal_rows(
        draft.spark, [row | {"status": STARTED}], RUN_LOG.ddl
    ).withColumn("started_at", timestamp_micros(lit(run.time_us)))
    draft.patch(
        RUN_LOG, Patch(add=started_df) if is_new else overwrite(started_df, ["id"])
    )


def log_finish(
    draft: Transaction, run_id: str, status: str, message: str, time_us: int
) -> None:
    """Update a logged run with its outcome, leaving other log entries unchanged."""
    outcome = timestamp_micros(lit(time_us)), lit(status), lit(message)
    finished_df = select_run(draft.read(RUN_LOG), "run_id", run_id).withColumns(
        dict(zip(OUTCOME, outcome))
    )
    draft.patch(RUN_LOG, overwrite(finished_df, ["id"]))


def log_starts(
    draft: Transaction, starts: DataFrame, table: Table = RUN_LOG
) -> dict[str, int]:
    """Insert one entry per run in `starts` (`run_id`, `started_at`), skipping logged runs."""
    with ScratchSpace(draft.spark) as scratch:
        new_runs, total_starts, first_id = run_concurrently(
            draft.spark,
            lambda: scratch.save(
                find_unlogged_runs(draft.read(table), starts), {"runs": "count(*)"}
            ),
            starts.count,
            lambda: next_id(draft, table),
        )
        if added_count := new_runs.metrics["runs"]:
            draft.patch(table, start_runs(new_runs.rows, first_id, added_count))
    counts = {"runs_added": added_count, "starts_skipped": total_starts - added_count}
    log.info("%s: %s", table.name, format_counts(counts))
    return counts


def log_outcomes(
    draft: Transaction,
    outcomes: DataFrame,
    order_by: Sequence[str] = OUTCOME,
    table: Table = RUN_LOG,
) -> dict[str, int]:
    """Update each logged run with its latest outcome by `order_by` and count unmatched outcomes."""
    run_log_df = draft.read(table)
    counts_per_run = (
        outcomes.select("run_id", *order_by).distinct().groupBy("run_id").count()
    )
    unmatched_count_df = counts_per_run.join(
        run_log_df, "run_id", "left_anti"
    ).selectExpr("coalesce(sum(count), 0)")
    with ScratchSpace(draft.spark) as scratch:
        finished_df, (unmatched_count,) = run_concurrently(
            draft.spark,
            lambda: scratch.save(finish_runs(run_log_df, outcomes, order_by).add).rows,
            unmatched_count_df.first,
        )
        updated_count = draft.patch(table, overwrite(finished_df, ["id"]))
    counts = {
        "runs_updated": updated_count,
        "outcomes_of_unknown_runs": unmatched_count,
    }
    log.info("%s: %s", table.name, format_counts(counts))
    return counts


def record_counts(draft: Transaction, run_id: str, counts: Mapping[str, int]) -> None:
    """Store a run's counts as columns so they can be queried without parsing its log message."""
    draft.create(RUN_COUNTS)
    counts_df = literal_rows(
        draft.spark, [{"run_id": run_id, **counts}], RUN_COUNTS.ddl
    )
    draft.patch(RUN_COUNTS, overwrite(counts_df, ["run_id"]))


def format_counts(counts: Mapping[str, int]) -> str:
    """Format counts as `name=count` pairs for a log message."""
    return ", ".join(f"{name}={count}" for name, count in counts.items())
