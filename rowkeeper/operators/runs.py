"""Maintain and query the run log, and select or delete rows by run id."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, length, lit

from rowkeeper.functions.literals import literal_rows
from rowkeeper.operators.keyed import Patch, last_per_key, overwrite
from rowkeeper.operators.ordering import row_numbers

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
OUTCOME = ("finished_at", "status", "message")
MAX_RUN_ID_LENGTH = 64


@dataclass(frozen=True)
class Run:
    """A job execution and its time in epoch microseconds. Defaults to a new run starting now."""

    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    time_us: int = field(default_factory=lambda: time.time_ns() // 1000)

    @property
    def epoch_ms(self) -> int:
        return self.time_us // 1000


def find_unlogged_runs(log: DataFrame, start_events: DataFrame) -> DataFrame:
    """Return each run in `start_events` that is not in the log, with its earliest `started_at`.

    Run ids that are null or too long for the log are skipped rather than truncated.
    """
    valid_events = start_events.filter(length("run_id") <= MAX_RUN_ID_LENGTH)
    earliest_starts = valid_events.groupBy("run_id").agg(
        F.min("started_at").alias("started_at")
    )
    return earliest_starts.join(log, "run_id", "left_anti")


def start_runs(
    new_runs: DataFrame, first_id: int, run_count: int | None = None
) -> Patch:
    """Build a patch logging the runs from `find_unlogged_runs` as STARTED, in start order."""
    runs = new_runs.selectExpr("*", "unix_micros(started_at) AS time_us")
    numbered = runs.withColumn(
        "id", row_numbers(runs, ["time_us", "run_id"], first_id, run_count)
    )
    null_exprs = (
        "CAST(NULL AS timestamp) AS finished_at",
        "CAST(NULL AS string) AS message",
    )
    return Patch(add=numbered.selectExpr("*", f"'{STARTED}' AS status", *null_exprs))


def finish_runs(
    log: DataFrame, outcomes: DataFrame, order_by: Sequence[str] = OUTCOME
) -> Patch:
    """Update each run's `OUTCOME` columns from its latest outcome. Unknown runs are ignored."""
    latest_outcomes = last_per_key(outcomes, ["run_id"], order_by).select(
        "run_id", *OUTCOME
    )
    return overwrite(log.drop(*OUTCOME).join(latest_outcomes, "run_id"), ["id"])


def recent_runs(log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest runs by start time, ranked from 1 in `place`. Run ids break ties."""
    latest_runs = log.orderBy(desc("started_at"), "run_id").limit(limit)
    ranked = "sort_array(collect_list(struct(-unix_micros(started_at), run_id, status, message)))"
    return latest_runs.selectExpr(f"posexplode({ranked}) AS (pos, run)").selectExpr(
        "pos + 1 AS place", "run.run_id", "run.status", "run.message"
    )


def incomplete_runs(log: DataFrame) -> DataFrame:
    """Return runs whose status is not exactly SUCCESS or FAILED, ranked newest first in `place`.

    A corrupted copy of the log may have null start times or run ids. Null start times rank last,
    and null run ids sort as empty strings.
    """
    unfinished = log.filter(f"status NOT IN ('{SUCCESS}', '{FAILED}')").selectExpr(
        "*",
        f"coalesce(-unix_micros(started_at), {2**63 - 1}) AS _age",
        "coalesce(run_id, '') AS _run",
    )
    rank = row_numbers(unfinished, ["_age", "_run", "id"]).cast("int").alias("place")
    return unfinished.select(
        rank, "run_id", "status", "started_at", "finished_at", "message"
    )


def last_success_epoch_ms(log: DataFrame) -> int | None:
    """Return the latest successful run's finish time in epoch ms, or None if there is none."""
    return (
        log.filter(f"status = '{SUCCESS}'")
        .selectExpr("unix_millis(max(finished_at))")
        .first()[0]
    )


def find_pending_runs(log: DataFrame, staged_run_ids: DataFrame) -> DataFrame:
    """Find STARTED or FAILED runs that have staged rows and started after every successful run."""
    last_success = (
        log.filter(f"status = '{SUCCESS}'").selectExpr("max(started_at)").scalar()
    )
    return (
        log.filter(f"status IN ('{STARTED}', '{FAILED}')")
        .filter(coalesce(col("started_at") > last_success, lit(True)))
        .join(staged_run_ids.toDF("run_id").distinct(), "run_id", "left_semi")
        .groupBy("run_id")
        .agg(expr("unix_micros(min(started_at)) AS time_us"))
    )


def collect_sorted_runs(runs_df: DataFrame) -> list[Run]:
    """Collect a (`run_id`, `time_us`) DataFrame into a list of runs, oldest first."""
    runs = [Run(row.run_id, row.time_us) for row in runs_df.collect()]
    return sorted(runs, key=lambda run: (run.time_us, run.id))


def get_latest_run_id(
    df: DataFrame, run_column: str, time_column: str, offset: int = 0
) -> str | None:
    """Return the latest row's run id, or the one `offset` runs earlier; None if there is none.

    Run ids are random, so they are used only to break ties.
    """
    run_times = df.select(run_column, time_column)
    if offset:
        run_times = run_times.groupBy(run_column).agg(
            F.max(time_column).alias(time_column)
        )
    latest_runs = run_times.orderBy(desc(time_column), desc(run_column)).take(
        offset + 1
    )
    return latest_runs[offset][run_column] if len(latest_runs) > offset else None


def select_run(df: DataFrame, run_column: str, run_id: str | None) -> DataFrame:
    """Filter rows to one run. Predicate pushdown lets the scan skip files from other runs."""
    return df.filter(col(run_column) == lit(run_id))


def drop_run(spark: SparkSession, run_column: str, run_id: str | None) -> Patch:
    """Build a patch that deletes one run's rows."""
    delete_keys = literal_rows(spark, [{run_column: run_id}], f"`{run_column}` string")
    return Patch(drop=broadcast(delete_keys))


def completed_runs(log: DataFrame, current_run_id: str | None) -> DataFrame:
    """Return all successful run ids except the current one. Their staged rows can be deleted."""
    other_runs = log.filter(~col("run_id").eqNullSafe(current_run_id))
    return other_runs.filter(f"status = '{SUCCESS}'").select("run_id")
