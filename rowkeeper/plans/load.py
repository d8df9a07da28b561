"""End-to-end load: responses to raw tables, stage, snapshot and history, tracked in the run log."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain, count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from rowkeeper.errors import RejectedFetch
from rowkeeper.operators.keyed import Patch
from rowkeeper.operators.records import summarize_errors, error_message_sql
from rowkeeper.operators.responses import fetch_times, filter_by_fetch
from rowkeeper.operators.runs import FAILED, STARTED, SUCCESS, Run, drop_run, select_run
from rowkeeper.plans import run_log
from rowkeeper.plans.extract import extract
from rowkeeper.plans.publish import MergePlan, OnRevert
from rowkeeper.plans.run_log import log_finish, record_counts, format_counts
from rowkeeper.plans.stage import OnViolation, purge_stage, stage_run
from rowkeeper.runtime import ScratchSpace, run_concurrently, write_result
from rowkeeper.schema import Dataset
from rowkeeper.sources.warehouse import Transaction, Version, Warehouse
from rowkeeper.tables import DATASETS, LOAD_TABLES, RUN_COUNTS, RUN_LOG, RUN_RESPONSES

log = logging.getLogger(__name__)

# Follow-up runs for a fetch's late-arriving pages are named FETCH-late, FETCH-late-2 and so on.
LATE_RUN_SUFFIX = "-late"
_FETCH_RUN_ID = rf"regexp_replace(run_id, r'{LATE_RUN_SUFFIX}(-\d+)?\z', '')"


@dataclass
class _LoggedRun:
    """Tracks a run from STARTED to SUCCESS or FAILED and accumulates its counts."""

    warehouse: Warehouse
    run: Run
    on_step: Callable[[str], None] | None = None
    counts: dict[str, int] = field(default_factory=dict)
    began_ns: int = field(default_factory=time.monotonic_ns)

    def reached(self, step: str) -> None:
        log.info("run %s: %s", self.run.id, step)
        if self.on_step:
            self.on_step(step)

    @contextmanager
    def started(self, responses_df: DataFrame | None = None) -> Iterator[None]:
        """Log the run's start and input responses, and mark it FAILED if the block raises."""
        with self.warehouse.commit() as txn:
            for table in LOAD_TABLES:
                txn.create(table)
            restart_id = run_log.get_restart_id(txn, self.run)
            steps = [lambda: run_log.log_start(txn, self.run, restart_id)]
            if responses_df is not None:
                steps.append(
                    lambda: self._take(txn, responses_df, restart_id is not None)
                )
            run_concurrently(txn.spark, *steps)
        try:
            self.reached("started")
            yield
        except Exception as error:
            self._log_failure(error)
            raise

    def stage_and_merge(self, on_violation: OnViolation, on_revert: OnRevert) -> None:
        """Stage the run, then commit the snapshot, history and SUCCESS status atomically."""
        spark, run_id = self.warehouse.spark, self.run.id
        self.counts |= stage_run(self.warehouse, self.run, on_violation)
        self.reached("staged")
        with ScratchSpace(spark) as scratch, self.warehouse.commit() as txn:
            merge = MergePlan.decide(txn, scratch, run_id, on_revert)
            self.counts |= merge.counts
            run_concurrently(
                spark,
                lambda: merge.write(
                    after_snapshot=lambda: self.reached("snapshot written")
                ),
                lambda: log_finish(
                    txn, run_id, SUCCESS, format_counts(self.counts), self._now_us()
                ),
                lambda: record_counts(txn, run_id, self.counts),
            )
        log.info("run %s succeeded: %s", run_id, format_counts(self.counts))

    def _now_us(self) -> int:
        return self.run.time_us + (time.monotonic_ns() - self.began_ns) // 1000

    def _take(
        self, txn: Transaction, responses_df: DataFrame, is_restart: bool
    ) -> None:
        txn.create(RUN_RESPONSES)
        claimed_df = responses_df.selectExpr(
            "response_id", "run_id AS fetch_id"
        ).distinct()
        previous_attempt_df = (
            drop_run(txn.spark, "run_id", self.run.id).drop if is_restart else None
        )
        txn.patch(
            RUN_RESPONSES,
            Patch(
                previous_attempt_df, claimed_df.withColumn("run_id", lit(self.run.id))
            ),
        )

    def _log_failure(self, error: Exception) -> None:
        run_id = self.run.id
        message = f"{type(error).__name__}: {str(error).strip()}"
        log.warning("run %s failed: %s", run_id, message)
        try:
            with self.warehouse.commit() as txn:
                steps = [
                    lambda: log_finish(txn, run_id, FAILED, message, self._now_us())
                ]
                if isinstance(error, RejectedFetch):
                    steps.append(
                        lambda: record_counts(txn, run_id, self.counts | error.counts)
                    )
                run_concurrently(txn.spark, *steps)
        except Exception:
            # Don't mask the original error that failed the run.
            log.exception("could not log the failure of run %s", run_id)


def run_load(
    warehouse: Warehouse,
    responses_df: DataFrame,
    run: Run,
    *,
    datasets: Sequence[Dataset] = DATASETS,
    quarantine: bool = False,
    on_violation: OnViolation = "report",
    on_revert: OnRevert = "version",
    on_step: Callable[[str], None] | None = None,
) -> dict[str, int]:
    """Load `responses_df` as one logged run and return its counts.

    The three raw tables are updated in one commit; the snapshot, history and SUCCESS status in
    another. If a step fails, the run is logged as FAILED and the error is re-raised. Every step is
    idempotent, so calling this again completes a failed or killed run. Reusing the id of any other
    logged run is rejected.

    `on_step` is called with 'started', 'extracted', 'staged' and 'snapshot written'.
    """
    job = _LoggedRun(warehouse, run, on_step)
    with job.started(responses_df):
        _, extract_counts = run_concurrently(
            warehouse.spark,
            lambda: job.counts.update(purged_rows=purge_stage(warehouse, run.id)),
            lambda: extract(
                warehouse, responses_df, run, datasets=datasets, quarantine=quarantine
            ),
        )
        job.counts |= extract_counts
        job.reached("extracted")
        job.stage_and_merge(on_violation, on_revert)
    return job.counts


def run_refresh(
    warehouse: Warehouse,
    run: Run,
    on_violation: OnViolation = "refuse",
    on_revert: OnRevert = "version",
) -> dict[str, int]:
    """Enrich, stage and merge the existing raw tables as one logged run and return its counts."""
    job = _LoggedRun(warehouse, run)
    with job.started():
        job.stage_and_merge(on_violation, on_revert)
    return job.counts


class _PendingFetch(NamedTuple):
    """A fetch with unprocessed responses, and the id of the run that will load them."""

    time_us: int
    fetch_id: str
    run_id: str


def _unprocessed_responses(version: Version, responses_df: DataFrame) -> DataFrame:
    """Return the responses that were neither loaded, nor rejected by a run of their own fetch."""
    landed_df = responses_df.select("response_id", "run_id", "fetched_at")
    succeeded_df = (
        version.read(RUN_LOG)
        .filter(f"status = '{SUCCESS}'")
        .selectExpr("run_id", "true ok")
    )
    finished_df = succeeded_df.union(
        version.read(RUN_COUNTS).selectExpr("run_id", "false")
    )
    processed_df = version.read_around(RUN_RESPONSES, landed_df).join(
        finished_df, "run_id"
    )
    processed_df = processed_df.filter(f"ok OR fetch_id IN (run_id, {_FETCH_RUN_ID})")
    processed_keys_df = processed_df.selectExpr("response_id", "fetch_id AS run_id")
    return landed_df.join(processed_keys_df, processed_keys_df.columns, "left_anti")


def _unrecorded_successes(version: Version) -> DataFrame:
    """Return successful runs from an attached log, assumed to cover data up to their finish time."""
    succeeded_df = version.read(RUN_LOG).filter(f"status = '{SUCCESS}'")
    unrecorded_df = succeeded_df.join(version.read(RUN_COUNTS), "run_id", "left_anti")
    return unrecorded_df.selectExpr(
        "run_id", "coalesce(finished_at, now()) AS loaded_until"
    )


def _list_pending_fetches(
    version: Version, unprocessed_df: DataFrame
) -> list[_PendingFetch]:
    """List pending fetches, oldest first, each with its first run id not used by a finished run."""
    finished_df = (
        version.read(RUN_LOG)
        .filter(f"status NOT IN ('{STARTED}', '{FAILED}')")
        .select("run_id")
    )
    finished_df = finished_df.union(version.read(RUN_COUNTS).select("run_id"))
    fetch_runs_df = finished_df.selectExpr(
        f"explode(array(run_id, {_FETCH_RUN_ID})) AS fetch", "run_id"
    )
    used_ids_df = fetch_runs_df.groupBy(col("fetch").alias("run_id")).agg(
        collect_set("run_id")
    )
    pending = []
    for fetch_id, time_us, used_ids in (
        fetch_times(unprocessed_df).join(used_ids_df, "run_id", "left").collect()
    ):
        candidate_ids = chain(
            [fetch_id, fetch_id + LATE_RUN_SUFFIX],
            (f"{fetch_id}{LATE_RUN_SUFFIX}-{n}" for n in count(2)),
        )
        available_id = next(
            run_id for run_id in candidate_ids if run_id not in (used_ids or ())
        )
        pending.append(_PendingFetch(time_us, fetch_id, available_id))
    return sorted(pending)


def load_backlog(
    warehouse: Warehouse, responses_df: DataFrame, **options: Any
) -> dict[str, str]:
    """Load each pending fetch as a separate run and return the status of each run.

    Pages that arrive after their fetch's run has ended are loaded exactly once by a follow-up run.
    A run rejected for invalid data stays FAILED and does not block later runs. Any other error
    aborts the backlog, and the next call resumes from that run.
    """
    warehouse.create_missing([RUN_LOG, RUN_COUNTS, RUN_RESPONSES])
    version, statuses = warehouse.current(), {}
    unprocessed_df = (
        _unprocessed_responses(version, responses_df)
        .join(_unrecorded_successes(version), "run_id", "left")
        .filter("loaded_until IS NULL OR fetched_at > loaded_until")
    )
    with ScratchSpace(warehouse.spark) as scratch:
        unprocessed_df = scratch.save(unprocessed_df).rows
        for time_us, fetch_id, run_id in _list_pending_fetches(version, unprocessed_df):
            fetch_df = select_run(unprocessed_df, "run_id", fetch_id)
            pages_df = filter_by_fetch(responses_df, Run(fetch_id, time_us)).join(
                fetch_df, "response_id", "semi"
            )
            try:
                run_load(warehouse, pages_df, Run(run_id, time_us), **options)
                statuses[run_id] = SUCCESS
            except RejectedFetch:
                statuses[run_id] = FAILED
    return statuses


def log_invalid_fetches(
    warehouse: Warehouse,
    responses_df: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Log each invalid fetch as FAILED with the reason, and return the `summarize_errors` result.

    No data is loaded, and runs already logged as SUCCESS are unchanged.
    """
    errors_df = write_result(summarize_errors(responses_df, datasets), "faults")
    message_expr = error_message_sql("concat_ws(': ', cause, fields)")
    with ScratchSpace(warehouse.spark) as scratch, warehouse.commit() as txn:
        succeeded_df = txn.read(RUN_LOG).filter(f"status = '{SUCCESS}'")
        failed_runs_df = (
            errors_df.filter("stops_run")
            .join(succeeded_df, "run_id", "left_anti")
            .join(fetch_times(responses_df), "run_id")
            .selectExpr(
                "run_id",
                "timestamp_micros(time_us) AS started_at",
                "timestamp_micros(time_us) AS finished_at",
                f"'{FAILED}' AS status",
                f"{message_expr} AS message",
            )
        )
        failed_runs_df = scratch.save(failed_runs_df).rows
        run_log.log_starts(txn, failed_runs_df)
        run_log.log_outcomes(txn, failed_runs_df)
    return errors_df
