"""End-to-end loads, plus scenarios that exercise crash recovery and idempotent reruns."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    sort_array,
)

from rowkeeper import Warehouse, open_tables
from rowkeeper.errors import ConstraintViolation, RejectedFetch, VerificationFailed
from rowkeeper.functions.literals import literal_rows, quoted
from rowkeeper.functions.times import MICROS_PER_HOUR
from rowkeeper.operators.keyed import union_all
from rowkeeper.operators.responses import list_fetches, filter_by_fetch, with_fetch_time
from rowkeeper.operators.runs import Run, collect_sorted_runs, select_run
from rowkeeper.operators.stacked import with_empty_tables
from rowkeeper.plans import load
from rowkeeper.plans.extract import extract
from rowkeeper.plans.stage import build_enriched_batch, read_staged_batch
from rowkeeper.runtime import run_concurrently, write_result
from rowkeeper.sources.warehouse import Version
from rowkeeper.tables import (
    API_RESPONSES,
    HISTORY,
    LOAD_TABLES,
    RAW_TABLES,
    REJECTED_POSTS,
    RUN_COUNTS,
    RUN_LOG,
    RUN_RESPONSES,
    SNAPSHOT,
)

CHECKED_RUN = Run("checked-write", 1_750_000_000_000_000)


def _open_working_copy(
    spark: SparkSession, data_dir: str, tables=LOAD_TABLES
) -> tuple[Warehouse, DataFrame]:
    reader = open_tables(spark, data_dir)
    return Warehouse.working_copy(reader, tables), reader.read(API_RESPONSES)


def _load_earliest_fetch(warehouse: Warehouse, responses: DataFrame) -> None:
    for fetch in list_fetches(responses)[:1]:
        with suppress(RejectedFetch):
            load.run_load(warehouse, filter_by_fetch(responses, fetch), fetch)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the earliest fetch. Return the snapshot even if the fetch is rejected."""
    warehouse, responses = _open_working_copy(spark, data_dir)
    _load_earliest_fetch(warehouse, responses)
    return warehouse.read(SNAPSHOT)


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create empty tables, load the earliest fetch into them and return the history table."""
    warehouse, responses = _open_working_copy(spark, data_dir, tables=())
    warehouse.create_missing(LOAD_TABLES)
    _load_earliest_fetch(warehouse, responses)
    return warehouse.read(HISTORY)


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each fetch as a separate run and return the history, including intermediate versions."""
    warehouse, responses = _open_working_copy(spark, data_dir)
    load.load_backlog(warehouse, responses)
    return warehouse.read(HISTORY)


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each fetch as a separate run and return those runs' log entries with row counts."""
    warehouse, responses = _open_working_copy(spark, data_dir)
    load.load_backlog(warehouse, responses)
    count_columns = ("staged_rows", "snapshot_rows", "history_rows")
    return (
        warehouse.read(RUN_LOG)
        .join(warehouse.read(RUN_COUNTS), "run_id")
        .select(
            "run_id", "status", "started_at", "finished_at", *count_columns, "message"
        )
    )


def load_late_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load responses in arrival order, with follow-up runs for late pages. Return per-run counts.

    Each fetch arrives in up to two batches: responses from its first hour, then any later ones.
    """
    warehouse, responses = _open_working_copy(spark, data_dir)
    is_late = f"unix_micros(fetched_at) > time_us + {MICROS_PER_HOUR}"
    batches = (
        with_fetch_time(responses)
        .groupBy("run_id", expr(is_late))
        .agg(expr("unix_micros(max(fetched_at)) AS time_us"))
    )
    cutoff_by_run = {}
    for batch in collect_sorted_runs(batches):
        cutoff_by_run[batch.id] = {"run_id": batch.id, "until_us": batch.time_us}
        cutoffs = literal_rows(
            spark, list(cutoff_by_run.values()), "run_id string, until_us bigint"
        )
        landed = responses.join(cutoffs, "run_id").filter(
            "unix_micros(fetched_at) <= until_us"
        )
        load.load_backlog(warehouse, landed.drop("until_us"))
    if extra_run_ids := load.load_backlog(warehouse, responses):
        raise VerificationFailed(
            f"responses were left for the runs {', '.join(extra_run_ids)}"
        )

    version = warehouse.current()
    tables_by_metric = {
        "response_count": [RUN_RESPONSES],
        "raw_rows": RAW_TABLES,
        "history_rows": [HISTORY],
    }
    metric_rows = union_all(
        version.read(table).selectExpr(
            f"{table.run_column} AS run_id", f"'{metric}' AS figure"
        )
        for metric, tables in tables_by_metric.items()
        for table in tables
    )
    counts = (
        metric_rows.groupBy("run_id")
        .pivot("figure", list(tables_by_metric))
        .count()
        .fillna(0)
    )
    return (
        version.read(RUN_LOG)
        .join(version.read(RUN_COUNTS).select("run_id", "purged_rows"), "run_id")
        .join(counts, "run_id")
        .select(
            "run_id",
            "status",
            "response_count",
            "purged_rows",
            "raw_rows",
            "history_rows",
        )
    )


def enforce_write_constraints(
    spark: SparkSession, data_dir: str, run: Run = CHECKED_RUN
) -> DataFrame:
    """Stage and merge under each strict staging constraint policy. Return each post's outcome."""
    reader = open_tables(spark, data_dir)
    posts = build_enriched_batch(reader, run).select("post_id")

    def run_with_policy(policy: str) -> DataFrame:
        warehouse = Warehouse.working_copy(reader, LOAD_TABLES)
        with suppress(ConstraintViolation):
            load.run_refresh(warehouse, run, policy)
        version = warehouse.current()
        status = select_run(version.read(RUN_LOG), "run_id", run.id).select("status")
        length_violations = (
            version.read(REJECTED_POSTS)
            .filter("rule = 'max_length'")
            .groupBy("post_id")
            .agg(sort_array(collect_set("column_name")).alias("overlong"))
        )
        return (
            posts.join(length_violations, "post_id", "left")
            .join(
                read_staged_batch(version, run.id).select("post_id", "load_run_id"),
                "post_id",
                "left",
            )
            .join(version.read(SNAPSHOT), "post_id", "left")
            .select(
                lit(policy).alias("policy"),
                "post_id",
                status.scalar().alias("status"),
                array_join("overlong", ",").alias("overlong_columns"),
                col("load_run_id").isNotNull().alias("staged"),
                col("row_hash").alias("snapshot_hash"),
            )
        )

    return union_all(
        run_concurrently(
            spark,
            partial(run_with_policy, "refuse"),
            partial(run_with_policy, "set_aside"),
        )
    )


def load_with_quarantine(
    spark: SparkSession, data_dir: str, run_id: str = "catch-up"
) -> DataFrame:
    """Load all fetches in a single run, quarantining invalid input, and return the snapshot."""
    warehouse, responses = _open_working_copy(spark, data_dir)
    latest_us = responses.selectExpr("unix_micros(max(fetched_at))").first()[0]
    if latest_us is not None:
        load.run_load(warehouse, responses, Run(run_id, latest_us), quarantine=True)
    return warehouse.read(SNAPSHOT)


def extract_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the extract step for each fetch in order. Return received and written row counts."""
    warehouse, responses = _open_working_copy(spark, data_dir, RAW_TABLES)
    report_rows = []
    for fetch in list_fetches(responses):
        try:
            counts = extract(warehouse, filter_by_fetch(responses, fetch), fetch)
        except RejectedFetch as exc:
            counts = exc.counts
        report_rows.append({"run_id": fetch.id, **counts})
    report = literal_rows(spark, report_rows, RUN_COUNTS.ddl).selectExpr(
        "run_id",
        "unsound_responses + invalid_records = 0 AS loaded",
        *RUN_COUNTS.columns[1 : RUN_COUNTS.columns.index("staged_rows")],
    )
    return write_result(report, "extract-report")


class _SimulatedCrash(BaseException):
    """Simulates a process crash by aborting a load without triggering its error handlers."""


def _crash_between_merges(step: str) -> None:
    if step == "snapshot written":
        raise _SimulatedCrash


def _read_post_states(version: Version, phase: str) -> DataFrame:
    hashes = version.read(SNAPSHOT).selectExpr("post_id", "row_hash AS snapshot_hash")
    counts = (
        version.read(HISTORY)
        .groupBy("post_id")
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(is_current) AS current_versions"),
        )
    )
    return (
        hashes.join(counts, "post_id", "full")
        .fillna(0)
        .selectExpr(f"'{phase}' AS moment", "*")
    )


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the earliest fetch's load between its two merges, then restart from persisted state.

    Return each post's state as seen by a separate reader in the 'stopped' and 'restarted' phases.
    """
    warehouse, responses = _open_working_copy(spark, data_dir)
    fetches = list_fetches(responses)[:1]
    post_states = []
    for phase, options in (
        ("stopped", {"on_step": _crash_between_merges}),
        ("restarted", {}),
    ):
        for fetch in fetches:
            with suppress(RejectedFetch, _SimulatedCrash):
                reopened = Warehouse(spark, warehouse.root)
                load.run_load(
                    reopened, filter_by_fetch(responses, fetch), fetch, **options
                )
        post_states.append(
            _read_post_states(Warehouse(spark, warehouse.root).current(), phase)
        )
    return union_all(post_states)


def load_rerun_unchanged(
    spark: SparkSession, data_dir: str, rerun_id: str = "rerun"
) -> DataFrame:
    """Load the earliest fetch, rerun it an hour later and count each table's rows by run id."""
    warehouse, responses = _open_working_copy(spark, data_dir)
    first_run_id = None
    for fetch in list_fetches(responses)[:1]:
        first_run_id = fetch.id
        for run in (fetch, Run(rerun_id, fetch.time_us + MICROS_PER_HOUR)):
            with suppress(RejectedFetch):
                load.run_load(warehouse, filter_by_fetch(responses, fetch), run)

    version = warehouse.current()
    lineage_tables = [table for table in LOAD_TABLES if table.run_column]
    lineage_dfs = []
    for table in lineage_tables:
        rows = version.read(table)
        rows = rows if table.key else rows.select(*table.unique[0].columns).distinct()
        lineage_exprs = (
            f"{quoted(table.name)} AS table_name",
            f"{table.run_column} AS run",
        )
        lineage_dfs.append(rows.selectExpr(*lineage_exprs))
    counts = (
        union_all(lineage_dfs)
        .groupBy("table_name")
        .agg(
            count("*").alias("total_rows"),
            count_if(col("run") == lit(first_run_id)).alias("first_run_rows"),
            count_if(col("run") == rerun_id).alias("rerun_rows"),
        )
    )
    return with_empty_tables(counts, lineage_tables)
