"""The command line. A job that refuses its input or fails a check exits with status 1."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from rowkeeper import Table, Warehouse, open_tables
from rowkeeper.errors import RowkeeperError
from rowkeeper.operators import drift
from rowkeeper.operators.runs import FAILED, Run
from rowkeeper.plans import load, maintenance, migration, publish, reconciliation, stage
from rowkeeper.queries.catalog import all_queries
from rowkeeper.runtime import new_work_path, write_table
from rowkeeper.session import build_session
from rowkeeper.sources.api import ApiClient, build_dataset_requests, fetch_payloads
from rowkeeper.sources.database import Database
from rowkeeper.sources.layouts import validate_file_schemas
from rowkeeper.sources.warehouse import StoredTables
from rowkeeper.streaming import (
    enrichment,
    lag,
    raw_ingest,
    replica,
    snapshot,
    user_history,
)
from rowkeeper.streaming.replay import read_landing
from rowkeeper.streaming.sink import run_available_now, run_on_interval
from rowkeeper.tables import (
    API_RESPONSES,
    CHANGE_FEED,
    DATASETS,
    LOAD_TABLES,
    PUBLISHED,
    STAGE,
    TARGET_ROWS,
)

log = logging.getLogger("rowkeeper")

# Secrets come from the environment, because other users can see a process's arguments.
TOKEN_ENV_VAR = "ROWKEEPER_API_TOKEN"
JDBC_URL_ENV_VAR = "ROWKEEPER_JDBC_URL"

# Each streaming job with the layout of the files it reads.
STREAMING_JOBS = {
    "replica": (partial(replica.replicate, tables=PUBLISHED), CHANGE_FEED),
    "lag": (partial(lag.monitor_lag, tables=PUBLISHED), CHANGE_FEED),
    "comment-counts": (enrichment.maintain_comment_counts, CHANGE_FEED),
    "enriched-posts": (enrichment.maintain_enriched_posts, CHANGE_FEED),
    "user-history": (user_history.maintain_user_history, CHANGE_FEED),
    "snapshot": (snapshot.maintain_snapshot, STAGE),
    "raw-tables": (raw_ingest.ingest_responses, API_RESPONSES),
}

DIFF_REPORTS = {
    "rows": drift.row_differences,
    "columns": drift.column_drift,
    "ranges": drift.drift_ranges,
    "sample": drift.sampled_drift,
}


def _epoch_micros(text: str) -> int:
    instant = datetime.fromisoformat(text)
    instant = instant if instant.tzinfo else instant.replace(tzinfo=UTC)
    return (instant - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def _published_table(name: str) -> Table:
    for table in PUBLISHED:
        if table.name == name:
            return table
    raise ArgumentTypeError(
        f"choose from {', '.join(table.name for table in PUBLISHED)}"
    )


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _run(args: Namespace) -> Run:
    new = Run()
    return Run(
        args.run_id or new.id, new.time_us if args.run_time is None else args.run_time
    )


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        write_table(rows, args.output)
    else:
        rows.show(args.rows, truncate=60)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of tables or a warehouse, which stays unchanged."""
    _write_or_show(all_queries()[args.name](spark, args.location), args)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Show or export a table of a warehouse."""
    _write_or_show(
        Warehouse(spark, args.warehouse).current().read_named(args.table), args
    )


def _attach(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from a folder of existing tables, without copying them."""
    stored = open_tables(spark, args.location)
    validate_file_schemas(stored, LOAD_TABLES)
    Warehouse(spark, args.warehouse).attach(stored, LOAD_TABLES)


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Request posts, users and comments from an API, and land the answers in LANDING/RUN_ID."""
    run = _run(args)
    client = ApiClient(
        token=os.environ.get(TOKEN_ENV_VAR), timeout_seconds=args.timeout
    )
    addresses = build_dataset_requests(
        spark, args.base_url, DATASETS, run.id, first_id=run.time_us
    )
    kept = ["response_id", "run_id", "dataset"]
    landed = fetch_payloads(addresses, f"{args.landing}/{run.id}", client, kept)
    landed.select("run_id", "dataset", "http_status", "outcome", "error").show(
        truncate=False
    )
    if not landed.filter("outcome != 'ok' OR error IS NOT NULL").isEmpty():
        raise RowkeeperError(f"some requests of fetch {run.id} failed")


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(f"{API_RESPONSES.ddl}, error string")
    return reader.parquet(path, recursiveFileLookup=True)


def _get_load_options(args: Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in ("quarantine", "on_violation", "on_revert")
    }


def _open_database(spark: SparkSession, variable: str, args: Namespace) -> Database:
    if variable not in os.environ:
        raise RowkeeperError(f"{variable} is not set")
    return Database(spark, os.environ[variable], connections=args.connections)


def _open_table_reader(
    spark: SparkSession, place: str, args: Namespace
) -> StoredTables | Database:
    """A folder or warehouse, or for 'jdbc:VARIABLE' the database whose URL that variable holds."""
    if not place.startswith("jdbc:"):
        return open_tables(spark, place)
    if not (variable := place.removeprefix("jdbc:")).isidentifier():
        raise RowkeeperError(
            "name a database as jdbc:VARIABLE, and put its URL in that variable"
        )
    return _open_database(spark, variable, args)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load landed responses as one run. Give the id of a run that stopped to finish it."""
    warehouse = Warehouse(spark, args.warehouse)
    responses = _read_responses(spark, args.responses)
    load.run_load(warehouse, responses, _run(args), **_get_load_options(args))


def _backlog(spark: SparkSession, args: Namespace) -> None:
    """Load every landed fetch, and every late page, that is not dealt with yet."""
    warehouse = Warehouse(spark, args.warehouse)
    responses = _read_responses(spark, args.responses)
    statuses = load.load_backlog(warehouse, responses, **_get_load_options(args))
    if refused := [run_id for run_id, status in statuses.items() if status == FAILED]:
        raise RowkeeperError(f"refused fetches: {', '.join(refused)}")


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Enrich the raw tables into a staged batch."""
    warehouse = Warehouse(spark, args.warehouse)
    run = _run(args)
    log.info("run %s: %s", run.id, stage.stage_run(warehouse, run, args.on_violation))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Enrich, stage and merge the raw tables as they are, as one logged run."""
    warehouse = Warehouse(spark, args.warehouse)
    load.run_refresh(warehouse, _run(args), args.on_violation, args.on_revert)


def _stage_in_database(spark: SparkSession, args: Namespace) -> None:
    """Enrich the raw tables of the database at $ROWKEEPER_JDBC_URL into its stage table."""
    database = _open_database(spark, JDBC_URL_ENV_VAR, args)
    run = _run(args)
    log.info("run %s staged %d rows", run.id, stage.stage_in_database(database, run))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Merge a staged batch, by default the newest, into snapshot and history."""
    warehouse = Warehouse(spark, args.warehouse)
    run_id = args.run_id or stage.get_latest_staged_run_id(warehouse)
    publish.publish_run(warehouse, run_id, args.on_revert)


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Merge the batches of the runs that stopped since the last success."""
    maintenance.recover_runs(Warehouse(spark, args.warehouse))


def _undo(spark: SparkSession, args: Namespace) -> None:
    """Take a merged run, by default the latest, out of history and snapshot."""
    maintenance.rollback_published_run(Warehouse(spark, args.warehouse), args.run_id)


def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Delete the raw posts that a run added."""
    maintenance.rollback_ingestion(Warehouse(spark, args.warehouse), run_id=args.run_id)


def _repair_history(spark: SparkSession, args: Namespace) -> None:
    """Remove repeated versions, and give each post exactly one current version."""
    maintenance.repair_history(Warehouse(spark, args.warehouse))


def _rebuild_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Restore the snapshot from the history."""
    maintenance.rebuild_snapshot(Warehouse(spark, args.warehouse))


def _recluster(spark: SparkSession, args: Namespace) -> None:
    """Rewrite tables into even buckets, merging the small files that many runs leave behind."""
    maintenance.recluster(Warehouse(spark, args.warehouse), args.tables)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Check, copy, catch up and verify tables in a new warehouse. Repeat it after a stop."""
    source = open_tables(spark, args.source)
    control = open_tables(spark, args.control) if args.control else source
    validate_file_schemas(source, args.tables)
    report = migration.migrate(
        source, Warehouse(spark, args.destination), args.tables, control
    )
    report.show(truncate=False)


def _read_source_and_target(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    source = _open_table_reader(spark, args.source, args)
    target = _open_table_reader(spark, args.target, args)
    theirs = reconciliation.checked_rows(
        target, args.tables, TARGET_ROWS if args.export else None
    )
    return reconciliation.checked_rows(source, args.tables), theirs


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare source and target by count and content, and fail if any table differs."""
    path = args.report or new_work_path(spark, "reconciliation")
    report = reconciliation.reconcile(
        *_read_source_and_target(spark, args), args.tables, path
    )
    report.show(truncate=False)
    reconciliation.require_pass(report)


def _diff(spark: SparkSession, args: Namespace) -> None:
    """Show where a target differs from its source."""
    _write_or_show(
        DIFF_REPORTS[args.by](*_read_source_and_target(spark, args), args.tables), args
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Make a warehouse equal to its source with the fewest changes, and keep those in CHANGES."""
    source = reconciliation.checked_rows(
        _open_table_reader(spark, args.source, args), args.tables
    )
    target = Warehouse(spark, args.warehouse)
    changes = reconciliation.repair(source, target, args.tables, args.changes)
    changes.groupBy("table_name", "op").count().show(truncate=False)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that appear in a folder."""
    job, layout = STREAMING_JOBS[args.job]
    stream = read_landing(spark, args.landing, layout, args.max_batch_bytes)
    writer = job(stream, Warehouse(spark, args.warehouse))
    if args.every:
        run_on_interval(writer, args.checkpoint, args.every)
    else:
        run_available_now(writer, args.checkpoint)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rowkeeper", description=__doc__)
    parser.add_argument(
        "--conf", action="append", type=_setting, default=[], metavar="NAME=VALUE"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.")

    shared = (ArgumentParser(add_help=False) for _ in range(8))
    run, revert, rules, quarantine, output, tables, export, jdbc = shared
    run.add_argument("--run-id", help="default: a new random id")
    run.add_argument(
        "--run-time", type=_epoch_micros, help="ISO time; UTC if it names no offset"
    )
    revert.add_argument("--on-revert", choices=("version", "error"), default="version")
    rules.add_argument(
        "--on-violation", choices=get_args(stage.OnViolation), default="report"
    )
    jdbc.add_argument(
        "--connections", type=int, default=8, help="per table of a database"
    )
    quarantine.add_argument(
        "--quarantine", action="store_true", help="set bad input aside"
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    tables.add_argument("--tables", nargs="+", type=_published_table, default=PUBLISHED)
    export.add_argument(
        "--export", action="store_true", help="the target is one stacked export"
    )

    def command(
        action: Callable, places: str, *options: ArgumentParser
    ) -> ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        text = action.__doc__
        added = commands.add_parser(name, help=text, description=text, parents=options)
        added.set_defaults(action=action)
        for place in places.split():
            added.add_argument(place)
        return added

    query = command(_query, "", output)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("location")
    command(_show, "warehouse table", output)
    command(_attach, "warehouse location")
    command(_fetch, "base_url landing", run).add_argument(
        "--timeout", type=float, default=30
    )
    command(_load, "warehouse responses", run, quarantine, rules, revert)
    command(_backlog, "warehouse responses", quarantine, rules, revert)
    command(_refresh, "warehouse", run, rules, revert)
    command(_stage, "warehouse", run, rules)
    command(_stage_in_database, "", run, jdbc)
    command(_publish, "warehouse", revert).add_argument("--run-id")
    command(_undo, "warehouse").add_argument("--run-id")
    command(_rollback, "warehouse").add_argument("--run-id", required=True)
    for action in (_recover, _repair_history, _rebuild_snapshot):
        command(action, "warehouse")
    command(_recluster, "warehouse", tables)
    migrate = command(_migrate, "source destination", tables)
    migrate.add_argument(
        "--control", help="where feed, manifest and sync state lie, if elsewhere"
    )
    reconcile = command(_reconcile, "source target", tables, export, jdbc)
    reconcile.add_argument(
        "--report", help="keep the report in this new Parquet folder"
    )
    diff = command(_diff, "source target", tables, export, jdbc, output)
    diff.add_argument("--by", choices=DIFF_REPORTS, default="rows")
    command(_repair, "source warehouse changes", tables, jdbc)
    stream = command(_follow, "warehouse landing checkpoint")
    stream.add_argument("--job", choices=STREAMING_JOBS, required=True)
    stream.add_argument(
        "--every", help="keep running, with a batch every '5 minutes' or so"
    )
    stream.add_argument("--max-batch-bytes", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(build_session(dict(args.conf)), args)
    except RowkeeperError as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0
