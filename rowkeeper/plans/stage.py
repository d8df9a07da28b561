"""The transform step: enrich the raw tables into a staged batch, and purge completed batches."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame

from rowkeeper.errors import ConstraintViolation
from rowkeeper.operators.audits import build_violation_predicates, with_violations
from rowkeeper.operators.enrich import comment_counts, enrich_posts, add_lineage_columns
from rowkeeper.operators.keyed import Patch
from rowkeeper.operators.runs import (
    Run,
    completed_runs,
    drop_run,
    get_latest_run_id,
    select_run,
)
from rowkeeper.plans.hot_keys import get_cached_hot_keys
from rowkeeper.runtime import ScratchSpace
from rowkeeper.schema import Table, TableReader
from rowkeeper.sources.database import Database
from rowkeeper.sources.warehouse import Transaction, Version, Warehouse
from rowkeeper.tables import COMMENTS, POSTS, REJECTED_POSTS, RUN_LOG, STAGE, USERS

log = logging.getLogger(__name__)

# How to handle rows that violate a staging constraint: stage them as is and report them, reject
# the whole batch, or quarantine them and stage only valid rows. Values are never truncated.
OnViolation = Literal["report", "refuse", "set_aside"]

_LENGTH_VIOLATIONS = {
    column: f"int({predicate})"
    for (column, rule), predicate in build_violation_predicates(STAGE).items()
    if rule == "max_length"
}


def build_enriched_batch(
    reader: TableReader, run: Run, hot_keys: Mapping[int, int] | None = None
) -> DataFrame:
    """Build a run's enriched staging rows from the raw tables."""
    counts = comment_counts(reader.read(COMMENTS))
    enriched_df = enrich_posts(reader.read(POSTS), reader.read(USERS), counts, hot_keys)
    return add_lineage_columns(enriched_df, "load", run.id, run.epoch_ms)


def read_staged_batch(reader: TableReader, run_id: str | None) -> DataFrame:
    """Read a run's staged rows, including duplicates. The result is empty if `run_id` is None."""
    if isinstance(reader, Version):
        stage_df = reader.read(
            STAGE, [p for p in reader.folders(STAGE) if p.group in (run_id, None)]
        )
    else:
        stage_df = reader.read(STAGE)
    return select_run(stage_df, STAGE.run_column, run_id)


def get_latest_staged_run_id(reader: TableReader) -> str | None:
    """Return the id of the most recently staged run, or None if the staging table is empty."""
    return get_latest_run_id(reader.read(STAGE), STAGE.run_column, "load_at_epoch_ms")


def stage_run(
    warehouse: Warehouse, run: Run, on_violation: OnViolation = "report"
) -> dict[str, int]:
    """Stage a run's batch, replacing any earlier batch of the same run, and return its counts.

    With "refuse" or "set_aside", invalid rows go to `REJECTED_POSTS` along with their violations.
    """
    with ScratchSpace(warehouse.spark) as scratch, warehouse.commit() as txn:
        batch = build_enriched_batch(
            txn, run, get_cached_hot_keys(txn, POSTS, "user_id")
        )
        counts = {}
        if on_violation != "report":
            batch, counts = _apply_violation_policy(
                warehouse, scratch, run, batch, on_violation
            )
        metrics = _replace_run(txn, STAGE, run, batch, _LENGTH_VIOLATIONS)
    counts["staged_rows"] = metrics.pop("added")
    return counts | {"overlong_values": _report_length_violations(run, metrics)}


def _apply_violation_policy(
    warehouse: Warehouse,
    scratch: ScratchSpace,
    run: Run,
    batch: DataFrame,
    policy: OnViolation,
) -> tuple[DataFrame, dict[str, int]]:
    metrics = {
        "rejected_rows": "count_if(size(violations) > 0)",
        "first": "min(if(size(violations) > 0, struct(post_id, violations[0]), NULL))",
    }
    validated = scratch.save(with_violations(batch, STAGE), metrics)
    # Commit separately so the rejected rows persist even if the whole batch is rejected.
    with warehouse.commit() as txn:
        txn.create(REJECTED_POSTS)
        rejected_df = validated.rows.selectExpr("*", "inline(violations)")
        _replace_run(txn, REJECTED_POSTS, run, rejected_df, {})
    rejected_count = validated.metrics["rejected_rows"]
    if rejected_count and policy == "refuse":
        post_id, (column, rule) = validated.metrics["first"]
        raise ConstraintViolation(
            f"{rejected_count} faulty rows; {column} of post {post_id} breaks {rule}"
        )
    return validated.rows.filter("size(violations) = 0"), {
        "rejected_rows": rejected_count
    }


def _replace_run(
    txn: Transaction, table: Table, run: Run, df: DataFrame, metrics: Mapping[str, str]
) -> dict[str, int]:
    delete_patch = drop_run(txn.spark, table.group_by, run.id)
    return txn.patch_and_measure(
        table, Patch(delete_patch.drop, df), metrics, group=run.id
    )


def _report_length_violations(run: Run, counts: Mapping[str, int]) -> int:
    for column, count in counts.items():
        if count:
            log.warning("run %s staged %d overlong values of %s", run.id, count, column)
    return sum(counts.values())


def purge_stage(warehouse: Warehouse, current_run_id: str | None) -> int:
    """Delete the batches of successful runs except the current one. Return the deleted row count.

    All other batches are retained because they may still be needed.
    """
    with warehouse.commit() as txn:
        purged_count = txn.drop_groups(
            STAGE, completed_runs(txn.read(RUN_LOG), current_run_id)
        )
    log.info("purged %d staged rows", purged_count)
    return purged_count


def stage_in_database(database: Database, run: Run) -> int:
    """Stage a run's batch in a relational database and return the inserted row count.

    Posts that the run has already staged are skipped, so a retry completes a partial load.
    """
    staged_df = select_run(database.read(STAGE, "post_id"), STAGE.run_column, run.id)
    batch = build_enriched_batch(database, run)
    metrics = {
        column: f"coalesce(sum({is_too_long}), 0)"
        for column, is_too_long in _LENGTH_VIOLATIONS.items()
    }
    with ScratchSpace(database.spark) as scratch:
        saved_batch = scratch.save(batch, metrics)
        _report_length_violations(run, saved_batch.metrics)
        return database.append_missing(
            STAGE, saved_batch.rows, staged_df, [STAGE.run_column, "post_id"]
        )
