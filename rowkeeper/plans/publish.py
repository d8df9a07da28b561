"""The merge step: merge one staged batch into the snapshot and history in a single commit."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame

from rowkeeper.errors import ConstraintViolation, RevertConflict
from rowkeeper.operators import merge
from rowkeeper.plans.ids import next_id
from rowkeeper.plans.run_log import format_counts
from rowkeeper.plans.stage import read_staged_batch
from rowkeeper.runtime import ScratchSpace, run_concurrently
from rowkeeper.schema import Table
from rowkeeper.sources.warehouse import Transaction, Warehouse
from rowkeeper.tables import HISTORY, SNAPSHOT

log = logging.getLogger(__name__)

KEY = SNAPSHOT.key
MERGE_TABLES = (SNAPSHOT, HISTORY)

_CHANGE_CONDITIONS = {SNAPSHOT: merge.CHANGES_SNAPSHOT, HISTORY: merge.CHANGES_HISTORY}
_METRICS = {SNAPSHOT: merge.SNAPSHOT_METRICS, HISTORY: merge.HISTORY_METRICS}

# How to handle a post that reverts to an earlier state: record a new version, or fail the merge.
OnRevert = Literal["version", "error"]


@dataclass(frozen=True)
class MergePlan:
    """The actions of a merge, computed but not yet written."""

    draft: Transaction
    scratch: ScratchSpace
    batch: DataFrame
    actions: DataFrame
    counts: dict[str, int]
    has_copies: bool
    has_hot_keys: bool

    @classmethod
    def decide(
        cls,
        txn: Transaction,
        scratch: ScratchSpace,
        run_id: str | None,
        on_revert: OnRevert = "version",
        tables: Sequence[Table] = MERGE_TABLES,
        list_unchanged: bool = False,
    ) -> MergePlan:
        """Plan a merge by comparing a run's staged batch with the snapshot, the history or both.

        Raises `ConstraintViolation` if the batch has conflicting rows for the same post. `actions`
        may omit unchanged posts unless `list_unchanged` is set.
        """
        batch = read_staged_batch(txn, run_id)
        targets = {t: _read_open_partitions(txn, t) for t in tables}
        actions = merge.merge_actions(
            batch, KEY, targets.get(SNAPSHOT), targets.get(HISTORY)
        )
        metrics = {
            name: sql for table in tables for name, sql in _METRICS[table].items()
        }
        predicates = [
            "copies > 1",
            str(list_unchanged),
            *(_CHANGE_CONDITIONS[table] for table in tables),
        ]
        saved_actions = scratch.save(
            actions.filter(" OR ".join(predicates)), metrics | merge.MERGE_CHECKS
        )
        if saved_actions.metrics["has_copies"]:
            if conflict := merge.find_conflicting_duplicates(batch, KEY).first():
                raise ConstraintViolation(
                    f"post {conflict[KEY]} is staged with different rows"
                )
        if on_revert == "error" and HISTORY in tables:
            if reverted := merge.revert_conflicts(
                saved_actions.rows, txn.read(HISTORY), KEY
            ).first():
                raise RevertConflict(
                    f"post {reverted[KEY]} returns to an earlier version"
                )
        counts = {name: saved_actions.metrics[name] for name in metrics}
        check_flags = {name: saved_actions.metrics[name] for name in merge.MERGE_CHECKS}
        return cls(txn, scratch, batch, saved_actions.rows, counts, **check_flags)

    def write(self, after_snapshot: Callable[[], None] | None = None) -> None:
        """Write the snapshot while preparing the history rows, then write the history."""
        has_history_changes = self.counts.get("history_rows") or self.counts.get(
            "closed_rows"
        )
        history_tasks = (
            (self._closed_rows, self._new_ids) if has_history_changes else ()
        )
        _, *history_results = run_concurrently(
            self.draft.spark, self._write_snapshot, *history_tasks
        )
        if after_snapshot:
            after_snapshot()
        if has_history_changes:
            closed_df, ids = history_results
            patch = merge.history_patch(
                closed_df, self.batch, self.actions, KEY, ids, self.has_copies
            )
            self.draft.patch(HISTORY, patch, group="true")

    def _write_snapshot(self) -> None:
        if self.counts.get("snapshot_rows"):
            patch = merge.snapshot_patch(self.batch, self.actions, KEY, self.has_copies)
            self.draft.patch(SNAPSHOT, patch)

    def _closed_rows(self) -> DataFrame:
        history = _read_open_partitions(self.draft, HISTORY)
        if not self.counts["closed_rows"]:
            return history.limit(0)
        closed_df = merge.close_versions(history, self.actions, KEY, self.has_hot_keys)
        return self.scratch.save(closed_df).rows

    def _new_ids(self) -> Column:
        first_id = next_id(self.draft, HISTORY)
        return merge.version_ids(
            self.actions, KEY, first_id, self.counts["history_rows"]
        )


def _read_open_partitions(txn: Transaction, table: Table) -> DataFrame:
    """Read a table, pruning partitions that contain only closed versions."""
    return txn.read(
        table,
        [partition for partition in txn.folders(table) if partition.group != "false"],
    )


def publish_run(
    warehouse: Warehouse,
    run_id: str | None,
    on_revert: OnRevert = "version",
    tables: Sequence[Table] = MERGE_TABLES,
) -> dict[str, int]:
    """Merge a run's staged batch in one commit and return the affected row counts."""
    with ScratchSpace(warehouse.spark) as scratch, warehouse.commit() as txn:
        plan = MergePlan.decide(txn, scratch, run_id, on_revert, tables)
        plan.write()
    log.info("published run %s: %s", run_id, format_counts(plan.counts))
    return plan.counts
