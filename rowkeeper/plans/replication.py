"""Replicate tables from a change data capture (CDC) feed, tolerating out-of-order changes.

Alongside the tables, a replica tracks the latest `seq` of every key ever changed, including deleted
keys, and the latest truncate of every table. A change is applied only if it is newer than both,
so a late or duplicate change cannot overwrite a newer row or restore a deleted one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from rowkeeper.functions.literals import quoted
from rowkeeper.operators.changes import filter_changes_for_tables, build_table_patch
from rowkeeper.operators.keyed import Patch, last_per_key, overwrite
from rowkeeper.operators.stacked import KEY, case_by_table, filter_by_tables
from rowkeeper.runtime import ScratchSpace, run_concurrently
from rowkeeper.schema import Field, Table
from rowkeeper.sources.warehouse import Transaction, Version, Warehouse

# Up to this many stale changes are filtered with a NOT IN list, which avoids a join per table.
MAX_LISTED_CHANGES = 1000

KEY_POSITIONS = Table(
    "key_positions",
    (Field("table_name"), Field("row_key", "bigint"), Field("seq", "bigint")),
    bucket_by="row_key",
)


def applied_seq(version: Version, table: Table) -> int | None:
    """Return the highest log position applied to a table, or None before its first change."""
    return version.notes.get(f"applied_seq/{table.name}")


def record_position(txn: Transaction, table: Table, seq: int) -> None:
    """Advance a table's `applied_seq` high-water mark. A late batch never lowers it."""
    previous_seq = applied_seq(txn, table)
    txn.notes[f"applied_seq/{table.name}"] = (
        seq if previous_seq is None else max(previous_seq, seq)
    )


def _position_metrics(tables: Sequence[Table]) -> dict[str, str]:
    metrics = {}
    for table in tables:
        table_filter = f"table_name = {quoted(table.name)}"
        metrics[f"last_seq/{table.name}"] = f"max(if({table_filter}, seq, NULL))"
        metrics[f"truncate_seq/{table.name}"] = (
            f"max(if({table_filter} AND op = 'T', seq, NULL))"
        )
    return metrics


@dataclass(frozen=True)
class Replica:
    """A replica of a feed's tables. A table name `prefix` lets replicas share a warehouse."""

    tables: Sequence[Table]
    prefix: str = ""

    def stored(self, table: Table) -> Table:
        """Return the warehouse table that stores the replica of `table`."""
        return replace(table, name=self.prefix + table.name)

    def after_truncate(self, version: Version, table: Table) -> str:
        """Return a SQL predicate matching changes after the table's last known truncate."""
        seq = version.notes.get(f"truncated_at/{self.stored(table).name}")
        return "true" if seq is None else f"seq > {seq:d}"

    def is_behind(self, version: Version, table: Table) -> str:
        """Return a SQL predicate matching late or duplicate changes, at or below `applied_seq`."""
        seq = applied_seq(version, self.stored(table))
        return "false" if seq is None else f"seq <= {seq:d}"

    def apply(self, txn: Transaction, scratch: ScratchSpace, feed: DataFrame) -> None:
        """Apply a batch of the change feed to the replica tables within a transaction."""
        run_concurrently(txn.spark, *self.receive(txn, scratch, feed).writes())

    def receive(
        self, txn: Transaction, scratch: ScratchSpace, feed: DataFrame
    ) -> EffectiveBatch:
        """Deduplicate a batch, drop stale changes and record the new table positions in `txn`."""
        changes = filter_changes_for_tables(feed, self.tables).drop(
            "committed_at", "received_at"
        )
        is_late = case_by_table(self.tables, partial(self.is_behind, txn))
        metrics = _position_metrics(self.tables) | {"behind": f"count_if({is_late})"}
        latest = scratch.save(last_per_key(changes, KEY, ["seq"]), metrics)
        affected_tables = [
            t for t in self.tables if latest.metrics[f"last_seq/{t.name}"] is not None
        ]
        truncated_tables = []
        for table in affected_tables:
            record_position(
                txn, self.stored(table), latest.metrics[f"last_seq/{table.name}"]
            )
            metadata_key = f"truncated_at/{self.stored(table).name}"
            seq = latest.metrics[f"truncate_seq/{table.name}"]
            if seq is not None and (
                metadata_key not in txn.notes or seq > txn.notes[metadata_key]
            ):
                txn.notes[metadata_key] = seq
                truncated_tables.append(table)

        is_after_truncate = case_by_table(
            self.tables, partial(self.after_truncate, txn)
        )
        effective_df = latest.rows.filter(f"op != 'T' AND {is_after_truncate}")
        positions_table = self.stored(KEY_POSITIONS)
        txn.create(positions_table)
        if latest.metrics["behind"]:
            # Only late changes can be stale. There are few, so the key positions are not shuffled.
            late_df = effective_df.filter(is_late)
            positions_df = txn.read_around(positions_table, late_df).withColumnRenamed(
                "seq", "known_seq"
            )
            stale_df = (
                positions_df.join(late_df, KEY).filter("seq <= known_seq").select("seq")
            )
            stale_seqs = [
                str(seq)
                for (seq,) in stale_df.orderBy("seq").take(MAX_LISTED_CHANGES + 1)
            ]
            if len(stale_seqs) > MAX_LISTED_CHANGES:
                effective_df = effective_df.join(
                    scratch.save(stale_df).rows, "seq", "left_anti"
                )
            elif stale_seqs:
                effective_df = effective_df.filter(
                    f"seq NOT IN ({', '.join(stale_seqs)})"
                )
        return EffectiveBatch(
            self, txn, effective_df, affected_tables, truncated_tables
        )


@dataclass(frozen=True)
class EffectiveBatch:
    """The changes to apply from one batch, after dropping stale and duplicate changes."""

    replica: Replica
    draft: Transaction
    fresh: DataFrame
    touched: list[Table]
    truncated: list[Table]

    def before(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read a replica table as it was before this batch, pruned to buckets of `keys` if set."""
        base = self.draft.base
        target_table = self.replica.stored(table)
        return (
            base.read(target_table)
            if keys is None
            else base.read_around(target_table, keys)
        )

    def patch(self, table: Table) -> Patch:
        """Return the batch's inserts, updates and deletes for one table."""
        return build_table_patch(self.fresh, table)

    def writes(self) -> list[Callable[[], object]]:
        """Return the independent write tasks that update the tables and the key positions."""
        if not self.touched:
            return []
        return [
            self._write_positions,
            *(partial(self._write_table, t) for t in self.touched),
        ]

    def _write_positions(self) -> None:
        self.draft.patch(self.replica.stored(KEY_POSITIONS), overwrite(self.fresh, KEY))

    def _write_table(self, table: Table) -> None:
        txn = self.draft
        target_table = self.replica.stored(table)
        patch = self.patch(table)
        if table not in self.truncated:
            txn.patch(target_table, patch)
        elif not txn.base.has(self.replica.stored(KEY_POSITIONS)):
            txn.replace(target_table, patch.add)
        else:
            # A late-arriving truncate must retain rows written by changes with a higher `seq`.
            retained_keys = (
                filter_by_tables(self.before(KEY_POSITIONS), [table])
                .filter(self.replica.after_truncate(txn, table))
                .selectExpr(f"row_key AS `{table.key}`")
            )
            retained_df = self.before(table).join(retained_keys, table.key, "left_semi")
            txn.replace(target_table, patch.apply(retained_df))


def catch_up(warehouse: Warehouse, feed: DataFrame, tables: Sequence[Table]) -> None:
    """Apply a batch of changes to the tables and record their log positions in a single commit."""
    with ScratchSpace(warehouse.spark) as scratch, warehouse.commit() as txn:
        Replica(tables).apply(txn, scratch, feed)
