"""Batch queries that apply, compact and monitor the change data capture (CDC) feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowkeeper import Field, Table, Warehouse, open_tables
from rowkeeper.operators import changes, monitoring
from rowkeeper.operators.stacked import stack, unstack
from rowkeeper.plans.replication import catch_up, record_position
from rowkeeper.runtime import new_work_path, write_result
from rowkeeper.schema import TableReader
from rowkeeper.tables import (
    CHANGE_FEED,
    COMMENTS,
    PUBLISHED,
    SNAPSHOT,
    SYNC_STATE,
    TARGET_ROWS,
)


def _read_changes(reader: TableReader) -> DataFrame:
    return changes.filter_changes_for_tables(reader.read(CHANGE_FEED), PUBLISHED)


def apply_change_feed(
    spark: SparkSession, data_dir: str, table: Table = SNAPSHOT
) -> DataFrame:
    """Apply all changes to a table (the snapshot by default) in log order and return the result."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse.working_copy(reader, [table])
    catch_up(warehouse, reader.read(CHANGE_FEED), [table])
    return warehouse.read(table)


def replica_at_position(
    spark: SparkSession, data_dir: str, table: Table = COMMENTS
) -> DataFrame:
    """Rebuild a table as of its replica's reported log position, to verify or reseed the replica.

    The table and the position are committed atomically. `last_seq` is the sequence number of the
    change that last wrote each row.
    """
    reader = open_tables(spark, data_dir)
    state = reader.read(SYNC_STATE).filter(col("table_name") == table.name).first()
    position = state.applied_seq if state else None
    applied_feed = reader.read(CHANGE_FEED).filter(col("seq") <= lit(position))
    table_changes = changes.filter_changes_for_tables(applied_feed, [table])
    rows = unstack(
        changes.apply_changes(stack(reader, [table]), table_changes), table, "last_seq"
    )

    table_with_seq = replace(table, fields=(*table.fields, Field("last_seq", "bigint")))
    replica = Warehouse(spark, new_work_path(spark, "replica"))
    with replica.commit() as txn:
        txn.replace(table_with_seq, rows)
        if position is not None:
            record_position(txn, table, position)
    return replica.read(table_with_seq)


def compact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted feed of net changes and return each change with its superseded count."""
    compacted = write_result(
        changes.compact_changes(_read_changes(open_tables(spark, data_dir))),
        "compacted-feed",
    )
    return compacted.select("seq", "table_name", "op", "row_key", "superseded")


def change_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that would conflict on a strict replica seeded from the stored tables."""
    reader = open_tables(spark, data_dir)
    return changes.find_conflicts(stack(reader, PUBLISHED), _read_changes(reader))


def replication_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replication progress, pending changes and the target row count for each table."""
    reader = open_tables(spark, data_dir)
    sync_state, feed, target = map(reader.read, (SYNC_STATE, CHANGE_FEED, TARGET_ROWS))
    return monitoring.replication_status(sync_state, feed, target, PUBLISHED)


def canary_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each canary row's insert and delete both arrived within three seconds."""
    return monitoring.canary_deliveries(open_tables(spark, data_dir).read(CHANGE_FEED))
