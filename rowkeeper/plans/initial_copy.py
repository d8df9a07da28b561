"""The initial copy of tables to a destination."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowkeeper.errors import DestinationNotEmpty
from rowkeeper.operators.stacked import stack, table_names
from rowkeeper.runtime import run_concurrently
from rowkeeper.schema import Table, TableReader
from rowkeeper.sources.warehouse import StoredTables, Version, Warehouse

log = logging.getLogger(__name__)


def copied_rows(destination: Version, table: Table) -> int | None:
    """Return the row count of a table's initial copy, or None if the copy has not finished."""
    return destination.notes.get(f"copied_rows/{table.name}")


def copy_tables(
    source: TableReader,
    destination: Warehouse,
    tables: Sequence[Table],
    origin: str | None = None,
) -> None:
    """Copy tables to a destination where they are empty or do not exist yet.

    Each table is committed atomically, so a partial copy is never visible. If `origin` identifies
    the source, tables already copied from that origin are skipped.
    """
    version = destination.current()
    pending_tables = [
        t
        for t in tables
        if not origin or version.notes.get(f"origin/{t.name}") != origin
    ]
    conflicts = [
        t.name
        for t in pending_tables
        if version.has(t) and not version.read(t).isEmpty()
    ]
    if conflicts := conflicts + destination.foreign_paths():
        raise DestinationNotEmpty(
            f"the destination already holds {', '.join(conflicts)}"
        )

    def copy_table(table: Table) -> None:
        size = source.size(table) if isinstance(source, StoredTables) else None
        with destination.commit() as txn:
            row_count = txn.replace(table, source.read(table), size)
            txn.notes |= {
                f"origin/{table.name}": origin,
                f"copied_rows/{table.name}": row_count,
            }
        log.info("copied %d rows of %s", row_count, table.name)

    run_concurrently(
        destination.spark, *(partial(copy_table, table) for table in pending_tables)
    )


def copy_report(
    source: TableReader, destination: Version, tables: Sequence[Table]
) -> DataFrame:
    """Report each table's source row count, and its destination row count and key range."""
    source_counts_df = (
        stack(source, tables).groupBy("table_name").agg(expr("count(*) AS source_rows"))
    )
    destination_stats_df = (
        stack(destination, tables)
        .groupBy("table_name")
        .agg(
            *map(
                expr,
                (
                    "count(*) copied_rows",
                    "min(row_key) min_key",
                    "max(row_key) max_key",
                ),
            )
        )
    )
    return (
        table_names(destination.spark, tables)
        .join(source_counts_df, "table_name", "left")
        .join(destination_stats_df, "table_name", "left")
        .fillna(0, ["source_rows", "copied_rows"])
    )
