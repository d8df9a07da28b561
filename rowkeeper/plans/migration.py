"""End-to-end migration: check schemas, copy, catch up, verify, and synchronize id sequences."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowkeeper.functions.literals import literal_rows
from rowkeeper.operators.changes import apply_changes, filter_changes_for_tables
from rowkeeper.operators.fingerprints import (
    union_side_fingerprints,
    compare_fingerprints,
    row_digests,
    table_fingerprints,
)
from rowkeeper.operators.manifest import schema_drift
from rowkeeper.operators.stacked import KEY, filter_by_tables, stack, table_names
from rowkeeper.plans.ids import sync_sequences
from rowkeeper.plans.initial_copy import copied_rows, copy_tables
from rowkeeper.plans.reconciliation import require_pass
from rowkeeper.plans.replication import KEY_POSITIONS, catch_up
from rowkeeper.runtime import ScratchSpace, run_concurrently
from rowkeeper.schema import Table, TableReader
from rowkeeper.sources.warehouse import StoredTables, Version, Warehouse
from rowkeeper.tables import (
    CHANGE_FEED,
    HISTORY,
    PUBLISHED,
    RUN_LOG,
    SCHEMA_MANIFEST,
    SYNC_STATE,
)

log = logging.getLogger(__name__)

# Tables whose ids are allocated by jobs rather than by the API.
AUTO_INCREMENT_TABLES = (RUN_LOG, HISTORY)

_REPORT_METRICS = ("changes_applied", "final_rows", "rows_from_feed", "max_key")


def compatible_tables(manifest_df: DataFrame, tables: Sequence[Table]) -> list[Table]:
    """Return the tables whose source and target schemas are compatible for replication."""
    compatible_df = schema_drift(filter_by_tables(manifest_df, tables)).filter(
        "table_compatible"
    )
    names = {
        row.table_name
        for row in compatible_df.select("table_name").distinct().collect()
    }
    return [table for table in tables if table.name in names]


def migrate(
    source: StoredTables,
    destination: Warehouse,
    tables: Sequence[Table] = PUBLISHED,
    control: TableReader | None = None,
) -> DataFrame:
    """Migrate tables to a destination and return one row of metrics per table.

    `control` (the source by default) provides the change feed, schema manifest and sync state.
    Tables with incompatible schemas are skipped. Raises `VerificationFailed` if the destination
    does not match the source with its changes applied. Call again to resume after an interruption:
    copied tables are not copied twice, and the other steps are idempotent.
    """
    control = control or source
    migrated_tables = compatible_tables(control.read(SCHEMA_MANIFEST), tables)
    for table in tables:
        if table not in migrated_tables:
            log.warning("%s is not migrated: its schemas are incompatible", table.name)
    feed_df = control.read(CHANGE_FEED)

    def copy_and_catch_up() -> None:
        copy_tables(source, destination, migrated_tables, origin=source.root)
        catch_up(destination, feed_df, migrated_tables)

    if migrated_tables:
        with ScratchSpace(destination.spark) as scratch:
            expected_df, _ = run_concurrently(
                destination.spark,
                lambda: scratch.save(
                    expected_fingerprints(source, feed_df, migrated_tables)
                ).rows,
                copy_and_catch_up,
            )
            run_concurrently(
                destination.spark,
                lambda: verify(expected_df, destination.current(), migrated_tables),
                lambda: _advance_sequences(
                    source, control, destination, migrated_tables
                ),
            )
    return _build_report(destination.current(), feed_df, tables, migrated_tables)


def expected_fingerprints(
    source: TableReader, feed_df: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Fingerprint the source after applying the feed to its row digests, independent of any copy."""
    changes_df = row_digests(
        filter_changes_for_tables(feed_df, tables), tables, "seq", "op"
    )
    updated_df = apply_changes(row_digests(stack(source, tables), tables), changes_df)
    return table_fingerprints(updated_df, tables)


def verify(
    expected_df: DataFrame, destination: Version, tables: Sequence[Table]
) -> None:
    """Raise `VerificationFailed` unless the destination matches the `expected_fingerprints`."""
    actual_df = table_fingerprints(
        row_digests(stack(destination, tables), tables), tables
    )
    require_pass(compare_fingerprints(union_side_fingerprints(expected_df, actual_df)))
    log.info("verified %s", ", ".join(table.name for table in tables))


def _advance_sequences(
    source: TableReader,
    control: TableReader,
    destination: Warehouse,
    migrated_tables: Sequence[Table],
) -> None:
    sequence_tables = [
        table for table in migrated_tables if table in AUTO_INCREMENT_TABLES
    ]
    if not sequence_tables:
        return
    sequences_df = table_names(destination.spark, sequence_tables).join(
        control.read(SYNC_STATE), "table_name", "left"
    )
    # An id counts as used even if a later change deleted its row.
    used_ids_df = stack(source, sequence_tables).select(*KEY)
    used_ids_df = used_ids_df.union(
        filter_changes_for_tables(control.read(CHANGE_FEED), sequence_tables).select(
            *KEY
        )
    )
    sync_sequences(
        destination,
        sequences_df,
        used_ids_df,
        stack(destination.current(), sequence_tables),
        sequence_tables,
    )


def _build_report(
    destination: Version,
    feed_df: DataFrame,
    tables: Sequence[Table],
    migrated_tables: Sequence[Table],
) -> DataFrame:
    rows = [
        {
            "table_name": t.name,
            "compatible": t in migrated_tables,
            "copied_rows": copied_rows(destination, t),
        }
        for t in tables
    ]
    ddl = "table_name string, compatible boolean, copied_rows bigint"
    report_df = literal_rows(destination.spark, rows, ddl)
    if not migrated_tables:
        return report_df.selectExpr(
            "*", *(f"CAST(NULL AS bigint) AS {name}" for name in _REPORT_METRICS)
        )

    changes_df = filter_changes_for_tables(feed_df, migrated_tables)
    change_counts_df = changes_df.groupBy("table_name").agg(
        expr("count(DISTINCT seq) AS changes_applied")
    )
    destination_stats_df = (
        stack(destination, migrated_tables)
        .join(destination.read(KEY_POSITIONS), KEY, "left")
        .groupBy("table_name")
        .agg(
            expr("count(*) AS final_rows"),
            expr("count(seq) AS rows_from_feed"),
            expr("max(row_key) AS max_key"),
        )
    )
    metric_exprs = (
        f"if(compatible, coalesce({name}, 0), NULL) AS {name}"
        for name in _REPORT_METRICS
    )
    return (
        report_df.join(change_counts_df, "table_name", "left")
        .join(destination_stats_df, "table_name", "left")
        .selectExpr(*report_df.columns, *metric_exprs)
    )
