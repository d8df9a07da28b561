"""Reconcile a target against its source and repair any drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from rowkeeper.errors import VerificationFailed
from rowkeeper.operators.changes import build_table_patch
from rowkeeper.operators.drift import find_drifted_keys, build_repair_changes
from rowkeeper.operators.fingerprints import (
    compare_fingerprints,
    row_digests,
    side_fingerprints,
)
from rowkeeper.operators.stacked import stack
from rowkeeper.runtime import ScratchSpace, run_concurrently, write_table
from rowkeeper.schema import Table
from rowkeeper.sources.database import Database
from rowkeeper.sources.layouts import validate_file_schemas
from rowkeeper.sources.warehouse import StoredTables, Warehouse


def checked_rows(
    side: StoredTables | Database, tables: Sequence[Table], export: Table | None = None
) -> DataFrame:
    """Validate one side's schemas and return its stacked tables, or its pre-stacked `export`.

    Raises `VerificationFailed` on extra or missing columns. Only declared columns are compared,
    so a side with a mismatched schema could otherwise pass.
    """
    validate_file_schemas(side, [export] if export else tables)
    return side.read(export) if export else stack(side, tables)


def reconcile(
    source: DataFrame,
    target: DataFrame,
    tables: Sequence[Table],
    report_path: str | None = None,
) -> DataFrame:
    """Compare `checked_rows` by count and fingerprint. Write the report to `report_path` if set."""
    digests = row_digests(source, tables), row_digests(target, tables)
    report = compare_fingerprints(side_fingerprints(*digests, tables))
    return write_table(report, report_path).rows if report_path else report


def require_pass(report: DataFrame) -> None:
    """Raise `VerificationFailed` unless every table in a `reconcile` report passed."""
    failed = report.filter("count_status != 'PASS' OR hash_status != 'PASS'").collect()
    if failed:
        raise VerificationFailed(
            f"tables differ: {', '.join(row.table_name for row in failed)}"
        )


def repair(
    source: DataFrame, target: Warehouse, tables: Sequence[Table], changes_path: str
) -> DataFrame:
    """Sync a warehouse's tables to a source's `checked_rows` with a minimal set of changes.

    The changes are written to `changes_path` and returned. They are committed only after the
    repaired tables pass reconciliation against the source.
    """
    spark = target.spark
    with ScratchSpace(spark) as scratch, target.commit() as txn:
        drifted_keys = scratch.save(
            find_drifted_keys(source, checked_rows(txn, tables), tables),
            {table.name: f"count_if(table_name = '{table.name}')" for table in tables},
        )
        changes = write_table(
            build_repair_changes(source, drifted_keys.rows), changes_path
        ).rows
        drifted_tables = [table for table in tables if drifted_keys.metrics[table.name]]
        run_concurrently(
            spark,
            *(
                partial(txn.patch, t, build_table_patch(changes, t))
                for t in drifted_tables
            ),
        )
        require_pass(reconcile(source, stack(txn, tables), tables))
    return changes
