"""Audit queries for table sizes, run history and data integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper import open_tables
from rowkeeper.operators import audits, manifest, runs, sequences
from rowkeeper.operators.keyed import union_all
from rowkeeper.operators.stacked import case_by_table, stack
from rowkeeper.sources.layouts import read_stored_schemas
from rowkeeper.tables import (
    BUSINESS_COLUMNS,
    COMMENTS,
    HISTORY,
    LOAD_TABLES,
    POSTS,
    PUBLISHED,
    RUN_LOG,
    SCHEMA_MANIFEST,
    SNAPSHOT,
    STAGE,
    TARGET_ROWS,
    USERS,
)


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot, history and staging row counts as a single row."""
    return audits.get_table_totals(
        *map(open_tables(spark, data_dir).read, (SNAPSHOT, HISTORY, STAGE))
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each published table, ordered by table name."""
    stacked_df = stack(open_tables(spark, data_dir), PUBLISHED)
    return audits.count_rows_per_table(stacked_df, PUBLISHED).orderBy("table_name")


def max_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published table's maximum primary key, which its sequence must exceed."""
    return sequences.max_ids(stack(open_tables(spark, data_dir), PUBLISHED), PUBLISHED)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count, column count, size in bytes and primary key.

    A table without a primary key cannot be replicated.
    """
    reader = open_tables(spark, data_dir)
    schemas = read_stored_schemas(reader, LOAD_TABLES)
    column_count = case_by_table(LOAD_TABLES, lambda table: str(len(schemas[table])))
    return (
        audits.get_table_sizes(reader, LOAD_TABLES)
        .selectExpr(
            "table_name", "row_count", f"{column_count} AS column_count", "size_bytes"
        )
        .join(manifest.primary_keys(reader.read(SCHEMA_MANIFEST)), "table_name", "left")
        .selectExpr("*", "primary_key IS NULL AS lacks_primary_key")
    )


def recent_runs(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most recent runs and their outcomes."""
    return runs.recent_runs(open_tables(spark, data_dir).read(RUN_LOG), count)


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that never reached a final status, newest first."""
    return runs.incomplete_runs(open_tables(spark, data_dir).read(RUN_LOG)).orderBy(
        "place"
    )


def run_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per run in each table, flagging runs that have rows but did not succeed."""
    reader = open_tables(spark, data_dir)
    tables_by_metric = {
        "post_rows": POSTS,
        "user_rows": USERS,
        "comment_rows": COMMENTS,
        "stage_rows": STAGE,
        "snapshot_rows": SNAPSHOT,
        "history_rows": HISTORY,
    }
    return audits.count_rows_per_run(reader, reader.read(RUN_LOG), tables_by_metric)


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key values that violate a primary, composite or partial unique constraint."""
    return audits.find_unique_violations(open_tables(spark, data_dir), LOAD_TABLES)


def row_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot and history rows whose hash is missing or differs from the recomputed one."""
    reader = open_tables(spark, data_dir)
    return union_all(
        audits.find_stale_hashes(reader.read(table), table, BUSINESS_COLUMNS)
        for table in (SNAPSHOT, HISTORY)
    )


def check_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NOT NULL and max length violations for each declared source and target column."""
    reader = open_tables(spark, data_dir)
    manifest_df = reader.read(SCHEMA_MANIFEST)
    sides = {
        "source": (stack(reader, LOAD_TABLES), LOAD_TABLES),
        "target": (reader.read(TARGET_ROWS), PUBLISHED),
    }
    return union_all(
        manifest.count_constraint_violations(df, tables, manifest_df, side)
        for side, (df, tables) in sides.items()
    )
