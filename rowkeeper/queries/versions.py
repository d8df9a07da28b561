"""Queries over the SCD Type 2 history of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper import open_tables
from rowkeeper.operators import history
from rowkeeper.tables import BUSINESS_COLUMNS, HISTORY, SNAPSHOT

KEY, *VALUE_COLUMNS = BUSINESS_COLUMNS

MARCH_2025_EPOCH_MS = 1_740_787_200_000


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read(HISTORY)


def history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version with its version number and derived valid-to time."""
    return history.with_validity_intervals(_read_history(spark, data_dir), KEY)


def history_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns changed by each new version, with old value, new value and run id."""
    return history.column_changes(_read_history(spark, data_dir), KEY, VALUE_COLUMNS)


def snapshot_as_of(
    spark: SparkSession, data_dir: str, epoch_ms: int = MARCH_2025_EPOCH_MS
) -> DataFrame:
    """Return a point-in-time snapshot of all posts as of `epoch_ms`."""
    return history.as_of(_read_history(spark, data_dir), KEY, epoch_ms)


def current_version_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that do not have exactly one current version."""
    return history.current_version_violations(_read_history(spark, data_dir), KEY)


def snapshot_history_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that differ between the snapshot and the current history versions."""
    snapshot_df = open_tables(spark, data_dir).read(SNAPSHOT)
    return history.find_snapshot_mismatches(
        snapshot_df, _read_history(spark, data_dir), KEY, VALUE_COLUMNS
    )
