"""Skew-safe joins against lookup tables with one row per join key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from rowkeeper.llm.batches import temp_column_name
from rowkeeper.runtime import WriteResult, new_work_path, write_table

COUNTED = {"rows": "count(*)"}
# Lookup rows are tens of bytes each, so this limits a broadcast to a few megabytes.
BROADCAST_ROWS = 100_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame, purpose: str) -> WriteResult:
    """Write a DataFrame to the shared work directory for later reads and record its row count."""
    return write_table(rows, new_work_path(rows.sparkSession, purpose), COUNTED)


def is_broadcastable(table: WriteResult) -> bool:
    """Return whether a narrow table is small enough to broadcast, based on its row count metric."""
    return table.metrics["rows"] <= BROADCAST_ROWS


def skew_safe_left_join(
    rows: DataFrame, table: WriteResult, key: str, spread_by: Column | str | None
) -> DataFrame:
    """Left-join `rows` to a narrow lookup table that has unique keys and a row count metric.

    A small table is broadcast. Otherwise `rows` is salted by `spread_by`, and each lookup row is
    replicated for every salt that occurs with its key: once for a rare key, and up to once per
    shuffle partition for a hot key. Pass None as `spread_by` to skip salting when `key` is unique
    in `rows`.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table.rows), key, "left")
    if spread_by is None:
        return rows.join(table.rows, key, "left")
    salt_col = temp_column_name()
    salted_df = rows.withColumn(
        salt_col, pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows)))
    )
    salted_lookup_df = salted_df.select(key, salt_col).distinct().join(table.rows, key)
    return salted_df.join(salted_lookup_df, [key, salt_col], "left").drop(salt_col)
