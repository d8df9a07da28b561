"""Broadcast and salting helpers for skewed joins, where a few keys dominate the larger side."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rowkeeper.functions.literals import literal_rows
from rowkeeper.operators.ordering import MAX_SLICES, MIN_SLICE_ROWS
from rowkeeper.operators.sketches import hot_keys

MAX_BROADCAST_ROWS = 10_000
MIN_SKETCH_SLICES = 400
MIN_SALTS = 4


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Collect rows of ids and integers into a broadcast literal; return None above `max_rows`."""
    rows = [row.asDict() for row in df.take(max_rows + 1)]
    if len(rows) > max_rows:
        return None
    return broadcast(
        literal_rows(df.sparkSession, rows, df.schema.toNullable().toDDL())
    )


def find_hot_key_salts(df: DataFrame, join_key: str) -> dict[int, int]:
    """Map each integer key that would skew a task to a salt count based on its frequency.

    The sketch returns at most `2 * MAX_SLICES` keys, regardless of the number of rows or tasks.
    """
    num_slices = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_fraction = 1 / min(max(num_slices, MIN_SKETCH_SLICES), MAX_SLICES)
    hot_keys_df = (
        hot_keys(df, join_key, min_fraction)
        .filter(f"estimated_rows > {MIN_SLICE_ROWS}")
        .dropna()
    )
    return {
        row.key_value: max(
            MIN_SALTS, 4 * num_slices * row.estimated_rows // row.table_rows
        )
        for row in hot_keys_df.collect()
    }


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    hot: Mapping[int, int],
    fact_id: str,
) -> DataFrame:
    """Join facts to a dimension, salting hot keys. Supports inner, left, semi and anti joins.

    The dimension grows with the data, so it has no broadcast hint. Instead, each `hot` key's
    dimension row is replicated once per salt, and its facts are salted by a hash of `fact_id`.
    The choice of hot keys affects only how the work is distributed, never the result.
    """
    if not hot:
        return facts.join(dimension, join_key, how)
    hot_keys_sql = ", ".join(f"{value:d}L" for value in hot)
    salt_counts_sql = ", ".join(
        f"{value:d}L, {count:d}" for value, count in hot.items()
    )
    num_salts_sql = (
        f"if(`{join_key}` IN ({hot_keys_sql}), map({salt_counts_sql})[`{join_key}`], 1)"
    )
    salted = facts.selectExpr("*", f"pmod(hash(`{fact_id}`), {num_salts_sql}) AS _salt")
    replicated = dimension.selectExpr(
        "*", f"explode(sequence(0, {num_salts_sql} - 1)) AS _salt"
    )
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")
