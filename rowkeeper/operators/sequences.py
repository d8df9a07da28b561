"""Id sequences. A sequence's state is its last value and whether that value was issued (called)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowkeeper.operators.stacked import filter_by_tables, with_empty_tables
from rowkeeper.schema import Table


def max_ids(stacked: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return each stacked table's maximum key as `max_id`, or 0 if the table is empty."""
    max_keys = (
        filter_by_tables(stacked, tables)
        .groupBy("table_name")
        .agg(expr("max(row_key) AS max_id"))
    )
    return with_empty_tables(max_keys, tables)


def compute_safe_states(
    sequences: DataFrame, source_max: DataFrame, target_max: DataFrame
) -> DataFrame:
    """Compute a state for each sequence so its next id cannot collide with a source or target id.

    A sequence that was never called stays uncalled if its table is empty in both source and target.
    """
    joined = (
        sequences.join(
            source_max.withColumnRenamed("max_id", "source_max"), "table_name", "left"
        )
        .join(
            target_max.withColumnRenamed("max_id", "target_max"), "table_name", "left"
        )
        .fillna({"source_max": 0, "target_max": 0, "sequence_called": False})
    )
    return joined.selectExpr(
        "table_name",
        "sequence_name",
        "source_max",
        "target_max",
        "greatest(sequence_last, source_max, target_max, 1) AS safe_value",
        "sequence_called OR source_max != 0 OR target_max != 0 AS is_called",
    ).selectExpr("*", "safe_value + if(is_called, 1, 0) AS next_id")


def to_sequence_rows(states: DataFrame) -> DataFrame:
    """Convert the output of `compute_safe_states` to the schema used to store sequences."""
    return states.selectExpr(
        "table_name",
        "sequence_name",
        "safe_value AS sequence_last",
        "is_called AS sequence_called",
    )
