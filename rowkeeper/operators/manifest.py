"""Validation against a schema manifest, which lists the declared source and target columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rowkeeper.functions.literals import quoted
from rowkeeper.operators.stacked import unpivot_columns, column_names
from rowkeeper.schema import Field, Table

# A mismatch in any of these column attributes blocks replication.
BLOCKING_ATTRIBUTES = (
    "ordinal_position",
    "data_type",
    "max_length",
    "is_nullable",
    "key_type",
)
# These only affect database-generated values or naming, so mismatches are allowed.
NON_BLOCKING_ATTRIBUTES = ("column_default", "is_identity", "constraint_name")

_NOT_TEXT = -1


def _any_differs_sql(attributes: Sequence[str]) -> str:
    return " OR ".join(
        f"source.{name} IS DISTINCT FROM target.{name}" for name in attributes
    )


def schema_drift(manifest: DataFrame) -> DataFrame:
    """Classify schema drift per column of either side, and flag if its table can be replicated."""
    attributes = sorted(BLOCKING_ATTRIBUTES + NON_BLOCKING_ATTRIBUTES)
    side_aggs = [
        expr(
            f"max(if(side = '{side}', struct({', '.join(attributes)}), NULL)) AS {side}"
        )
        for side in ("source", "target")
    ]
    status_sql = f"""CASE
        WHEN target IS NULL THEN 'source_only'
        WHEN source IS NULL THEN 'target_only'
        WHEN {_any_differs_sql(BLOCKING_ATTRIBUTES)} THEN 'incompatible'
        WHEN {_any_differs_sql(NON_BLOCKING_ATTRIBUTES)} THEN 'approved'
        ELSE 'same' END"""
    diffs_sql = ", ".join(
        f"if({_any_differs_sql([name])}, '{name}', NULL)" for name in attributes
    )
    return (
        manifest.filter("side IN ('source', 'target')")
        .groupBy("table_name", "column_name")
        .agg(*side_aggs)
        .selectExpr(
            "table_name",
            "column_name",
            f"{status_sql} AS verdict",
            f"if(source IS NULL OR target IS NULL, NULL, concat_ws(',', {diffs_sql})) differences",
        )
        .selectExpr(
            "*",
            "bool_and(verdict IN ('same', 'approved')) OVER (PARTITION BY table_name)"
            " AS table_compatible",
        )
    )


def primary_keys(manifest: DataFrame, side: str = "source") -> DataFrame:
    """The `primary_key` columns of each table that declares some, separated by commas."""
    key_columns_sql = (
        "sort_array(collect_list(struct(ordinal_position, column_name))).column_name"
    )
    return (
        manifest.filter(f"side = {quoted(side)} AND key_type = 'p'")
        .groupBy("table_name")
        .agg(expr(f"array_join({key_columns_sql}, ',') AS primary_key"))
    )


def _length_sql(column: str, field: Field) -> str:
    if field.type == "string":
        return f"length(`{column}`)"
    return f"if(`{column}` IS NULL, NULL, {_NOT_TEXT})"


def count_constraint_violations(
    stacked: DataFrame, tables: Sequence[Table], manifest: DataFrame, side: str
) -> DataFrame:
    """Count NOT NULL and maximum length violations for each column declared by `side`.

    Rows are pre-aggregated to a count per column and length before joining with the manifest.
    """
    lengths = (
        unpivot_columns(stacked, tables, _length_sql)
        .groupBy("table_name", "column_no", "cell")
        .count()
    )
    text_length_sql = f"nullif(cell, {_NOT_TEXT})"
    return (
        manifest.filter(col("side") == side)
        .join(column_names(stacked.sparkSession, tables), ["table_name", "column_name"])
        .join(lengths, ["table_name", "column_no"], "left")
        .fillna(0, "count")
        .groupBy("side", "table_name", "column_name")
        .agg(
            expr("sum(count) AS checked_rows"),
            expr(
                "sum(if(cell IS NULL AND NOT is_nullable, count, 0)) AS null_violations"
            ),
            expr(
                f"sum(if({text_length_sql} > max_length, count, 0)) AS length_violations"
            ),
            expr(f"max({text_length_sql}) AS longest"),
        )
    )
