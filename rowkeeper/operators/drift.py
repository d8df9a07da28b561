"""Drift detection between a source and a target. Both inputs use the stacked layout.

Rows are hashed to 64-bit digests before the shuffle, so no text columns cross the network. The
comparison is exact: null differs from an empty string, and timestamps are compared to the
microsecond. A hash collision hides a given difference with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rowkeeper.functions.hashing import NULL_DIGEST, cell_digests
from rowkeeper.functions.literals import quoted_list
from rowkeeper.functions.times import floor_to_multiple
from rowkeeper.operators.fingerprints import row_digests
from rowkeeper.operators.stacked import (
    KEY,
    case_by_table,
    column_names,
    filter_by_tables,
    with_empty_tables,
)
from rowkeeper.schema import Table

RANGE_WIDTHS = (2**32, 2**24, 2**16, 2**8)

_DIFFERENCE = """CASE
    WHEN in_source <=> in_target THEN NULL
    WHEN in_target IS NULL THEN 'missing'
    WHEN in_source IS NULL THEN 'extra'
    ELSE 'different' END"""


def _union_side_digests(
    source: DataFrame, target: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Union the row digests of both sides, storing each in `in_source` or `in_target`."""
    source_digests = row_digests(source, tables).withColumnRenamed(
        "digest", "in_source"
    )
    target_digests = row_digests(target, tables).withColumnRenamed(
        "digest", "in_target"
    )
    return source_digests.unionByName(target_digests, allowMissingColumns=True)


def _pair_by_key(digests: DataFrame, *extra_aggs: str) -> DataFrame:
    digest_aggs = ("max(in_source) AS in_source", "max(in_target) AS in_target")
    paired = digests.groupBy("table_name", "row_key").agg(
        *map(expr, digest_aggs + extra_aggs)
    )
    return paired.selectExpr("*", f"{_DIFFERENCE} AS difference")


def find_drifted_keys(
    source: DataFrame, target: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Return the keys whose `difference` in the target is 'missing', 'extra' or 'different'."""
    paired = _pair_by_key(_union_side_digests(source, target, tables))
    return paired.filter("difference IS NOT NULL").select(
        "table_name", "row_key", "difference"
    )


def _compare_columns_by_key(
    source: DataFrame, target: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Return every key of either side with its `difference` and mismatched columns (`damage`)."""
    digests_sql = case_by_table(tables, lambda table: cell_digests(table.data_columns))
    names_sql = case_by_table(
        tables, lambda table: f"array({quoted_list(table.data_columns)})"
    )
    source_cells = filter_by_tables(source, tables).selectExpr(
        *KEY, f"{digests_sql} AS in_source"
    )
    target_cells = filter_by_tables(target, tables).selectExpr(
        *KEY, f"{digests_sql} AS in_target"
    )
    diffs_sql = f"""filter(
        transform({names_sql}, (name, n) -> struct(
            name AS column_name, in_source[n] AS source_cell, in_target[n] AS target_cell)),
        cell -> cell.source_cell != cell.target_cell)"""
    return source_cells.join(target_cells, KEY, "full").selectExpr(
        *KEY,
        f"{_DIFFERENCE} AS difference",
        f"if(in_source != in_target, {diffs_sql}, NULL) damage",
    )


def row_differences(
    source: DataFrame, target: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Return the drifted keys, with sorted `changed_columns` for keys present on both sides."""
    return (
        _compare_columns_by_key(source, target, tables)
        .filter("difference IS NOT NULL")
        .selectExpr(
            "table_name",
            "row_key",
            "difference",
            "array_join(sort_array(damage.column_name), ',') AS changed_columns",
        )
    )


def column_drift(
    source: DataFrame, target: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Count mismatches on shared keys for each non-key column, and how many involve a null."""
    # Each shared key explodes to exactly one row at position 0 or null, so `compared` counts keys.
    counts = (
        _compare_columns_by_key(source, target, tables)
        .filter("difference IS NULL OR difference = 'different'")
        .selectExpr("table_name", "posexplode_outer(damage) AS (n, cell)")
        .groupBy("table_name", expr("cell.column_name AS damaged_column"))
        .agg(
            expr("count_if(coalesce(n, 0) = 0) AS compared"),
            expr("count(*) AS differing_rows"),
            expr(f"count_if(cell.target_cell = {NULL_DIGEST}) AS null_in_target"),
            expr(f"count_if(cell.source_cell = {NULL_DIGEST}) AS null_in_source"),
        )
    )
    column_aggs = [
        expr(f"sum(if(damaged_column = column_name, {metric}, 0)) AS {metric}")
        for metric in ("differing_rows", "null_in_target", "null_in_source")
    ]
    return (
        column_names(source.sparkSession, tables)
        .filter("NOT is_key")
        .join(counts, "table_name", "left")
        .groupBy("table_name", "column_name")
        .agg(expr("coalesce(sum(compared), 0) AS compared_rows"), *column_aggs)
    )


def drift_ranges(
    source: DataFrame,
    target: DataFrame,
    tables: Sequence[Table],
    widths: Sequence[int] = RANGE_WIDTHS,
) -> DataFrame:
    """Return the key ranges of each width that contain drift, with source and target row counts.

    The tables are scanned once and aggregated at the smallest width, then rolled up to wider ranges.
    """
    min_width = min(widths)
    if any(width % min_width for width in widths):
        raise ValueError("every range width must be a multiple of the narrowest")
    digest_delta_sql = (
        "sum(CAST(coalesce(in_source, 0) AS decimal(20)) - coalesce(in_target, 0))"
    )
    leaves = (
        _union_side_digests(source, target, tables)
        .groupBy(
            "table_name", expr(f"{floor_to_multiple('row_key', min_width)} AS leaf")
        )
        .agg(
            expr("count(in_source) AS source_count"),
            expr("count(in_target) AS target_count"),
            expr(f"{digest_delta_sql} != 0 AS differs"),
        )
    )
    return (
        leaves.selectExpr(
            "*", f"explode(array({', '.join(f'{w}L' for w in widths)})) range_width"
        )
        .withColumn("range_start", expr(floor_to_multiple("leaf", "range_width")))
        .groupBy("table_name", "range_width", "range_start")
        .agg(
            expr("sum(source_count) AS source_count"),
            expr("sum(target_count) AS target_count"),
            expr("bool_or(differs) AS differs"),
        )
        .filter("differs")
        .drop("differs")
    )


def sampled_drift(
    source: DataFrame, target: DataFrame, tables: Sequence[Table], one_in: int = 10
) -> DataFrame:
    """Estimate the number of drifted keys per table by sampling one in every `one_in` keys.

    Sampling hashes only the key, so the same keys are selected on both sides and on every run.
    """
    sample_filter = f"pmod(xxhash64(table_name, row_key), {one_in:d}) = 0"
    counts = (
        _pair_by_key(_union_side_digests(source, target, tables).filter(sample_filter))
        .groupBy("table_name")
        .agg(
            expr("count(*) AS sampled_keys"),
            expr("count(difference) AS drifted_in_sample"),
        )
    )
    return with_empty_tables(counts, tables).selectExpr(
        "*", f"drifted_in_sample * {one_in:d} AS estimated_drifted"
    )


def drift_after_changes(
    source: DataFrame, target: DataFrame, changes: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Count remaining and resolved drift per table after both sides apply the net `changes`.

    A change makes its row identical on both sides, and a truncate does so for a whole table. The
    result is therefore derived from keys and operations, without materializing the updated tables.
    """
    changed = changes.filter("op != 'T'").selectExpr(
        "table_name", "row_key", "op != 'D' AS survives"
    )
    truncated = changes.filter("op = 'T'").selectExpr(
        "table_name", "false AS others_survive"
    )
    keys = _union_side_digests(source, target, tables).unionByName(
        changed, allowMissingColumns=True
    )
    remaining_drift_aggs = [
        expr(f"count_if(fate IS NULL AND difference = '{kind}') AS {kind}_rows")
        for kind in ("missing", "extra", "different")
    ]
    counts = (
        _pair_by_key(keys, "max(survives) AS survives")
        .join(broadcast(truncated), "table_name", "left")  # At most one row per table.
        .selectExpr("*", "coalesce(survives, others_survive) AS fate")
        .groupBy("table_name")
        .agg(
            expr("count_if(coalesce(fate, in_source IS NOT NULL)) AS source_count"),
            expr("count_if(coalesce(fate, in_target IS NOT NULL)) AS target_count"),
            *remaining_drift_aggs,
            expr(
                "count_if(fate IS NOT NULL AND difference IS NOT NULL) AS healed_rows"
            ),
        )
    )
    return with_empty_tables(counts, tables).selectExpr(
        "*",
        "if(missing_rows + extra_rows + different_rows = 0, 'PASS', 'FAIL') AS status",
    )


def build_repair_changes(source: DataFrame, drifted_keys: DataFrame) -> DataFrame:
    """Build the inserts, updates and deletes that repair `drifted_keys` using source values."""
    op_sql = (
        "CASE difference WHEN 'missing' THEN 'I' WHEN 'extra' THEN 'D' ELSE 'U' END"
    )
    ops = drifted_keys.selectExpr("table_name", "row_key", f"{op_sql} AS op")
    upserts = ops.filter("op != 'D'").join(source, KEY)
    return ops.filter("op = 'D'").unionByName(upserts, allowMissingColumns=True)
