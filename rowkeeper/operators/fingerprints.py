"""Content fingerprints for comparing tables without joining their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowkeeper.functions.hashing import (
    lowercase_hex_escapes,
    row_digest,
    to_sorted_json,
)
from rowkeeper.functions.literals import quoted
from rowkeeper.functions.times import floor_to_multiple
from rowkeeper.operators.keyed import union_all
from rowkeeper.operators.stacked import (
    case_by_table,
    filter_by_tables,
    with_empty_tables,
)
from rowkeeper.schema import Table


def row_digests(
    stacked: DataFrame, tables: Sequence[Table], *extra_cols: str
) -> DataFrame:
    """Return the table name, key, full-row `digest` and `extra_cols` for each stacked row."""
    digest_sql = case_by_table(
        tables, lambda table: row_digest(["row_key", *table.data_columns])
    )
    columns = ("table_name", "row_key", f"{digest_sql} AS digest", *extra_cols)
    return filter_by_tables(stacked, tables).selectExpr(*columns)


def table_fingerprints(digests: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Aggregate `row_digests` into a `row_count` and a 64-character hex `fingerprint` per table.

    Summing the digests needs no sort and is independent of row order and file layout. Unlike with
    XOR, duplicate rows do not cancel out. Accidental drift is missed with probability 2**-64. This
    does not protect against deliberately crafted collisions.
    """
    totals = digests.groupBy("table_name").agg(
        expr("count(*) AS row_count"), expr("sum(CAST(digest AS decimal(28))) AS total")
    )
    return with_empty_tables(totals, tables).selectExpr(
        "table_name",
        "row_count",
        "sha2(concat_ws(':', row_count, total), 256) AS fingerprint",
    )


def side_fingerprints(
    source: DataFrame, target: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Compute table fingerprints from the source and target `row_digests`, labeled by `side`."""
    return union_side_fingerprints(
        table_fingerprints(source, tables), table_fingerprints(target, tables)
    )


def union_side_fingerprints(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union the source and target `table_fingerprints`, adding a `side` column."""
    sides = {"source": source, "target": target}
    return union_all(
        df.selectExpr(f"'{side}' AS side", "*") for side, df in sides.items()
    )


def compare_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Report PASS or FAIL on the counts and hashes in `side_fingerprints`, per table and overall."""
    per_table = fingerprints.groupBy("table_name").agg(
        expr("max(if(side = 'source', row_count, 0)) AS source_count"),
        expr("max(if(side = 'target', row_count, 0)) AS target_count"),
        expr("count(*) = 2 AND min(fingerprint) = max(fingerprint) AS is_equal"),
    )
    status_sql = """struct(table_name, source_count, target_count,
        if(source_count = target_count, 'PASS', 'FAIL') AS count_status,
        if(is_equal, 'PASS', 'FAIL') AS hash_status)"""
    report = per_table.selectExpr(
        f"sort_array(collect_list({status_sql})) AS verdicts",
        "if(bool_and(is_equal), 'PASS', 'FAIL') AS overall_status",
    )
    return report.selectExpr("inline(verdicts)", "overall_status")


def range_digests(df: DataFrame, table: Table, width: int = 1000) -> DataFrame:
    """Compute a SHA-256 per range of `width` keys, over its rows as JSON lines in key order.

    Any system with JSON and SHA-256 support can reproduce the digests. Keys are unique, so a range
    holds at most `width` rows regardless of skew.
    """
    json_lines = df.selectExpr(
        f"`{table.key}` AS row_key", f"{to_sorted_json(table.fields)} AS json"
    ).selectExpr("row_key", f"{lowercase_hex_escapes('json')} AS line")
    text_sql = r"concat(array_join(sort_array(collect_list(struct(row_key, line))).line, '\n'), '\n')"
    return (
        json_lines.groupBy(
            expr(f"{floor_to_multiple('row_key', width)} AS range_start")
        )
        .agg(expr("count(*) AS row_count"), expr(f"sha2({text_sql}, 256) AS digest"))
        .selectExpr(f"{quoted(table.name)} AS table_name", "*")
    )
