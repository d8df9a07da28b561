"""Table-level row counts and integrity checks, used in place of database constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowkeeper.functions.hashing import row_hash
from rowkeeper.functions.literals import quoted
from rowkeeper.operators.keyed import union_all
from rowkeeper.operators.runs import SUCCESS
from rowkeeper.operators.stacked import with_empty_tables
from rowkeeper.schema import Table, TableReader, UniqueRule


def _union_with_table_name(
    reader: TableReader, tables: Sequence[Table], *columns: str
) -> DataFrame:
    return union_all(
        reader.read(table).selectExpr(f"{quoted(table.name)} AS table_name", *columns)
        for table in tables
    )


def count_rows_per_table(stacked: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the exact `row_count` of each stacked table."""
    counts = stacked.groupBy("table_name").agg(expr("count(*) AS row_count"))
    return with_empty_tables(counts, tables)


def get_table_totals(
    snapshot: DataFrame, history: DataFrame, stage: DataFrame
) -> DataFrame:
    """Return one row with the snapshot, history, current history and staging row counts."""
    labeled_rows = union_all(
        [
            snapshot.selectExpr("'snapshot' AS kind"),
            history.selectExpr("if(is_current, 'current', 'closed') AS kind"),
            stage.selectExpr("'stage' AS kind"),
        ]
    )
    return labeled_rows.selectExpr(
        "count_if(kind = 'snapshot') AS snapshot_rows",
        "count_if(kind IN ('current', 'closed')) AS history_rows",
        "count_if(kind = 'current') AS current_history_rows",
        "count_if(kind = 'stage') AS stage_rows",
    )


def get_table_sizes(reader: TableReader, tables: Sequence[Table]) -> DataFrame:
    """Return the `row_count` and on-disk `size_bytes` of each file-backed table."""
    file_metadata = _union_with_table_name(
        reader, tables, "_metadata.file_path", "_metadata.file_size"
    )
    sizes = (
        file_metadata.groupBy(*file_metadata.columns)
        .count()
        .groupBy("table_name")
        .agg(expr("sum(count) AS row_count"), expr("sum(file_size) AS size_bytes"))
    )
    return with_empty_tables(sizes, tables)


def _find_duplicate_keys(df: DataFrame, table: Table, rule: UniqueRule) -> DataFrame:
    duplicates = (
        df.filter(rule.where).groupBy(*rule.columns).count().filter("count > 1")
    )
    return duplicates.selectExpr(
        f"{quoted(table.name)} AS table_name",
        f"{quoted(rule.name)} AS rule_name",
        f"concat_ws('|', {', '.join(f'string(`{name}`)' for name in rule.columns)}) AS key_value",
        "count AS row_count",
    )


def find_unique_violations(reader: TableReader, tables: Sequence[Table]) -> DataFrame:
    """Return the primary and unique key values that occur in more than one row."""
    return union_all(
        _find_duplicate_keys(reader.read(table), table, rule)
        for table in tables
        for rule in table.unique_rules
    )


def find_stale_hashes(
    df: DataFrame, table: Table, hashed_columns: Sequence[str]
) -> DataFrame:
    """Return rows whose `row_hash` is null ('missing') or mismatches their values ('wrong')."""
    return df.selectExpr(
        f"{quoted(table.name)} AS table_name",
        f"`{table.key}` AS row_key",
        "if(row_hash IS NULL, 'missing', 'wrong') AS problem",
        "row_hash AS stored_hash",
        f"{row_hash(hashed_columns)} AS expected_hash",
    ).filter("stored_hash IS DISTINCT FROM expected_hash")


def count_rows_per_run(
    reader: TableReader, run_log: DataFrame, tables_by_alias: dict[str, Table]
) -> DataFrame:
    """Return per-table row counts for every run in the run log or in a table's lineage column.

    `tables_by_alias` maps output column names to tables. A run is flagged `needs_review` if it has
    rows but did not succeed. If a run is logged more than once, its latest status is used.
    """
    lineage = union_all(
        reader.read(table).selectExpr(
            f"`{table.run_column}` AS run_id", f"{i} AS table_no"
        )
        for i, table in enumerate(tables_by_alias.values())
    )
    count_exprs = [
        expr(f"count_if(table_no = {i}) AS `{name}`")
        for i, name in enumerate(tables_by_alias)
    ]
    run_counts = lineage.groupBy("run_id").agg(*count_exprs, expr("true AS has_rows"))
    run_statuses = run_log.groupBy("run_id").agg(expr("max_by(status, id) AS status"))
    return run_statuses.join(run_counts, "run_id", "full").selectExpr(
        "run_id",
        "status",
        *(f"coalesce(`{name}`, 0) AS `{name}`" for name in tables_by_alias),
        f"has_rows IS NOT NULL AND status IS DISTINCT FROM '{SUCCESS}' AS needs_review",
    )


def build_violation_predicates(table: Table) -> dict[tuple[str, str], str]:
    """Return SQL predicates that match violating rows, keyed and sorted by (column, rule)."""
    predicates = {(name, "not_null"): f"`{name}` IS NULL" for name in table.not_null}
    for field in table.fields:
        if limit := field.max_length:
            # Check byte length first: it is cheap and avoids counting code points for most values.
            length_checks = (
                f"{length_fn}(`{field.name}`) > {limit}"
                for length_fn in ("octet_length", "length")
            )
            predicates[field.name, "max_length"] = (
                f"({' AND '.join(length_checks)}) IS TRUE"
            )
    return dict(sorted(predicates.items()))


def with_violations(df: DataFrame, table: Table) -> DataFrame:
    """Add a `violations` array with the `column_name` and `rule` of each violated constraint."""
    checks = ", ".join(
        f"if({predicate}, struct({quoted(column)} AS column_name, '{rule}' AS rule), NULL)"
        for (column, rule), predicate in build_violation_predicates(table).items()
    )
    return df.selectExpr("*", f"array_compact(array({checks})) AS violations")
