"""The stacked layout: rows of several tables as (`table_name`, `row_key`, all other columns).

Exports and change feeds use this layout. Stacking the source too lets a single join or aggregation
cover all tables. Columns that do not belong to a row's table are undefined and never read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rowkeeper.functions.literals import literal_rows, quoted, quoted_list
from rowkeeper.schema import Field, Table, TableReader, union_non_key_fields

# Composite key of a stacked row. Numeric column first, as sorts are fastest on their first column.
KEY = ["row_key", "table_name"]


def stack_rows(df: DataFrame, table: Table, fields: Sequence[Field]) -> DataFrame:
    """Convert one table's rows to the stacked layout with the given shared `fields`."""
    data_columns = set(table.data_columns)
    return df.selectExpr(
        f"{quoted(table.name)} AS table_name",
        f"CAST({f'`{table.key}`' if table.key else 'NULL'} AS bigint) AS row_key",
        *(
            (
                f"`{f.name}`"
                if f.name in data_columns
                else f"CAST(NULL AS {f.type}) `{f.name}`"
            )
            for f in fields
        ),
    )


def stack(reader: TableReader, tables: Sequence[Table]) -> DataFrame:
    """Union the given tables in the stacked layout, filling missing columns with null."""
    fields = union_non_key_fields(tables)
    return reduce(
        DataFrame.union, (stack_rows(reader.read(t), t, fields) for t in tables)
    )


def filter_by_tables(stacked_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the rows whose `table_name` matches one of `tables`."""
    return stacked_df.filter(
        f"table_name IN ({quoted_list(table.name for table in tables)})"
    )


def stacked_name(table: Table, column: str) -> str:
    """Return the name of a table's column in the stacked layout."""
    return "row_key" if column == table.key else column


def unstack(stacked_df: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Return one table's rows in its original schema, plus the SQL columns in `extra_exprs`."""
    columns = (f"`{stacked_name(table, name)}` AS `{name}`" for name in table.columns)
    return filter_by_tables(stacked_df, [table]).selectExpr(*columns, *extra_exprs)


@dataclass(frozen=True)
class StackedTables:
    """A `TableReader` backed by a stacked export."""

    stacked: DataFrame

    def read(self, table: Table) -> DataFrame:
        return unstack(self.stacked, table)


def case_by_table(tables: Sequence[Table], expr_fn: Callable[[Table], str]) -> str:
    """Build a SQL CASE on `table_name` that evaluates the expression for each row's table."""
    cases = " ".join(
        f"WHEN {quoted(table.name)} THEN {expr_fn(table)}" for table in tables
    )
    return f"CASE table_name {cases} END"


def unpivot_columns(
    stacked_df: DataFrame, tables: Sequence[Table], expr_fn: Callable[[str, Field], str]
) -> DataFrame:
    """Unpivot to one row per value: `table_name`, `column_no`, and `cell` built by `expr_fn`."""

    def cell_array_sql(table: Table) -> str:
        return f"array({', '.join(expr_fn(stacked_name(table, f.name), f) for f in table.fields)})"

    explode_expr = (
        f"posexplode({case_by_table(tables, cell_array_sql)}) AS (column_no, cell)"
    )
    return filter_by_tables(stacked_df, tables).selectExpr("table_name", explode_expr)


def table_names(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    """Return one row per table, as the base for reports that must include empty tables."""
    return literal_rows(
        spark, [{"table_name": t.name} for t in tables], "table_name string"
    )


def column_names(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    """Return every declared column with its table, zero-based `column_no` and `is_key` flag."""
    rows = [
        {
            "table_name": t.name,
            "column_no": n,
            "column_name": name,
            "is_key": name == t.key,
        }
        for t in tables
        for n, name in enumerate(t.columns)
    ]
    ddl = "table_name string, column_no int, column_name string, is_key boolean"
    return literal_rows(spark, rows, ddl)


def with_empty_tables(totals_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Add a row of zeros for each table missing from the per-table totals."""
    return (
        table_names(totals_df.sparkSession, tables)
        .join(totals_df, "table_name", "left")
        .fillna(0)
    )
