"""Shared test helpers for Spark sessions, small test tables and comparisons with DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rowkeeper import Table, Warehouse
from rowkeeper.session import build_session
from rowkeeper.sources.partitions import BUCKET_BYTES_SETTING

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local Spark session in a non-UTC time zone to catch time zone dependence.

    The bucket size is tiny so that sample tables are partitioned like large tables.
    """
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            BUCKET_BYTES_SETTING: str(64 << 10),
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(table: Table, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Omitted columns are null."""
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def save(path: Path, table: Table, rows: Iterable[Mapping | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def seed_warehouse(
    warehouse: Warehouse, data_dir: Path, rows_by_table: Mapping[Table, Iterable]
) -> Warehouse:
    """Write each table's rows to Parquet in `data_dir` and attach the files to the warehouse."""
    with warehouse.commit() as txn:
        for table, rows in rows_by_table.items():
            save(path := data_dir / f"{table.name}.parquet", table, rows)
            txn.attach(table, str(path))
    return warehouse


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _to_row_multiset(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB query result, ignoring row order."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, lacking {list(missing)[:3]}"
