"""Detect schema drift in Parquet files and migrate files written with older schemas.

Spark either infers a schema from one footer or merges them all; neither reveals that an individual
file is missing a column. Here the executors read every footer, and only the distinct schemas are
collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rowkeeper.errors import VerificationFailed
from rowkeeper.operators.evolve import evolve_schema
from rowkeeper.operators.keyed import union_all
from rowkeeper.runtime import (
    ScratchSpace,
    run_concurrently,
    add_package_to_worker_path,
    write_table,
)
from rowkeeper.schema import Table
from rowkeeper.sources.database import Database
from rowkeeper.sources.filesystem import FileSystem, resolve_arrow_filesystem
from rowkeeper.sources.warehouse import StoredTables


def read_stored_schemas(
    source: StoredTables, tables: Sequence[Table]
) -> dict[Table, StructType]:
    """Read each table's schema from one of its files, or use the declared schema if it has none."""

    def read_schema(table: Table) -> StructType:
        if not (paths := source.paths(table)):
            return source.read(table).schema
        fs = FileSystem(source.spark, paths[0])
        if fs.is_folder(paths[0]):
            return source.spark.read.parquet(paths[0]).schema
        # Read the footer on the driver to avoid a job. The 8-byte trailer starts with its length.
        footer_length = int.from_bytes(fs.read_tail(paths[0], 8)[:4], "little") + 8
        footer = pa.BufferReader(fs.read_tail(paths[0], footer_length))
        return from_arrow_schema(pq.read_schema(footer))

    return dict(
        zip(
            tables,
            run_concurrently(source.spark, *(partial(read_schema, t) for t in tables)),
        )
    )


def read_file_schemas(
    spark: SparkSession, paths_by_name: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the `name`, `file_path` and `layout` of every file under the given paths.

    `layout` is the file's schema as a JSON object mapping column names to types, in stored order.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = union_all(
        reader.load(list(paths)).select(lit(name).alias("name"), "_metadata.file_path")
        for name, paths in paths_by_name.items()
    )
    add_package_to_worker_path(spark)
    coalesced_df = files_df.coalesce(spark.sparkContext.defaultParallelism)
    return coalesced_df.mapInArrow(
        _read_footers, "name string, file_path string, layout string"
    )


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_schema_json(uri: str) -> str:
        fs, path = resolve_arrow_filesystem(unquote(uri))
        schema = from_arrow_schema(pq.read_schema(path, filesystem=fs))
        return json.dumps(
            {field.name: field.dataType.simpleString() for field in schema}
        )

    for batch in batches:
        schemas = pa.array(
            map(read_schema_json, batch["file_path"].to_pylist()), pa.string()
        )
        yield batch.append_column("layout", schemas)


def validate_file_schemas(
    source: StoredTables | Database, tables: Sequence[Table]
) -> None:
    """Raise `VerificationFailed` unless every file has the declared columns, order and types.

    Reading with a declared schema would silently fill renamed or missing columns with nulls and
    ignore extra ones. For a database, only column names are checked, since its values are cast.
    """
    if isinstance(source, Database):
        drifted = {
            table: set(source.columns(table)) ^ set(table.columns) for table in tables
        }
    else:
        inconsistent = _find_inconsistent_columns(source, tables)
        drifted = {
            table: _find_mismatched_columns(schema, table)
            | inconsistent.get(table.name, set())
            for table, schema in read_stored_schemas(source, tables).items()
        }
    if mismatches := sorted(
        f"{table.name}.{name}" for table in tables for name in drifted[table]
    ):
        raise VerificationFailed(f"not stored as declared: {', '.join(mismatches)}")


def _find_mismatched_columns(schema: StructType, table: Table) -> set[str]:
    actual = {
        (i, field.name, field.dataType.simpleString()) for i, field in enumerate(schema)
    }
    declared = {(i, field.name, field.type) for i, field in enumerate(table.fields)}
    return {name for _, name, _ in actual ^ declared}


def _find_inconsistent_columns(
    source: StoredTables, tables: Sequence[Table]
) -> dict[str, set[str]]:
    """For each multi-file table, return the columns whose presence or type varies across files."""
    paths_by_name = {
        table.name: paths
        for table in tables
        if (paths := source.paths(table))
        and (len(paths) > 1 or FileSystem(source.spark, paths[0]).is_folder(paths[0]))
    }
    if not paths_by_name:
        return {}
    schemas_by_name: dict[str, list[set]] = {}
    for name, schema_json in (
        read_file_schemas(source.spark, paths_by_name)
        .drop("file_path")
        .distinct()
        .collect()
    ):
        schemas_by_name.setdefault(name, []).append(
            set(json.loads(schema_json).items())
        )
    return {
        name: {column for column, _ in set.union(*schemas) - set.intersection(*schemas)}
        for name, schemas in schemas_by_name.items()
    }


def upgrade_table(
    spark: SparkSession,
    root: str,
    destination: str,
    table: Table,
    renames: Mapping[str, str],
) -> DataFrame:
    """Rewrite the files under `root` as one table with the declared schema, and return it.

    Each file is migrated based on its own schema, regardless of its path. Rows from older schemas
    go to the `upgraded=true` partition, so the output files contain only the declared columns.
    """
    with ScratchSpace(spark) as scratch:
        footers = read_file_schemas(spark, {table.name: [root]})
        footers = scratch.save(
            footers.selectExpr(
                "file_path AS _file", "xxhash64(layout) AS _layout", "layout"
            ),
            {"layouts": "collect_set(struct(_layout, layout))"},
        )
        schemas = {
            schema_hash: json.loads(schema_json)
            for schema_hash, schema_json in footers.metrics["layouts"]
        }
        reader = spark.read.schema(_union_ddl(table, renames, list(schemas.values())))
        source_df = (
            reader.parquet(root, recursiveFileLookup=True)
            .selectExpr("*", "_metadata.file_path AS _file")
            .join(footers.rows.drop("layout"), "_file")
        )
        upgraded_df = evolve_schema(source_df, table, renames, schemas, "_layout")
        return write_table(upgraded_df, destination, partition_by=["upgraded"]).rows


def _union_ddl(
    table: Table, renames: Mapping[str, str], schemas: list[dict[str, str]]
) -> str:
    """Build DDL for all current and former columns, using the stored type where all files agree."""
    declared_types = {field.name: field.type for field in table.fields}
    columns = []
    for name in [*declared_types, *renames]:
        types = {schema[name] for schema in schemas if name in schema}
        data_type = (
            types.pop() if len(types) == 1 else declared_types[renames.get(name, name)]
        )
        columns.append(f"`{name}` {data_type}")
    return ", ".join(columns)
