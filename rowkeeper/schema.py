"""Schema definitions for tables and API datasets, so operators need not hard-code columns."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Literal, Protocol

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and, for strings, a maximum length in code points."""

    name: str
    type: str = "string"
    max_length: int | None = None


@dataclass(frozen=True)
class UniqueRule:
    """A unique constraint on `columns`, optionally restricted to rows that match `where`."""

    name: str
    columns: tuple[str, ...]
    where: str = "true"


@dataclass(frozen=True)
class Table:
    """A table definition: its columns, integer primary key and run id lineage column.

    The warehouse partitions rows by `group_by` and buckets them into ranges of the integer column
    `bucket_by`, which defaults to the primary key.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    run_column: str | None = None
    unique: tuple[UniqueRule, ...] = ()
    not_null: tuple[str, ...] = ()
    group_by: str | None = None
    bucket_by: str | None = None

    @property
    def bucket_column(self) -> str | None:
        return self.bucket_by or self.key

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def data_columns(self) -> list[str]:
        """All columns except the primary key."""
        return [name for name in self.columns if name != self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast the columns to their declared types, in schema order."""
        return [
            f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
            for field in self.fields
        ]

    @property
    def unique_rules(self) -> tuple[UniqueRule, ...]:
        """All unique constraints, starting with the primary key if there is one."""
        primary_key_rules = (
            (UniqueRule("primary_key", (self.key,)),) if self.key else ()
        )
        return primary_key_rules + self.unique

    def narrowed(self, *columns: str) -> Table:
        """Return a copy of this table definition with only the given columns."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in columns)
        )


@dataclass(frozen=True)
class Dataset:
    """A mapping from the JSON records of an API dataset to a raw table.

    `paths` are the dotted JSON paths of the table's leading columns, in column order. `keep` sets
    whether deduplication retains the first or the last record for each id.
    """

    name: str
    table: Table
    paths: tuple[str, ...]
    keep: Literal["first", "last"]

    @property
    def fields(self) -> dict[str, Field]:
        """The target column for each JSON path."""
        return dict(zip(self.paths, self.table.fields))

    @property
    def objects(self) -> dict[str, list[str]]:
        """The required keys of each JSON object in a record, by path. The root path is ''."""
        required_keys: dict[str, dict[str, None]] = {}
        for path in self.paths:
            segments = path.split(".")
            for depth, key in enumerate(segments):
                required_keys.setdefault(".".join(segments[:depth]), {})[key] = None
        return {path: list(keys) for path, keys in required_keys.items()}


class TableReader(Protocol):
    """Interface for reading tables from a source such as a directory or a warehouse."""

    def read(self, table: Table) -> DataFrame: ...


def union_non_key_fields(tables: Iterable[Table]) -> tuple[Field, ...]:
    """Return the non-key fields of `tables`, deduplicated by name, in order of first appearance."""
    types: dict[str, str] = {}
    for table in tables:
        for field in table.fields:
            if (
                field.name != table.key
                and types.setdefault(field.name, field.type) != field.type
            ):
                raise ValueError(
                    f"{table.name}.{field.name} has another type in an earlier table"
                )
    return tuple(Field(name, type_) for name, type_ in types.items())


def build_export_table(name: str, tables: Iterable[Table]) -> Table:
    """Build a stacked table definition, in which rows from multiple tables share one schema."""
    return Table(
        name,
        (
            Field("table_name"),
            Field("row_key", "bigint"),
            *union_non_key_fields(tables),
        ),
    )


def build_change_feed_table(name: str, tables: Iterable[Table]) -> Table:
    """Build a change feed definition: log position, operation, timestamps and stacked columns."""
    metadata_fields = (
        Field("seq", "bigint"),
        Field("op"),
        Field("committed_at", "timestamp"),
        Field("received_at", "timestamp"),
    )
    return Table(name, metadata_fields + build_export_table(name, tables).fields)
