"""Versioned Parquet tables with atomic multi-table commits.

Parquet files are immutable, and a load must update several tables atomically. A job therefore
writes new folders and then publishes a small version manifest listing the folders of each table.
Readers use the latest manifest, so they never see a partial commit, and a failed job leaves only
unreferenced folders behind. Nothing is ever overwritten or deleted.

A warehouse supports one writer process at a time and any number of readers.
"""

from __future__ import annotations

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowkeeper.errors import MissingTable, WriteConflict
from rowkeeper.functions.literals import literal_rows
from rowkeeper.operators.keyed import Patch
from rowkeeper.operators.skew import broadcast_if_small
from rowkeeper.runtime import run_concurrently, new_work_path, write_table
from rowkeeper.schema import Table
from rowkeeper.sources import partitions
from rowkeeper.sources.filesystem import FileSystem
from rowkeeper.sources.folder import TableFolder
from rowkeeper.sources.partitions import Folder, total_size


@dataclass
class Version:
    """A snapshot of all tables as of one commit. Jobs record their progress in `notes`."""

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, dict]
    notes: dict[str, Any]

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def folders(self, table: Table) -> list[Folder]:
        """Return the table's folders, omitting partition metadata if its partitioning changed."""
        entry = self._entry(table.name)
        field_limit = (
            None if entry["divided_by"] == _get_partitioning_columns(table) else 2
        )
        return [Folder(*folder[:field_limit]) for folder in entry["folders"]]

    def paths(self, table: Table) -> list[str]:
        return [folder.path for folder in self.folders(table)]

    def size(self, table: Table) -> int:
        return total_size(self.folders(table))

    def read(self, table: Table, folders: Sequence[Folder] | None = None) -> DataFrame:
        """Read the whole table, or only the given folders."""
        return self._read(
            table.ddl, self.folders(table) if folders is None else folders
        )

    def read_around(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that could match a join with `keys_df`."""
        return self.read(
            table, partitions.prune_folders_by_keys(self.folders(table), table, keys_df)
        )

    def read_named(self, name: str) -> DataFrame:
        """Read a table by name using its stored schema, for callers without its declaration."""
        return self._read(self._entry(name)["schema"], self._entry(name)["folders"])

    def _entry(self, name: str) -> dict:
        if name not in self.tables:
            raise MissingTable(f"{self.root} has no table {name}")
        return self.tables[name]

    def _read(self, schema: str, folders: Sequence[Sequence]) -> DataFrame:
        if not folders:
            return literal_rows(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*(path for path, *_ in folders))


StoredTables = TableFolder | Version


class Transaction(Version):
    """An open transaction. It reads its own writes, which are hidden from others until commit.

    Different tables in one transaction may be written from different threads.
    """

    def __init__(self, base: Version):
        super().__init__(
            base.spark, base.root, base.number, dict(base.tables), dict(base.notes)
        )
        self.base = base

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self._point(table, [])

    def attach(self, table: Table, *paths: str) -> None:
        """Register existing Parquet files as a table, without moving or modifying them.

        The first patch that deletes rows from them repartitions the data by group and bucket.
        """
        locations = [(FileSystem(self.spark, path), path) for path in paths]
        folders = [Folder(fs.qualified(path), fs.size(path)) for fs, path in locations]
        self._point(table, folders)
        if any(fs.matches(f"{path}/*=*") for fs, path in locations):
            # Hive-style partition values would be lost when read alongside unpartitioned folders.
            self.replace(table, self.read(table), total_size(folders))

    def freeze(self, table: Table, snapshot_table: Table) -> None:
        """Snapshot a table's current rows under another name, without copying its files."""
        self.share(snapshot_table, self, table)

    def share(self, table: Table, version: Version, source_table: Table) -> None:
        """Shallow-clone a table from a version of any warehouse, reusing its files and buckets."""
        self.tables[table.name] = version._entry(source_table.name) | {
            "schema": table.ddl
        }

    def replace(self, table: Table, df: DataFrame, size: int | None = None) -> int:
        """Overwrite the table with `df` and return the number of rows written.

        Bucket boundaries are recomputed only if an estimated `size` in bytes is given.
        """
        if size is None:
            boundaries = partitions.get_bucket_boundaries(
                self.folders(table) if self.has(table) else []
            )
        else:
            boundaries = sorted(
                partitions.estimate_bucket_boundaries(
                    df, table, size // self._bucket_bytes(size)
                )
            )
        return self._write(table, df, [], boundaries, {})["rows"]

    def patch(self, table: Table, patch: Patch, group: str | None = None) -> int:
        """Apply a patch and return the number of rows it added.

        Apart from compaction, only the buckets of deleted keys are rewritten, so cost scales with
        the size of the change. If `group` is set, all deleted rows must have that `group_by` value.
        """
        return self.patch_and_measure(table, patch, {}, group)["added"]

    def patch_and_measure(
        self,
        table: Table,
        patch: Patch,
        metric_exprs: Mapping[str, str],
        group: str | None = None,
    ) -> dict[str, int]:
        """Like `patch`, but return `added` and each SQL expression's sum over the added rows."""
        folders, to_rewrite = self.folders(table), []
        if patch.drop is not None:
            candidates = [
                f for f in folders if group is None or f.group in (group, None)
            ]
            to_rewrite = partitions.prune_folders_by_keys(candidates, table, patch.drop)
        to_rewrite = list(
            dict.fromkeys([*to_rewrite, *partitions.find_folders_to_compact(folders)])
        )
        sum_exprs = {
            name: f"coalesce(sum(if(_added, {sql}, 0)), 0)"
            for name, sql in {"added": "1", **metric_exprs}.items()
        }
        metrics = self._rewrite(table, to_rewrite, patch, sum_exprs)
        return {name: metrics[name] for name in sum_exprs}

    def drop_groups(self, table: Table, groups_df: DataFrame) -> int:
        """Delete rows whose `group_by` value is in single-column `groups_df` and return the count.

        Grouped folders are simply removed from the manifest. Only ungrouped data is rewritten.
        """
        groups_df, folders = groups_df.toDF(table.group_by), self.folders(table)
        groups = {folder.group for folder in folders} - {None}
        to_drop = {
            value
            for (value,) in groups_df.filter(col(table.group_by).isin(groups)).collect()
        }
        self._point(
            table, [folder for folder in folders if folder.group not in to_drop]
        )
        affected = [
            folder
            for folder in folders
            if folder.group is None or folder.group in to_drop
        ]

        def rewrite_ungrouped() -> int:
            if not (
                ungrouped := [folder for folder in affected if folder.group is None]
            ):
                return 0
            broadcast_df = broadcast_if_small(groups_df)
            return self._rewrite(
                table,
                ungrouped,
                Patch(groups_df if broadcast_df is None else broadcast_df),
                {},
            )["rows"]

        if not affected:
            return 0
        original_count, retained_count = run_concurrently(
            self.spark, self.read(table, affected).count, rewrite_ungrouped
        )
        return original_count - retained_count

    def _rewrite(
        self,
        table: Table,
        to_rewrite: list[Folder],
        patch: Patch,
        metrics: Mapping[str, str],
    ) -> dict[str, Any]:
        """Rewrite the given folders with the patch applied, splitting oversized buckets."""
        folders = self.folders(table)
        bucket_bytes = self._bucket_bytes(self.size(table))
        boundaries = set(partitions.get_bucket_boundaries(folders))
        if oversized := partitions.find_oversized_bucket_folders(
            to_rewrite, bucket_bytes
        ):
            num_buckets = total_size(oversized) // bucket_bytes
            boundaries |= partitions.estimate_bucket_boundaries(
                self.read(table, oversized), table, num_buckets
            )
        added_df = (
            None if patch.add is None else patch.add.selectExpr("*", "true AS _added")
        )
        existing_df = self.read(table, to_rewrite).selectExpr("*", "false AS _added")
        retained_folders = sorted(
            set(folders) - set(to_rewrite), key=lambda folder: folder.path
        )
        patched_df = replace(patch, add=added_df).apply(existing_df)
        return self._write(
            table, patched_df, retained_folders, sorted(boundaries), metrics
        )

    def _bucket_bytes(self, table_bytes: int) -> int:
        min_bytes = self.spark.conf.get(
            partitions.BUCKET_BYTES_SETTING, str(partitions.BUCKET_BYTES)
        )
        return max(int(min_bytes), table_bytes // partitions.BUCKETS)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        retained_folders: list[Folder],
        boundaries: list[int],
        metrics: Mapping[str, str],
    ) -> dict[str, Any]:
        flag_columns = [name for name in df.columns if name == "_added"]
        df = df.selectExpr(*table.casts, *flag_columns)
        df = df.withColumn("in_part", partitions.label(table, boundaries))
        max_key_sql = f"coalesce(max(`{table.key}`), 0)" if table.key else "max(0)"
        write_result = write_table(
            # Without the rebalance hint, every task would write a small file to every bucket.
            df.hint("rebalance", "in_part") if boundaries else df,
            f"{self.root}/tables/{table.name}/{uuid.uuid4().hex}",
            metrics={"rows": "count(*)", "highest": max_key_sql, **metrics},
            projection=[*(f"`{name}`" for name in table.columns), "in_part"],
            partition_by=["in_part"],
        )
        fs = FileSystem(self.spark, self.root)
        new_folders = [
            partitions.labelled(
                path, fs.size(path), boundaries, write_result.metrics["highest"]
            )
            for path in fs.matches(f"{write_result.path}/in_part=*")
        ]
        self._point(table, retained_folders + new_folders)
        return write_result.metrics

    def _point(self, table: Table, folders: list[Folder]) -> None:
        self.tables[table.name] = {
            "schema": table.ddl,
            "divided_by": _get_partitioning_columns(table),
            "folders": [list(folder) for folder in folders],
        }


def _get_partitioning_columns(table: Table) -> list[str | None]:
    return [table.group_by, table.bucket_column, table.key]


class Warehouse:
    """A folder of versioned tables with snapshot reads and atomic commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._last_seen = 0
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._publishing = threading.Lock()

    @classmethod
    def working_copy(cls, source: StoredTables, tables: Iterable[Table]) -> Warehouse:
        """Create a warehouse in the work folder, initialized with tables from `source`."""
        warehouse = cls(source.spark, new_work_path(source.spark, "warehouse"))
        warehouse.attach(source, tables)
        return warehouse

    def current(self) -> Version:
        """Return the latest version, a consistent snapshot of all tables."""
        number = self._last_seen = self._newest_number()
        if not number:
            return Version(self.spark, self.root, 0, {}, {})
        manifest_json = self._files.read_text(self._version_file(number))
        return Version(self.spark, self.root, **json.loads(manifest_json))

    def read(self, table: Table) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically if the block exits without error."""
        draft = Transaction(self.current())
        yield draft
        self._publish(draft)

    def create_missing(self, tables: Iterable[Table]) -> None:
        with self.commit() as draft:
            for table in tables:
                draft.create(table)

    def attach(self, source: StoredTables, tables: Iterable[Table]) -> None:
        """Register tables from `source` without copying them, failing if any already exist here."""
        with self.commit() as draft:
            for table in tables:
                if draft.has(table):
                    raise WriteConflict(f"{table.name} already exists")
                if isinstance(source, Version):
                    draft.share(table, source, table)
                else:
                    draft.attach(table, *source.paths(table))

    def foreign_paths(self) -> list[str]:
        """Return the paths directly under the root that the warehouse does not manage."""
        managed_paths = (f"{self.root}/tables", f"{self.root}/versions")
        return [
            path
            for path in self._files.matches(f"{self.root}/*")
            if path not in managed_paths
        ]

    def unused_folders(self) -> list[str]:
        """Return the table folders not referenced by the latest version, for a retention job."""
        active_paths = {
            path
            for entry in self.current().tables.values()
            for path, *_ in entry["folders"]
        }
        active_parents = {path.rpartition("/")[0] for path in active_paths}
        write_paths, partition_paths = (
            self._files.matches(f"{self.root}/tables/*/*{suffix}")
            for suffix in ("", "/*=*")
        )
        return [path for path in write_paths if path not in active_parents] + [
            path
            for path in partition_paths
            if path not in active_paths and path.rpartition("/")[0] in active_parents
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.root}/versions/{number:012d}.json"

    def _newest_number(self) -> int:
        """Find the latest version. Numbers have no gaps, so exponential search avoids a listing."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        low, step = self._last_seen, 1
        while not is_missing(low + step):
            low, step = low + step, 2 * step
        return low + bisect_left(range(low + 1, low + step), True, key=is_missing)

    def _publish(self, draft: Transaction) -> None:
        changed_tables = _get_changed_entries(draft.base.tables, draft.tables)
        changed_notes = _get_changed_entries(draft.base.notes, draft.notes)
        if not changed_tables and not changed_notes:
            return
        with self._publishing:
            latest = self.current()
            if (
                conflicts := changed_tables.keys()
                & _get_changed_entries(draft.base.tables, latest.tables).keys()
            ):
                raise WriteConflict(
                    f"changed by another commit: {', '.join(sorted(conflicts))}"
                )
            manifest = {
                "number": latest.number + 1,
                "tables": latest.tables | changed_tables,
                "notes": latest.notes | changed_notes,
            }
            pending_path = f"{self.root}/versions/{uuid.uuid4().hex}.pending"
            self._files.create_text(pending_path, json.dumps(manifest))
            self._files.rename(pending_path, self._version_file(manifest["number"]))


def open_tables(spark: SparkSession, location: str) -> StoredTables:
    """Open the latest warehouse version at `location`, falling back to a plain Parquet folder."""
    version = Warehouse(spark, location).current()
    return version if version.number else TableFolder(spark, version.root)


def _get_changed_entries(
    before: dict[str, Any], after: dict[str, Any]
) -> dict[str, Any]:
    return {name: value for name, value in after.items() if before.get(name) != value}
