"""Partition a warehouse table into a bounded number of Parquet folders.

Rows are partitioned by the table's `group_by` column and by *buckets*: ranges of its
`bucket_column`. A change then touches only the folders whose key ranges cover its keys.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rowkeeper.schema import Table

LOWEST, HIGHEST = -(2**63), 2**63 - 1
BUCKET_BYTES_SETTING = "spark.rowkeeper.bucketBytes"
BUCKET_BYTES = 256 << 20
# The target bucket size scales with the table: it is at least the table size divided by BUCKETS.
BUCKETS = 1024
FOLDERS_PER_BUCKET = 6
# Longer group values would not fit in a folder name, so their rows are left ungrouped.
MAX_GROUP_BYTES = 100


class Folder(NamedTuple):
    """A Parquet path and its partition metadata. The defaults mean the metadata is unknown."""

    path: str
    size: int
    group: str | None = None
    low: int = LOWEST
    high: int = HIGHEST
    key_ceiling: int | None = None


def get_bucket_boundaries(folders: Iterable[Folder]) -> list[int]:
    """Return the sorted keys at which a new bucket starts."""
    boundaries = {
        bound for folder in folders for bound in (folder.low, folder.high + 1)
    }
    return sorted(boundaries - {LOWEST, HIGHEST + 1})


def label(table: Table, boundaries: Sequence[int]) -> Column:
    """Build each row's partition label from its bucket start and hex-encoded group value."""
    bucket_sql = _bucket_start_sql(table.bucket_column, [LOWEST, *boundaries])
    value_sql = (
        f"CAST(`{table.group_by}` AS string)" if table.group_by else "string(NULL)"
    )
    group_sql = (
        f"if(octet_length({value_sql}) <= {MAX_GROUP_BYTES}, hex({value_sql}), NULL)"
    )
    return expr(f"concat_ws('_', string({bucket_sql}), {group_sql})")


def labelled(
    path: str, size: int, boundaries: Sequence[int], max_key: int | None
) -> Folder:
    """Build a `Folder` by parsing the partition `label` at the end of `path`."""
    low, separator, group_hex = path.rpartition("=")[2].partition("_")
    high = next((bound - 1 for bound in boundaries if bound > int(low)), HIGHEST)
    group = bytes.fromhex(group_hex).decode() if separator else None
    return Folder(path, size, group, int(low), high, max_key)


def prune_folders_by_keys(
    folders: list[Folder], table: Table, keys_df: DataFrame
) -> list[Folder]:
    """Return the folders that may contain the given keys, without scanning the table."""
    boundaries = get_bucket_boundaries(folders)
    if not boundaries or table.bucket_column not in keys_df.columns:
        return folders
    starts_df = keys_df.selectExpr(
        _bucket_start_sql(table.bucket_column, [LOWEST, *boundaries])
    ).distinct()
    matched_starts = [*sorted(start for (start,) in starts_df.collect()), HIGHEST + 1]
    return [
        f
        for f in folders
        if matched_starts[bisect_left(matched_starts, f.low)] <= f.high
    ]


def find_folders_to_compact(folders: list[Folder]) -> list[Folder]:
    """Return the smallest folders of each fragmented bucket, for the next write to compact."""
    buckets = _group_folders(folders, lambda folder: (folder.group, folder.low))
    fragmented = (
        sorted(b, key=lambda f: -f.size)
        for b in buckets
        if len(b) >= FOLDERS_PER_BUCKET
    )
    return [
        folder for bucket in fragmented for folder in bucket[FOLDERS_PER_BUCKET // 2 :]
    ]


def find_oversized_bucket_folders(
    folders: list[Folder], bucket_bytes: int
) -> list[Folder]:
    """Return the folders of each bucket that is at least twice the target size."""
    buckets = _group_folders(folders, lambda folder: (folder.low, folder.high))
    return [
        f
        for bucket in buckets
        if total_size(bucket) >= 2 * bucket_bytes
        for f in bucket
    ]


def total_size(folders: Iterable[Folder]) -> int:
    return sum(folder.size for folder in folders)


def estimate_bucket_boundaries(
    df: DataFrame, table: Table, num_buckets: int
) -> set[int]:
    """Estimate keys that split `df` into even buckets. Accuracy does not affect correctness."""
    if num_buckets < 2 or not table.bucket_column:
        return set()
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = df.approxQuantile(table.bucket_column, probabilities, 0.1 / num_buckets)
    return {int(quantile) for quantile in quantiles if LOWEST < quantile <= HIGHEST}


def _bucket_start_sql(column: str | None, starts: Sequence[int]) -> str:
    """Build SQL that finds a row's bucket start by binary search. Nulls go to the first bucket."""
    if len(starts) == 1:
        return f"{starts[0]:d}L"
    lower = starts[: len(starts) // 2]
    upper = starts[len(starts) // 2 :]
    branches = f"{_bucket_start_sql(column, upper)}, {_bucket_start_sql(column, lower)}"
    return f"if(`{column}` >= {upper[0]:d}L, {branches})"


def _group_folders(
    folders: list[Folder], key: Callable[[Folder], tuple]
) -> Iterable[list[Folder]]:
    groups = defaultdict(list)
    for folder in folders:
        groups[key(folder)].append(folder)
    return groups.values()
