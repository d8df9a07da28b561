"""Inserts, upserts and deletes on keyed tables.

Each operator returns a `Patch` rather than the full updated table. A patch holds only the changes,
so the warehouse can skip rewriting unaffected buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowkeeper.operators.skew import lookup_join


@dataclass(frozen=True)
class Patch:
    """A change to a table: delete the rows that match a row of `drop`, then append `add`.

    `among` is an optional SQL predicate that limits which rows can be deleted; others skip the join.
    `hot` holds the hot key salts from `find_hot_key_salts` and requires a single-column `drop`.
    """

    drop: DataFrame | None = None
    add: DataFrame | None = None
    among: str | None = None
    hot: Mapping[int, int] | None = None

    def apply(self, existing: DataFrame) -> DataFrame:
        """Return `existing` with the patch applied, preserving its column order."""
        rows = existing.filter(self.among) if self.among else existing
        if self.hot:
            (key,), hashed = self.drop.columns, rows.selectExpr("*", "hash(*) AS _draw")
            retained = lookup_join(
                hashed, self.drop, key, "left_anti", hot=self.hot, fact_id="_draw"
            )
            rows = retained.select(*existing.columns)
        elif self.drop is not None:
            conditions = [
                expr(f"stored.`{key}` = dropped.`{key}`") for key in self.drop.columns
            ]
            rows = rows.alias("stored").join(
                self.drop.alias("dropped"), conditions, "left_anti"
            )
        if self.among:
            rows = rows.union(existing.filter(f"({self.among}) IS NOT TRUE"))
        if self.add is not None:
            rows = rows.union(self.add.select(*existing.columns))
        return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the lowest `order`."""
    return _deduplicate_by_key(rows, keys, order, "min_by")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order`."""
    return _deduplicate_by_key(rows, keys, order, "max_by")


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    # Unlike a window, an aggregate shuffles only one row per key per task, even for hot keys.
    values_sql = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    row_agg = expr(
        f"{agg_func}(struct({values_sql}), struct({', '.join(order)})) AS chosen"
    )
    columns = [
        f"`{name}`" if name in keys else f"chosen.`{name}`" for name in rows.columns
    ]
    return rows.groupBy(*keys).agg(row_agg).selectExpr(*columns)


def insert_if_absent(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Patch:
    """Insert the first batch row for each key that is not in `existing` (first write wins)."""
    deduplicated = first_per_key(batch, keys, order)
    return Patch(add=deduplicated.join(existing.select(*keys), list(keys), "left_anti"))


def upsert(batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Patch:
    """Upsert the last batch row for each key (last write wins), even if it is unchanged."""
    return Patch(
        drop=batch.select(*keys).distinct(), add=last_per_key(batch, keys, order)
    )


def overwrite(rows: DataFrame, keys: Sequence[str]) -> Patch:
    """Upsert `rows` without deduplicating. They must already be unique by `keys`."""
    return Patch(drop=rows.select(*keys), add=rows)


def delete_keys(keys: DataFrame) -> Patch:
    """Delete the given keys. Nulls, duplicates and unknown keys are ignored."""
    return Patch(drop=keys.dropna().distinct())
