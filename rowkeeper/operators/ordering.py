"""Skew-resistant row numbering and lag/lead window functions.

A window sends all rows for a key to one task. To avoid this, large groups are range-partitioned
into *slices* of consecutive rows. The window runs per slice, and cross-slice information (row
counts, first and last values) comes from a summary with one row per slice.

Slice boundaries are sampled. They affect only how the work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from rowkeeper.functions.literals import literal_array

MAX_SLICES = 8192
SAMPLES_PER_SLICE = 8
# Groups with fewer rows than this are not worth splitting.
MIN_SLICE_ROWS = 20_000


def count_at_or_below(boundaries: Column, size: int, columns: Sequence[str]) -> Column:
    """Binary search `size` sorted `boundaries` to count those at or below a row's `columns`."""
    row = struct(*columns)
    steps = literal_array(
        [1 << bit for bit in reversed(range(size.bit_length()))], "int"
    )

    def advance(acc: Column, step: Column) -> Column:
        return when(
            try_element_at(boundaries, acc + step) <= row, acc + step
        ).otherwise(acc)

    return aggregate(steps, lit(0), advance)


def _slice_index(
    rows: DataFrame, columns: Sequence[str], boundaries: Sequence[Row]
) -> Column:
    boundary_type = rows.select(*columns).schema.simpleString()
    boundary_array = literal_array(
        [boundary.asDict() for boundary in boundaries], boundary_type
    )
    return count_at_or_below(boundary_array, len(boundaries), columns)


def _sample_and_count(rows: DataFrame, columns: Sequence[str]) -> tuple[list[Row], int]:
    """Compute a sorted uniform sample of bounded size and the exact row count in one pass."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(4 * num_partitions, MAX_SLICES) * SAMPLES_PER_SLICE
    sample_sql = ", ".join(f"min_by(`{name}`, _draw) AS `{name}`" for name in columns)
    buckets = (
        rows.select(*columns, xxhash64(*columns).alias("_draw"))
        .groupBy(F.expr(f"pmod(_draw, {num_buckets})"))
        .agg(F.expr(f"struct({sample_sql}) AS point"), F.expr("count(*) AS size"))
        .collect()
    )
    return sorted(row.point for row in buckets), sum(row.size for row in buckets)


def row_numbers(
    rows: DataFrame, order: Sequence[str], first: int = 1, row_count: int | None = None
) -> Column:
    """Return a column that numbers `rows` consecutively from `first`, sorted by `order`.

    The `order` columns must be non-null integers or strings. The result can be applied to any
    DataFrame with the same `order` values. `rows` is scanned twice, to choose slice boundaries and
    to count rows per slice, unless a known `row_count` shows that one slice is enough.
    """
    boundaries = []
    if row_count is None or row_count > MIN_SLICE_ROWS:
        sample, total_rows = _sample_and_count(rows, order)
        num_slices = min(
            len(sample) // SAMPLES_PER_SLICE, math.ceil(total_rows / MIN_SLICE_ROWS)
        )
        boundaries = [
            sample[len(sample) * n // num_slices] for n in range(1, num_slices)
        ]
    slice_index = _slice_index(rows, order, boundaries)
    slice_sizes = (
        dict(rows.groupBy(slice_index).count().collect()) if boundaries else {}
    )
    offsets = accumulate(
        (slice_sizes.get(n, 0) for n in range(len(boundaries))), initial=first - 1
    )
    local_row_number = row_number().over(
        Window.partitionBy(slice_index).orderBy(*order)
    )
    return literal_array(list(offsets), "bigint")[slice_index] + local_row_number


@dataclass(frozen=True)
class KeyOrder:
    """A per-key row ordering, with the boundaries (`cuts`) that split hot keys into slices.

    Key and order columns must be non-null integers or strings that together identify a row.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[Row, ...] = ()

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> KeyOrder:
        """Detect keys with more than one task's share of `rows` and split them into even slices."""
        sample, total_rows = _sample_and_count(rows, [*keys, *order])
        boundaries: list[Row] = []
        for _, group in groupby(sample, key=lambda row: row[: len(keys)]):
            key_sample = list(group)
            if len(key_sample) * total_rows > MIN_SLICE_ROWS * len(sample):
                boundaries += key_sample[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        return cls(tuple(keys), tuple(order), tuple(boundaries))

    def scan(
        self,
        rows: DataFrame,
        *,
        number: str | None = None,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add row number, lag and lead columns, computed within each key.

        `number` names a 1-based row number column. `previous` and `following` map new column names
        to SQL expressions; each takes the nearest non-null value before or after the row.
        """
        previous, following = previous or {}, following or {}
        specs = [(name, expr, "lag") for name, expr in previous.items()]
        specs += [(name, expr, "lead") for name, expr in following.items()]
        partition_cols = [*self.keys, "_slice"] if self.cuts else list(self.keys)
        over = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(self.order)})"
        new_columns = {
            name: f"{func}({expr}) IGNORE NULLS {over}" for name, expr, func in specs
        }
        if number:
            new_columns[number] = f"CAST(row_number() {over} AS bigint)"
        window_exprs = [f"{sql} AS `{name}`" for name, sql in new_columns.items()]
        if not self.cuts:
            return rows.selectExpr("*", *window_exprs)

        sliced = rows.withColumn("_slice", self._hot_slice(rows))
        merge_exprs = [
            f"coalesce(`{name}`, `_other_{name}`) AS `{name}`" for name, _, _ in specs
        ]
        if number:
            merge_exprs.append(f"`{number}` + coalesce(_earlier_rows, 0) AS `{number}`")
        return (
            sliced.selectExpr("*", *window_exprs)
            .join(self._across_slices(sliced, specs), partition_cols, "left")
            .selectExpr(*(f"`{name}`" for name in rows.columns), *merge_exprs)
        )

    def _hot_slice(self, rows: DataFrame) -> Column:
        """Return each row's slice index, or -1 if its key is not split."""
        hot_keys = sorted({boundary[: len(self.keys)] for boundary in self.cuts})
        key_type = rows.select(*self.keys).schema.simpleString()
        hot_key_array = literal_array(
            [dict(zip(self.keys, key)) for key in hot_keys], key_type
        )
        index = _slice_index(rows, [*self.keys, *self.order], self.cuts)
        return when(array_contains(hot_key_array, struct(*self.keys)), index).otherwise(
            -1
        )

    def _across_slices(
        self, sliced: DataFrame, specs: list[tuple[str, str, str]]
    ) -> DataFrame:
        """Compute each hot-key slice's row offset and the nearest non-null values outside it."""
        over = f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _slice)"
        agg_exprs = ["count(*) AS _rows"]
        window_exprs = [f"sum(_rows) {over} - _rows AS _earlier_rows"]
        for name, expr, func in specs:
            agg_func = "max_by" if func == "lag" else "min_by"
            sort_key = f"if(({expr}) IS NULL, NULL, struct({', '.join(self.order)}))"
            agg_exprs.append(f"{agg_func}({expr}, {sort_key}) AS `_edge_{name}`")
            window_exprs.append(
                f"{func}(`_edge_{name}`) IGNORE NULLS {over} AS `_other_{name}`"
            )
        return (
            sliced.filter("_slice >= 0")
            .groupBy(*self.keys, "_slice")
            .agg(*map(F.expr, agg_exprs))
            .selectExpr(*self.keys, "_slice", *window_exprs)
        )
