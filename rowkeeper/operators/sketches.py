"""Approximate statistics from fixed-size sketches: one pass, and only the sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rowkeeper.functions.hashing import cell_digest
from rowkeeper.operators.stacked import unpivot_columns, column_names
from rowkeeper.schema import Table

# A KLL sketch of this size has a normalized rank error of about 0.04 percent.
QUANTILE_SKETCH_SIZE = 8192
# A HyperLogLog sketch with 2**15 registers has a standard error of 0.6 percent.
DISTINCT_SKETCH_BITS = 15


def quantiles(
    df: DataFrame, group_by: str, column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Estimate quantiles of `column`, returning one row per group and probability.

    Each row has a 0-based `quantile_no`, the `quantile` and the group's exact `row_count`.
    A quantile is always one of the input values. The sketch preserves 64-bit integer precision,
    whereas `percentile_approx` would convert the values to doubles.
    """
    sketches = df.groupBy(group_by).agg(
        expr(f"kll_sketch_agg_bigint(`{column}`, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        expr("count(*) AS row_count"),
    )
    ranks = ", ".join(f"{probability!r}D" for probability in probabilities)
    return sketches.selectExpr(
        group_by,
        f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({ranks})))"
        " AS (quantile_no, quantile)",
        "row_count",
    )


def key_split_points(stacked: DataFrame, num_ranges: int = 16) -> DataFrame:
    """Estimate the keys that split each stacked table into `num_ranges` ranges of similar size."""
    probabilities = [n / num_ranges for n in range(1, num_ranges)]
    return quantiles(stacked, "table_name", "row_key", probabilities).selectExpr(
        "table_name",
        "quantile_no + 1 AS split_no",
        "quantile AS boundary_key",
        "row_count",
    )


def hot_keys(df: DataFrame, column: str, min_fraction: float = 0.01) -> DataFrame:
    """Find every value in at least `min_fraction` of the rows, and none below half that threshold.

    The sketch has 40 counters per possible hot key, which bounds the estimation error at 10% of
    `min_fraction`. Filtering at 75% of `min_fraction` allows for that error in both directions.
    """
    num_candidates = math.ceil(2 / min_fraction)
    num_counters = math.ceil(40 / min_fraction)
    return (
        df.selectExpr(
            f"approx_top_k(`{column}`, {num_candidates}, {num_counters}) AS top",
            "count(*) AS table_rows",
        )
        .selectExpr("inline(top) AS (key_value, estimated_rows)", "table_rows")
        .filter(col("estimated_rows") >= col("table_rows") * 0.75 * min_fraction)
    )


def column_profile(stacked: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for every column."""
    distinct_estimate = (
        f"hll_sketch_estimate(hll_sketch_agg(cell, {DISTINCT_SKETCH_BITS}))"
    )
    profiles = (
        unpivot_columns(stacked, tables, lambda column, _: cell_digest(column))
        .groupBy("table_name", "column_no")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(cell IS NULL) AS null_count"),
            expr(f"{distinct_estimate} AS distinct_estimate"),
        )
    )
    declared_columns = column_names(stacked.sparkSession, tables)
    return (
        declared_columns.join(profiles, ["table_name", "column_no"], "left")
        .drop("column_no", "is_key")
        .fillna(0)
    )
