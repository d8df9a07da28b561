"""Low-cost approximate queries for planning a load or a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper import open_tables
from rowkeeper.operators import sketches
from rowkeeper.operators.changes import filter_changes_for_tables
from rowkeeper.operators.drift import sampled_drift
from rowkeeper.operators.keyed import union_all
from rowkeeper.operators.monitoring import lag_percentiles
from rowkeeper.operators.stacked import stack
from rowkeeper.plans.forecast import backtest
from rowkeeper.tables import (
    CHANGE_FEED,
    COMMENTS,
    HISTORY,
    POSTS,
    PUBLISHED,
    TARGET_ROWS,
)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every source and target column."""
    reader = open_tables(spark, data_dir)
    sides = {"source": stack(reader, PUBLISHED), "target": reader.read(TARGET_ROWS)}
    return union_all(
        sketches.column_profile(df, PUBLISHED).selectExpr(f"'{side}' AS side", "*")
        for side, df in sides.items()
    )


def approx_key_split_points(
    spark: SparkSession, data_dir: str, pieces: int = 16
) -> DataFrame:
    """Estimate keys that evenly partition each published table for parallel reads and copies."""
    return sketches.key_split_points(
        stack(open_tables(spark, data_dir), PUBLISHED), pieces
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the post and user ids that account for at least 1% of an enrichment input's rows."""
    reader = open_tables(spark, data_dir)
    return union_all(
        sketches.hot_keys(reader.read(table), column).selectExpr(
            f"'{table.name}.{column}' AS key_column", "*"
        )
        for table, column in ((COMMENTS, "post_id"), (POSTS, "user_id"))
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate replication lag percentiles per table, for sizing the cutover freeze window."""
    return lag_percentiles(
        filter_changes_for_tables(
            open_tables(spark, data_dir).read(CHANGE_FEED), PUBLISHED
        )
    )


def sampled_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of drifted keys per table from a deterministic 10% sample."""
    reader = open_tables(spark, data_dir)
    return sampled_drift(stack(reader, PUBLISHED), reader.read(TARGET_ROWS), PUBLISHED)


def post_change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's predicted change probability and outcome for the history's last 14 days."""
    return backtest(open_tables(spark, data_dir).read(HISTORY), "post_id").scores
