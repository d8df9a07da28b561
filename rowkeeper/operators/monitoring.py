"""Replication monitoring: sync progress, lag, and canary rows written to the run log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from rowkeeper.functions.literals import quoted
from rowkeeper.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    truncate_to_utc_hour,
)
from rowkeeper.operators.changes import filter_changes_for_tables
from rowkeeper.operators.ordering import KeyOrder
from rowkeeper.operators.sketches import quantiles
from rowkeeper.operators.stacked import filter_by_tables
from rowkeeper.schema import Table
from rowkeeper.tables import RUN_LOG

CANARY_PREFIX = "region-migration-canary-"
ALLOWED_LAG_US = 3 * MICROS_PER_SECOND

# PostgreSQL's single-letter state codes for subscribed tables.
SYNC_STATES = {
    "i": "INITIALIZE",
    "d": "DATA COPY",
    "f": "FINISHED TABLE COPY",
    "s": "SYNCHRONIZED",
    "r": "READY",
}

_LAG_US = micros_between("committed_at", "received_at")


def replication_status(
    sync_state: DataFrame,
    change_feed: DataFrame,
    target: DataFrame,
    tables: Sequence[Table],
) -> DataFrame:
    """Report progress, pending changes and target row count for each table in `sync_state`."""
    is_pending = "applied_seq IS NULL OR seq > applied_seq"
    applied_offsets = filter_by_tables(sync_state, tables).select(
        "table_name", "applied_seq"
    )
    progress = (
        filter_changes_for_tables(change_feed, tables)
        .select("table_name", "seq", "committed_at", "received_at")
        .distinct()
        .join(broadcast(applied_offsets), "table_name")  # At most one row per table.
        .groupBy("table_name")
        .agg(
            expr("max(seq) AS received_seq"),
            expr("max(received_at) AS last_received_at"),
            expr(f"count_if({is_pending}) AS pending_changes"),
            expr(f"min(if({is_pending}, committed_at, NULL)) AS oldest_pending_at"),
        )
    )
    target_counts = target.groupBy("table_name").agg(
        expr("count(*) AS target_row_count")
    )
    state_cases = " ".join(
        f"WHEN '{code}' THEN '{label}'" for code, label in SYNC_STATES.items()
    )
    return (
        sync_state.join(progress, "table_name", "left")
        .join(target_counts, "table_name", "left")
        .selectExpr(
            "table_name",
            f"CASE state_code {state_cases} ELSE state_code END AS state_description",
            "applied_seq",
            "received_seq",
            "last_received_at",
            "coalesce(pending_changes, 0) AS pending_changes",
            "oldest_pending_at",
            "coalesce(target_row_count, 0) AS target_row_count",
        )
    )


def hourly_lag(changes: DataFrame, allowed_lag_us: int = ALLOWED_LAG_US) -> DataFrame:
    """Aggregate change counts and lag by table and UTC commit hour (batch or streaming)."""
    lags = changes.selectExpr(
        "seq",
        "table_name",
        "op",
        f"{truncate_to_utc_hour('committed_at')} AS hour_start",
        f"{_LAG_US} AS lag_us",
    )
    return (
        lags.dropDuplicates(["seq"])
        .groupBy("table_name", "hour_start")
        .agg(
            expr("count_if(op = 'I') AS inserts"),
            expr("count_if(op = 'U') AS updates"),
            expr("count_if(op = 'D') AS deletes"),
            expr("count_if(op = 'T') AS truncates"),
            expr("max(lag_us) AS max_lag_us"),
            expr(f"count_if(lag_us > {allowed_lag_us:d}) AS slow_changes"),
        )
    )


def lag_percentiles(
    changes: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the commit-to-delivery lag for each table."""
    lags = changes.selectExpr("table_name", "seq", f"{_LAG_US} AS lag_us").distinct()
    return quantiles(
        lags, "table_name", "lag_us", [p / 100 for p in percentiles]
    ).selectExpr(
        "table_name",
        f"array({', '.join(map(str, percentiles))})[quantile_no] AS pct",
        "quantile AS lag_us",
        "row_count AS change_count",
    )


def canary_outcomes(
    source_log: DataFrame, target_log: DataFrame, prefix: str = CANARY_PREFIX
) -> DataFrame:
    """Classify each canary id in either log as 'match', 'different', 'missing' or 'extra'."""
    row_struct = f"struct({', '.join(RUN_LOG.data_columns)})"
    source_df = source_log.selectExpr("id", f"{row_struct} AS ours")
    target_df = target_log.selectExpr("id", f"{row_struct} AS theirs")
    return (
        source_df.join(target_df, "id", "full")
        .filter(
            col("ours.run_id").startswith(prefix)
            | col("theirs.run_id").startswith(prefix)
        )
        .selectExpr(
            "id",
            "coalesce(ours, theirs).run_id AS run_id",
            """CASE WHEN theirs IS NULL THEN 'missing' WHEN ours IS NULL THEN 'extra'
               WHEN ours <=> theirs THEN 'match' ELSE 'different' END AS outcome""",
        )
    )


def canary_deliveries(
    change_feed: DataFrame,
    prefix: str = CANARY_PREFIX,
    allowed_lag_us: int = ALLOWED_LAG_US,
) -> DataFrame:
    """Pair each canary insert with its key's next delete and check both against the lag limit."""
    events = (
        filter_changes_for_tables(change_feed, [RUN_LOG])
        .filter(f"op = 'D' OR (op = 'I' AND startswith(run_id, {quoted(prefix)}))")
        .selectExpr("seq", "op", "row_key", "run_id", f"{_LAG_US} AS lag_us")
    )
    paired = KeyOrder.of(events, ["row_key"], ["seq"]).scan(
        events.distinct(),
        following={"removal": "if(op = 'D', struct(seq, lag_us), NULL)"},
    )
    return paired.filter("op = 'I'").selectExpr(
        "seq AS insert_seq",
        "run_id",
        "removal.seq AS delete_seq",
        "lag_us AS insert_lag_us",
        "removal.lag_us AS delete_lag_us",
        f"removal IS NOT NULL AND greatest(lag_us, removal.lag_us) <= {allowed_lag_us:d} AS passed",
    )
