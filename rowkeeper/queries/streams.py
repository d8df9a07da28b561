"""Streaming jobs run by replaying a stored table in chunks, with a restart between chunks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowkeeper import Warehouse, open_tables
from rowkeeper.operators.keyed import union_all
from rowkeeper.operators.stacked import stack
from rowkeeper.plans.initial_copy import copy_tables
from rowkeeper.runtime import new_work_path
from rowkeeper.schema import TableReader
from rowkeeper.streaming import (
    enrichment,
    lag,
    raw_ingest,
    replica,
    snapshot,
    user_history,
)
from rowkeeper.streaming.replay import replay
from rowkeeper.tables import (
    API_RESPONSES,
    CHANGE_FEED,
    COMMENTS,
    POSTS,
    PUBLISHED,
    RAW_TABLES,
    SNAPSHOT,
    STAGE,
    USERS,
)


def _replay_change_feed(
    reader: TableReader, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    replay(reader.read(CHANGE_FEED), CHANGE_FEED, "unix_millis(received_at)", job)


def replicate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the published tables, stream the change feed into them and return the stacked rows."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, new_work_path(spark, "replica"))
    copy_tables(reader, warehouse, PUBLISHED)
    _replay_change_feed(
        reader, partial(replica.replicate, warehouse=warehouse, tables=PUBLISHED)
    )
    return stack(warehouse.current(), PUBLISHED)


def stream_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return the comment count per post."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse.working_copy(reader, [COMMENTS])
    _replay_change_feed(
        reader, partial(enrichment.maintain_comment_counts, warehouse=warehouse)
    )
    return warehouse.read(enrichment.COMMENT_COUNTS)


def stream_enriched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the changes to posts, users and comments and return the enriched posts."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse.working_copy(reader, RAW_TABLES)
    _replay_change_feed(
        reader, partial(enrichment.maintain_enriched_posts, warehouse=warehouse)
    )
    return warehouse.read(enrichment.ENRICHED_POSTS)


def stream_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return the SCD Type 2 history of user names and emails."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse.working_copy(reader, [USERS])
    _replay_change_feed(
        reader, partial(user_history.maintain_user_history, warehouse=warehouse)
    )
    return warehouse.read(user_history.USER_HISTORY)


def stream_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return replication volume and lag per table and hour."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, new_work_path(spark, "lag"))
    _replay_change_feed(
        reader, partial(lag.monitor_lag, warehouse=warehouse, tables=PUBLISHED)
    )
    return warehouse.read(lag.REPLICATION_LAG)


def stream_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged rows in file order and return the merged snapshot."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse.working_copy(reader, [SNAPSHOT])
    job = partial(snapshot.maintain_snapshot, warehouse=warehouse)
    replay(reader.read(STAGE), STAGE, "_metadata.row_index", job)
    return warehouse.read(SNAPSHOT)


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all API responses as a stream and return all raw table rows in a common schema."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse.working_copy(reader, RAW_TABLES)
    job = partial(raw_ingest.ingest_responses, warehouse=warehouse)
    replay(reader.read(API_RESPONSES), API_RESPONSES, "unix_millis(fetched_at)", job)

    lineage_columns = ("ingested_run_id", "ingested_at_epoch_ms")
    projections = {
        POSTS: ("'posts'", "id", "user_id", "title", "body"),
        USERS: ("'users'", "id", "bigint(NULL)", "name", "email"),
        COMMENTS: ("'comments'", "id", "post_id", "name", "body"),
    }
    final_state = warehouse.current()
    return union_all(
        final_state.read(table)
        .selectExpr(*columns, *lineage_columns)
        .toDF("dataset", "id", "parent_id", "heading", "detail", *lineage_columns)
        for table, columns in projections.items()
    )
