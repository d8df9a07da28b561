"""Maintain hourly replication volume and lag metrics per table from a change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowkeeper.operators.changes import filter_changes_for_tables
from rowkeeper.operators.keyed import overwrite
from rowkeeper.operators.monitoring import hourly_lag
from rowkeeper.runtime import ScratchSpace
from rowkeeper.schema import Field, Table
from rowkeeper.sources.warehouse import Transaction, Warehouse
from rowkeeper.streaming.sink import build_warehouse_writer

REPLICATION_LAG = Table(
    "replication_lag",
    (
        Field("table_name"),
        Field("hour_start", "timestamp"),
        Field("inserts", "bigint"),
        Field("updates", "bigint"),
        Field("deletes", "bigint"),
        Field("truncates", "bigint"),
        Field("max_lag_us", "bigint"),
        Field("slow_changes", "bigint"),
    ),
)


def _process_batch(
    draft: Transaction, scratch: ScratchSpace, updated: DataFrame
) -> None:
    metrics_df = scratch.save(updated).rows
    draft.patch(REPLICATION_LAG, overwrite(metrics_df, ["table_name", "hour_start"]))


def monitor_lag(
    feed: DataFrame, warehouse: Warehouse, tables: Sequence[Table]
) -> DataStreamWriter:
    """Return a stream writer that upserts each micro-batch's affected hours into `REPLICATION_LAG`.

    There is no watermark, because it would drop the late-arriving changes this job must count.
    Streaming state therefore holds one `seq` per change; use the RocksDB state store.
    """
    warehouse.create_missing([REPLICATION_LAG])
    metrics_df = hourly_lag(filter_changes_for_tables(feed, tables))
    return build_warehouse_writer(metrics_df, warehouse, _process_batch).outputMode(
        "update"
    )
