"""Table replication from a streaming change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowkeeper.plans.replication import Replica
from rowkeeper.schema import Table
from rowkeeper.sources.warehouse import Warehouse
from rowkeeper.streaming.sink import build_warehouse_writer


def replicate(
    feed: DataFrame, warehouse: Warehouse, tables: Sequence[Table]
) -> DataStreamWriter:
    """Apply a change feed to the replicas of `tables`, recording each table's offset per batch.

    Offsets are shared with `catch_up`, so the stream can resume where a migration ended.
    """
    return build_warehouse_writer(feed, warehouse, Replica(tables).apply)
