"""Shared sink for all streaming jobs, with one warehouse commit per micro-batch.

Spark delivers each micro-batch at least once. Every job therefore stores enough state to make
reprocessing idempotent, and commits that state in the same transaction as its tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowkeeper.runtime import ScratchSpace
from rowkeeper.sources.warehouse import Transaction, Warehouse

BatchHandler = Callable[[Transaction, ScratchSpace, DataFrame], object]


def build_warehouse_writer(
    stream: DataFrame, warehouse: Warehouse, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that runs `handler` on each micro-batch in its own transaction.

    The caller sets the trigger and checkpoint location.
    """

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        with ScratchSpace(warehouse.spark) as scratch, warehouse.commit() as txn:
            handler(txn, scratch, batch)

    return stream.writeStream.foreachBatch(commit_batch)


def _run(writer: DataStreamWriter, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    _run(writer.trigger(availableNow=True), checkpoint)


def run_on_interval(writer: DataStreamWriter, checkpoint: str, interval: str) -> None:
    """Resume from the checkpoint and trigger every `interval` (e.g. '5 minutes') until stopped."""
    _run(writer.trigger(processingTime=interval), checkpoint)
