"""A SparkSession builder tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "rowkeeper",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With the 1 MB default, compressed JSON is parsed on one core while the others are idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A load generates more classes than the default 100 entries, forcing recompilation every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each streaming query would recompile those classes for its own class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid a sort when writing to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active SparkSession, or create one from the default settings and `overrides`."""
    settings = DEFAULT_SETTINGS | dict(overrides or {})
    active_session = SparkSession.getActiveSession()
    return active_session or SparkSession.builder.config(map=settings).getOrCreate()
