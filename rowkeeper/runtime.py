"""Runtime utilities for jobs: work directories, Parquet writes and concurrent execution."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rowkeeper.sources.filesystem import FileSystem

_TEMP_DIR_LOCK = threading.Lock()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below the shared folder that `spark.checkpoint.dir` names.

    Only a local session may leave the setting out, and then gets a temporary folder. On a cluster
    such a folder would differ from machine to machine and vanish with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        with _TEMP_DIR_LOCK:
            root = _get_temp_dir().name
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is created on first use and removed at process exit."""
    return tempfile.TemporaryDirectory(prefix="rowkeeper-", ignore_cleanup_errors=True)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the checkout to the workers' PYTHONPATH so the library need not be installed."""
    root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


@dataclass(frozen=True)
class WriteResult:
    """The output path, schema and observed metrics of a Parquet write."""

    spark: SparkSession
    path: str
    schema: StructType
    metrics: dict[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def write_table(
    df: DataFrame,
    path: str,
    metrics: Mapping[str, str] | None = None,
    projection: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> WriteResult:
    """Write `df` to a new Parquet directory.

    `metrics` are SQL aggregates computed during the write to avoid a second pass. They are
    evaluated before the SQL expressions in `projection`, so they can use columns that it drops.
    """
    observation = Observation()
    if metrics:
        aggregates = [expr(f"{sql} AS `{name}`") for name, sql in metrics.items()]
        df = df.observe(observation, *aggregates)
    if projection:
        df = df.selectExpr(*projection)
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
    return WriteResult(
        df.sparkSession, path, df.schema, observation.get if metrics else {}
    )


def write_result(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a new work directory and return a DataFrame that reads it back."""
    return write_table(df, new_work_path(df.sparkSession, prefix)).rows


class ScratchSpace:
    """Context manager that materializes intermediate tables and deletes them on exit.

    Reused results are written to shared storage rather than cached, so they survive executor loss
    and Spark knows their actual size when choosing a join strategy. Spark can also split skewed
    join partitions of a materialized table, which it cannot do directly after an aggregation.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = new_work_path(spark, "scratch")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        FileSystem(self._spark, self.folder).remove_own_folder(self.folder)

    def save(
        self, df: DataFrame, metrics: Mapping[str, str] | None = None
    ) -> WriteResult:
        result = write_table(df, f"{self.folder}/{uuid.uuid4().hex}", metrics)
        return WriteResult(self._spark, result.path, result.schema, result.metrics)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent steps as parallel Spark jobs and return their results in order.

    Waits for all steps to finish before returning or raising the first error in step order.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
