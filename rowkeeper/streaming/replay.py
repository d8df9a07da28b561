"""Replay a stored table through a streaming job, for backfills and restart testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowkeeper.runtime import new_work_path
from rowkeeper.schema import Table
from rowkeeper.sources.filesystem import FileSystem
from rowkeeper.streaming.sink import run_available_now


def read_landing(
    spark: SparkSession, path: str, table: Table, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read Parquet files under `path` recursively as a stream, using the table's schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def replay(
    df: DataFrame,
    table: Table,
    arrival_expr: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay all rows in roughly equal batches, ordered by the integer SQL `arrival_expr`.

    The query stops after each batch and restarts from its checkpoint for the next.
    """
    spark = df.sparkSession
    work_dir = new_work_path(spark, "replay")
    checkpoint = new_work_path(spark, "stream-checkpoint")
    fs = FileSystem(spark, work_dir)
    quantiles = [n / num_batches for n in range(1, num_batches)]
    bounds = df.selectExpr(f"{arrival_expr} AS arrival").approxQuantile(
        "arrival", quantiles, 0.01
    )
    batch_expr = " + ".join(
        ["0", *(f"int({arrival_expr} > {int(bound)})" for bound in bounds)]
    )
    batched = df.selectExpr(*table.casts, f"{batch_expr} AS delivery")
    try:
        batched.write.partitionBy("delivery").parquet(f"{work_dir}/waiting")
        fs.make_folder(f"{work_dir}/landing")
        writer = build_writer(read_landing(spark, f"{work_dir}/landing", table))
        for batch_index in range(num_batches):
            if fs.exists(partition_dir := f"{work_dir}/waiting/delivery={batch_index}"):
                fs.rename(partition_dir, f"{work_dir}/landing/{batch_index}")
                run_available_now(writer, checkpoint)
    finally:
        fs.remove_own_folder(work_dir)
