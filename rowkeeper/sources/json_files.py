"""Load API payloads from JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper.functions.literals import quoted
from rowkeeper.operators.records import parse_records, rejected_rows, valid_rows
from rowkeeper.runtime import ScratchSpace, run_concurrently, write_table
from rowkeeper.schema import Dataset


def read_payloads(
    spark: SparkSession, folder: str, dataset: Dataset, whole_files: bool = False
) -> DataFrame:
    """Read UTF-8 payloads as HTTP 200 responses, one per line (or per file with `whole_files`)."""
    return spark.read.text(folder, wholetext=whole_files).selectExpr(
        "_metadata.file_path",
        f"{quoted(dataset.name)} AS dataset",
        "200 AS http_status",
        "value AS body",
    )


def load_payload_files(
    spark: SparkSession,
    folder: str,
    destination: str,
    dataset: Dataset,
    whole_files: bool = False,
) -> DataFrame:
    """Parse payload files, write the valid records to `destination`/records and return them.

    Invalid payloads and records go to `destination`/rejects with their file path and reject reason.
    """
    payloads_df = read_payloads(spark, folder, dataset, whole_files)
    with ScratchSpace(spark) as scratch:
        parsed_df = scratch.save(parse_records(payloads_df, [dataset])).rows
        rejects_df = rejected_rows(parsed_df).select(
            "file_path", "pos", "text", "reason"
        )
        write_result, _ = run_concurrently(
            spark,
            lambda: write_table(
                valid_rows(parsed_df, dataset), f"{destination}/records"
            ),
            lambda: write_table(rejects_df, f"{destination}/rejects"),
        )
    return write_result.rows
