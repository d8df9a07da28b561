"""Queries that validate landed API responses and load their records into individual raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper import Dataset, Warehouse, open_tables
from rowkeeper.operators import records, responses
from rowkeeper.plans.extract import extract
from rowkeeper.plans.load import log_invalid_fetches
from rowkeeper.tables import (
    API_RESPONSES,
    COMMENT_RECORDS,
    DATASETS,
    POST_RECORDS,
    POSTS,
    RUN_LOG,
    USER_RECORDS,
)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read(API_RESPONSES)


def check_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each response's HTTP status and JSON structure before its records are processed."""
    return responses.check_responses(_read_responses(spark, data_dir))


def split_payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid responses into one row per record (valid or not) with its position and JSON."""
    return responses.split_records(_read_responses(spark, data_dir), DATASETS)


def profile_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data volume and the first record of each fetch, per dataset."""
    return responses.profile_fetches(_read_responses(spark, data_dir))


def api_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each fetch's JSON keys and value types to detect added, renamed or retyped fields."""
    return responses.key_drift(_read_responses(spark, data_dir), DATASETS)


def check_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that lack required top-level keys, with the names of the missing keys."""
    return records.check_required_keys(_read_responses(spark, data_dir), DATASETS)


def check_nested_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user records whose address, coordinates or company is not an object or lacks keys."""
    return records.check_nested_objects(_read_responses(spark, data_dir), USER_RECORDS)


def check_record_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw table constraint violations: nulls, malformed ids and text that is too long."""
    return records.check_values(_read_responses(spark, data_dir), DATASETS)


def explain_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each invalid fetch's errors by cause and flag the error that fails its run."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse.working_copy(reader, [RUN_LOG])
    return log_invalid_fetches(warehouse, reader.read(API_RESPONSES)).drop(
        "http_status"
    )


def ignored_post_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates to existing posts that are ignored because the raw table is insert-only."""
    reader = open_tables(spark, data_dir)
    return records.find_ignored_updates(
        reader.read(API_RESPONSES), reader.read(POSTS), POST_RECORDS
    )


def _typed_records(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    dataset_responses = responses.filter_by_datasets(
        _read_responses(spark, data_dir), [dataset]
    )
    parsed = records.parse_records(
        responses.deduplicate_responses(dataset_responses), [dataset]
    )
    return records.valid_rows(parsed, dataset, "response_id", "pos")


def map_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map valid post records to the raw table's columns, keeping response id and position."""
    return _typed_records(spark, data_dir, POST_RECORDS)


def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested objects of valid user records, keeping response id and position."""
    return _typed_records(spark, data_dir, USER_RECORDS)


def map_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map valid comment records to the raw table's columns, keeping response id and position."""
    return _typed_records(spark, data_dir, COMMENT_RECORDS)


def _extract_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse.working_copy(reader, [dataset.table])
    dataset_responses = responses.filter_by_datasets(
        responses.with_fetch_time(reader.read(API_RESPONSES)), [dataset]
    )
    extract(warehouse, dataset_responses, datasets=[dataset], quarantine=True)
    return warehouse.read(dataset.table)


def insert_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first valid record per new id across all fetches and return the raw posts."""
    return _extract_dataset(spark, data_dir, POST_RECORDS)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid record per id across all fetches and return the raw users."""
    return _extract_dataset(spark, data_dir, USER_RECORDS)


def upsert_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid record per id across all fetches and return the raw comments."""
    return _extract_dataset(spark, data_dir, COMMENT_RECORDS)
