"""Streaming ingestion of API responses into the raw tables.

Records are ordered by `response_id` and position within the response, not by arrival time. The job
tracks the source record of each row to determine whether a late-arriving record should replace it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowkeeper.operators.keyed import first_per_key, last_per_key, overwrite
from rowkeeper.operators.records import parse_records, valid_rows
from rowkeeper.operators.responses import deduplicate_responses
from rowkeeper.plans.extract import set_aside
from rowkeeper.runtime import ScratchSpace, run_concurrently
from rowkeeper.schema import Dataset, Field, Table
from rowkeeper.sources.warehouse import Transaction, Warehouse
from rowkeeper.streaming.sink import build_warehouse_writer
from rowkeeper.tables import DATASETS, QUARANTINE

_ORDER_COLUMNS = ("response_id", "pos")


def origins_table(dataset: Dataset) -> Table:
    """Return the state table that maps each key to the source record of its stored row."""
    key = dataset.table.key
    fields = (Field(key, "bigint"), Field("response_id", "bigint"), Field("pos", "int"))
    return Table(f"{dataset.table.name}_origins", fields, key)


def _select_records_to_upsert(
    draft: Transaction, parsed: DataFrame, dataset: Dataset
) -> DataFrame:
    """Deduplicate a batch by key and return the records that are new or supersede a stored row."""
    key = dataset.table.key
    keep_first = dataset.keep == "first"
    lineage = (
        "run_id AS ingested_run_id",
        "unix_millis(fetched_at) AS ingested_at_epoch_ms",
    )
    records = valid_rows(parsed, dataset, *_ORDER_COLUMNS, *lineage)
    ids = records.select(key).distinct()
    origins = draft.read_around(origins_table(dataset), ids).join(ids, key, "left_semi")
    deduped = (first_per_key if keep_first else last_per_key)(
        records, [key], _ORDER_COLUMNS
    )
    order_expr = f"struct({', '.join(_ORDER_COLUMNS)})"
    with_origin = deduped.join(
        origins.selectExpr(key, f"{order_expr} AS origin"), key, "left"
    )
    if not keep_first:
        return with_origin.filter(f"origin IS NULL OR {order_expr} > origin")
    # A stored row with no origin predates the stream, so it takes precedence.
    stored = draft.read_around(dataset.table, ids).join(ids, key, "left_semi")
    stored = stored.selectExpr(key, "true AS stored")
    return with_origin.join(stored, key, "left").filter(
        f"stored IS NULL OR {order_expr} < origin"
    )


def _ingest_dataset(
    draft: Transaction, scratch: ScratchSpace, parsed: DataFrame, dataset: Dataset
) -> None:
    patch = overwrite(
        scratch.save(_select_records_to_upsert(draft, parsed, dataset)).rows,
        [dataset.table.key],
    )
    tables = (dataset.table, origins_table(dataset))
    run_concurrently(
        draft.spark, *(partial(draft.patch, table, patch) for table in tables)
    )


def ingest_responses(
    responses: DataFrame, warehouse: Warehouse, datasets: Sequence[Dataset] = DATASETS
) -> DataStreamWriter:
    """Upsert records into the raw tables and quarantine each invalid response or record once."""
    warehouse.create_missing(
        [
            QUARANTINE,
            *(dataset.table for dataset in datasets),
            *map(origins_table, datasets),
        ]
    )
    metrics = {dataset.name: f"count(`{dataset.name}`)" for dataset in datasets}

    def process_batch(
        draft: Transaction, scratch: ScratchSpace, batch: DataFrame
    ) -> None:
        records = parse_records(deduplicate_responses(batch.drop("url")), datasets)
        parsed = scratch.save(records, metrics | {"_rejected": "count(reason)"})
        tasks = [
            partial(_ingest_dataset, draft, scratch, parsed.rows, dataset)
            for dataset in datasets
            if parsed.metrics[dataset.name]
        ]
        if parsed.metrics["_rejected"]:
            tasks.append(partial(set_aside, draft, parsed.rows))
        run_concurrently(draft.spark, *tasks)

    return build_warehouse_writer(responses, warehouse, process_batch)
