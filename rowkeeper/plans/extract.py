"""The extract step: load landed responses into the raw tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from rowkeeper.errors import RejectedFetch
from rowkeeper.functions.literals import quoted
from rowkeeper.operators.enrich import add_lineage_columns
from rowkeeper.operators.keyed import Patch, insert_if_absent, upsert
from rowkeeper.operators.records import (
    error_order_sql,
    error_message_sql,
    parse_records,
    rejected_rows,
    valid_rows,
)
from rowkeeper.operators.responses import (
    RECORD_ORDER,
    deduplicate_responses,
    with_fetch_time,
)
from rowkeeper.operators.runs import Run
from rowkeeper.plans.run_log import format_counts
from rowkeeper.runtime import ScratchSpace, run_concurrently
from rowkeeper.schema import Dataset
from rowkeeper.sources.warehouse import Transaction, Warehouse
from rowkeeper.tables import DATASETS, QUARANTINE

log = logging.getLogger(__name__)


def extract(
    warehouse: Warehouse,
    responses_df: DataFrame,
    run: Run | None = None,
    *,
    datasets: Sequence[Dataset] = DATASETS,
    quarantine: bool = False,
) -> dict[str, int]:
    """Validate responses and write their records to the raw tables in one commit.

    Lineage columns come from `run` if given, otherwise from each row's fetch. Any invalid response
    or record raises `RejectedFetch` before a table is modified. With `quarantine`, invalid input is
    quarantined instead and the rest is loaded. Returns the received and written counts.
    """
    metrics = {
        "unsound_responses": "count_if(pos IS NULL)",
        "invalid_records": "count_if(pos IS NOT NULL AND reason IS NOT NULL)",
        "first_fault": _first_error_sql(responses_df, datasets),
    }
    for dataset in datasets:
        metrics[dataset.name] = (
            f"count_if(dataset = {quoted(dataset.name)} AND reason IS NULL)"
        )

    with ScratchSpace(warehouse.spark) as scratch:
        deduplicated_df = deduplicate_responses(
            with_fetch_time(responses_df).drop("fetched_at")
        )
        parsed = scratch.save(parse_records(deduplicated_df, datasets), metrics)
        counts = {
            name: parsed.metrics[name]
            for name in ("unsound_responses", "invalid_records")
        }
        if any(counts.values()) and not quarantine:
            raise RejectedFetch(**counts, first_fault=parsed.metrics["first_fault"])
        with warehouse.commit() as txn:
            steps = [
                partial(_write_raw, txn, parsed.rows, dataset, run)
                for dataset in datasets
            ]
            if quarantine:
                steps.append(partial(set_aside, txn, parsed.rows))
            inserted_counts = run_concurrently(warehouse.spark, *steps)

    for dataset, inserted in zip(datasets, inserted_counts):
        received = counts[f"{dataset.name}_received"] = parsed.metrics[dataset.name]
        if dataset.keep == "first":
            counts[f"{dataset.name}_inserted"] = inserted
            counts[f"{dataset.name}_skipped"] = received - inserted
        else:
            counts[f"{dataset.name}_affected"] = received
    log.info("extracted %s", format_counts(counts))
    return counts


def _first_error_sql(responses_df: DataFrame, datasets: Sequence[Dataset]) -> str:
    """Build a SQL aggregate over parsed records that describes the first error blocking the load."""
    reason_expr = (
        "concat_ws(': ', reason, error)"
        if "error" in responses_df.columns
        else "reason"
    )
    error_struct = (
        f"struct({error_order_sql(datasets)}, {error_message_sql(reason_expr)} AS text)"
    )
    return f"min(if(reason IS NULL, NULL, {error_struct})).text"


def _write_raw(
    draft: Transaction, parsed: DataFrame, dataset: Dataset, run: Run | None
) -> int:
    table = dataset.table
    valid_df = valid_rows(parsed, dataset, *RECORD_ORDER)
    if run:
        valid_df = add_lineage_columns(valid_df, "ingested", run.id, run.epoch_ms)
    else:
        valid_df = valid_df.selectExpr(
            "*",
            "run_id AS ingested_run_id",
            "unix_millis(timestamp_micros(time_us)) AS ingested_at_epoch_ms",
        )
    draft.create(table)
    if dataset.keep == "first":
        patch = insert_if_absent(
            draft.read_around(table, valid_df), valid_df, [table.key], RECORD_ORDER
        )
    else:
        patch = upsert(valid_df, [table.key], RECORD_ORDER)
    return draft.patch(table, patch)


def set_aside(draft: Transaction, parsed: DataFrame) -> int:
    """Quarantine the rows rejected by `parse_records`, skipping already quarantined responses."""
    draft.create(QUARANTINE)
    existing_ids_df = (
        draft.read_around(QUARANTINE, parsed).select("response_id").distinct()
    )
    new_df = rejected_rows(parsed).join(existing_ids_df, "response_id", "left_anti")
    return draft.patch(QUARANTINE, Patch(add=new_df))
