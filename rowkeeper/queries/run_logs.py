"""Queries for applying run events from multiple loaders to their shared run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper import Warehouse, open_tables
from rowkeeper.operators.runs import FAILED, SUCCESS
from rowkeeper.plans.run_log import log_outcomes, log_starts
from rowkeeper.tables import FLEET_RUN_LOG, RUN_EVENTS


def start_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each newly started run once, with a new id, and return the shared run log."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse.working_copy(reader, [FLEET_RUN_LOG])
    starts_df = reader.read(RUN_EVENTS).filter("kind = 'start'")
    with warehouse.commit() as txn:
        log_starts(
            txn, starts_df.selectExpr("run_id", "event_at AS started_at"), FLEET_RUN_LOG
        )
    return warehouse.read(FLEET_RUN_LOG)


def finish_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each logged run with its latest reported outcome and return the shared run log."""
    reader = open_tables(spark, data_dir)
    warehouse = Warehouse.working_copy(reader, [FLEET_RUN_LOG])
    outcomes_df = (
        reader.read(RUN_EVENTS)
        .filter(f"kind = 'finish' AND status IN ('{SUCCESS}', '{FAILED}')")
        .withColumnRenamed("event_at", "finished_at")
    )
    with warehouse.commit() as txn:
        log_outcomes(txn, outcomes_df, ["finished_at", "event_id"], FLEET_RUN_LOG)
    return warehouse.read(FLEET_RUN_LOG)
