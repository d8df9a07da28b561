"""Queries for enriched posts, comment counts and the orphan rows that enrichment drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper import Warehouse, open_tables
from rowkeeper.operators import enrich
from rowkeeper.operators.runs import Run, last_success_epoch_ms
from rowkeeper.plans.stage import stage_run, read_staged_batch
from rowkeeper.tables import COMMENTS, RAW_TABLES, RUN_LOG, STAGE

MANUAL_RUN = Run("manual-stage", 1_750_000_000_000_000)


def enrich_stage_load(
    spark: SparkSession, data_dir: str, run: Run = MANUAL_RUN
) -> DataFrame:
    """Stage and return every post that has a user, enriched with author, comment count and hash."""
    warehouse = Warehouse.working_copy(
        open_tables(spark, data_dir), [*RAW_TABLES, STAGE]
    )
    stage_run(warehouse, run)
    return read_staged_batch(warehouse, run.id)


def enrich_changed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally enrich posts that may be affected by raw writes since the last successful run."""
    reader = open_tables(spark, data_dir)
    watermark_ms = last_success_epoch_ms(reader.read(RUN_LOG))
    return enrich.enrich_posts_since(*map(reader.read, RAW_TABLES), watermark_ms)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts and comments that enrichment drops because their parent is missing."""
    return enrich.find_orphans(*map(open_tables(spark, data_dir).read, RAW_TABLES))


def child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per post id, whether or not that post exists."""
    return enrich.comment_counts(open_tables(spark, data_dir).read(COMMENTS))
