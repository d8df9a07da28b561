"""Incrementally maintain comment counts and enriched posts from a change feed.

Each job bootstraps from the warehouse's raw tables, then maintains its own replica of the columns
it needs. A micro-batch recomputes only the affected posts; a truncate triggers a full rebuild.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from rowkeeper.operators.enrich import comment_counts, enrich_posts
from rowkeeper.operators.keyed import Patch, union_all
from rowkeeper.operators.skew import lookup_join
from rowkeeper.plans.hot_keys import get_cached_hot_keys
from rowkeeper.plans.replication import EffectiveBatch, Replica
from rowkeeper.runtime import ScratchSpace, run_concurrently
from rowkeeper.schema import Field, Table
from rowkeeper.sources.warehouse import Transaction, Warehouse
from rowkeeper.streaming.sink import build_warehouse_writer
from rowkeeper.tables import BUSINESS_COLUMNS, COMMENTS, POSTS, STAGE, USERS

COMMENT_COUNTS = Table(
    "comment_counts",
    (Field("post_id", "bigint"), Field("comment_count", "bigint")),
    key="post_id",
)
ENRICHED_POSTS = Table(
    "posts_enriched",
    STAGE.narrowed(*BUSINESS_COLUMNS, "row_hash").fields,
    key="post_id",
)

_POSTS = POSTS.narrowed("id", "user_id", "title", "body")
_USERS = USERS.narrowed("id", "name", "email")
_COMMENTS = COMMENTS.narrowed("id", "post_id")
_COUNTS_REPLICA = Replica([_COMMENTS], "counting_")
_ENRICHMENT_REPLICA = Replica([_POSTS, _USERS, _COMMENTS], "enriching_")
_ENRICHMENT_COUNTS = _ENRICHMENT_REPLICA.stored(COMMENT_COUNTS)


def _initialize_replica(draft: Transaction, replica: Replica) -> None:
    for table in replica.tables:
        draft.freeze(table, replica.stored(table))


def _rebuild_comment_counts(draft: Transaction) -> None:
    draft.replace(
        COMMENT_COUNTS, comment_counts(draft.read(_COUNTS_REPLICA.stored(_COMMENTS)))
    )


def _rebuild_enriched_posts(draft: Transaction) -> None:
    posts_df, users_df, comments_df = (
        draft.read(_ENRICHMENT_REPLICA.stored(table))
        for table in _ENRICHMENT_REPLICA.tables
    )
    draft.replace(_ENRICHMENT_COUNTS, comment_counts(comments_df))
    enriched_df = enrich_posts(
        posts_df, users_df, draft.read(_ENRICHMENT_COUNTS), _get_hot_user_keys(draft)
    )
    draft.replace(ENRICHED_POSTS, enriched_df)


def _get_hot_user_keys(draft: Transaction) -> dict[int, int]:
    return get_cached_hot_keys(draft, _ENRICHMENT_REPLICA.stored(_POSTS), "user_id")


def _compute_count_deltas(batch: EffectiveBatch) -> DataFrame:
    """Compute each post's net `comment_count` delta: -1 per old row and +1 per new row."""
    patch = batch.patch(_COMMENTS)
    old_df = batch.before(_COMMENTS, patch.drop).join(
        patch.drop, COMMENTS.key, "left_semi"
    )
    return (
        old_df.selectExpr("post_id", "-1 AS step")
        .union(patch.add.selectExpr("post_id", "1 AS step"))
        .groupBy("post_id")
        .agg(expr("sum(step) AS comment_count"))
        .filter("post_id IS NOT NULL AND comment_count != 0")
    )


def _build_count_patch(counts_df: DataFrame, deltas_df: DataFrame) -> Patch:
    existing_df = counts_df.join(deltas_df, "post_id", "left_semi")
    totals_df = (
        existing_df.union(deltas_df)
        .groupBy("post_id")
        .agg(expr("sum(comment_count) comment_count"))
    )
    return Patch(
        drop=deltas_df.select("post_id"), add=totals_df.filter("comment_count > 0")
    )


def _find_affected_posts(
    batch: EffectiveBatch, hot_keys: Mapping[int, int]
) -> DataFrame:
    """Return each affected post's count delta, which is 0 if only the post or author changed."""
    changed_dfs = [batch.patch(_POSTS).drop]
    if _USERS in batch.touched:
        posts_df = batch.before(_POSTS)
        authors_df = batch.patch(_USERS).drop.toDF("user_id")
        changed_dfs.append(
            lookup_join(
                posts_df, authors_df, "user_id", "semi", hot=hot_keys, fact_id="id"
            )
        )
    zero_delta_dfs = (
        df.selectExpr("id AS post_id", "0L AS comment_count") for df in changed_dfs
    )
    return (
        union_all([_compute_count_deltas(batch), *zero_delta_dfs])
        .groupBy("post_id")
        .agg(expr("sum(comment_count) AS comment_count"))
    )


def _process_counts_batch(
    draft: Transaction, scratch: ScratchSpace, feed: DataFrame
) -> None:
    batch = _COUNTS_REPLICA.receive(draft, scratch, feed)

    def apply_count_deltas() -> None:
        deltas_df = scratch.save(_compute_count_deltas(batch)).rows
        draft.patch(
            COMMENT_COUNTS,
            _build_count_patch(draft.read_around(COMMENT_COUNTS, deltas_df), deltas_df),
        )

    if batch.truncated:
        run_concurrently(draft.spark, *batch.writes())
        _rebuild_comment_counts(draft)
    elif batch.touched:
        run_concurrently(draft.spark, apply_count_deltas, *batch.writes())


def _process_enrichment_batch(
    draft: Transaction, scratch: ScratchSpace, feed: DataFrame
) -> None:
    batch = _ENRICHMENT_REPLICA.receive(draft, scratch, feed)
    if batch.truncated:
        run_concurrently(draft.spark, *batch.writes())
        _rebuild_enriched_posts(draft)
    elif batch.touched:
        hot_keys = _get_hot_user_keys(draft)
        affected_df, *_ = run_concurrently(
            draft.spark,
            lambda: scratch.save(_find_affected_posts(batch, hot_keys)).rows,
            *batch.writes(),
        )
        count_patch = _build_count_patch(
            draft.read_around(_ENRICHMENT_COUNTS, affected_df), affected_df
        )
        ids_df = count_patch.drop.toDF("id")
        posts_df = draft.read_around(_ENRICHMENT_REPLICA.stored(_POSTS), ids_df).join(
            ids_df, "id", "left_semi"
        )
        users_df = draft.read_around(
            _ENRICHMENT_REPLICA.stored(_USERS), posts_df.selectExpr("user_id AS id")
        )
        enriched_patch = Patch(
            count_patch.drop,
            enrich_posts(posts_df, users_df, count_patch.add, hot_keys),
        )
        run_concurrently(
            draft.spark,
            lambda: draft.patch(_ENRICHMENT_COUNTS, count_patch),
            lambda: draft.patch(ENRICHED_POSTS, enriched_patch),
        )


def maintain_comment_counts(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a stream writer that applies comment inserts, moves and deletes to `COMMENT_COUNTS`."""
    with warehouse.commit() as draft:
        if not draft.has(COMMENT_COUNTS):
            _initialize_replica(draft, _COUNTS_REPLICA)
            _rebuild_comment_counts(draft)
    return build_warehouse_writer(feed, warehouse, _process_counts_batch)


def maintain_enriched_posts(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a stream writer that updates `ENRICHED_POSTS`, recomputing only affected posts."""
    with warehouse.commit() as draft:
        if not draft.has(ENRICHED_POSTS):
            _initialize_replica(draft, _ENRICHMENT_REPLICA)
            _rebuild_enriched_posts(draft)
    return build_warehouse_writer(feed, warehouse, _process_enrichment_batch)
