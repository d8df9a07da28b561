"""Enrich posts with author details, comment counts and a row hash."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from rowkeeper.functions.hashing import row_hash
from rowkeeper.operators.skew import find_hot_key_salts, lookup_join
from rowkeeper.tables import BUSINESS_COLUMNS, COMMENTS, POSTS


def child_counts(children: DataFrame, parent_key: str, count_col: str) -> DataFrame:
    """Count rows per parent key. Partial aggregation before the shuffle keeps hot keys cheap."""
    return children.groupBy(parent_key).agg(count("*").alias(count_col))


def attach_counts(
    parents: DataFrame, counts: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Join parents to their `child_counts`, defaulting to 0 for parents without children."""
    return parents.join(counts, key, "left").withColumn(
        count_col, expr(f"coalesce(`{count_col}`, 0)")
    )


def add_lineage_columns(
    df: DataFrame, prefix: str, run_id: str, epoch_ms: int
) -> DataFrame:
    """Add `<prefix>_run_id` and `<prefix>_at_epoch_ms` to record the run and write time."""
    return df.withColumns(
        {
            f"{prefix}_run_id": lit(run_id),
            f"{prefix}_at_epoch_ms": lit(epoch_ms).cast("bigint"),
        }
    )


def comment_counts(comments: DataFrame) -> DataFrame:
    """Return the `comment_count` for each post id that has comments."""
    return child_counts(
        comments.filter("post_id IS NOT NULL"), "post_id", "comment_count"
    )


def enrich_posts(
    posts: DataFrame,
    users: DataFrame,
    counts: DataFrame,
    user_salts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return the business columns and row hash for each post with a matching user.

    Pass precomputed `user_salts` to skip the scan that detects hot `user_id` keys.
    """
    keyed_posts = posts.withColumnRenamed("id", "post_id")
    user_salts = (
        find_hot_key_salts(posts, "user_id") if user_salts is None else user_salts
    )
    return _join_authors(
        attach_counts(keyed_posts, counts, "post_id", "comment_count"),
        users,
        user_salts,
    )


def _join_authors(
    posts_with_counts: DataFrame,
    users: DataFrame,
    user_salts: Mapping[int, int],
    *extra_cols: str,
) -> DataFrame:
    authors = users.selectExpr(
        "id AS user_id", "name AS user_name", "email AS user_email"
    )
    joined = lookup_join(
        posts_with_counts, authors, "user_id", hot=user_salts, fact_id="post_id"
    )
    typed = joined.withColumn("comment_count", expr("CAST(comment_count AS int)"))
    return typed.selectExpr(
        *BUSINESS_COLUMNS, f"{row_hash(BUSINESS_COLUMNS)} AS row_hash", *extra_cols
    )


def enrich_posts_since(
    posts: DataFrame, users: DataFrame, comments: DataFrame, since_epoch_ms: int | None
) -> DataFrame:
    """Enrich the posts whose row, author or comments were ingested after `since_epoch_ms`.

    Three `*_fresh` flags show which inputs are new. If `since_epoch_ms` is None, all rows count as
    new. Affected posts are found using only ids and flags, which keeps the text of unaffected
    posts out of the author join.
    """
    is_fresh = (
        "true"
        if since_epoch_ms is None
        else f"ingested_at_epoch_ms > {since_epoch_ms:d}"
    )
    counts = comments.groupBy("post_id").agg(
        expr("count(*) AS comment_count"),
        expr(f"bool_or({is_fresh}) AS comments_fresh"),
    )
    user_salts = find_hot_key_salts(posts, "user_id")
    post_keys = posts.selectExpr(
        "id AS post_id", "user_id", f"{is_fresh} AS post_fresh"
    )
    authors = users.filter(is_fresh).selectExpr("id AS user_id", "true AS user_fresh")
    flagged = lookup_join(
        post_keys, authors, "user_id", "left", hot=user_salts, fact_id="post_id"
    )
    flag_cols = ["post_fresh", "user_fresh", "comments_fresh"]
    affected = (
        attach_counts(flagged.drop("user_id"), counts, "post_id", "comment_count")
        .fillna(False, flag_cols)
        .filter(" OR ".join(flag_cols))
    )
    posts_with_counts = posts.withColumnRenamed("id", "post_id").join(
        affected, "post_id"
    )
    return _join_authors(posts_with_counts, users, user_salts, *flag_cols)


def find_orphans(posts: DataFrame, users: DataFrame, comments: DataFrame) -> DataFrame:
    """Return orphaned posts and comments excluded from enrichment, with the missing parent id."""
    known_users = users.selectExpr("id AS user_id", "true AS has_user")
    user_salts = find_hot_key_salts(posts, "user_id")
    post_salts = find_hot_key_salts(comments, "post_id")
    post_keys = posts.selectExpr("id AS post_id", "user_id")
    parents = lookup_join(
        post_keys, known_users, "user_id", "left", hot=user_salts, fact_id="post_id"
    )
    orphan_posts = parents.filter("has_user IS NULL").selectExpr(
        f"'{POSTS.name}' AS table_name",
        "post_id AS id",
        "'no_user' AS reason",
        "user_id AS missing_id",
    )
    orphan_comments = (
        lookup_join(comments, parents, "post_id", "left", hot=post_salts, fact_id="id")
        .filter("has_user IS NULL")
        .selectExpr(
            f"'{COMMENTS.name}' AS table_name",
            "id",
            "if(user_id IS NULL, 'no_post', 'post_without_user') AS reason",
            "coalesce(user_id, post_id) AS missing_id",
        )
    )
    return orphan_posts.unionByName(orphan_comments)
