"""DuckDB reference queries for the functions in `enrichment`."""

from rowkeeper.queries.common_sql import enriched_posts_sql

_ENRICHED = enriched_posts_sql("posts_raw", "users_raw", "comments_raw")

ENRICH_STAGE_LOAD = f"""
    SELECT *, 'manual-stage' AS load_run_id, 1750000000000 AS load_at_epoch_ms FROM ({_ENRICHED})"""

_IS_FRESH = "coalesce(ingested_at_epoch_ms > (FROM mark), true)"
ENRICH_CHANGED_POSTS = f"""
    WITH mark AS (
        SELECT floor(epoch_us(max(finished_at)) / 1000)::BIGINT
        FROM etl_run_log WHERE status = 'SUCCESS')
    FROM (
        SELECT *, post_id IN (SELECT id FROM posts_raw WHERE {_IS_FRESH}) AS post_fresh,
            user_id IN (SELECT id FROM users_raw WHERE {_IS_FRESH}) AS user_fresh,
            post_id IN (SELECT post_id FROM comments_raw WHERE {_IS_FRESH}) AS comments_fresh
        FROM ({_ENRICHED}))
    WHERE post_fresh OR user_fresh OR comments_fresh"""

ORPHAN_ROWS = """
    SELECT 'posts_raw' AS table_name, id, 'no_user' AS reason, user_id AS missing_id
    FROM posts_raw WHERE user_id NOT IN (SELECT id FROM users_raw)
    UNION ALL SELECT 'comments_raw', id, 'no_post', post_id
    FROM comments_raw WHERE post_id NOT IN (SELECT id FROM posts_raw)
    UNION ALL SELECT 'comments_raw', c.id, 'post_without_user', p.user_id
    FROM comments_raw c JOIN posts_raw p ON p.id = c.post_id
    WHERE p.user_id NOT IN (SELECT id FROM users_raw)"""

CHILD_COUNTS = (
    "SELECT post_id, count(*) AS comment_count FROM comments_raw GROUP BY post_id"
)
