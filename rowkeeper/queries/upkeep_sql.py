"""DuckDB reference queries for `upkeep`. New history rows have a null id in these queries."""

from rowkeeper.queries.common_sql import BUSINESS_COLUMNS, LATEST_BATCH, merge_ctes

PURGE_COMPLETED_STAGE = f"""WITH {LATEST_BATCH}
    FROM posts_enriched_stage
    WHERE load_run_id IN (SELECT load_run_id FROM batch)
        OR load_run_id NOT IN (SELECT run_id FROM etl_run_log WHERE status = 'SUCCESS')"""

ROLLBACK_LAST_INGESTION = """
    FROM posts_raw WHERE ingested_run_id <> (
        SELECT ingested_run_id FROM posts_raw
        ORDER BY ingested_at_epoch_ms DESC, ingested_run_id DESC LIMIT 1)"""

DELETE_BY_KEYS = """
    FROM comments_raw c WHERE NOT EXISTS (
        FROM change_feed WHERE table_name = 'comments_raw' AND op = 'D' AND row_key = c.id)"""

RECOVERED_VERSIONS = f"""
    WITH pending AS (
        SELECT run_id AS load_run_id, row_number() OVER (ORDER BY min(started_at), run_id) AS step
        FROM etl_run_log l
        WHERE status IN ('STARTED', 'FAILED') AND NOT EXISTS (
            FROM etl_run_log s WHERE s.status = 'SUCCESS' AND s.started_at >= l.started_at)
        GROUP BY run_id),
    batches AS (SELECT DISTINCT * FROM posts_enriched_stage JOIN pending USING (load_run_id)),
    {merge_ctes()}
    FROM merged_history"""

UNDO_PUBLISHED_RUN = """
    WITH undone AS (
        FROM posts_enriched_history WHERE valid_from_run_id = (
            SELECT valid_from_run_id FROM posts_enriched_history
            ORDER BY valid_from_epoch_ms DESC, valid_from_run_id DESC LIMIT 1))
    SELECT * REPLACE (is_current OR (
        post_id IN (SELECT post_id FROM undone WHERE is_current)
        AND NOT bool_or(is_current) OVER (PARTITION BY post_id)
        AND row_number() OVER (PARTITION BY post_id ORDER BY valid_from_epoch_ms DESC, id DESC) = 1
    ) AS is_current)
    FROM posts_enriched_history WHERE id NOT IN (SELECT id FROM undone)"""

REBUILD_SNAPSHOT_FROM_HISTORY = f"""
    SELECT DISTINCT ON (post_id) {BUSINESS_COLUMNS}, valid_from_run_id AS loaded_run_id,
        valid_from_epoch_ms AS loaded_at_epoch_ms, row_hash
    FROM posts_enriched_history
    ORDER BY post_id, is_current DESC, valid_from_epoch_ms DESC, id DESC"""

REPAIR_HISTORY = f"""
    SELECT * REPLACE (lead(id) OVER w IS NULL AS is_current) FROM (
        FROM posts_enriched_history
        QUALIFY ({BUSINESS_COLUMNS}, row_hash) IS DISTINCT FROM lag(({BUSINESS_COLUMNS}, row_hash)) OVER (
            PARTITION BY post_id ORDER BY valid_from_epoch_ms, id))
    WINDOW w AS (PARTITION BY post_id ORDER BY valid_from_epoch_ms, id)"""
