"""DuckDB reference queries for `merging`. New history rows have a null id in these queries."""

from rowkeeper.queries.common_sql import LATEST_BATCH, merge_ctes

_MERGED = f"{LATEST_BATCH}, batches AS (SELECT *, 1 AS step FROM batch), {merge_ctes()}"

SELECT_RUN = f"""WITH {LATEST_BATCH}
    FROM posts_enriched_stage WHERE load_run_id IN (SELECT load_run_id FROM batch)"""

PUBLISH_STAGED_RUN = f"""WITH {_MERGED}
    SELECT post_id, load_run_id,
        CASE WHEN post_id NOT IN (SELECT post_id FROM posts_enriched_snapshot) THEN 'insert'
            WHEN rewrites THEN 'update' ELSE 'keep' END AS snapshot_action,
        (SELECT count(*) FROM posts_enriched_history h
         WHERE is_current AND h.post_id = s.post_id AND h.row_hash <> s.row_hash) versions_closed,
        adds AS version_added
    FROM steps s"""

LOAD_METRICS = f"""
    SELECT count(*) AS staged_rows,
        count(*) FILTER (snapshot_action = 'insert') AS snapshot_inserts,
        count(*) FILTER (snapshot_action = 'update') AS snapshot_updates,
        count(*) FILTER (snapshot_action <> 'keep') AS snapshot_rows,
        coalesce(sum(versions_closed), 0)::BIGINT AS closed_rows,
        count(*) FILTER (version_added) AS history_rows
    FROM ({PUBLISH_STAGED_RUN})"""

MERGE_SNAPSHOT = f"WITH {_MERGED} FROM merged_snapshot"

MERGED_VERSIONS = f"WITH {_MERGED} FROM merged_history"

CLOSE_VERSIONS = f"""WITH {LATEST_BATCH}
    SELECT h.* REPLACE (false AS is_current)
    FROM posts_enriched_history h JOIN batch b ON b.post_id = h.post_id
    WHERE h.is_current AND h.row_hash <> b.row_hash"""

ASSIGN_HISTORY_IDS = f"""WITH {_MERGED}
    SELECT post_id, row_hash, row_number() OVER (ORDER BY post_id) + greatest(
        0, (SELECT max(id) FROM posts_enriched_history),
        (SELECT sequence_last FROM sync_state WHERE table_name = 'posts_enriched_history')) AS id
    FROM steps WHERE adds"""

REVERT_CONFLICTS = f"""WITH {LATEST_BATCH}
    SELECT post_id, row_hash, count(*) AS earlier_versions,
        last(id ORDER BY valid_from_epoch_ms, id) AS last_version_id,
        max(valid_from_epoch_ms) AS last_valid_from_epoch_ms
    FROM batch JOIN posts_enriched_history USING (post_id, row_hash)
    GROUP BY ALL HAVING NOT bool_or(is_current)"""
