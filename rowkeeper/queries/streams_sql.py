"""DuckDB reference queries for `streams`. These compute the final state in a single batch."""

from rowkeeper.queries.common_sql import (
    CHANGES,
    SOURCE,
    apply_changes_sql,
    enriched_posts_sql,
    merge_ctes,
)
from rowkeeper.queries.ingestion_sql import RECORDS, raw_table_sql

_FINAL_STATE_CTES = f"{SOURCE}, {CHANGES}, final AS ({apply_changes_sql('source')})"


def _final_table_sql(table: str) -> str:
    return f"(SELECT *, row_key AS id FROM final WHERE table_name = '{table}')"


REPLICATE_STREAM = f"WITH {_FINAL_STATE_CTES} SELECT * EXCLUDE (seq) FROM final"

STREAM_COMMENT_COUNTS = f"""WITH {_FINAL_STATE_CTES}
    SELECT post_id, count(*) AS comment_count FROM {_final_table_sql("comments_raw")}
    WHERE post_id IS NOT NULL GROUP BY post_id"""

STREAM_ENRICHED_POSTS = f"""WITH {_FINAL_STATE_CTES}
    {enriched_posts_sql(_final_table_sql("posts_raw"), _final_table_sql("users_raw"), _final_table_sql("comments_raw"))}"""

STREAM_USER_HISTORY = f"""WITH {CHANGES},
    own AS (
        SELECT id AS user_id, name, email, NULL::BIGINT AS seq, true AS is_open FROM users_raw
        UNION ALL SELECT row_key, name, email, seq, op <> 'D'
        FROM changes WHERE table_name = 'users_raw' AND op <> 'T'),
    events AS (
        FROM own UNION ALL
        SELECT u.user_id, NULL, NULL, seq, false FROM (SELECT DISTINCT user_id FROM own) u, changes
        WHERE table_name = 'users_raw' AND op = 'T'),
    turns AS (
        FROM events WINDOW w AS (PARTITION BY user_id ORDER BY seq NULLS FIRST)
        QUALIFY NOT is_open OR lag(is_open) OVER w IS NOT TRUE
            OR name IS DISTINCT FROM lag(name) OVER w OR email IS DISTINCT FROM lag(email) OVER w)
    SELECT user_id, name, email, seq AS from_seq,
        lead(seq) OVER (PARTITION BY user_id ORDER BY seq NULLS FIRST) AS to_seq,
        to_seq IS NULL AS is_current
    FROM turns QUALIFY is_open"""

STREAM_REPLICATION_LAG = f"""WITH {CHANGES}
    SELECT table_name,
        to_timestamp(floor(epoch_us(committed_at) / 3600000000) * 3600) AS hour_start,
        count(*) FILTER (op = 'I') AS inserts, count(*) FILTER (op = 'U') AS updates,
        count(*) FILTER (op = 'D') AS deletes, count(*) FILTER (op = 'T') AS truncates,
        max(lag_us) AS max_lag_us, count(*) FILTER (lag_us > 3000000) AS slow_changes
    FROM (SELECT *, epoch_us(received_at) - epoch_us(committed_at) AS lag_us FROM changes)
    GROUP BY ALL"""

STREAM_SNAPSHOT_MERGE = f"""
    WITH batches AS (
        SELECT DISTINCT *, dense_rank() OVER (ORDER BY load_at_epoch_ms, load_run_id) AS step
        FROM posts_enriched_stage b WHERE NOT EXISTS (
            FROM posts_enriched_snapshot s
            WHERE s.post_id = b.post_id AND s.loaded_at_epoch_ms >= b.load_at_epoch_ms)),
    {merge_ctes()}
    FROM merged_snapshot"""


def _ingested_table_sql(dataset: str) -> str:
    return raw_table_sql(
        dataset, "response_id, pos", "floor(epoch_us(fetched_at) / 1000)::BIGINT"
    )


_LINEAGE_COLUMNS = "ingested_run_id, ingested_at_epoch_ms"
STREAM_RAW_INGEST = f"""WITH {RECORDS}
    SELECT 'posts' AS dataset, id, user_id AS parent_id, title AS heading, body AS detail,
        {_LINEAGE_COLUMNS}
    FROM ({_ingested_table_sql("posts")})
    UNION ALL SELECT 'users', id, NULL, name, email, {_LINEAGE_COLUMNS} FROM ({_ingested_table_sql("users")})
    UNION ALL SELECT 'comments', id, post_id, name, body, {_LINEAGE_COLUMNS}
    FROM ({_ingested_table_sql("comments")})"""
