"""DuckDB reference SQL for the functions in `loading`. New history rows have a null id here."""

from rowkeeper.queries.common_sql import TABLE_KEYS, enriched_posts_sql, merge_ctes
from rowkeeper.queries.ingestion_sql import RECORDS, raw_table_sql, records

_FETCH_ERRORS = """faults AS (
    SELECT f.*,
        (SELECT count(*) FROM responses r WHERE r.run_id = f.run_id AND verdict <> 'ok')
            AS unsound_responses,
        (SELECT count(DISTINCT (response_id, pos)) FROM problems p WHERE p.run_id = f.run_id)
            AS invalid_records
    FROM fetches f)"""


def _raw_by_step_cte(dataset: str) -> str:
    direction = "ASC" if dataset == "posts" else "DESC"
    return f"""{dataset}_then AS (
        SELECT step, versions.* FROM loads JOIN (
            FROM {dataset}_raw UNION ALL BY NAME
            FROM new_{dataset} WHERE fetch_no IN (SELECT step FROM loads)
        ) versions ON coalesce(fetch_no, 0) <= step
        QUALIFY row_number() OVER (
            PARTITION BY step, id ORDER BY (coalesce(fetch_no, 0), response_id, pos) {direction}
        ) = 1)"""


def _load_ctes(fetch_filter: str, record_ctes: str = RECORDS) -> str:
    """Build CTEs for the `batches` staged, in order, by valid fetches matching `fetch_filter`."""
    return f"""{record_ctes}, {_FETCH_ERRORS},
    loads AS (
        SELECT fetch_no AS step, run_id AS load_run_id, fetch_ms AS load_at_epoch_ms
        FROM faults WHERE {fetch_filter} AND unsound_responses + invalid_records = 0),
    {", ".join(map(_raw_by_step_cte, ("posts", "users", "comments")))},
    batches AS (
        FROM ({enriched_posts_sql("posts_then", "users_then", "comments_then", by="step,")})
        JOIN loads USING (step))"""


_FIRST_FETCH_CTES = f"{_load_ctes('fetch_no = 1')}, {merge_ctes()}"
_ALL_FETCHES_CTES = f"{_load_ctes('true')}, {merge_ctes()}"

INCREMENTAL_LOAD = f"WITH {_FIRST_FETCH_CTES} FROM merged_snapshot"

_EMPTY_TABLE_CTES = ", ".join(
    f"{table} AS (FROM main.{table} LIMIT 0)" for table in TABLE_KEYS
)
FIRST_LOAD_VERSIONS = (
    f"WITH {_EMPTY_TABLE_CTES}, {_FIRST_FETCH_CTES} FROM merged_history"
)

BACKLOG_VERSIONS = f"WITH {_ALL_FETCHES_CTES} FROM merged_history"

BACKLOG_RUN_COUNTS = f"""WITH {_ALL_FETCHES_CTES},
    counts AS (
        SELECT step, count(post_id) AS staged_rows, count(*) FILTER (rewrites) AS snapshot_rows,
            count(*) FILTER (adds) AS history_rows
        FROM loads LEFT JOIN steps USING (step) GROUP BY step)
    SELECT run_id, CASE WHEN step IS NULL THEN 'FAILED' ELSE 'SUCCESS' END AS status,
        fetch_at AS started_at, staged_rows, snapshot_rows, history_rows
    FROM fetches LEFT JOIN counts ON step = fetch_no"""

LOAD_LATE_PAGES = f"""
    WITH api_responses AS (
        SELECT * REPLACE (run_id || CASE
            WHEN fetched_at > min(fetched_at) OVER (PARTITION BY run_id) + INTERVAL 1 HOUR
            THEN '-late' ELSE '' END AS run_id)
        FROM main.api_responses),
    {_load_ctes("true", records("max(fetched_at)"))}, {merge_ctes()}
    SELECT run_id, CASE WHEN step IS NULL THEN 'FAILED' ELSE 'SUCCESS' END AS status,
        (SELECT count(*) FROM responses r WHERE r.run_id = f.run_id) AS response_count,
        CASE WHEN f.fetch_no = 1 THEN (
            SELECT count(*) FROM posts_enriched_stage
            WHERE load_run_id IN (SELECT run_id FROM etl_run_log WHERE status = 'SUCCESS'))
        ELSE (SELECT count(*) FROM batches b WHERE b.step = f.fetch_no - 1) END AS purged_rows,
        (SELECT count(*) FROM (
            SELECT step, run_id FROM posts_then UNION ALL SELECT step, run_id FROM users_then
            UNION ALL SELECT step, run_id FROM comments_then) raw
         WHERE raw.run_id = f.run_id AND raw.step = (SELECT max(step) FROM loads)) AS raw_rows,
        (SELECT count(*) FROM merged_history WHERE valid_from_run_id = f.run_id) AS history_rows
    FROM fetches f LEFT JOIN loads ON step = fetch_no"""

ENFORCE_WRITE_CONSTRAINTS = f"""
    WITH checked AS (
        SELECT post_id, row_hash, nullif(concat_ws(',',
            CASE WHEN length(title) > 256 THEN 'title' END,
            CASE WHEN length(user_email) > 256 THEN 'user_email' END,
            CASE WHEN length(user_name) > 256 THEN 'user_name' END), '') AS overlong_columns
        FROM ({enriched_posts_sql("posts_raw", "users_raw", "comments_raw")})),
    runs(policy, status) AS (
        SELECT 'refuse', CASE WHEN count(overlong_columns) > 0 THEN 'FAILED' ELSE 'SUCCESS' END
        FROM checked UNION ALL SELECT 'set_aside', 'SUCCESS')
    SELECT policy, post_id, status, overlong_columns,
        status = 'SUCCESS' AND overlong_columns IS NULL AS staged,
        CASE WHEN staged THEN c.row_hash ELSE s.row_hash END AS snapshot_hash
    FROM checked c LEFT JOIN posts_enriched_snapshot s USING (post_id), runs"""

LOAD_WITH_QUARANTINE = f"""WITH {RECORDS},
    posts AS ({raw_table_sql("posts")}), users AS ({raw_table_sql("users")}),
    comments AS ({raw_table_sql("comments")}),
    batches AS (
        SELECT *, 1 AS step, 'catch-up' AS load_run_id,
            (SELECT floor(epoch_us(max(fetched_at)) / 1000)::BIGINT FROM api_responses)
                AS load_at_epoch_ms
        FROM ({enriched_posts_sql("posts", "users", "comments")})),
    {merge_ctes()}
    FROM merged_snapshot"""

EXTRACT_RAW_LOAD = f"""WITH {_load_ctes("true")},
    counts AS (
        SELECT step,
            (SELECT count(*) FROM new_posts WHERE fetch_no = l.step) AS posts_received,
            (SELECT count(*) FROM posts_then p WHERE p.step = l.step AND fetch_no = l.step)
                AS posts_inserted,
            (SELECT count(*) FROM new_users WHERE fetch_no = l.step) AS users_received,
            (SELECT count(*) FROM new_comments WHERE fetch_no = l.step) AS comments_received
        FROM loads l)
    SELECT run_id, step IS NOT NULL AS loaded, unsound_responses, invalid_records,
        posts_received, posts_inserted, posts_received - posts_inserted AS posts_skipped,
        users_received, users_received AS users_affected,
        comments_received, comments_received AS comments_affected
    FROM faults LEFT JOIN counts ON step = fetch_no"""


def _post_states_sql(phase: str, snapshot: str, history: str) -> str:
    return f"""
    SELECT '{phase}' AS moment, post_id, row_hash AS snapshot_hash, coalesce(n, 0) AS versions,
        coalesce(flagged, 0) AS current_versions
    FROM {snapshot} FULL JOIN (
        SELECT post_id, count(*) AS n, count(*) FILTER (is_current) AS flagged
        FROM {history} GROUP BY post_id) USING (post_id)"""


LOAD_RESTART_AFTER_STOP = f"""WITH {_FIRST_FETCH_CTES}
    {_post_states_sql("stopped", "posts_enriched_snapshot", "posts_enriched_history")}
    UNION ALL {_post_states_sql("restarted", "merged_snapshot", "merged_history")}"""

LOAD_RERUN_UNCHANGED = f"""WITH {_FIRST_FETCH_CTES},
    stamps(table_name, run) AS (
        SELECT 'posts_raw', ingested_run_id FROM posts_raw
        UNION ALL SELECT 'posts_raw', run_id FROM posts_then WHERE run_id IS NOT NULL
        UNION ALL SELECT 'users_raw',
                CASE WHEN run_id IS NULL THEN u.ingested_run_id ELSE 'rerun' END
            FROM users_raw u FULL JOIN users_then USING (id)
        UNION ALL SELECT 'comments_raw',
                CASE WHEN run_id IS NULL THEN c.ingested_run_id ELSE 'rerun' END
            FROM comments_raw c FULL JOIN comments_then USING (id)
        UNION ALL SELECT 'posts_enriched_stage', load_run_id
            FROM (SELECT DISTINCT * FROM posts_enriched_stage)
            WHERE load_run_id NOT IN (SELECT run_id FROM etl_run_log WHERE status = 'SUCCESS')
                OR NOT EXISTS (FROM fetches)
        UNION ALL SELECT 'posts_enriched_stage', 'rerun' FROM batches
        UNION ALL SELECT 'posts_enriched_snapshot', loaded_run_id FROM merged_snapshot
        UNION ALL SELECT 'posts_enriched_history', valid_from_run_id FROM merged_history),
    names AS (
        SELECT unnest(['posts_raw', 'users_raw', 'comments_raw', 'posts_enriched_stage',
            'posts_enriched_snapshot', 'posts_enriched_history']) AS table_name)
    SELECT table_name, count(run) AS total_rows,
        count(*) FILTER (run = (SELECT run_id FROM fetches WHERE fetch_no = 1)) AS first_run_rows,
        count(*) FILTER (run = 'rerun') AS rerun_rows
    FROM names LEFT JOIN stamps USING (table_name) GROUP BY table_name"""
