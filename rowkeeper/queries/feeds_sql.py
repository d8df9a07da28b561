"""DuckDB reference SQL for the functions in `feeds`."""

from rowkeeper.queries.common_sql import (
    BUSINESS_COLUMNS,
    CHANGES,
    SOURCE,
    apply_changes_sql,
)

APPLY_CHANGE_FEED = f"""WITH {SOURCE}, {CHANGES}
    SELECT row_key AS {BUSINESS_COLUMNS}, loaded_run_id, loaded_at_epoch_ms, row_hash
    FROM ({apply_changes_sql("source")}) WHERE table_name = 'posts_enriched_snapshot'"""

REPLICA_AT_POSITION = f"""WITH {SOURCE}, {CHANGES},
    reached AS (
        FROM changes
        WHERE seq <= (SELECT applied_seq FROM sync_state WHERE table_name = 'comments_raw'))
    SELECT row_key AS id, post_id, name, email, body, ingested_run_id, ingested_at_epoch_ms,
        seq AS last_seq
    FROM ({apply_changes_sql("source", "reached")}) WHERE table_name = 'comments_raw'"""

COMPACT_CHANGE_FEED = f"""WITH {CHANGES},
    placed AS (
        SELECT seq, table_name, op, row_key,
            max(seq) FILTER (op = 'T') OVER (PARTITION BY table_name) AS truncated,
            row_number() OVER (PARTITION BY table_name ORDER BY seq) - 1 AS earlier
        FROM changes)
    SELECT seq, table_name, op, row_key, earlier AS superseded FROM placed WHERE seq = truncated
    UNION ALL
    SELECT max(seq), table_name, arg_max(op, seq), row_key, count(*) - 1 FROM placed
    WHERE truncated IS NULL OR seq > truncated GROUP BY table_name, row_key"""

CHANGE_FEED_CONFLICTS = f"""WITH {SOURCE}, {CHANGES},
    placed AS (
        SELECT seq, table_name, row_key, op, lag(op) OVER w AS last_op, lag(seq) OVER w AS last_seq,
            max(seq) FILTER (op = 'T') OVER (PARTITION BY table_name ORDER BY seq) AS truncated
        FROM changes WINDOW w AS (PARTITION BY table_name, row_key ORDER BY seq))
    SELECT seq, table_name, row_key, CASE op
        WHEN 'I' THEN 'insert_exists' WHEN 'U' THEN 'update_missing'
        ELSE 'delete_missing' END AS problem
    FROM placed p
    WHERE op <> 'T' AND (op = 'I') = CASE
        WHEN truncated IS NOT NULL AND (last_seq IS NULL OR last_seq < truncated) THEN false
        WHEN last_op IS NOT NULL THEN last_op <> 'D'
        ELSE EXISTS (FROM source s WHERE s.table_name = p.table_name AND s.row_key = p.row_key)
    END"""

REPLICATION_STATUS = f"""WITH {CHANGES}
    SELECT table_name,
        coalesce(MAP {{'i': 'INITIALIZE', 'd': 'DATA COPY', 'f': 'FINISHED TABLE COPY',
            's': 'SYNCHRONIZED', 'r': 'READY'}}[state_code], state_code) AS state_description,
        applied_seq, max(seq) AS received_seq, max(received_at) AS last_received_at,
        count(seq) FILTER (applied_seq IS NULL OR seq > applied_seq) AS pending_changes,
        min(committed_at) FILTER (applied_seq IS NULL OR seq > applied_seq) AS oldest_pending_at,
        (SELECT count(*) FROM target_rows t WHERE t.table_name = s.table_name) AS target_row_count
    FROM sync_state s LEFT JOIN changes USING (table_name)
    GROUP BY s.table_name, state_code, applied_seq"""

CANARY_ROUND_TRIP = f"""WITH {CHANGES},
    log AS (
        SELECT *, epoch_us(received_at) - epoch_us(committed_at) AS lag_us
        FROM changes WHERE table_name = 'etl_run_log')
    SELECT i.seq AS insert_seq, i.run_id, min(d.seq) AS delete_seq, i.lag_us AS insert_lag_us,
        arg_min(d.lag_us, d.seq) AS delete_lag_us,
        coalesce(insert_lag_us <= 3000000 AND delete_lag_us <= 3000000, false) AS passed
    FROM log i LEFT JOIN log d ON d.op = 'D' AND d.row_key = i.row_key AND d.seq > i.seq
    WHERE i.op = 'I' AND starts_with(i.run_id, 'region-migration-canary-')
    GROUP BY i.seq, i.run_id, i.lag_us"""
