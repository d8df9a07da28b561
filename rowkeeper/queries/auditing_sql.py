"""DuckDB reference queries for the functions in `auditing`."""

from rowkeeper.queries.common_sql import (
    BUSINESS_COLUMNS,
    ROW_HASH,
    TABLE_COLUMNS,
    TABLE_KEYS,
    union_per_table,
)

_STAGE_COLUMNS = f"{BUSINESS_COLUMNS}, row_hash, load_run_id, load_at_epoch_ms".split(
    ", "
)
_STORED_COLUMNS = {
    table: [key, *TABLE_COLUMNS[table]] for table, key in TABLE_KEYS.items()
} | {"posts_enriched_stage": _STAGE_COLUMNS}

TABLE_TOTALS = """
    SELECT (SELECT count(*) FROM posts_enriched_snapshot) AS snapshot_rows,
        count(*) AS history_rows, count(*) FILTER (is_current) AS current_history_rows,
        (SELECT count(*) FROM posts_enriched_stage) AS stage_rows
    FROM posts_enriched_history"""

ROW_COUNTS = union_per_table(
    "SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
)

MAX_IDS = union_per_table(
    "SELECT '{table}' AS table_name, coalesce(max({key}), 0) max_id FROM {table}"
)

_SHAPES = " UNION ALL ".join(
    f"SELECT '{table}', count(*), {len(columns)} FROM {table}"
    for table, columns in _STORED_COLUMNS.items()
)
INVENTORY_COUNTS_AND_KEYS = f"""
    WITH shapes(table_name, row_count, column_count) AS ({_SHAPES})
    SELECT *, primary_key IS NULL AS lacks_primary_key FROM shapes LEFT JOIN (
        SELECT table_name,
            string_agg(column_name, ',' ORDER BY ordinal_position, column_name) AS primary_key
        FROM schema_manifest WHERE side = 'source' AND key_type = 'p' GROUP BY table_name
    ) USING (table_name)"""

_RECENCY_RANK = "(row_number() OVER (ORDER BY started_at DESC, run_id))::INT AS place"

RECENT_RUNS = f"SELECT {_RECENCY_RANK}, run_id, status, message FROM etl_run_log ORDER BY place LIMIT 10"

INCOMPLETE_RUNS = f"""
    SELECT {_RECENCY_RANK}, run_id, status, started_at, finished_at, message
    FROM etl_run_log WHERE status <> 'SUCCESS' AND status <> 'FAILED'"""

RUN_LINEAGE_AUDIT = """
    WITH lineage(run_id, kind) AS (
        SELECT ingested_run_id, 'post' FROM posts_raw
        UNION ALL SELECT ingested_run_id, 'user' FROM users_raw
        UNION ALL SELECT ingested_run_id, 'comment' FROM comments_raw
        UNION ALL SELECT load_run_id, 'stage' FROM posts_enriched_stage
        UNION ALL SELECT loaded_run_id, 'snapshot' FROM posts_enriched_snapshot
        UNION ALL SELECT valid_from_run_id, 'history' FROM posts_enriched_history)
    SELECT run_id, status, count(*) FILTER (kind = 'post') AS post_rows,
        count(*) FILTER (kind = 'user') AS user_rows,
        count(*) FILTER (kind = 'comment') AS comment_rows,
        count(*) FILTER (kind = 'stage') AS stage_rows,
        count(*) FILTER (kind = 'snapshot') AS snapshot_rows,
        count(*) FILTER (kind = 'history') AS history_rows,
        count(kind) > 0 AND status IS DISTINCT FROM 'SUCCESS' AS needs_review
    FROM lineage FULL JOIN (
        SELECT run_id, arg_max(status, id) AS status FROM etl_run_log GROUP BY run_id
    ) USING (run_id)
    GROUP BY run_id, status"""

_PRIMARY_KEY_VALUES = union_per_table(
    "SELECT '{table}' AS table_name, 'primary_key' AS rule_name, {key}::VARCHAR AS key_value"
    " FROM {table}"
)
UNIQUE_KEY_VIOLATIONS = f"""
    SELECT *, count(*) AS row_count FROM (
        ({_PRIMARY_KEY_VALUES})
        UNION ALL SELECT 'etl_run_log', 'run_id', run_id FROM etl_run_log
        UNION ALL SELECT 'posts_enriched_stage', 'run_post', load_run_id || '|' || post_id
            FROM posts_enriched_stage
        UNION ALL SELECT 'posts_enriched_history', 'post_hash', post_id || '|' || row_hash
            FROM posts_enriched_history
        UNION ALL SELECT 'posts_enriched_history', 'current_post', post_id::VARCHAR
            FROM posts_enriched_history WHERE is_current)
    GROUP BY ALL HAVING row_count > 1"""

ROW_HASH_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {TABLE_KEYS[table]} AS row_key,
        CASE WHEN row_hash IS NULL THEN 'missing' ELSE 'wrong' END AS problem,
        row_hash AS stored_hash, {ROW_HASH} AS expected_hash
    FROM {table} WHERE row_hash IS DISTINCT FROM expected_hash"""
    for table in ("posts_enriched_snapshot", "posts_enriched_history")
)


def _column_check_sql(side: str, table: str, column: str, relation: str) -> str:
    length_expr = "CASE WHEN typeof(v) = 'VARCHAR' THEN length(v::VARCHAR)::INT END"
    return f"""
    SELECT side, table_name, column_name, count(is_row) AS checked_rows,
        count(is_row) FILTER (v IS NULL AND NOT is_nullable) AS null_violations,
        count(*) FILTER ({length_expr} > max_length) AS length_violations, max({length_expr}) AS longest
    FROM schema_manifest LEFT JOIN (SELECT true AS is_row, {column} AS v FROM {relation}) ON true
    WHERE side = '{side}' AND table_name = '{table}' AND column_name = '{column}' GROUP BY ALL"""


_SIDE_RELATIONS = [("source", table, table) for table in _STORED_COLUMNS] + [
    (
        "target",
        table,
        f"""(SELECT row_key AS {key}, {", ".join(TABLE_COLUMNS[table])}
            FROM target_rows WHERE table_name = '{table}')""",
    )
    for table, key in TABLE_KEYS.items()
]
CHECK_DECLARED_COLUMNS = " UNION ALL ".join(
    _column_check_sql(side, table, column, relation)
    for side, table, relation in _SIDE_RELATIONS
    for column in _STORED_COLUMNS[table]
)
