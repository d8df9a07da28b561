"""Common table expressions shared by the DuckDB reference queries in this package."""

TABLE_KEYS = {
    "posts_raw": "id",
    "users_raw": "id",
    "comments_raw": "id",
    "posts_enriched_snapshot": "post_id",
    "posts_enriched_history": "id",
    "etl_run_log": "id",
}

_INGESTION_COLUMNS = "ingested_run_id ingested_at_epoch_ms"
_VALUE_COLUMNS = "user_id user_name user_email title body comment_count row_hash"
TABLE_COLUMNS = {
    "posts_raw": f"user_id title body {_INGESTION_COLUMNS}".split(),
    "users_raw": f"""name username email phone website address_street address_suite address_city
        address_zipcode address_geo_lat address_geo_lng company_name company_catch_phrase
        company_bs {_INGESTION_COLUMNS}""".split(),
    "comments_raw": f"post_id name email body {_INGESTION_COLUMNS}".split(),
    "posts_enriched_snapshot": f"{_VALUE_COLUMNS} loaded_run_id loaded_at_epoch_ms".split(),
    "posts_enriched_history": f"""post_id {_VALUE_COLUMNS} valid_from_run_id valid_from_epoch_ms
        is_current""".split(),
    "etl_run_log": "run_id status started_at finished_at message".split(),
}

DATA_COLUMNS = """user_id, title, body, ingested_run_id, ingested_at_epoch_ms, post_id, name, email,
    username, phone, website, address_street, address_suite, address_city, address_zipcode,
    address_geo_lat, address_geo_lng, company_name, company_catch_phrase, company_bs, user_name,
    user_email, comment_count, loaded_run_id, loaded_at_epoch_ms, row_hash, valid_from_run_id,
    valid_from_epoch_ms, is_current, run_id, status, started_at, finished_at, message"""

BUSINESS_COLUMNS = "post_id, user_id, user_name, user_email, title, body, comment_count"

ROW_HASH = """sha256(concat(post_id, '||', user_id, '||', user_name, '||', user_email, '||',
    title, '||', body, '||', comment_count))"""


def union_per_table(template: str) -> str:
    """Union one SELECT per published table, from a template with {table}, {key} and {columns}."""
    return "\nUNION ALL BY NAME\n".join(
        template.format(table=table, key=key, columns=", ".join(TABLE_COLUMNS[table]))
        for table, key in TABLE_KEYS.items()
    )


def enriched_posts_sql(posts: str, users: str, comments: str, by: str = "") -> str:
    """Build the post enrichment query. `by` is an extra shared join key, with a trailing comma."""
    return f"""
    SELECT *, {ROW_HASH} AS row_hash FROM (
        SELECT {by} post_id, user_id, user_name, user_email, title, body,
            coalesce(n, 0)::INT AS comment_count
        FROM (SELECT {by} id AS post_id, user_id, title, body FROM {posts})
        JOIN (SELECT {by} id AS user_id, name AS user_name, email AS user_email FROM {users})
            USING ({by} user_id)
        LEFT JOIN (SELECT {by} post_id, count(*) AS n FROM {comments} GROUP BY ALL)
            USING ({by} post_id))"""


PUBLISHED = f"published AS (SELECT unnest({list(TABLE_KEYS)}) AS table_name)"

# Source and target share one schema, with nulls in the columns that a row's table does not have.
SOURCE = f"""source AS (
    {union_per_table("SELECT '{table}' AS table_name, {key} AS row_key, {columns} FROM {table}")})"""
_TABLE_ROWS_TEMPLATE = "{columns} FROM %s WHERE table_name = '{table}'"
TARGET = f"target AS ({union_per_table('SELECT table_name, row_key, ' + _TABLE_ROWS_TEMPLATE % 'target_rows')})"

_CHANGE_HEADER = "SELECT seq, op, committed_at, received_at, table_name, row_key, "
CHANGES = f"""
    usable AS (
        SELECT DISTINCT * REPLACE (CASE WHEN op <> 'T' THEN row_key END AS row_key)
        FROM change_feed WHERE op = 'T' OR (op IN ('I', 'U', 'D') AND row_key IS NOT NULL)),
    changes AS ({union_per_table(_CHANGE_HEADER + _TABLE_ROWS_TEMPLATE % "usable")})"""


def apply_changes_sql(relation: str, changes: str = "changes") -> str:
    """Build a query that applies changes to stacked rows, keeping the `seq` that wrote each row."""
    return f"""
    SELECT table_name, row_key, {DATA_COLUMNS}, seq
    FROM (FROM (FROM {relation} UNION ALL BY NAME FROM {changes} WHERE op <> 'T')
          QUALIFY row_number() OVER (
              PARTITION BY table_name, row_key ORDER BY seq DESC NULLS LAST) = 1) latest
    WHERE op IS DISTINCT FROM 'D' AND NOT EXISTS (
        FROM {changes} t WHERE t.op = 'T' AND t.table_name = latest.table_name
            AND (latest.seq IS NULL OR t.seq > latest.seq))"""


LATEST_BATCH = """batch AS (
    SELECT DISTINCT * FROM posts_enriched_stage WHERE load_run_id = (
        SELECT load_run_id FROM posts_enriched_stage
        ORDER BY load_at_epoch_ms DESC, load_run_id DESC LIMIT 1))"""


def merge_ctes(
    snapshot: str = "posts_enriched_snapshot", history: str = "posts_enriched_history"
) -> str:
    """Build the `merged_snapshot` and `merged_history` CTEs, merging `batches` in `step` order.

    The `steps` CTE holds the effect of each staged row. Newly inserted versions have a null id.
    """
    return f"""
    steps AS (
        SELECT b.*,
            b.row_hash IS DISTINCT FROM coalesce(lag(b.row_hash) OVER w, s.row_hash) AS rewrites,
            coalesce(lag(b.row_hash) OVER w <> b.row_hash, NOT EXISTS (
                FROM {history} h
                WHERE h.is_current AND h.post_id = b.post_id AND h.row_hash = b.row_hash)) AS adds
        FROM batches b LEFT JOIN {snapshot} s ON s.post_id = b.post_id
        WINDOW w AS (PARTITION BY b.post_id ORDER BY step)),
    merged_snapshot AS (
        (SELECT {BUSINESS_COLUMNS}, load_run_id AS loaded_run_id, load_at_epoch_ms AS loaded_at_epoch_ms,
            row_hash
         FROM steps WHERE rewrites QUALIFY step = max(step) OVER (PARTITION BY post_id))
        UNION ALL
        FROM {snapshot} WHERE post_id NOT IN (SELECT post_id FROM steps WHERE rewrites)),
    merged_history AS (
        SELECT * REPLACE (is_current AND NOT EXISTS (
            FROM steps s WHERE s.post_id = h.post_id AND s.row_hash <> h.row_hash) AS is_current)
        FROM {history} h
        UNION ALL
        SELECT NULL, {BUSINESS_COLUMNS}, row_hash, load_run_id, load_at_epoch_ms,
            step = max(step) OVER (PARTITION BY post_id)
        FROM steps WHERE adds)"""
