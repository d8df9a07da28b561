"""DuckDB reference queries for `versions`."""

_VALUE_COLUMNS = (
    "user_id",
    "user_name",
    "user_email",
    "title",
    "body",
    "comment_count",
)
_VERSION_WINDOW = "WINDOW w AS (PARTITION BY post_id ORDER BY valid_from_epoch_ms, id)"

HISTORY_INTERVALS = f"""
    SELECT id, post_id, (row_number() OVER w)::INT AS version_no, valid_from_epoch_ms,
        lead(valid_from_epoch_ms) OVER w AS valid_to_epoch_ms, is_current,
        is_current = (lead(id) OVER w IS NULL) AS flag_agrees
    FROM posts_enriched_history {_VERSION_WINDOW}"""

HISTORY_COLUMN_CHANGES = " UNION ALL ".join(
    f"""(
    SELECT id, '{column}' AS column_name, post_id, valid_from_run_id,
        (lag({column}) OVER w)::VARCHAR AS old_value, {column}::VARCHAR AS new_value
    FROM posts_enriched_history {_VERSION_WINDOW} QUALIFY old_value <> new_value)"""
    for column in _VALUE_COLUMNS
)

SNAPSHOT_AS_OF = """
    SELECT DISTINCT ON (post_id) * EXCLUDE (is_current) FROM posts_enriched_history
    WHERE valid_from_epoch_ms <= 1740787200000
    ORDER BY post_id, valid_from_epoch_ms DESC, id DESC"""

CURRENT_VERSION_VIOLATIONS = """
    SELECT post_id, count(*) FILTER (is_current) AS current_versions, count(*) AS total_versions
    FROM posts_enriched_history GROUP BY post_id HAVING current_versions <> 1"""

SNAPSHOT_HISTORY_CONSISTENCY = f"""
    SELECT post_id, CASE
            WHEN count(s.post_id) = 0 THEN 'not_in_snapshot'
            WHEN count(h.id) = 0 THEN 'no_current_version'
            WHEN count(h.id) > 1 THEN 'several_current_versions'
            WHEN bool_or({" OR ".join(f"s.{c} <> h.{c}" for c in _VALUE_COLUMNS)})
                THEN 'values_differ'
            WHEN bool_or(s.row_hash IS DISTINCT FROM h.row_hash) THEN 'hash_differs' END AS problem,
        count(h.id) AS current_versions
    FROM posts_enriched_snapshot s
    FULL JOIN (FROM posts_enriched_history WHERE is_current) h USING (post_id)
    GROUP BY post_id HAVING problem IS NOT NULL"""
