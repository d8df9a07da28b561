"""DuckDB SQL for the exact values that the functions in `estimates` approximate."""

from rowkeeper.queries.common_sql import (
    CHANGES,
    SOURCE,
    TABLE_COLUMNS,
    TABLE_KEYS,
    TARGET,
)
from rowkeeper.queries.reconciliation_sql import PAIRS

EXACT_COLUMN_PROFILE = f"WITH {SOURCE}, {TARGET} " + " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, '{table}' AS table_name, '{name}' AS column_name,
        count(*) AS row_count, count(*) - count({column}) AS null_count,
        count(DISTINCT {column}) AS distinct_count
    FROM {side} WHERE {side}.table_name = '{table}'"""
    for side in ("source", "target")
    for table, key in TABLE_KEYS.items()
    for name, column in [
        (key, "row_key"),
        *((name, name) for name in TABLE_COLUMNS[table]),
    ]
)

SORTED_KEYS = f"""WITH {SOURCE}
    SELECT table_name, list(row_key ORDER BY row_key) AS keys FROM source GROUP BY table_name"""

KEY_FREQUENCIES = """
    SELECT 'comments_raw.post_id' AS key_column, post_id AS key_value, count(*) AS key_rows,
        (sum(count(*)) OVER ())::BIGINT AS table_rows
    FROM comments_raw GROUP BY post_id
    UNION ALL
    SELECT 'posts_raw.user_id', user_id, count(*), (sum(count(*)) OVER ())::BIGINT
    FROM posts_raw GROUP BY user_id"""

SORTED_LAGS = f"""WITH {CHANGES}
    SELECT table_name, list_sort(list(epoch_us(received_at) - epoch_us(committed_at))) AS lags
    FROM changes GROUP BY table_name"""

DRIFTED_KEY_COUNTS = f"""WITH {PAIRS}
    SELECT table_name, count(row_key) AS keys, count(difference) AS drifted
    FROM published LEFT JOIN pairs USING (table_name) GROUP BY table_name"""

FORECAST_OUTCOMES = """
    SELECT post_id, count(*) FILTER (since <= 0 AND since > -1209600000) AS recent_versions,
        max(since) > 0 AS changed
    FROM (
        SELECT post_id, valid_from_epoch_ms - max(valid_from_epoch_ms) OVER () + 1209600000 AS since
        FROM posts_enriched_history)
    GROUP BY post_id HAVING min(since) <= 0"""
