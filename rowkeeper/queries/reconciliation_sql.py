"""DuckDB reference queries for `reconciliation`. These compare values rather than digests."""

from rowkeeper.queries.common_sql import (
    CHANGES,
    DATA_COLUMNS,
    PUBLISHED,
    SOURCE,
    TABLE_COLUMNS,
    TARGET,
    apply_changes_sql,
)


def compare_sides_sql(source: str, target: str) -> str:
    """Build SQL returning `difference` and `changed_columns` for each key of two stacked tables."""
    column_diffs = ", ".join(
        f"CASE WHEN s.{column} IS DISTINCT FROM t.{column} THEN '{column}' END"
        for column in sorted(DATA_COLUMNS.replace(",", " ").split())
    )
    return f"""
    SELECT table_name, row_key, s.row_key IS NOT NULL AS in_source,
        t.row_key IS NOT NULL AS in_target,
        CASE WHEN in_source AND in_target THEN concat_ws(',', {column_diffs}) END AS changed_columns,
        CASE WHEN NOT in_target THEN 'missing' WHEN NOT in_source THEN 'extra'
            WHEN changed_columns <> '' THEN 'different' END AS difference
    FROM {source} s FULL JOIN {target} t USING (table_name, row_key)"""


PAIRS = f"{PUBLISHED}, {SOURCE}, {TARGET}, pairs AS ({compare_sides_sql('source', 'target')})"

_COUNTS = "count(*) FILTER (in_source) AS source_count, count(*) FILTER (in_target) AS target_count"

RECONCILE_TABLES = f"""WITH {PAIRS}
    SELECT table_name, {_COUNTS},
        CASE WHEN source_count = target_count THEN 'PASS' ELSE 'FAIL' END AS count_status,
        CASE WHEN count(difference) = 0 THEN 'PASS' ELSE 'FAIL' END AS hash_status,
        CASE WHEN sum(count(difference)) OVER () = 0 THEN 'PASS' ELSE 'FAIL' END AS overall_status
    FROM published LEFT JOIN pairs USING (table_name) GROUP BY table_name"""

LOCATE_DRIFT_RANGES = f"""WITH {PAIRS}
    SELECT table_name, range_width, row_key & -range_width AS range_start, {_COUNTS}
    FROM pairs, (SELECT unnest([4294967296, 16777216, 65536, 256]) AS range_width)
    GROUP BY ALL HAVING count(difference) > 0"""

ROW_LEVEL_DIFF = f"""WITH {PAIRS}
    SELECT table_name, row_key, difference, changed_columns
    FROM pairs WHERE difference IS NOT NULL"""

COLUMN_DRIFT_SUMMARY = f"WITH {SOURCE}, {TARGET} " + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS compared_rows,
        count(*) FILTER (s.{column} IS DISTINCT FROM t.{column}) AS differing_rows,
        count(s.{column}) FILTER (t.{column} IS NULL) AS null_in_target,
        count(t.{column}) FILTER (s.{column} IS NULL) AS null_in_source
    FROM source s JOIN target t USING (table_name, row_key) WHERE s.table_name = '{table}'"""
    for table, columns in TABLE_COLUMNS.items()
    for column in columns
)

RECONCILE_AFTER_CATCH_UP = f"""WITH {PAIRS}, {CHANGES},
    new_source AS ({apply_changes_sql("source")}), new_target AS ({apply_changes_sql("target")}),
    keys AS (
        FROM ({compare_sides_sql("new_source", "new_target")})
        FULL JOIN (SELECT table_name, row_key, difference AS before FROM pairs)
            USING (table_name, row_key))
    SELECT table_name, {_COUNTS},
        count(*) FILTER (difference = 'missing') AS missing_rows,
        count(*) FILTER (difference = 'extra') AS extra_rows,
        count(*) FILTER (difference = 'different') AS different_rows,
        count(before) FILTER (difference IS NULL) AS healed_rows,
        CASE WHEN count(difference) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
    FROM published LEFT JOIN keys USING (table_name) GROUP BY table_name"""

REPAIR_TARGET = f"""WITH {PAIRS}
    SELECT table_name, row_key,
        CASE WHEN NOT in_target THEN 'I' WHEN NOT in_source THEN 'D' ELSE 'U' END AS op,
        {DATA_COLUMNS}
    FROM pairs LEFT JOIN source USING (table_name, row_key) WHERE difference IS NOT NULL"""
