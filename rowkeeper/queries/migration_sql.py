"""DuckDB reference queries for `migration`."""

from rowkeeper.queries.common_sql import (
    CHANGES,
    PUBLISHED,
    SOURCE,
    TARGET,
    apply_changes_sql,
    union_per_table,
)
from rowkeeper.queries.reconciliation_sql import PAIRS

_BLOCKING_ATTRIBUTES = [
    "data_type",
    "is_nullable",
    "key_type",
    "max_length",
    "ordinal_position",
]
_ATTRIBUTES = sorted(
    [*_BLOCKING_ATTRIBUTES, "column_default", "constraint_name", "is_identity"]
)
_ATTRIBUTE_DIFFS = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM t.{name} THEN '{name}' END"
    for name in _ATTRIBUTES
)

SCHEMA_DRIFT = f"""
    SELECT table_name, column_name, verdict, differences,
        bool_and(verdict IN ('same', 'approved')) OVER (PARTITION BY table_name) AS table_compatible
    FROM (
        SELECT table_name, column_name,
            CASE WHEN s.side <> t.side THEN concat_ws(',', {_ATTRIBUTE_DIFFS}) END AS differences,
            CASE WHEN t.side IS NULL THEN 'source_only' WHEN s.side IS NULL THEN 'target_only'
                WHEN list_has_any(string_split(differences, ','), {_BLOCKING_ATTRIBUTES}) THEN 'incompatible'
                WHEN differences <> '' THEN 'approved' ELSE 'same' END AS verdict
        FROM (FROM schema_manifest WHERE side = 'source') s
        FULL JOIN (FROM schema_manifest WHERE side = 'target') t USING (table_name, column_name))"""

INITIAL_TABLE_COPY = union_per_table("""
    SELECT '{table}' AS table_name, count(*) AS source_rows, count(*) AS copied_rows,
        min({key}) AS min_key, max({key}) AS max_key FROM {table}""")

MIGRATE_TABLES = f"""WITH {PUBLISHED}, {SOURCE}, {CHANGES}, arrived AS ({apply_changes_sql("source")}),
    moved AS (
        SELECT table_name,
            (SELECT count(*) FROM source s WHERE s.table_name = p.table_name) AS copied_rows,
            (SELECT count(*) FROM changes c WHERE c.table_name = p.table_name) AS changes_applied,
            count(row_key) AS final_rows, count(seq) AS rows_from_feed,
            coalesce(max(row_key), 0) AS max_key
        FROM published p LEFT JOIN arrived USING (table_name)
        WHERE table_name IN (SELECT table_name FROM ({SCHEMA_DRIFT}) WHERE table_compatible)
        GROUP BY p.table_name)
    SELECT table_name, final_rows IS NOT NULL AS compatible, moved.* EXCLUDE (table_name)
    FROM published LEFT JOIN moved USING (table_name)"""

SYNC_ID_SEQUENCES = f"""WITH {SOURCE}, {TARGET},
    known AS (
        SELECT *,
            (SELECT ifnull(max(row_key), 0) FROM source WHERE table_name = q.table_name) source_max,
            (SELECT ifnull(max(row_key), 0) FROM target WHERE table_name = q.table_name) target_max
        FROM sync_state q WHERE sequence_name IS NOT NULL)
    SELECT table_name, sequence_name, source_max, target_max,
        greatest(coalesce(sequence_last, 0), source_max, target_max, 1) AS safe_value,
        NOT (source_max = 0 AND target_max = 0 AND sequence_called IS NOT TRUE) AS is_called,
        safe_value + is_called::INT AS next_id
    FROM known"""

CANARY_CHECK = f"""WITH {PAIRS}
    SELECT row_key AS id, CASE WHEN in_source THEN s.run_id ELSE t.run_id END AS run_id,
        coalesce(difference, 'match') AS outcome
    FROM pairs LEFT JOIN source s USING (table_name, row_key)
    LEFT JOIN target t USING (table_name, row_key)
    WHERE starts_with(s.run_id, 'region-migration-canary-')
        OR starts_with(t.run_id, 'region-migration-canary-')"""

POST_CUTOVER_VALIDATION = f"""WITH {PUBLISHED}, {TARGET},
    ids AS (
        SELECT id FROM etl_run_log
        UNION ALL SELECT row_key FROM target WHERE table_name = 'etl_run_log'),
    state AS (FROM sync_state WHERE table_name = 'etl_run_log'),
    remaining AS (FROM target WHERE run_id IS DISTINCT FROM 'post-cutover-target-smoke-test')
    SELECT 'test_row_id' AS check_name,
        greatest(1, max(id), (SELECT sequence_last FROM state))
            + (count(*) > 0 OR EXISTS (FROM state WHERE sequence_called))::INT AS observed
    FROM ids
    UNION ALL SELECT 'remaining_test_rows', 0
    UNION ALL SELECT 'incomplete_runs', count(*) FROM remaining
        WHERE status <> 'SUCCESS' AND status <> 'FAILED'
    UNION ALL SELECT table_name, count(row_key)
        FROM published LEFT JOIN remaining USING (table_name) GROUP BY table_name"""
