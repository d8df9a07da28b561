"""DuckDB reference queries for `run_logs`."""

START_RUNS = """
    FROM fleet_run_log UNION ALL
    SELECT (SELECT greatest(max(id), 0) FROM fleet_run_log)
            + row_number() OVER (ORDER BY min(event_at), run_id),
        run_id, 'STARTED', min(event_at), NULL, NULL
    FROM run_events ANTI JOIN fleet_run_log USING (run_id)
    WHERE kind = 'start' AND length(run_id) <= 64 GROUP BY run_id"""

FINISH_RUNS = """
    WITH outcomes AS (
        SELECT DISTINCT ON (run_id) * FROM run_events
        WHERE kind = 'finish' AND status IN ('SUCCESS', 'FAILED')
        ORDER BY run_id, event_at DESC, event_id DESC)
    FROM fleet_run_log ANTI JOIN outcomes USING (run_id) UNION ALL
    SELECT id, run_id, o.status, started_at, event_at, o.message
    FROM fleet_run_log JOIN outcomes o USING (run_id)"""
