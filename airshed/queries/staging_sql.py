"""DuckDB reference SQL for the staging queries."""

from airshed.queries.shared_sql import LANDING_CTES, OK_LOADS, parsed

RAW_INGEST = f"WITH {LANDING_CTES} SELECT load_id, src, payload FROM staged"

LOAD_REGISTRATION = f"""
WITH {LANDING_CTES}
SELECT load_id, src, src_ref, status, rows_ingested FROM load_registry
WHERE load_id NOT IN (SELECT load_id FROM files WHERE NOT skipped)
UNION ALL
SELECT load_id, src, src_ref, if(bad_lines = 0, 'ok', 'failed'), if(bad_lines = 0, lines, 0)
FROM files WHERE NOT skipped
"""

RAW_INGEST_RESTART = f"""
WITH {LANDING_CTES},
counted AS (
    SELECT *, (SELECT count(*) FROM measurements_raw r WHERE r.load_id = f.load_id) AS rows_before
    FROM files f
)
SELECT load_id,
    CASE WHEN skipped THEN 'skipped' WHEN bad_lines = 0 THEN 'staged' ELSE 'refused' END AS action,
    rows_before,
    CASE WHEN skipped THEN rows_before WHEN bad_lines = 0 THEN lines ELSE 0 END AS rows_after
FROM counted
"""

LOAD_REGISTRY = """
SELECT load_id, src, src_ref, status,
    (SELECT count(*) FROM measurements_raw r WHERE r.load_id = g.load_id) AS staged
FROM load_registry g
"""

STAGING_RETENTION = f"""
WITH {parsed()},
loads AS (
    SELECT load_id, count(*) AS staged,
        CASE
            WHEN max(loaded_at) >= TIMESTAMPTZ '2025-02-15 00:00:00+00' THEN 'recent'
            WHEN NOT {OK_LOADS} THEN 'not_ok'
            WHEN load_id IN (
                SELECT load_id FROM readings ANTI JOIN measurements_clean USING (dedup_key)
            ) THEN 'pending'
            ELSE 'archived'
        END AS action
    FROM measurements_raw GROUP BY load_id
)
SELECT load_id, action, if(action = 'archived', staged, 0) AS rows_archived,
    staged - rows_archived AS rows_left
FROM loads
"""
