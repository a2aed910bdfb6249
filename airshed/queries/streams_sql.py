"""DuckDB reference SQL for the final output of the streaming jobs."""

from airshed.queries.shared_sql import (
    FACTS_WITH_PARAMETERS,
    DENORMALIZED_FACT_COLUMNS,
    FACTS_WITH_DIMENSIONS,
    LANDING_CTES,
    OK_LOADS,
    READING_COLUMNS,
    VALID_ROWS,
    USABLE,
    day,
    normalize_ctes,
    parsed,
    daily_rollup_query,
)

STREAM_RAW_INGEST = f"""
WITH {LANDING_CTES}
SELECT load_id, src, if(bad_lines = 0, 'ok', 'failed') AS status,
    if(bad_lines = 0, lines, 0) AS rows_staged, bad_lines
FROM files
"""

STREAM_LOAD_GATE = """
SELECT raw_id, load_id, r.src, src_ref, finished_at AS published_at
FROM measurements_raw r JOIN load_registry USING (load_id) WHERE status = 'ok'
"""

STREAM_NORMALIZE = f"WITH {parsed()}, {normalize_ctes(VALID_ROWS)} SELECT {READING_COLUMNS} FROM new_clean"

STREAM_END_TO_END = f"""
WITH {parsed()},
firsts AS (
    SELECT *, {day('measured_at_utc')} AS date_id, dedup_key AS fact_dedup_key FROM readings
    WHERE {OK_LOADS} AND {VALID_ROWS} QUALIFY raw_id = min(raw_id) OVER (PARTITION BY dedup_key)
)
SELECT {DENORMALIZED_FACT_COLUMNS} FROM firsts WHERE location_name IS NOT NULL
"""

STREAM_DAILY_AGG = daily_rollup_query(FACTS_WITH_DIMENSIONS)

STREAM_LATEST_READINGS = f"""
SELECT location_sk, parameter_code, location_name, fact_id, measured_at_utc, value_num
FROM {FACTS_WITH_DIMENSIONS} WHERE {USABLE}
QUALIFY row_number() OVER (
    PARTITION BY location_sk, parameter_code ORDER BY measured_at_utc DESC, fact_id DESC
) = 1
"""

STREAM_PM25_ALERTS = f"""
WITH stretches AS (
    -- A stretch ends with a low reading, and has an alert from its first high one on.
    SELECT *, row_number() OVER in_order AS n,
        count(*) FILTER (WHERE value_num < 25) OVER in_order - (value_num < 25)::INT AS stretch
    FROM {FACTS_WITH_PARAMETERS} WHERE parameter_code = 'pm25' AND {USABLE}
    WINDOW in_order AS (PARTITION BY location_sk ORDER BY measured_at_utc, fact_id)
),
alerted AS (
    SELECT * FROM stretches
    QUALIFY max(value_num) OVER (PARTITION BY location_sk, stretch ORDER BY n) > 35
)
SELECT arg_min(fact_id, n) AS opening_fact_id, location_sk, min(measured_at_utc) AS opened_at,
    max(measured_at_utc) FILTER (WHERE value_num < 25) AS closed_at,
    count(*) FILTER (WHERE value_num >= 25) AS readings, max(value_num) AS peak
FROM alerted GROUP BY location_sk, stretch
"""
