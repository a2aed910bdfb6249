"""DuckDB SQL equivalents of the loading queries."""

from airshed.queries.shared_sql import (
    CALENDAR_COLUMNS,
    DENORMALIZED_FACT_COLUMNS,
    LARGEST_LOAD,
    OK_LOADS,
    READING_COLUMNS,
    VALID_ROWS,
    new_stations_query,
    normalize_ctes,
    parsed,
    passes_validation,
    date_spine_query,
    star_load_ctes,
)

NORMALIZE_FROM_RAW = f"""
WITH {parsed()}, {normalize_ctes(OK_LOADS)} SELECT {READING_COLUMNS} FROM new_clean WHERE {passes_validation(OK_LOADS)}
"""

NORMALIZE_ONE_LOAD = f"""
WITH {parsed()}, {normalize_ctes(LARGEST_LOAD)}
SELECT {READING_COLUMNS} FROM new_clean WHERE {passes_validation(LARGEST_LOAD)}
"""

_PENDING_LOADS = (
    f"{OK_LOADS} AND load_id NOT IN (SELECT load_id FROM measurements_clean)"
)

NORMALIZE_PENDING_LOADS = f"""
WITH {parsed()}, {normalize_ctes(_PENDING_LOADS)},
marked AS (SELECT *, raw_id IN (SELECT raw_id FROM new_clean) AS wins FROM parsed WHERE {_PENDING_LOADS})
SELECT load_id, count(*) AS staged,
    count(*) FILTER (WHERE NOT is_reading) AS dropped,
    count(*) FILTER (WHERE is_reading AND NOT wins) AS duplicates,
    count(*) FILTER (WHERE wins) AS added,
    count(*) FILTER (WHERE wins AND location IS NULL) AS unnamed
FROM marked WHERE {passes_validation(_PENDING_LOADS)} GROUP BY load_id
"""

NORMALIZE_WITH_QUARANTINE = f"""
WITH {parsed()}, {normalize_ctes(VALID_ROWS)},
faulty AS (
    SELECT raw_id, string_agg(field, ',' ORDER BY field) AS faulty_fields FROM faults GROUP BY 1
)
SELECT raw_id, load_id,
    CASE
        WHEN NOT is_reading THEN 'dropped'
        WHEN faulty_fields IS NOT NULL THEN 'quarantined'
        WHEN dedup_key IN (SELECT dedup_key FROM measurements_clean) THEN 'stored'
        WHEN raw_id IN (SELECT raw_id FROM new_clean) THEN 'added'
        ELSE 'repeat'
    END AS outcome,
    CASE WHEN is_reading AND faulty_fields IS NULL THEN dedup_key END AS dedup_key,
    faulty_fields
FROM parsed LEFT JOIN faulty USING (raw_id)
"""

QUARANTINE_RELEASE = f"""
WITH first_run AS MATERIALIZED ({NORMALIZE_WITH_QUARANTINE}),
latest AS (
    SELECT raw_id, max(correction_id) AS correction_id, arg_max(payload, correction_id) AS corrected
    FROM payload_corrections GROUP BY raw_id
),
held AS (
    SELECT * REPLACE (coalesce(corrected, payload) AS payload)
    FROM measurements_raw LEFT JOIN latest USING (raw_id)
    WHERE raw_id IN (SELECT raw_id FROM first_run WHERE outcome = 'quarantined')
),
{parsed('held')},
judged AS (
    SELECT *, (SELECT string_agg(field, ',' ORDER BY field) FROM faults f WHERE f.raw_id = p.raw_id)
        AS faulty_fields
    FROM parsed p LEFT JOIN latest USING (raw_id)
),
sound AS (SELECT * FROM judged WHERE is_reading AND faulty_fields IS NULL)
SELECT raw_id, j.load_id, j.correction_id,
    CASE
        WHEN j.correction_id IS NULL THEN 'uncorrected'
        WHEN NOT j.is_reading THEN 'dropped'
        WHEN j.faulty_fields IS NOT NULL THEN 'still_faulty'
        WHEN s.dedup_key IN (
            SELECT dedup_key FROM measurements_clean UNION ALL SELECT dedup_key FROM first_run
        ) THEN 'stored'
        WHEN raw_id = min(raw_id) OVER (PARTITION BY s.dedup_key) THEN 'released'
        ELSE 'repeat'
    END AS outcome,
    s.dedup_key, s.measured_at_utc, s.value_num, j.faulty_fields
FROM judged j LEFT JOIN sound s USING (raw_id)
"""

LOAD_STAR_FROM_CLEAN = (
    f"WITH {star_load_ctes()} SELECT {DENORMALIZED_FACT_COLUMNS} FROM new_facts"
)

DIM_PARAMETER_LOAD = """
SELECT parameter_code, unit_default, false AS is_new FROM dim_parameter
UNION ALL
SELECT parameter_code, arg_min(unit, clean_id), true
FROM measurements_clean ANTI JOIN dim_parameter USING (parameter_code) GROUP BY parameter_code
"""

DIM_LOCATION_LOAD = new_stations_query()

DIM_DATE_LOAD = f"SELECT {CALENDAR_COLUMNS} FROM ({date_spine_query()}) ANTI JOIN dim_date USING (date_id)"
