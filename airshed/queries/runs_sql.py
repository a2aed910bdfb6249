"""DuckDB reference SQL for the ETL run queries."""

from airshed.queries.shared_sql import (
    LANDING_CTES,
    LARGEST_LOAD,
    PER_LOAD_CTES,
    OK_LOADS,
    day,
    json_object_or_null,
    last_value_for_key,
    new_stations_query,
    normalize_ctes,
    parsed,
    passes_validation,
    daily_rollup_query,
    date_spine_query,
    star_load_ctes,
)


def _affected_rows_query(raw_filter: str, clean_filter: str) -> str:
    return f"""
    WITH {parsed()}, {normalize_ctes(raw_filter)},
    {star_load_ctes(f'(SELECT * FROM all_clean WHERE {clean_filter})')}
    SELECT * FROM (
        SELECT 'normalize_from_raw' AS step, count(*) AS affected FROM new_clean
        UNION ALL SELECT 'load_star_from_clean', count(*) FROM new_facts
    ) WHERE {passes_validation(raw_filter)}
    """


ETL_END_TO_END = _affected_rows_query(OK_LOADS, "true")

ETL_ONE_LOAD = _affected_rows_query(LARGEST_LOAD, LARGEST_LOAD)

ETL_PER_LOAD = f"""
WITH {parsed()},
turns AS (
    SELECT load_id, min(raw_id) AS turn, count(*) AS rows_in,
        load_id NOT IN (SELECT load_id FROM faults) AS sound
    FROM parsed GROUP BY load_id
),
{PER_LOAD_CTES}
SELECT load_id, if(sound, 'ok', 'failed') AS status, rows_in,
    (SELECT count(*) FROM new_clean c WHERE c.load_id = t.load_id) AS clean_added,
    (SELECT count(*) FROM new_facts f WHERE f.load_id = t.load_id) AS facts_added
FROM turns t
"""

ETL_SEPARATE_STEPS = f"""
WITH {parsed()}, {normalize_ctes(f'{LARGEST_LOAD} AND {passes_validation(LARGEST_LOAD)}')}, {star_load_ctes('all_clean')},
calls(call_no, task_name, status, rows_out, made) AS (
    SELECT 1, 'normalize_from_raw', if({passes_validation(LARGEST_LOAD)}, 'ok', 'failed'), count(*),
        EXISTS (FROM measurements_raw) FROM new_clean
    UNION ALL SELECT 2, 'load_star_from_clean', 'ok', count(*), EXISTS (FROM measurements_raw)
        FROM new_facts WHERE {LARGEST_LOAD}
    UNION ALL SELECT 3, 'normalize_from_raw', 'failed', 0, EXISTS (FROM faults)
    UNION ALL SELECT 4, 'load_star_from_clean', 'ok', count(*), true
        FROM new_facts WHERE ({LARGEST_LOAD}) IS NOT TRUE
)
SELECT * EXCLUDE (made), (sum(rows_out) OVER (ORDER BY call_no))::BIGINT AS run_rows_out
FROM calls WHERE made
"""

ETL_RESTART_AFTER_STOP = f"""
WITH {parsed()}, {normalize_ctes(OK_LOADS)}, {star_load_ctes('all_clean')},
growth(table_name, stored, added) AS (
    SELECT 'measurements_clean', count(*), (SELECT count(*) FROM new_clean) FROM measurements_clean
    UNION ALL SELECT 'fact_measurement', count(*), (SELECT count(*) FROM new_facts)
        FROM fact_measurement
    UNION ALL SELECT 'dim_location', count(*), (SELECT count(*) FROM ({new_stations_query('all_clean')}))
        FROM dim_location
    UNION ALL SELECT 'dim_date', count(*),
        (SELECT count(*) FROM ({date_spine_query('all_clean')}) ANTI JOIN dim_date USING (date_id))
        FROM dim_date
    UNION ALL SELECT 'dim_parameter', count(*),
        (SELECT count(DISTINCT parameter_code)
            FROM all_clean ANTI JOIN dim_parameter USING (parameter_code))
        FROM dim_parameter
)
SELECT table_name, stored AS rows_before, stored + if(sound, added, 0) AS rows_after,
    rows_after AS rows_after_rerun
FROM (SELECT *, {passes_validation(OK_LOADS)} AS sound FROM growth)
"""

ETL_FAILURE_AUDIT = f"""
WITH {parsed()}
SELECT unnest(['normalize_from_raw', 'etl_end_to_end']) AS task_name,
    unnest(['transform', 'overall']) AS phase,
    load_id, 'failed' AS run_status, 0::BIGINT AS rows_out,
    (SELECT count(*) FROM measurements_clean) AS clean_rows
FROM (SELECT load_id FROM faults ORDER BY raw_id LIMIT 1)
"""

RAW_TO_DAILY_AGG = f"""
WITH {parsed()},
firsts AS (
    SELECT *, {day('measured_at_utc')} AS date_id FROM readings
    WHERE {OK_LOADS} AND {passes_validation(OK_LOADS)}
    QUALIFY raw_id = min(raw_id) OVER (PARTITION BY dedup_key)
)
{daily_rollup_query('firsts WHERE location_name IS NOT NULL')}
"""

LANDING_TO_WIDE_VIEW = f"""
WITH {LANDING_CTES},
arrived AS (
    SELECT *, landed_at AS loaded_at,
        row_number() OVER (ORDER BY landed_at, load_id, line_number) AS raw_id
    FROM staged
),
{parsed('arrived')},
turns AS (
    SELECT load_id, row_number() OVER (ORDER BY landed_at, load_id) AS turn,
        load_id NOT IN (SELECT load_id FROM faults) AS sound
    FROM files WHERE NOT skipped AND bad_lines = 0
),
{PER_LOAD_CTES},
first_units AS (
    SELECT parameter_code, first(unit ORDER BY turn, generation, clean_id) AS first_unit
    FROM loaded GROUP BY parameter_code
)
SELECT measured_at_utc, value_num, date_id,
    coalesce(d.year, year(date_id))::INT AS year,
    coalesce(d.month, month(date_id))::INT AS month,
    coalesce(d.day, day(date_id))::INT AS day,
    location_name, latitude, longitude, f.parameter_code,
    if(parameter_sk IS NULL, first_unit, unit_default) AS unit_default, load_id
FROM new_facts f JOIN first_units USING (parameter_code)
    LEFT JOIN dim_date d USING (date_id) LEFT JOIN dim_parameter USING (parameter_sk)
"""

RUN_LEDGER = """
WITH calls AS (SELECT DISTINCT * FROM run_events),
opened AS (
    SELECT run_id, pipeline_name, started_at, finished_at, status, rows_in, rows_out, msg
    FROM etl_run
    UNION ALL (
        SELECT run_id, pipeline_name, occurred_at, NULL, 'running', 0, 0, NULL
        FROM calls ANTI JOIN etl_run USING (run_id) WHERE kind = 'start'
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_id) = 1
    )
),
steps AS (
    SELECT run_id, sum(rows_in) AS more_in, sum(rows_out) AS more_out
    FROM calls WHERE kind = 'step' GROUP BY run_id
),
finishes AS (
    SELECT run_id, arg_max(occurred_at, event_id) AS closed_at,
        arg_max(coalesce(status, 'ok'), event_id) AS closed_as,
        list(msg ORDER BY event_id) FILTER (WHERE msg IS NOT NULL) AS notes
    FROM calls WHERE kind = 'finish' GROUP BY run_id
)
SELECT run_id, pipeline_name, started_at, coalesce(closed_at, finished_at) AS finished_at,
    coalesce(closed_as, status) AS status,
    (rows_in + coalesce(more_in, 0))::BIGINT AS rows_in,
    (rows_out + coalesce(more_out, 0))::BIGINT AS rows_out,
    list_reduce(
        [msg] || coalesce(notes, []),
        lambda so_far, note: concat_ws(' | ', nullif(so_far, ''), note)
    ) AS msg
FROM opened LEFT JOIN steps USING (run_id) LEFT JOIN finishes USING (run_id)
"""

ETL_TASK_LOG = """
SELECT event_id AS task_id, run_id, task_name, started_at, occurred_at AS finished_at,
    coalesce(status, 'ok') AS status, coalesce(rows_in, 0) AS rows_in,
    coalesce(rows_out, 0) AS rows_out, msg
FROM (FROM run_events UNION BY NAME SELECT NULL::TIMESTAMPTZ AS started_at) WHERE kind = 'step'
"""

_ERRORS_WITH_LOAD_CTES = f"""
contexts AS (SELECT *, {json_object_or_null('context')} AS document FROM error_log),
listed AS (
    SELECT *, json_keys(document) AS keys, json_type(document, '$.*') AS kinds,
        json_extract_string(document, '$.*') AS texts
    FROM contexts
),
traced AS (
    SELECT *, CASE
        WHEN {last_value_for_key('load_id', 'kinds')} = 'VARCHAR' THEN {last_value_for_key('load_id', 'texts')}
    END AS load_id
    FROM listed
)"""

ERROR_LOG = f"""
WITH {_ERRORS_WITH_LOAD_CTES}
SELECT error_id, run_id, task_name, occurred_at, phase, message, detail, load_id, pipeline_name,
    status AS run_status
FROM traced LEFT JOIN ({RUN_LEDGER}) USING (run_id)
"""

ERROR_DIGEST = f"""
WITH {_ERRORS_WITH_LOAD_CTES}
SELECT src, phase, detail, count(*) AS errors, count(DISTINCT run_id) AS runs,
    count(DISTINCT load_id) AS loads, max(occurred_at) AS last_at,
    last(message ORDER BY occurred_at, error_id) AS last_message
FROM traced LEFT JOIN load_registry USING (load_id) GROUP BY ALL
"""

ETL_RUN_HEALTH = f"""
WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM etl_run o
        WHERE o.pipeline_name = r.pipeline_name AND o.run_id <> r.run_id
            AND o.started_at <= r.started_at AND o.finished_at > r.started_at
    ) AS starts_inside_another
    FROM etl_run r
)
SELECT pipeline_name, date_trunc('week', {day('started_at')})::DATE AS week_start, count(*) AS runs,
    count(*) FILTER (WHERE status = 'failed') AS failed,
    count(*) FILTER (WHERE finished_at IS NULL) AS unfinished,
    sum(rows_out)::BIGINT AS rows_out,
    median((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS median_seconds,
    count(*) FILTER (WHERE starts_inside_another) AS overlapping
FROM marked GROUP BY ALL
"""
