"""DuckDB SQL equivalents of the data quality checks, reconciliations and profiles."""

from airshed.queries.shared_sql import day, month, parsed

CHECK_REQUIRED = f"WITH {parsed()} SELECT * FROM faults"

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(*) - count({column}) AS "nulls", count(*) AS checked
    FROM {table}"""
    for table, required_columns in {
        "landed_files": "load_id src landed_at body",
        "api_answers": "answer_id load_id src request page fetched_at",
        "payload_corrections": "correction_id raw_id payload corrected_at",
        "logger_readings": "reading_id location_sk parameter_sk measured_at_utc",
        "run_events": "event_id run_id kind occurred_at",
        "measurements_raw": "raw_id load_id src payload loaded_at",
        "load_registry": "load_id src started_at status rows_ingested",
        "measurements_clean": (
            "clean_id src dedup_key measured_at_utc parameter_code unit load_id inserted_at"
        ),
        "dim_date": "date_id year quarter month day dow iso_week",
        "dim_location": "location_sk location_name",
        "dim_parameter": "parameter_sk parameter_code",
        "fact_measurement": (
            "fact_id date_id location_sk parameter_sk measured_at_utc load_id fact_dedup_key"
        ),
        "etl_run": "run_id pipeline_name started_at status rows_in rows_out",
        "error_log": "error_id occurred_at message",
    }.items()
    for column in required_columns.split()
)

CHECK_UNIQUE = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, min({row_id}) AS first_id, count(*) AS copies
    FROM {table} GROUP BY {key} HAVING count(*) > 1"""
    for rule, table, row_id, key in (
        ("clean_key", "measurements_clean", "clean_id", "dedup_key"),
        ("parameter_key", "dim_parameter", "parameter_sk", "parameter_code"),
        (
            "location_key",
            "dim_location",
            "location_sk",
            "src, location_name, latitude, longitude",
        ),
        (
            "fact_key",
            "fact_measurement",
            "fact_id",
            "date_id, location_sk, parameter_sk, measured_at_utc, fact_dedup_key",
        ),
        ("fact_reading", "fact_measurement", "fact_id", "fact_dedup_key"),
        ("event_key", "run_events", "event_id", "event_id"),
    )
)

_KNOWN_RUNS = """(
    SELECT run_id FROM etl_run UNION SELECT run_id FROM run_events WHERE kind = 'start'
)"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, {key}::VARCHAR AS missing_key, count(*) AS orphans FROM {child}
    WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent}) GROUP BY {key}"""
    for rule, child, parent, key in (
        ("fact_date", "fact_measurement", "dim_date", "date_id"),
        ("fact_location", "fact_measurement", "dim_location", "location_sk"),
        ("fact_parameter", "fact_measurement", "dim_parameter", "parameter_sk"),
        ("raw_load", "measurements_raw", "load_registry", "load_id"),
        ("clean_load", "measurements_clean", "load_registry", "load_id"),
        ("fact_load", "fact_measurement", "load_registry", "load_id"),
        (
            "task_run",
            "(SELECT * FROM run_events WHERE kind = 'step')",
            _KNOWN_RUNS,
            "run_id",
        ),
        ("error_run", "error_log", _KNOWN_RUNS, "run_id"),
    )
)

LOAD_RECONCILIATION = """
WITH counted AS (SELECT load_id, count(*) AS found FROM measurements_raw GROUP BY load_id),
repeats AS (
    SELECT load_id, nullif(
        first(load_id) OVER (PARTITION BY src, checksum ORDER BY started_at, load_id), load_id
    ) AS repeat_of
    FROM load_registry WHERE status = 'ok' AND checksum IS NOT NULL
)
SELECT load_id, status, rows_ingested AS declared, coalesce(found, 0) AS staged,
    CASE
        WHEN status IS NULL THEN 'unregistered' WHEN status <> 'ok' THEN 'not_ok'
        WHEN staged = declared THEN 'match' WHEN staged = 0 THEN 'not_staged' ELSE 'miscounted'
    END AS finding,
    repeat_of
FROM load_registry LEFT JOIN repeats USING (load_id) FULL JOIN counted USING (load_id)
"""

CLEAN_FACT_RECONCILIATION = f"""
WITH matched AS (
    SELECT *, CASE WHEN location_name IS NOT NULL THEN (
        SELECT count(*) FROM fact_measurement WHERE fact_dedup_key = dedup_key
    ) END AS facts
    FROM measurements_clean
)
SELECT src, {day('measured_at_utc')} AS date_id, count(*) AS clean_rows,
    count(*) FILTER (WHERE facts IS NULL) AS unnamed, count(*) FILTER (WHERE facts = 0) AS missing,
    count(*) FILTER (WHERE facts = 1) AS loaded_once,
    count(*) FILTER (WHERE facts > 1) AS loaded_repeatedly
FROM matched GROUP BY ALL
"""

DUPLICATE_DELIVERIES = f"""
WITH {parsed()}
SELECT dedup_key, count(*) AS copies, count(DISTINCT load_id) AS loads,
    min(raw_id) AS first_raw_id, arg_min(load_id, raw_id) AS first_load_id,
    count(DISTINCT [unit]) > 1 AS unit_conflict, count(DISTINCT [lat, lon]) > 1 AS position_conflict
FROM readings GROUP BY dedup_key HAVING count(*) > 1
"""

LOAD_OVERLAP_GROUPS = f"""
WITH RECURSIVE {parsed()},
holdings AS (SELECT DISTINCT dedup_key, load_id FROM readings),
shares AS MATERIALIZED (
    SELECT dedup_key, a.load_id, b.load_id AS partner
    FROM holdings a JOIN holdings b USING (dedup_key) WHERE a.load_id <> b.load_id
),
links AS MATERIALIZED (SELECT DISTINCT load_id, partner FROM shares),
reached(origin, load_id) AS (
    SELECT DISTINCT load_id, load_id FROM measurements_raw
    UNION SELECT origin, partner FROM reached JOIN links USING (load_id) WHERE partner > origin
),
grouped AS (SELECT load_id, min(origin) AS group_id FROM reached GROUP BY load_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_loads,
    (SELECT count(DISTINCT dedup_key) FROM shares s WHERE s.load_id = g.load_id) AS shared_keys
FROM grouped g
"""

PAYLOAD_KEY_PROFILE = f"""
WITH {parsed()},
members AS (
    SELECT raw_id, src, loaded_at, unnest(keys) AS key_name, generate_subscripts(keys, 1) AS place,
        unnest(json_type(document, '$.*')) AS kind
    FROM listed
),
counted AS (
    (
        SELECT src, loaded_at, key_name, CASE
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind)
        END AS json_type
        FROM members QUALIFY place = max(place) OVER (PARTITION BY raw_id, key_name)
    )
    UNION ALL SELECT src, loaded_at, NULL, 'not_object' FROM objects WHERE document IS NULL
)
SELECT src, key_name, json_type, count(*) AS payloads, min(loaded_at) AS first_seen,
    max(loaded_at) AS last_seen
FROM counted GROUP BY ALL
"""

PARAMETER_UNIT_USAGE = """
WITH used AS (
    SELECT parameter_code, unit, count(*) AS readings, count(DISTINCT src) AS sources
    FROM measurements_clean GROUP BY ALL
)
SELECT used.*, readings / sum(readings) OVER (PARTITION BY parameter_code) AS share, unit_default,
    coalesce(unit = unit_default, false) AS is_default
FROM used LEFT JOIN (
    SELECT DISTINCT ON (parameter_code) * FROM dim_parameter ORDER BY parameter_sk
) USING (parameter_code)
"""

LOAD_DATE_COVERAGE = f"""
SELECT load_id, count(*) AS readings, min(d) AS first_day, max(d) AS last_day,
    count(DISTINCT d)::INT AS days, (max(d) - min(d) + 1 - count(DISTINCT d))::INT AS empty_days,
    array_to_string(list_sort(list(DISTINCT strftime(d, '%Y%m'))), ',') AS months
FROM (SELECT load_id, {day('measured_at_utc')} AS d FROM measurements_clean) GROUP BY load_id
"""

LATE_ARRIVAL_PROFILE = f"""
WITH lags AS (
    SELECT src, floor((epoch_us(inserted_at) - epoch_us(measured_at_utc)) / 1e6)::BIGINT AS seconds,
        {month(day('measured_at_utc'))} < {month(day('inserted_at'))} AS reopens
    FROM measurements_clean
)
SELECT src, count(*) AS readings,
    list_sort(list(seconds))[ceil(50 * count(*) / 100)::INT] AS p50_seconds,
    list_sort(list(seconds))[ceil(95 * count(*) / 100)::INT] AS p95_seconds,
    max(seconds) AS max_seconds, count(*) FILTER (WHERE seconds > 86400) AS over_a_day,
    count(*) FILTER (WHERE reopens) AS earlier_month
FROM lags GROUP BY src
"""

FEED_FRESHNESS = """
WITH entries AS (
    SELECT *, max(started_at) FILTER (WHERE status = 'ok') OVER (PARTITION BY src) AS last_ok
    FROM load_registry
),
loads AS (
    SELECT src, last_ok, count(*) FILTER (
        WHERE status = 'failed' AND coalesce(started_at > last_ok, true)
    ) AS failures
    FROM entries GROUP BY ALL
),
seen AS (
    SELECT src, max(inserted_at) AS own, max(max(inserted_at)) OVER (PARTITION BY src) AS newest
    FROM measurements_clean WHERE location_name IS NOT NULL GROUP BY src, location_name
),
reporting AS (
    SELECT src, newest, count(*) AS known,
        count(*) FILTER (WHERE (epoch_us(newest) - epoch_us(own)) // 1000000 > 172800) AS silent
    FROM seen GROUP BY ALL
)
SELECT src, last_ok AS last_ok_load_at, coalesce(failures, 0) AS failed_since,
    newest AS last_arrival_at, coalesce(known, 0) AS stations,
    coalesce(silent, 0) AS silent_stations
FROM loads FULL JOIN reporting USING (src)
"""
