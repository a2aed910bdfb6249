"""DuckDB reference SQL for the serving and table maintenance queries."""

from airshed.queries.shared_sql import (
    FACTS_WITH_DIMENSIONS,
    USABLE,
    day,
    month,
    daily_rollup_query,
    date_spine_query,
    star_load_ctes,
)

FACT_MONTH_PARTITIONS = f"""
SELECT {month('date_id')} AS month_id, date_trunc('month', date_id)::DATE AS range_start,
    last_day(date_id) + 1 AS range_end, count(*) AS facts, count(DISTINCT date_id)::INT AS days,
    min(measured_at_utc) AS first_at, max(measured_at_utc) AS last_at
FROM fact_measurement GROUP BY ALL
"""

FACT_WIDE_VIEW = f"""
SELECT measured_at_utc, value_num, date_id, year, month, day, location_sk, location_name, latitude,
    longitude, parameter_code, unit_default, load_id
FROM {FACTS_WITH_DIMENSIONS} JOIN dim_date USING (date_id)
"""

WIDE_VIEW_DATE_RANGE = (
    f"{FACT_WIDE_VIEW} WHERE date_id BETWEEN '2024-12-25' AND '2025-01-05'"
)

WIDE_VIEW_ACROSS_WRITES = f"""
WITH {star_load_ctes()},
loaded AS (
    SELECT * FROM (FROM {FACTS_WITH_DIMENSIONS} UNION ALL BY NAME FROM new_facts)
    WHERE date_id IN (SELECT date_id FROM dim_date UNION {date_spine_query()})
),
stages AS (
    SELECT 'stored' AS stage, * FROM ({FACT_WIDE_VIEW})
    UNION ALL BY NAME SELECT 'loaded' AS stage, * FROM loaded
    UNION ALL BY NAME SELECT unnest(['retracted', 'compacted']) AS stage, * FROM loaded
        WHERE load_id NOT IN (SELECT load_id FROM load_registry WHERE status = 'failed')
)
SELECT stage, date_id, parameter_code, count(*) AS readings,
    count(DISTINCT location_name) AS locations, avg(value_num) FILTER (WHERE {USABLE}) AS value_avg
FROM stages WHERE date_id BETWEEN '2024-12-25' AND '2025-01-20' GROUP BY ALL
"""

TABLE_COMPACTION = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {month(date_expr)} AS month_id, count(*) AS row_count,
        count(DISTINCT {date_expr})::INT AS days,
        sum(('0x' || md5(concat_ws('|', {key_col}, load_id, {content_col}))[:8])::BIGINT)::BIGINT AS checksum
    FROM {table} GROUP BY month_id"""
    for table, key_col, content_col, date_expr in [
        ("measurements_raw", "raw_id", "payload", day("loaded_at")),
        ("measurements_clean", "clean_id", "dedup_key", day("measured_at_utc")),
        ("fact_measurement", "fact_id", "fact_dedup_key", "date_id"),
    ]
)

DAILY_AGG = daily_rollup_query(FACTS_WITH_DIMENSIONS)

DAILY_AGG_REFRESH = DAILY_AGG

DAILY_AGG_INCREMENTAL_REFRESH = f"""
WITH {star_load_ctes()},
all_facts AS (
    SELECT date_id, location_name, parameter_code, value_num FROM {FACTS_WITH_DIMENSIONS}
    UNION ALL SELECT date_id, location_name, parameter_code, value_num FROM new_facts
)
{daily_rollup_query('all_facts')}
"""

LOAD_RETRACTION = f"""
WITH stored AS (
    SELECT 'measurements_clean' AS table_name, {month(day('measured_at_utc'))} AS month_id, load_id
    FROM measurements_clean
    UNION ALL SELECT 'fact_measurement', {month('date_id')}, load_id FROM fact_measurement
)
SELECT table_name, month_id, count(*) FILTER (WHERE status = 'failed') AS removed,
    count(DISTINCT load_id) FILTER (WHERE status = 'failed') AS loads_removed,
    count(*) FILTER (WHERE status IS DISTINCT FROM 'failed') AS kept
FROM stored LEFT JOIN load_registry USING (load_id) GROUP BY ALL
"""

LOCATION_MEMBER_REPAIR = """
WITH twins AS (
    SELECT location_sk, min(location_sk) OVER same AS survivor_sk FROM dim_location
    WINDOW same AS (PARTITION BY src, location_name, latitude, longitude)
    QUALIFY count(*) OVER same > 1
),
judged AS (
    SELECT location_sk, fact_id = min(fact_id) OVER (
        PARTITION BY survivor_sk, date_id, parameter_sk, measured_at_utc, fact_dedup_key
    ) AS stays
    FROM fact_measurement JOIN twins USING (location_sk)
)
SELECT location_sk, survivor_sk, count(stays) AS facts_before,
    count(*) FILTER (WHERE stays) AS facts_kept, count(*) FILTER (WHERE NOT stays) AS facts_removed
FROM twins LEFT JOIN judged USING (location_sk) GROUP BY ALL
"""

_UPSERT_KEY = "src, location_name, parameter_code, measured_at_utc"

CORRECTED_READINGS_UPSERT = f"""
WITH stored AS (
    SELECT {_UPSERT_KEY}, value_num, load_id FROM {FACTS_WITH_DIMENSIONS} WHERE src IS NOT NULL
    QUALIFY fact_id = max(fact_id) OVER (PARTITION BY {_UPSERT_KEY})
),
arrived AS (
    SELECT {_UPSERT_KEY}, value_num, load_id FROM measurements_clean WHERE location_name IS NOT NULL
    QUALIFY clean_id = max(clean_id) OVER (PARTITION BY {_UPSERT_KEY})
),
changes AS (
    SELECT a.*, if(s.load_id IS NULL, 'inserted', 'updated') AS action
    FROM arrived a LEFT JOIN stored s USING ({_UPSERT_KEY})
    WHERE s.load_id IS NULL OR a.value_num IS DISTINCT FROM s.value_num
)
SELECT * FROM changes UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN changes USING ({_UPSERT_KEY})
"""
