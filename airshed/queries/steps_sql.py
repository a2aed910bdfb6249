"""DuckDB reference SQL for the individual pipeline steps."""

from airshed.queries.shared_sql import (
    CALENDAR_COLUMNS,
    FACTS_WITH_DIMENSIONS,
    LARGEST_LOAD,
    OK_LOADS,
    VALID_ROWS,
    day,
    month,
    new_stations_query,
    normalize_ctes,
    parsed,
    date_spine_query,
    star_load_ctes,
)

_LOCATION_COLUMNS = "clean_id, src, location_name, latitude, longitude"
_CLEAN_WITH_LOCATION = "measurements_clean WHERE location_name IS NOT NULL"
_DAY = day("measured_at_utc")

OK_LOAD_SEMI_JOIN = (
    f"SELECT raw_id, load_id, src, loaded_at FROM measurements_raw WHERE {OK_LOADS}"
)

LOAD_SCOPE_FILTER = f"SELECT * FROM measurements_raw WHERE {LARGEST_LOAD}"

PAYLOAD_EXTRACT = f"""
WITH {parsed()}
SELECT raw_id, external_id, date_utc, location, lat, lon, parameter, unit, value, dedup_key
FROM parsed
"""

EXTERNAL_ID = f"WITH {parsed()} SELECT raw_id, src, external_id FROM parsed"

DEDUP_KEY = f"WITH {parsed()} SELECT raw_id, load_id, dedup_key FROM parsed"

REQUIRED_FIELDS_FILTER = (
    f"WITH {parsed()} SELECT raw_id, date_utc, parameter FROM readings"
)

PARSE_TIMESTAMP = (
    f"WITH {parsed()} SELECT raw_id, date_utc, measured_at_utc FROM parsed"
)

PARSE_NUMERIC = (
    f"WITH {parsed()} SELECT raw_id, latitude, longitude, value_num FROM parsed"
)

FIRST_WINS_DEDUP = f"""
WITH {parsed()}
SELECT dedup_key, raw_id, load_id, unit FROM readings
QUALIFY raw_id = min(raw_id) OVER (PARTITION BY dedup_key)
"""

CLEAN_INSERT_NEW = f"""
WITH {parsed()}, {normalize_ctes(VALID_ROWS)} SELECT dedup_key, measured_at_utc, load_id FROM new_clean
"""

NAMED_LOCATION_FILTER = f"SELECT {_LOCATION_COLUMNS} FROM {_CLEAN_WITH_LOCATION}"

DISTINCT_PARAMETERS = """
SELECT parameter_code, unit, min(clean_id) AS clean_id FROM measurements_clean GROUP BY ALL
"""

DISTINCT_LOCATIONS = f"SELECT DISTINCT src, location_name, latitude, longitude FROM {_CLEAN_WITH_LOCATION}"

NEW_KEY_ANTI_JOIN = f"WITH {star_load_ctes()} SELECT {_LOCATION_COLUMNS} FROM keyed WHERE location_sk IS NULL"

SURROGATE_KEYS = f"SELECT measured_at_utc, clean_id FROM {_CLEAN_WITH_LOCATION}"

DAY_BUCKET = f"""
SELECT clean_id, {_DAY} AS date_id, {month(_DAY)} AS month_id FROM measurements_clean
"""

DATE_BOUNDS = (
    f"SELECT min({_DAY}) AS first_day, max({_DAY}) AS last_day FROM measurements_clean"
)

DATE_SPINE = date_spine_query()

DISTINCT_DAYS = f"SELECT DISTINCT {_DAY} AS date_id FROM measurements_clean"

CALENDAR_ATTRIBUTES = f"SELECT {CALENDAR_COLUMNS} FROM ({DISTINCT_DAYS})"

LOCATION_LOOKUP = f"""
WITH {star_load_ctes()} SELECT clean_id, location_sk FROM keyed WHERE location_sk IS NOT NULL
"""

PARAMETER_LOOKUP = """
SELECT clean_id, min(parameter_sk) AS parameter_sk
FROM measurements_clean JOIN dim_parameter USING (parameter_code) GROUP BY clean_id
"""

FACT_INSERT_NEW = f"""
WITH {star_load_ctes()}
SELECT date_id, location_sk, parameter_sk, measured_at_utc, value_num, load_id, fact_dedup_key
FROM new_facts WHERE location_sk IS NOT NULL AND parameter_sk IS NOT NULL
"""

AFFECTED_ROWS = f"""
WITH {star_load_ctes()}
SELECT 'fact_measurement' AS table_name, count(*) AS affected FROM new_facts
UNION ALL SELECT 'dim_location', count(*) FROM ({new_stations_query()})
UNION ALL SELECT 'dim_date', count(*) FROM ({date_spine_query()}) ANTI JOIN dim_date USING (date_id)
UNION ALL SELECT 'dim_parameter', count(DISTINCT parameter_code)
    FROM measurements_clean ANTI JOIN dim_parameter USING (parameter_code)
"""

ROLLUP_STAR_JOIN = f"""
SELECT fact_id, date_id, location_name, parameter_code, value_num FROM {FACTS_WITH_DIMENSIONS}
"""
