"""Shared SQL fragments for the DuckDB reference queries used to test the Spark jobs.

The queries favour readability over scalability: they use cross joins, unbounded windows and
recursive CTEs. They expect each table to be registered as a view of the same name, and they omit
non-deterministic columns, such as new surrogate keys.
"""

USABLE = "isfinite(value_num) AND value_num >= 0"
HOUR = "to_timestamp(floor(epoch(measured_at_utc) / 3600) * 3600)"
OK_LOADS = "load_id IN (SELECT load_id FROM load_registry WHERE status = 'ok')"
LARGEST_LOAD = """load_id = (
    SELECT load_id FROM measurements_raw GROUP BY load_id ORDER BY count(*) DESC, load_id LIMIT 1
)"""


def day(timestamp_expr: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST({timestamp_expr} AT TIME ZONE 'UTC' AS DATE)"


def month(date_expr: str) -> str:
    """Return SQL for the month of a date as a YYYYMM integer."""
    return f"CAST(year({date_expr}) * 100 + month({date_expr}) AS INTEGER)"


def is_strict_json(text: str) -> str:
    """Return a ``json_valid`` predicate that also rejects trailing commas, NaN and Infinity."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    nonstandard_pattern = r"(?i),\s*[]}]|nan|inf"
    return f"(json_valid({text}) AND NOT regexp_matches({without_strings}, '{nonstandard_pattern}'))"


def json_object_or_null(text: str) -> str:
    """Return SQL that yields ``text`` if it is a single strict JSON object, otherwise null."""
    return rf"CASE WHEN {is_strict_json(text)} AND regexp_matches({text}, '^\s*\{{') THEN {text} END"


def last_value_for_key(key: str, values: str) -> str:
    """Return SQL for the element of ``values`` at the last position of ``key`` in ``keys``."""
    return f"list_reverse({values})[list_position(list_reverse(keys), '{key}')]"


def quote_json_numbers(document: str) -> str:
    """Return SQL that quotes numeric JSON field values and drops the sign of negative zero."""
    normalized = rf"""regexp_replace(
        {document}, '([a-z]"\s*:\s*)-(0(\.0+)?([eE][-+]?\d+)?\s*[,}}])', '\1\2', 'g'
    )"""
    return rf"""regexp_replace({normalized}, '([a-z]"\s*:\s*)(-?\d[-+.eE\d]*)', '\1"\2"', 'g')"""


def _parse_number(text: str) -> str:
    cast = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return rf"""CASE
        WHEN regexp_full_match({text}, '(?i) *[+-]?(nan|inf|infinity) *') THEN {cast}
        WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite({cast}) THEN {cast}
    END"""


_TIMESTAMP_PATTERN = (
    r"^ *(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?"
    r"(?:Z|([+-])(0\d|1[0-5])(?::?([0-5]\d))?)?)? *$"
)
_TEXT_FIELDS = ", ".join(
    f'{last_value_for_key(key, "texts")} AS "{key}"'
    for key in ("date_utc", "location", "lat", "lon", "parameter", "unit", "value")
)


def parsed(raw_table: str = "measurements_raw") -> str:
    """Return CTEs that extract, cast and validate the payload fields of each raw row."""
    return f"""
    objects AS (SELECT *, {json_object_or_null('payload')} AS document FROM {raw_table}),
    listed AS (
        SELECT *, json_keys(document) AS keys,
            json_extract_string({quote_json_numbers('document')}, '$.*') AS texts
        FROM objects
    ),
    fields AS (
        SELECT raw_id, load_id, src, loaded_at, {_TEXT_FIELDS},
            coalesce({last_value_for_key('id', 'texts')}, {last_value_for_key('uuid', 'texts')}) AS external_id
        FROM listed
    ),
    timed AS (
        SELECT *, regexp_extract(
            date_utc, '{_TIMESTAMP_PATTERN}', ['d', 'h', 'm', 's', 'f', 'sign', 'zh', 'zm']
        ) AS t
        FROM fields
    ),
    typed AS (
        SELECT * EXCLUDE (t),
            md5(concat(
                src, '|', external_id, '|', date_utc, '|', location, '|', parameter, '|', value
            )) AS dedup_key,
            make_timestamp(
                epoch_us(TRY_CAST(CASE WHEN t.d >= '0001' THEN t.d END AS DATE))
                + 60000000 * (('0' || t.h)::BIGINT * 60 + ('0' || t.m)::INT)
                + 1000000 * ('0' || t.s)::INT + rpad(t.f, 6, '0')::INT
                - 60000000 * (('0' || t.zh)::BIGINT * 60 + ('0' || t.zm)::INT)
                    * if(t.sign = '-', -1, 1)
            ) AT TIME ZONE 'UTC' AS measured_at_utc,
            location AS location_name, parameter AS parameter_code,
            {_parse_number('lat')} AS latitude,
            {_parse_number('lon')} AS longitude,
            {_parse_number('value')} AS value_num
        FROM timed
    ),
    parsed AS MATERIALIZED (
        SELECT *, date_utc IS NOT NULL AND parameter IS NOT NULL AS is_reading FROM typed
    ),
    readings AS (SELECT * FROM parsed WHERE is_reading),
    faults(raw_id, load_id, field, reason, found) AS (
        SELECT raw_id, load_id, 'unit', 'missing', unit FROM readings WHERE unit IS NULL
        UNION ALL SELECT raw_id, load_id, 'date_utc', 'bad_timestamp', date_utc FROM readings
            WHERE measured_at_utc IS NULL
        UNION ALL SELECT raw_id, load_id, 'lat', 'bad_number', lat FROM readings
            WHERE lat <> '' AND latitude IS NULL
        UNION ALL SELECT raw_id, load_id, 'lon', 'bad_number', lon FROM readings
            WHERE lon <> '' AND longitude IS NULL
        UNION ALL SELECT raw_id, load_id, 'value', 'bad_number', value FROM readings
            WHERE value <> '' AND value_num IS NULL
    )"""


READING_COLUMNS = """src, external_id, dedup_key, measured_at_utc, location_name, latitude, longitude,
    parameter_code, unit, value_num, load_id"""
VALID_ROWS = "raw_id NOT IN (SELECT raw_id FROM faults)"


def passes_validation(condition: str) -> str:
    """Return a predicate that checks that all readings matching ``condition`` are valid."""
    return f"NOT EXISTS (SELECT 1 FROM faults WHERE {condition})"


def normalize_ctes(condition: str, order_by: str = "raw_id") -> str:
    """Return CTEs for deduplicated new readings and all clean rows. Must follow ``parsed``."""
    return f"""
    new_clean AS (
        SELECT * FROM readings
        WHERE {condition} AND dedup_key NOT IN (SELECT dedup_key FROM measurements_clean)
        QUALIFY row_number() OVER (PARTITION BY dedup_key ORDER BY {order_by}) = 1
    ),
    all_clean AS (
        SELECT 0 AS generation, clean_id, {READING_COLUMNS} FROM measurements_clean
        UNION ALL SELECT 1, raw_id, {READING_COLUMNS} FROM new_clean
    )"""


STATION_JOIN_CONDITION = """l.src = c.src AND l.location_name = c.location_name
    AND l.latitude IS NOT DISTINCT FROM c.latitude
    AND l.longitude IS NOT DISTINCT FROM c.longitude"""


def star_load_ctes(clean_table: str = "measurements_clean") -> str:
    """Return CTEs that look up dimension keys (null for new members) and select new facts."""
    return f"""
    keyed AS (
        SELECT c.*, {day('measured_at_utc')} AS date_id, dedup_key AS fact_dedup_key,
            (SELECT min(location_sk) FROM dim_location l WHERE {STATION_JOIN_CONDITION}) AS location_sk,
            (SELECT min(parameter_sk) FROM dim_parameter p
                WHERE p.parameter_code = c.parameter_code) AS parameter_sk
        FROM {clean_table} c WHERE location_name IS NOT NULL
    ),
    new_facts AS (
        SELECT * FROM keyed ANTI JOIN fact_measurement
        USING (date_id, location_sk, parameter_sk, measured_at_utc, fact_dedup_key)
    )"""


# Rows added by processing valid loads sequentially. Requires the ``parsed`` and ``turns`` CTEs.
_VALID_LOADS = "load_id IN (SELECT load_id FROM turns WHERE sound)"
_LOAD_ORDER = "(SELECT turn FROM turns t WHERE t.load_id = readings.load_id), raw_id"
PER_LOAD_CTES = f"""
{normalize_ctes(_VALID_LOADS, _LOAD_ORDER)},
loaded AS (SELECT * FROM all_clean JOIN turns USING (load_id) WHERE sound),
{star_load_ctes('loaded')}"""


def new_stations_query(clean_table: str = "measurements_clean") -> str:
    """Return a query for stations missing from the location dimension."""
    return f"""
    SELECT DISTINCT src, location_name, latitude, longitude FROM {clean_table} c
    WHERE location_name IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM dim_location l WHERE {STATION_JOIN_CONDITION})"""


def date_spine_query(clean_table: str = "measurements_clean") -> str:
    """Return a query for every date from the earliest to the latest reading."""
    return f"""
    SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date_id
    FROM (
        SELECT {day('min(measured_at_utc)')} AS first_day, {day('max(measured_at_utc)')} AS last_day
        FROM {clean_table}
    )"""


CALENDAR_COLUMNS = """date_id, year(date_id)::INT AS year, quarter(date_id)::INT AS quarter,
    month(date_id)::INT AS month, day(date_id)::INT AS day, isodow(date_id)::INT AS dow,
    week(date_id)::INT AS iso_week"""
DENORMALIZED_FACT_COLUMNS = """date_id, src, location_name, latitude, longitude, parameter_code,
    measured_at_utc, value_num, load_id, fact_dedup_key"""
FACTS_WITH_DIMENSIONS = """fact_measurement
    JOIN dim_location USING (location_sk) JOIN dim_parameter USING (parameter_sk)"""
FACTS_WITH_PARAMETERS = "fact_measurement JOIN dim_parameter USING (parameter_sk)"


def daily_rollup_query(facts: str) -> str:
    """Return the daily rollup query. ``facts`` must include location name and parameter code."""
    return f"""
    SELECT date_id, location_name, parameter_code, avg(value_num) AS value_avg,
        min(value_num) AS value_min, max(value_num) AS value_max, count(*) AS samples
    FROM {facts} GROUP BY ALL"""


LANDING_CTES = rf"""
    split_lines AS (
        SELECT load_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_number
        FROM (SELECT load_id, string_split(body, chr(10)) AS parts FROM landed_files)
    ),
    lines AS (
        SELECT load_id, line_number, regexp_replace(line, '\r$', '') AS payload FROM split_lines
        WHERE NOT regexp_full_match(line, '[ \t]*\r?')
    ),
    files AS (
        SELECT load_id, src, src_ref, landed_at, {OK_LOADS} AS skipped, count(payload) AS lines,
            count(*) FILTER (WHERE NOT {is_strict_json('payload')}) AS bad_lines
        FROM landed_files LEFT JOIN lines USING (load_id)
        GROUP BY load_id, src, src_ref, landed_at
    ),
    staged AS (
        SELECT * FROM lines JOIN files USING (load_id) WHERE NOT skipped AND bad_lines = 0
    )"""
