"""DuckDB reference SQL for the periodic reports."""

from airshed.queries.shared_sql import (
    FACTS_WITH_PARAMETERS,
    FACTS_WITH_DIMENSIONS,
    USABLE,
    day,
    month,
)

_DAILY_MEANS_CTE = f"""daily AS (
    SELECT location_name, parameter_code, date_id, avg(value_num) AS mean
    FROM {FACTS_WITH_DIMENSIONS} WHERE {USABLE} GROUP BY ALL
)"""

CALENDAR_ROLLUP = f"""
SELECT parameter_code,
    CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
    END AS level,
    year, quarter, month, count(*) AS samples, count(DISTINCT location_sk) AS locations,
    count(*) FILTER (WHERE {USABLE}) AS usable,
    avg(value_num) FILTER (WHERE {USABLE}) AS value_avg,
    max(value_num) FILTER (WHERE {USABLE}) AS value_max
FROM {FACTS_WITH_PARAMETERS} JOIN dim_date USING (date_id)
GROUP BY parameter_code, ROLLUP (year, quarter, month)
"""

WEEKLY_TREND = f"""
WITH weekly AS (
    SELECT location_name, parameter_code, date_trunc('week', date_id)::DATE AS week_start,
        count(*) AS samples, avg(value_num) AS value_avg,
        list_sort(list(value_num))[ceil(50 * count(*) / 100)::INT] AS value_p50,
        list_sort(list(value_num))[ceil(98 * count(*) / 100)::INT] AS value_p98
    FROM {FACTS_WITH_DIMENSIONS} WHERE {USABLE} GROUP BY 1, 2, 3
)
SELECT w.*, w.value_avg / nullif(p.value_avg, 0) AS ratio_to_previous
FROM weekly w LEFT JOIN weekly p ON p.location_name = w.location_name
    AND p.parameter_code = w.parameter_code AND p.week_start = w.week_start - 7
"""

UNIT_HARMONIZED_DAILY = f"""
WITH factored AS (
    SELECT *, CASE parameter_code
        WHEN 'no2' THEN 1.88 WHEN 'o3' THEN 1.96 WHEN 'so2' THEN 2.62
        WHEN 'co' THEN 1.145 WHEN 'no' THEN 1.23
    END AS per_ppb,
    value_num * CASE
        WHEN unit IN ('ug/m3', chr(181) || 'g/m³', chr(956) || 'g/m³') THEN 1
        WHEN unit = 'mg/m³' THEN 1000
        WHEN unit = 'ppb' THEN per_ppb
        WHEN unit = 'ppm' THEN per_ppb * 1000
    END AS micrograms
    FROM measurements_clean WHERE location_name IS NOT NULL AND {USABLE}
)
SELECT {day('measured_at_utc')} AS date_id, location_name, parameter_code,
    count(micrograms) AS converted, count(*) - count(micrograms) AS unconverted,
    avg(micrograms) AS value_avg, max(micrograms) AS value_max
FROM factored GROUP BY ALL
"""

LIMIT_EXCEEDANCE_DAYS = f"""
WITH {_DAILY_MEANS_CTE}, limits(parameter_code, most) AS (VALUES ('pm25', 15), ('pm10', 45), ('no2', 25))
SELECT location_name, parameter_code, {month('date_id')} AS month_id,
    count(*)::INT AS days_measured,
    (count(*) FILTER (WHERE round(mean, 6) > most))::INT AS days_exceeded, max(mean) AS worst_mean
FROM daily JOIN limits USING (parameter_code) GROUP BY ALL
"""

POLLUTION_EPISODES = f"""
WITH {_DAILY_MEANS_CTE},
high AS (SELECT * FROM daily WHERE parameter_code = 'pm25' AND round(mean, 6) > 15),
starts AS (
    SELECT location_name, date_id AS first_day FROM high h WHERE NOT EXISTS (
        SELECT 1 FROM high e WHERE e.location_name = h.location_name AND e.date_id = h.date_id - 1
    )
)
SELECT h.location_name, first_day, max(date_id) AS last_day, count(*)::INT AS days,
    max(mean) AS peak_mean, avg(mean) AS episode_mean
FROM high h ASOF JOIN starts s ON h.location_name = s.location_name AND date_id >= first_day
GROUP BY ALL HAVING count(*) >= 3
"""

TOP_POLLUTED_LOCATIONS = f"""
WITH {_DAILY_MEANS_CTE},
monthly AS (
    SELECT parameter_code, {month('date_id')} AS month_id, location_name, count(*)::INT AS days,
        avg(mean) AS monthly_mean
    FROM daily GROUP BY ALL HAVING count(*) >= 3
)
SELECT parameter_code, month_id,
    (row_number() OVER (
        PARTITION BY parameter_code, month_id ORDER BY round(monthly_mean, 6) DESC, location_name
    ))::INT AS place,
    location_name, days, monthly_mean
FROM monthly QUALIFY place <= 10
"""

HOUR_OF_WEEK_PROFILE = f"""
WITH slots AS (
    SELECT src, location_sk, parameter_code, isodow({day('measured_at_utc')})::INT AS dow,
        hour(measured_at_utc AT TIME ZONE 'UTC')::INT AS hour_utc, count(*) AS samples,
        avg(value_num) AS mean
    FROM {FACTS_WITH_DIMENSIONS} WHERE {USABLE} GROUP BY ALL
)
SELECT src, parameter_code, dow, hour_utc, count(*) AS locations, sum(samples)::BIGINT AS samples,
    avg(mean) AS value_avg
FROM slots GROUP BY ALL
"""

DAILY_AIR_QUALITY_INDEX = f"""
WITH {_DAILY_MEANS_CTE},
scales(parameter_code, per_unit, lows, highs) AS (VALUES
    ('pm25', 10, [0, 91, 355, 555, 1255, 2255], [90, 354, 554, 1254, 2254, 3254]),
    ('pm10', 1, [0, 55, 155, 255, 355, 425], [54, 154, 254, 354, 424, 604])
),
bands AS (
    SELECT parameter_code, unnest(lows) AS low, unnest(highs) AS high,
        unnest([0, 51, 101, 151, 201, 301]) AS base, unnest([50, 49, 49, 49, 99, 199]) AS span,
        unnest([
            'good', 'moderate', 'unhealthy_for_sensitive_groups', 'unhealthy', 'very_unhealthy',
            'hazardous'
        ]) AS category
    FROM scales
),
levels AS (
    SELECT *, floor(round(mean * per_unit, 6)) AS level
    FROM daily JOIN scales USING (parameter_code)
)
SELECT DISTINCT ON (date_id, location_name) date_id, location_name,
    (base + round((level - low) * span / (high - low)))::BIGINT AS aqi,
    l.parameter_code AS dominant_code, category
FROM levels l ASOF JOIN bands b ON l.parameter_code = b.parameter_code AND level >= low
ORDER BY aqi DESC, dominant_code DESC
"""
