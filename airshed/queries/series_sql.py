"""DuckDB reference SQL for the time-series queries."""

from airshed.queries.shared_sql import FACTS_WITH_PARAMETERS, HOUR, USABLE, day, month

_SERIES_KEY = "location_sk, parameter_sk"
_HOURLY_BY_CODE_CTE = f"""hourly AS (
    SELECT location_sk, parameter_code, {HOUR} AS hour_start, avg(value_num) AS mean
    FROM {FACTS_WITH_PARAMETERS} WHERE {USABLE} GROUP BY ALL
)"""

HOURLY_GAP_FILL = f"""
WITH hourly AS (
    SELECT {_SERIES_KEY}, {HOUR} AS hour_start, count(*) AS samples, avg(value_num) AS value_avg
    FROM fact_measurement WHERE {USABLE} GROUP BY ALL
),
gaps AS (
    SELECT *, lead(value_avg) OVER in_order AS next_avg,
        ((epoch(lead(hour_start) OVER in_order) - epoch(hour_start)) / 3600)::INT AS hours
    FROM hourly WINDOW in_order AS (PARTITION BY {_SERIES_KEY} ORDER BY hour_start)
)
SELECT *, false AS filled FROM hourly
UNION ALL
SELECT {_SERIES_KEY}, hour_start + to_hours(step), 0,
    (value_avg * (hours - step) + next_avg * step) / hours, true
FROM (SELECT *, unnest(range(1, hours)) AS step FROM gaps WHERE hours <= 4)
"""

ROLLING_24H_MEAN = f"""
SELECT fact_id, {_SERIES_KEY}, measured_at_utc, count(*) OVER trailing_day AS samples_24h,
    avg(value_num) OVER trailing_day AS mean_24h
FROM fact_measurement WHERE {USABLE}
WINDOW trailing_day AS (
    PARTITION BY {_SERIES_KEY} ORDER BY epoch_us(measured_at_utc)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
"""

OZONE_DAILY_MAX_8H = f"""
WITH {_HOURLY_BY_CODE_CTE},
ozone AS (SELECT * FROM hourly WHERE parameter_code = 'o3'),
ends AS (
    SELECT DISTINCT location_sk, hour_start + to_hours(unnest(range(8))) AS last_hour FROM ozone
),
windows AS (
    SELECT e.location_sk, last_hour, avg(mean) AS mean
    FROM ends e JOIN ozone o ON o.location_sk = e.location_sk
        AND hour_start BETWEEN last_hour - INTERVAL 7 HOUR AND last_hour
    GROUP BY ALL HAVING count(*) >= 6
)
SELECT location_sk, {day('last_hour')} AS date_id, count(*)::INT AS valid_windows,
    max(mean) AS max_8h
FROM windows GROUP BY ALL
"""

POLLUTANT_HOURLY_TABLE = f"""
WITH {_HOURLY_BY_CODE_CTE},
wide AS (PIVOT hourly ON parameter_code IN ('pm25', 'pm10', 'no2', 'o3') USING max(mean))
SELECT *, pm25 / nullif(pm10, 0) AS fine_share FROM wide WHERE coalesce(pm25, pm10, no2, o3) >= 0
"""

POLLUTANT_CORRELATION = f"""
WITH {_HOURLY_BY_CODE_CTE}
SELECT location_sk, a.parameter_code AS code_a, b.parameter_code AS code_b, count(*) AS hours,
    CASE WHEN max(a.mean) - min(a.mean) >= 1e-6 AND max(b.mean) - min(b.mean) >= 1e-6
        THEN corr(a.mean, b.mean)
    END AS correlation
FROM hourly a JOIN hourly b USING (location_sk, hour_start)
WHERE a.parameter_code < b.parameter_code GROUP BY 1, 2, 3 HAVING count(*) >= 24
"""

REPORTING_GAPS = f"""
WITH steps AS (
    SELECT {_SERIES_KEY},
        lag(measured_at_utc) OVER (PARTITION BY {_SERIES_KEY} ORDER BY measured_at_utc) AS gap_start,
        measured_at_utc AS gap_end
    FROM (SELECT DISTINCT {_SERIES_KEY}, measured_at_utc FROM fact_measurement)
),
intervals AS (
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds FROM steps
)
SELECT *, quantile_disc(gap_seconds, 0.5) OVER (PARTITION BY {_SERIES_KEY}) AS cadence_seconds
FROM intervals QUALIFY gap_seconds >= greatest(2 * cadence_seconds, 7200)
"""

STUCK_SENSOR_RUNS = f"""
WITH counted AS (
    SELECT * FROM fact_measurement
    QUALIFY fact_id = max(fact_id) OVER (PARTITION BY {_SERIES_KEY}, measured_at_utc)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY {_SERIES_KEY} ORDER BY measured_at_utc)
        - row_number() OVER (PARTITION BY {_SERIES_KEY}, value_num ORDER BY measured_at_utc) AS island
    FROM counted
)
SELECT {_SERIES_KEY}, min(measured_at_utc) AS run_start, max(measured_at_utc) AS run_end,
    count(*) AS readings, value_num
FROM islands WHERE isfinite(value_num) GROUP BY {_SERIES_KEY}, value_num, island HAVING count(*) >= 6
"""

OUTLIER_READINGS = f"""
WITH centred AS (
    SELECT fact_id, {_SERIES_KEY}, value_num, median(value_num) OVER series AS series_median
    FROM fact_measurement WHERE isfinite(value_num)
    WINDOW series AS (PARTITION BY {_SERIES_KEY}) QUALIFY count(*) OVER series >= 20
),
spread AS (
    SELECT *, median(abs(value_num - series_median)) OVER (PARTITION BY {_SERIES_KEY}) AS series_mad
    FROM centred
)
SELECT *, 0.6745 * (value_num - series_median) / series_mad AS score
FROM spread WHERE series_mad > 0 AND round(abs(score), 6) > 3.5
"""

STATION_POSITION_HISTORY = """
WITH ranked AS (
    SELECT src, location_name, latitude, longitude, measured_at_utc,
        row_number() OVER (PARTITION BY src, location_name ORDER BY measured_at_utc, fact_id) AS n
    FROM fact_measurement JOIN dim_location USING (location_sk)
),
islands AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY src, location_name, latitude, longitude ORDER BY n
    ) AS island
    FROM ranked
),
stays AS (
    SELECT src, location_name, latitude, longitude, island, min(n) AS n,
        min(measured_at_utc) AS valid_from, count(*) AS facts
    FROM islands GROUP BY ALL
)
SELECT src, location_name, row_number() OVER in_order AS version, latitude, longitude, valid_from,
    lead(valid_from) OVER in_order AS valid_to, facts
FROM stays WINDOW in_order AS (PARTITION BY src, location_name ORDER BY n)
"""

SERIES_COMPLETENESS = f"""
WITH daily AS (
    SELECT {_SERIES_KEY}, date_id, count(*) AS n, count(*) FILTER (WHERE {USABLE}) AS good,
        count(DISTINCT hour(measured_at_utc AT TIME ZONE 'UTC')) FILTER (WHERE {USABLE}) AS hours
    FROM fact_measurement GROUP BY ALL
)
SELECT {_SERIES_KEY}, {month('date_id')} AS month_id, sum(n)::BIGINT AS readings,
    sum(good)::BIGINT AS usable, count(*) FILTER (WHERE good > 0) AS days,
    count(*) FILTER (WHERE hours >= 18) AS full_days,
    sum(hours / 24 / day(last_day(date_id))) AS hour_coverage
FROM daily GROUP BY ALL
"""
