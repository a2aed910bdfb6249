"""DuckDB reference SQL for the spatial queries, using brute-force pairwise distances."""

from airshed.queries.shared_sql import HOUR, FACTS_WITH_DIMENSIONS, USABLE

_HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"
_PM25_FACTS = f"{FACTS_WITH_DIMENSIONS} WHERE parameter_code = 'pm25' AND {USABLE} AND {_HAS_VALID_COORDINATES}"
_DAILY_MEANS_CTE = f"daily AS (SELECT location_sk, date_id, avg(value_num) AS mean FROM {_PM25_FACTS} GROUP BY ALL)"
_DISTANCE_CTES = f"""
placed AS (SELECT * FROM dim_location WHERE {_HAS_VALID_COORDINATES}),
distances AS MATERIALIZED (
    SELECT a.location_sk, b.location_sk AS other_sk, 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(a.latitude - b.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
    ))) AS metres
    FROM placed a, placed b
)"""

GRID_CELL_DAILY_MEANS = f"""
WITH stations AS (
    SELECT floor(2 * latitude)::INT AS cell_row, floor(2 * longitude)::INT AS cell_col,
        parameter_code, date_id, location_sk, avg(value_num) AS mean
    FROM {FACTS_WITH_DIMENSIONS} WHERE {USABLE} AND {_HAS_VALID_COORDINATES} GROUP BY ALL
)
SELECT cell_row, cell_col, parameter_code, date_id, count(*) AS locations, avg(mean) AS value_avg,
    max(mean) AS value_max
FROM stations GROUP BY ALL
"""

NEAREST_LOCATIONS = f"""
WITH {_DISTANCE_CTES}
SELECT location_sk,
    (row_number() OVER (PARTITION BY location_sk ORDER BY round(metres), other_sk))::INT AS place,
    other_sk AS neighbour_sk, round(metres)::BIGINT AS distance_m
FROM distances WHERE location_sk <> other_sk AND round(metres) <= 50000 QUALIFY place <= 3
"""

NEIGHBOUR_ESTIMATE = f"""
WITH {_DISTANCE_CTES}, {_DAILY_MEANS_CTE},
around AS (
    SELECT d.location_sk, date_id, mean AS theirs, pow(greatest(metres / 1000, 1), -2) AS weight
    FROM distances d JOIN daily o ON o.location_sk = other_sk
    WHERE d.location_sk <> other_sk AND metres <= 25000
)
SELECT location_sk, date_id, mean AS observed, count(weight) AS neighbours,
    sum(weight * theirs) / sum(weight) AS estimate
FROM daily LEFT JOIN around USING (location_sk, date_id) GROUP BY ALL
"""

COLOCATED_CALIBRATION = f"""
WITH {_DISTANCE_CTES},
hourly AS (
    SELECT location_sk, {HOUR} AS hour_start, avg(value_num) AS mean FROM {_PM25_FACTS} GROUP BY ALL
),
fits AS (
    SELECT d.location_sk AS sensor_sk, other_sk AS reference_sk, count(*) AS hours,
        avg(s.mean) AS sensor_mean, avg(r.mean) AS reference_mean,
        regr_slope(r.mean, s.mean) AS slope, pow(corr(r.mean, s.mean), 2) AS r_squared,
        max(s.mean) - min(s.mean) >= 1e-6 AND max(r.mean) - min(r.mean) >= 1e-6 AS varies
    FROM distances d JOIN hourly s ON s.location_sk = d.location_sk
        JOIN hourly r ON r.location_sk = other_sk AND r.hour_start = s.hour_start
    WHERE d.location_sk <> other_sk AND metres <= 100 GROUP BY 1, 2 HAVING count(*) >= 24
)
SELECT * EXCLUDE (varies)
    REPLACE (if(varies, slope, NULL) AS slope, if(varies, r_squared, NULL) AS r_squared)
FROM fits
"""

LOCATION_SITE_GROUPS = f"""
WITH RECURSIVE {_DISTANCE_CTES},
reached(origin, location_sk) AS (
    SELECT location_sk, location_sk FROM dim_location
    UNION
    SELECT origin, other_sk FROM reached JOIN distances USING (location_sk) WHERE metres <= 200
),
sited AS (SELECT location_sk, min(origin) AS site_sk FROM reached GROUP BY location_sk)
SELECT location_sk, site_sk, count(*) OVER site AS members, count(DISTINCT src) OVER site AS sources
FROM sited JOIN dim_location USING (location_sk) WINDOW site AS (PARTITION BY site_sk)
"""

REGIONAL_EPISODES = f"""
WITH RECURSIVE {_DISTANCE_CTES}, {_DAILY_MEANS_CTE},
high AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY date_id, location_sk) AS id
    FROM daily WHERE round(mean, 6) > 15
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS partner
    FROM (SELECT *, date_id + unnest([-1, 0, 1]) AS near_day FROM high) a
        JOIN distances d USING (location_sk)
        JOIN high b ON b.location_sk = other_sk AND b.date_id = near_day
    WHERE metres <= 25000
),
reached(origin, id) AS (
    SELECT id, id FROM links GROUP BY id HAVING min(partner) = id
    UNION SELECT origin, partner FROM reached JOIN links USING (id)
),
grouped AS (SELECT id, min(origin) AS origin FROM reached GROUP BY id)
SELECT min(date_id) AS first_day, arg_min(location_sk, id) AS origin_sk, max(date_id) AS last_day,
    count(*) AS station_days, count(DISTINCT location_sk) AS locations, max(mean) AS peak_mean
FROM grouped JOIN high USING (id) GROUP BY origin
"""
