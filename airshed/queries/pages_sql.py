"""DuckDB SQL equivalents of the API response queries."""

from airshed.queries.shared_sql import (
    PER_LOAD_CTES,
    OK_LOADS,
    quote_json_numbers,
    json_object_or_null,
    parsed,
)


def _json_member(document: str, key: str) -> str:
    """Build SQL that extracts the JSON value of ``key``, using its last occurrence."""
    reverse_index = f"list_position(list_reverse(json_keys({document})), '{key}')"
    return f"list_reverse(json_extract({document}, '$.*'))[{reverse_index}]"


_FIELDS = ", ".join(
    f"'{name}', {_json_member(parent, key)} ->> '$'"
    for name, parent, key in [
        ("id", "result", "id"),
        ("uuid", "result", "uuid"),
        ("date_utc", "instant", "utc"),
        ("location", "station", "name"),
        ("lat", "spot", "lat"),
        ("lon", "spot", "lon"),
        ("parameter", "quantity", "code"),
        ("unit", "quantity", "unit"),
        ("value", "result", "value"),
    ]
)

_RETRY_AFTER = """TRY_CAST(regexp_extract(
    [h.value FOR h IN headers IF lower(h.name) = 'retry-after'][1], '^[0-9]{1,6}$'
) AS INT)"""

_RESPONSE_CTES = f"""
bodies AS (SELECT *, {json_object_or_null('body')} AS document FROM api_answers),
answers AS (
    SELECT *, coalesce(
        http_status BETWEEN 200 AND 299 AND json_type(document, '$.results') = 'ARRAY', false
    ) AS usable
    FROM bodies
),
first_pages AS (
    SELECT * FROM answers WHERE usable
    QUALIFY answer_id = min(answer_id) OVER (PARTITION BY load_id)
),
results AS (
    SELECT answer_id, generate_subscripts(listed, 1) - 1 AS item, unnest(listed) AS result
    FROM (SELECT *, json_extract({quote_json_numbers('document')}, '$.results[*]') AS listed
        FROM first_pages)
),
parts AS (
    SELECT *, {_json_member('result', 'time')} AS instant, {_json_member('result', 'station')} AS station,
        {_json_member('result', 'parameter')} AS quantity
    FROM results
),
flat AS (
    SELECT answer_id, item::INT AS item,
        json_merge_patch('{{}}', json_object({_FIELDS}))::VARCHAR AS payload
    FROM (SELECT *, {_json_member('station', 'position')} AS spot FROM parts)
)"""

API_PAGE_FLATTEN = f"""
WITH {_RESPONSE_CTES}
SELECT answer_id, load_id, src,
    CASE
        WHEN answer_id IN (SELECT answer_id FROM first_pages) THEN 'flattened'
        WHEN usable THEN 'repeat'
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status = 429 THEN 'rate_limited'
        WHEN http_status >= 500 THEN 'server_error'
        WHEN http_status BETWEEN 200 AND 299 THEN 'unreadable'
        ELSE 'refused'
    END AS outcome,
    http_status, {_RETRY_AFTER} AS retry_after, item, payload
FROM answers LEFT JOIN flat USING (answer_id)
"""

API_REFETCH_PLAN = f"""
WITH {_RESPONSE_CTES},
announced AS (
    SELECT src, request, max((document ->> '$.meta.pages')::BIGINT) AS pages FROM answers
    WHERE usable AND json_type(document, '$.meta.pages') = 'UBIGINT'
        AND TRY_CAST(document ->> '$.meta.pages' AS INT) <= 100000
    GROUP BY ALL
),
needed AS (
    SELECT src, request, unnest(generate_series(1, pages))::INT AS page FROM announced
    UNION SELECT src, request, page FROM answers
)
SELECT src, request, page, count(answer_id) AS attempts,
    last(http_status ORDER BY answer_id) AS last_status,
    last(fetched_at + to_seconds(coalesce({_RETRY_AFTER}, 0)) ORDER BY answer_id) AS retry_at
FROM needed LEFT JOIN answers USING (src, request, page)
GROUP BY ALL HAVING bool_or(usable) IS NOT TRUE
"""

API_ANSWERS_TO_STAR = f"""
WITH {_RESPONSE_CTES},
new_pages AS (SELECT answer_id, load_id, src, fetched_at FROM first_pages WHERE NOT {OK_LOADS}),
arrived AS (
    SELECT *, fetched_at AS loaded_at, row_number() OVER (ORDER BY answer_id, item) AS raw_id
    FROM flat JOIN new_pages USING (answer_id)
),
{parsed('arrived')},
turns AS (
    SELECT load_id, answer_id AS turn, load_id NOT IN (SELECT load_id FROM faults) AS sound
    FROM new_pages
),
{PER_LOAD_CTES}
SELECT load_id,
    CASE
        WHEN {OK_LOADS} THEN 'skipped' WHEN sound THEN 'loaded' WHEN NOT sound THEN 'failed'
        ELSE 'waiting'
    END AS status,
    answers,
    (SELECT count(*) FROM arrived r WHERE r.load_id = a.load_id) AS rows_staged,
    (SELECT count(*) FROM new_clean c WHERE c.load_id = a.load_id) AS clean_added,
    (SELECT count(*) FROM new_facts f WHERE f.load_id = a.load_id) AS facts_added
FROM (SELECT load_id, count(*) AS answers FROM api_answers GROUP BY load_id) a
    LEFT JOIN turns USING (load_id)
"""
