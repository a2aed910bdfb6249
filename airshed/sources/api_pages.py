"""Parse stored responses from a paginated measurement API and flatten them into reading payloads.

A page body is ``{"meta": {"pages": 3}, "results": [...]}``. Each result has nested fields::

    {"id": 7, "value": 12.5, "time": {"utc": "2025-03-03T10:00:00Z"},
     "station": {"name": "North", "position": {"lat": 50.4, "lon": 30.5}},
     "parameter": {"code": "pm25", "unit": "µg/m³"}}

Responses arrive as rows of ``API_ANSWERS`` (one load per page) or as lines of landing files (one
load per file). Each line is either ``{"status": 200, "headers": {...}, "body": ...}`` or a bare
body, and its results follow the layout in ``LINE_FIELD_PATHS``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.calendar import MICROS_PER_SECOND
from airshed.functions.json_text import (
    extract_nested_fields,
    extract_object_fields,
    quote_number,
    parse_typed_fields,
)
from airshed.operators.joins import with_hash_join_hint, join_group_summary
from airshed.runtime.scratch import materialize
from airshed.runtime.sizing import repartition_small_input

PAGE = "page"
FLATTENED = "flattened"
REPEAT = "repeat"
MAX_PAGES = 100_000

# Maps each flattened payload key to its JSON path within a result.
RESPONSE_FIELD_PATHS = {
    "id": "id",
    "uuid": "uuid",
    "date_utc": "time.utc",
    "location": "station.name",
    "lat": "station.position.lat",
    "lon": "station.position.lon",
    "parameter": "parameter.code",
    "unit": "parameter.unit",
    "value": "value",
}
LINE_FIELD_PATHS = {key: key for key in RESPONSE_FIELD_PATHS} | {
    "date_utc": "date.utc",
    "lat": "coordinates.latitude",
    "lon": "coordinates.longitude",
}


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add ``results`` (JSON strings), ``pages``, ``retry_after`` and ``outcome`` to each response.

    The outcome is ``page`` for a success whose body is one strict JSON object with a results array.
    Otherwise it is ``timeout``, ``rate_limited``, ``server_error``, ``refused`` or ``unreadable``.
    """
    body_expr = parse_typed_fields(
        _quote_numeric_fields("body", RESPONSE_FIELD_PATHS),
        "meta: string, results: array<string>",
    )
    page_count_expr = f"{parse_typed_fields('parsed.meta', 'pages: int')}.pages"
    retry_after_expr = (
        "get(filter(headers, header -> lower(header.name) = 'retry-after'), 0).value"
    )
    return (
        repartition_small_input(responses_df, "answer_id")
        .selectExpr("*", f"explode(array({body_expr})) AS parsed")
        .selectExpr(
            "* EXCEPT (parsed)",
            "parsed.results",
            f"{page_count_expr} AS pages",
            rf"try_cast(regexp_substr({retry_after_expr}, r'^[0-9]{{1,6}}\z') AS int) AS retry_after",
        )
        .selectExpr(
            "*", _build_outcome_expr(before="WHEN http_status IS NULL THEN 'timeout'")
        )
    )


def mark_duplicate_pages(parsed_df: DataFrame) -> DataFrame:
    """Mark each load's first page from ``parse_responses`` as ``flattened``, others as ``repeat``.

    The lookup covers only loads with multiple pages, which avoids sorting the large results column.
    ``parsed_df`` is scanned more than once and should be materialized.
    """
    pages_df = parsed_df.filter(f"outcome = '{PAGE}'")
    first_pages_df = (
        pages_df.groupBy("load_id")
        .agg(expr("min(answer_id) AS first_page"), expr("count(*) AS copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    page_outcome_expr = (
        f"if(answer_id = nvl(first_page, answer_id), '{FLATTENED}', '{REPEAT}')"
    )
    outcome_col = expr(f"if(outcome = '{PAGE}', {page_outcome_expr}, outcome)")
    joined_df = join_group_summary(
        parsed_df,
        with_hash_join_hint(first_pages_df, first_pages_df.count()),
        ["load_id"],
        "left",
    )
    return joined_df.withColumn("outcome", outcome_col).drop("first_page")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each landing line's ``payload`` like ``parse_responses``, also adding ``http_status``.

    If no status was stored, markup indicates a gateway error and a ``retry_after`` key indicates
    rate limiting.
    """
    envelope_expr = extract_object_fields("quoted", ["status", "headers", "body"])
    body_expr = parse_typed_fields(
        "nvl(saved.body, quoted)", "retry_after: string, results: array<string>"
    )
    headers_expr = "map_entries(from_json(saved.headers, 'map<string, string>'))"
    retry_after_expr = (
        "get(filter(headers, header -> lower(header.name) = 'retry-after'), 0).value"
    )
    return (
        lines_df.selectExpr(
            "*", f"{_quote_numeric_fields('payload', LINE_FIELD_PATHS)} AS quoted"
        )
        .selectExpr("*", f"explode(array({envelope_expr})) AS saved")
        .selectExpr("*", f"explode(array({body_expr})) AS parsed")
        .selectExpr(
            *lines_df.columns,
            "try_cast(saved.status AS int) AS http_status",
            f"CAST({headers_expr} AS array<struct<name: string, value: string>>) AS headers",
            "parsed.results",
            f"try_cast(coalesce({retry_after_expr}, parsed.retry_after) AS int) AS retry_after",
        )
        .selectExpr(
            "*",
            _build_outcome_expr(
                before="WHEN startswith(ltrim(payload), '<') THEN 'server_error'",
                after="WHEN retry_after IS NOT NULL THEN 'rate_limited'",
            ),
        )
    )


def flatten(pages_df: DataFrame, field_paths: dict[str, str]) -> DataFrame:
    """Explode ``results`` into one row per entry, with an ``item`` index and a flat ``payload``.

    Numbers keep their original formatting. A field is omitted if it is missing or if any parent on
    its path is missing or not an object, so a non-object result yields an empty payload.
    """
    df = pages_df.selectExpr(
        "* EXCEPT (results)", "posexplode(results) AS (item, _result)"
    )
    passthrough_columns = df.drop("_result", "payload").columns
    parsed_expr = extract_nested_fields("_result", field_paths.values())
    df = df.selectExpr("*", f"explode(array({parsed_expr})) AS _of")
    field_exprs = (f"_of.{path} AS {key}" for key, path in field_paths.items())
    return df.selectExpr(
        *passthrough_columns, f"to_json(struct({', '.join(field_exprs)})) AS payload"
    )


def build_refetch_plan(responses_df: DataFrame) -> DataFrame:
    """Return the pages of each request that still lack a valid response, and when to retry them.

    Expected pages are those already requested plus those implied by a valid response's page count.
    ``retry_at`` honours the latest response's ``Retry-After`` and is null for unrequested pages.
    """
    request_key = ["src", "request"]
    is_valid = f"outcome = '{PAGE}'"
    retry_at_expr = (
        f"unix_micros(fetched_at) + coalesce(retry_after, 0) * {MICROS_PER_SECOND}L"
    )
    requested_df = materialize(
        parse_responses(responses_df)
        .groupBy(*request_key, "page")
        .agg(
            expr("count(*) AS attempts"),
            expr("max_by(http_status, answer_id) AS last_status"),
            expr(f"timestamp_micros(max_by({retry_at_expr}, answer_id)) AS retry_at"),
            expr(f"bool_or({is_valid}) AS answered"),
            expr(
                f"max(if({is_valid} AND pages BETWEEN 1 AND {MAX_PAGES}, pages, NULL)) AS pages"
            ),
        )
    )
    page_counts_df = (
        requested_df.filter("pages IS NOT NULL")
        .groupBy(*request_key)
        .agg(expr("max(pages) AS pages"))
    )
    expected_df = page_counts_df.selectExpr(
        *request_key, "explode(sequence(1, pages)) AS page"
    )
    return (
        requested_df.join(expected_df, [*request_key, "page"], "full")
        .filter("answered IS NOT TRUE")
        .selectExpr(
            *request_key,
            "page",
            "nvl(attempts, 0) AS attempts",
            "last_status",
            "retry_at",
        )
    )


def _quote_numeric_fields(json_expr: str, field_paths: dict[str, str]) -> str:
    return quote_number(
        json_expr, *(path.rpartition(".")[2] for path in field_paths.values())
    )


def _build_outcome_expr(before: str, after: str = "") -> str:
    return f"""CASE
        {before}
        WHEN http_status = 429 THEN 'rate_limited'
        WHEN http_status >= 500 THEN 'server_error'
        WHEN http_status NOT BETWEEN 200 AND 299 THEN 'refused'
        WHEN results IS NOT NULL THEN '{PAGE}'
        {after}
        ELSE 'unreadable'
    END AS outcome"""
