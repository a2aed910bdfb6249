"""Test that staging parses each result once. All API responses, valid or malformed, are synthetic."""

import json

from airshed.plans import pages
from airshed.sources.api_pages import RESPONSE_FIELD_PATHS, flatten
from airshed.tables import API_ANSWERS
from tests.support import parse_utc, get_operator_columns, frame, load, collect_sorted


def test_published_loads_are_not_flattened_again(spark, warehouse, monkeypatch):
    body = '{"results": [{"id": 1}]}'
    now = parse_utc("2025-03-03T00:00")
    responses = [
        (n, load(n), "feed_a", "request", 1, now, 200, [], body) for n in (1, 2)
    ]
    pages.ingest_api_responses(warehouse, frame(spark, API_ANSWERS, responses[:1]))
    monkeypatch.setattr(
        pages, "ingest", lambda _, batch: collect_sorted(batch.lines, "load_id")
    )
    assert pages.ingest_api_responses(
        warehouse, frame(spark, API_ANSWERS, responses)
    ) == [(load(2),)]


def test_flatten_parses_any_result_structure_in_one_pass(spark):
    cases = {
        '{"station": {"name": "N", "position": {"lat": 1.5}}}': {
            "location": "N",
            "lat": "1.5",
        },
        '{"station": {"position": [1], "name": "N"}, "value": 2}': {
            "location": "N",
            "value": "2",
        },
        '{"station": [{"name": "N"}], "time": "", "parameter": 3, "id": 4}': {
            "id": "4"
        },
        '{"time": {"utc": "a"}, "time": 5, "value": {"a": 1}}': {"value": '{"a":1}'},
        '{"time": {"utc": "a"}, "time": {"local": "b"}, "station": null}': {},
        '[{"id": 1}]': {},
        None: {},
    }
    flattened = flatten(
        frame(spark, "results array<string>", [(list(cases),)]), RESPONSE_FIELD_PATHS
    )
    assert [
        json.loads(text) for _, text in collect_sorted(flattened, "item", "payload")
    ] == [*cases.values()]
    assert len(get_operator_columns(flattened, "Generate")) == 2
