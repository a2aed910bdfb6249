"""Test API page deduplication, which selects the first page of each load."""

from airshed.sources.api_pages import mark_duplicate_pages
from tests.support import get_operator_columns, frame, collect_sorted


def test_results_column_is_not_sorted_or_shuffled(spark, as_if_large):
    rows = [(1, "a", "refused"), (2, "a", "page"), (3, "a", "page"), (4, "b", "page")]
    schema = "answer_id long, load_id string, outcome string, results array<string>"
    marked = mark_duplicate_pages(frame(spark, schema, rows))
    operator_columns = get_operator_columns(marked, "Sort") + get_operator_columns(
        marked, "Exchange"
    )
    assert not any("results" in columns for columns in operator_columns)
    outcomes = dict(collect_sorted(marked, "answer_id", "outcome"))
    assert outcomes == {1: "refused", 2: "flattened", 3: "repeat", 4: "flattened"}
