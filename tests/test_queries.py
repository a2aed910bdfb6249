"""Compare every query with its reference SQL on the sample, edge-case and empty exports.

The edge-case export runs with the query plans used for large inputs and with deliberately
adverse session settings: a time zone with a half-hour offset and ANSI mode disabled.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airshed import queries
from tests.awkward import write_export
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    run_sql,
    session_settings,
    get_reference_sql,
    collect_sorted,
)

QUERIES = queries.get_queries_by_name()
NON_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
}

# Generated keys, checksums, messages, timestamps and file stats are covered by each job's tests.
NONDETERMINISTIC_COLUMNS = {
    "raw_ingest": "raw_id",
    "load_registration": "checksum",
    "load_registry": "staged_checksum",
    "normalize_from_raw": "clean_id",
    "normalize_one_load": "clean_id",
    "stream_normalize": "clean_id",
    "dim_parameter_load": "parameter_sk",
    "dim_location_load": "location_sk",
    "landing_to_wide_view": "location_sk",
    "load_star_from_clean": "fact_id",
    "stream_end_to_end": "fact_id",
    "surrogate_keys": "fact_id",
    "etl_failure_audit": "message",
    "etl_separate_steps": ["started_at", "finished_at", "msg"],
    "table_compaction": ["files_before", "bytes_before", "files_after"],
}
# Target table of each query whose nondeterministic column contains only new surrogate keys.
SURROGATE_KEY_TABLES = {
    "raw_ingest": "measurements_raw",
    "normalize_from_raw": "measurements_clean",
    "normalize_one_load": "measurements_clean",
    "stream_normalize": "measurements_clean",
    "dim_location_load": "dim_location",
    "load_star_from_clean": "fact_measurement",
    "surrogate_keys": "fact_measurement",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def scenario(request):
    return request.param


@pytest.fixture(scope="module")
def export(scenario, sample_data, awkward_export, tmp_path_factory):
    if scenario == "empty":
        return write_export(tmp_path_factory.mktemp("empty"), empty=True)
    return awkward_export if scenario == "awkward" else sample_data / "sf0.01"


@pytest.fixture(scope="module")
def results(request, spark, scenario, export):
    """Yield a future per selected query. Small jobs are mostly idle, so they run concurrently."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_query(name):
        return QUERIES[name](spark, str(export)).toArrow()

    conf_overrides = (
        LARGE_INPUT_CONF | NON_DEFAULT_CONF if scenario == "awkward" else {}
    )
    with session_settings(spark, conf_overrides), ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(scenario, export, results, name):
    actual, reference_sql = results[name].result(), get_reference_sql(QUERIES[name])
    if reference_sql is None:
        assert scenario != "empty" or actual.num_rows == 0
        return
    expected = run_sql(export, reference_sql)
    if name in SURROGATE_KEY_TABLES:
        key_column = NONDETERMINISTIC_COLUMNS[name]
        ((max_key,),) = collect_sorted(
            run_sql(
                export, f"SELECT max({key_column}) FROM {SURROGATE_KEY_TABLES[name]}"
            )
        )
        assert (
            len({key for key in actual[key_column].to_pylist() if key > max_key})
            == actual.num_rows
        )
    if name in NONDETERMINISTIC_COLUMNS:
        actual = actual.drop_columns(NONDETERMINISTIC_COLUMNS[name])
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted(actual), collect_sorted(expected))
    assert scenario == "empty" or actual.num_rows > 0
