"""Jobs that flatten saved API responses, load them into the star schema and plan refetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from airshed.plans.ledger import OK
from airshed.plans.pages import ingest_api_responses
from airshed.plans.per_load import run_each_load
from airshed.plans.registry import get_loads_with_status
from airshed.runtime.scratch import materialize
from airshed.sources import api_pages
from airshed.sources.export import Sandbox, read_export
from airshed.tables import API_ANSWERS, CLEAN, RAW, REGISTRY, STAR_TABLES


def api_page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each load's first valid page into one ``payload`` per result.

    These rows have the outcome ``flattened``. Every other response yields one row with a null
    payload and the reason in ``outcome``.
    """
    parsed = api_pages.parse_responses(*read_export(spark, data_dir, API_ANSWERS))
    columns = ["answer_id", "load_id", "src", "outcome", "http_status", "retry_after"]
    responses = api_pages.mark_duplicate_pages(
        materialize(parsed.select(*columns, "results"))
    )
    has_payloads = expr(f"outcome = '{api_pages.FLATTENED}' AND size(results) > 0")
    flattened = api_pages.flatten(
        responses.filter(has_payloads), api_pages.RESPONSE_FIELD_PATHS
    )
    return flattened.unionByName(
        responses.filter(~has_payloads).select(columns), allowMissingColumns=True
    )


def api_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected, unparseable and unrequested pages with their earliest retry times."""
    return api_pages.build_refetch_plan(*read_export(spark, data_dir, API_ANSWERS))


def api_answers_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each load's first response, then its retries, and run the staged loads in page order.

    A load's status is ``skipped`` if it was already ``ok``, ``waiting`` if it has no valid page,
    and otherwise ``loaded`` or ``failed``.
    """
    warehouse = Sandbox(
        spark, data_dir, [API_ANSWERS, REGISTRY, RAW, CLEAN, *STAR_TABLES]
    )
    responses = warehouse.read(API_ANSWERS)
    skipped_loads = get_loads_with_status(warehouse.read(REGISTRY), OK).withColumn(
        "skipped", lit(True)
    )
    loads = responses.groupBy("load_id").agg(
        expr("count(*) AS answers"), expr("min(answer_id) AS answer_id")
    )
    initial_result = ingest_api_responses(
        warehouse, responses.join(loads, "answer_id", "left_semi")
    )
    retry_result = ingest_api_responses(warehouse, responses)
    load_queue = initial_result.files.union(retry_result.files).selectExpr(
        "load_id", "answer_id AS turn"
    )
    return (
        loads.join(skipped_loads, "load_id", "left")
        .join(run_each_load(warehouse, "api_answers", load_queue), "load_id", "left")
        .selectExpr(
            "load_id",
            f"""CASE
                WHEN skipped THEN 'skipped'
                WHEN status = '{OK}' THEN 'loaded'
                ELSE coalesce(status, 'waiting')
            END AS status""",
            "answers",
            "rows_in AS rows_staged",
            "clean_added",
            "facts_added",
        )
        .fillna(0)
    )
