"""Stage readings from saved API responses and record rejected responses for refetching.

A load is registered only once it has a valid page. If a rejected response is followed by a
successful one with the same load id, the successful response is therefore still staged.
"""

from pyspark.sql import DataFrame

from airshed.functions.calendar import utc_day
from airshed.operators.incremental import anti_join_null_safe
from airshed.operators.joins import with_hash_join_hint
from airshed.plans.ingest import IngestResult, ingest
from airshed.plans.ledger import OK
from airshed.plans.registry import get_loads_with_status
from airshed.runtime.scratch import ScratchDir
from airshed.sources import api_pages
from airshed.sources.api_pages import FLATTENED, PAGE
from airshed.sources.landing import FileBatch
from airshed.sources.warehouse import Warehouse, collect_partitions
from airshed.tables import API_ANSWERS, REGISTRY, Table, by_month

SET_ASIDE_ANSWERS = Table(
    "stg",
    "set_aside_answers",
    {
        "load_id": "string",
        "position": "string",
        "fetched_at": "timestamp",
        "outcome": "string",
        "http_status": "int",
        "headers": API_ANSWERS.columns["headers"],
        "retry_after": "int",
        "payload": "string",
    },
    key=("load_id", "position", "fetched_at"),
    partitioning=by_month(utc_day("fetched_at")),
)


def ingest_api_responses(warehouse: Warehouse, responses: DataFrame) -> IngestResult:
    """Ingest each load's first page in ``API_ANSWERS``, preserving ``answer_id`` on the files."""
    with ScratchDir(warehouse.spark) as scratch:
        payload_expr = f"if(outcome = '{PAGE}', NULL, body) AS payload"
        parsed = scratch.keep(
            api_pages.parse_responses(responses).selectExpr(
                "* EXCEPT (body)", payload_expr
            )
        )
        _record_rejected_responses(
            warehouse, parsed.withColumnRenamed("answer_id", "position")
        )
        pages = api_pages.mark_duplicate_pages(parsed).filter(
            f"outcome = '{FLATTENED}'"
        )
        src_ref_expr = "concat(request, if(contains(request, '?'), '&', '?'), 'page=', page) AS src_ref"
        files = pages.selectExpr(
            "load_id", "src", src_ref_expr, "fetched_at AS landed_at", "answer_id"
        )
        # ``ingest`` skips published loads, so their pages do not need to be flattened.
        published = get_loads_with_status(warehouse.read(REGISTRY), OK)
        unstaged, metrics = scratch.measure(
            files.select("load_id").join(published, "load_id", "left_anti"),
            size="count(*)",
        )
        pages = pages.join(
            with_hash_join_hint(unstaged, metrics["size"]), "load_id", "left_semi"
        )
        flattened = api_pages.flatten(pages, api_pages.RESPONSE_FIELD_PATHS)
        lines = scratch.keep(
            flattened.selectExpr("load_id", "item AS position", "payload")
        )
        return ingest(warehouse, FileBatch(files, lines))


def ingest_pages(warehouse: Warehouse, batch: FileBatch) -> IngestResult:
    """Ingest all pages from landed files that contain one saved API response per line."""
    with ScratchDir(warehouse.spark) as scratch:
        parsed = scratch.keep(api_pages.parse_lines(batch.lines))
        fetch_times = batch.files.selectExpr("load_id", "landed_at AS fetched_at")
        # A line's position depends on how its file was split, so identify it by its payload hash.
        responses = parsed.selectExpr("* EXCEPT (position)", "md5(payload) AS position")
        _record_rejected_responses(warehouse, responses.join(fetch_times, "load_id"))
        pages = parsed.filter(f"outcome = '{PAGE}'")
        flattened = api_pages.flatten(pages, api_pages.LINE_FIELD_PATHS)
        lines = flattened.selectExpr(
            "load_id", "struct(position, item) AS position", "payload"
        )
        files = batch.files.join(pages, "load_id", "left_semi")
        return ingest(warehouse, FileBatch(files, scratch.keep(lines)))


def _record_rejected_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    table = SET_ASIDE_ANSWERS
    rejected = responses.filter(f"outcome != '{PAGE}'").selectExpr(*table.conformed)
    existing = warehouse.read(table, collect_partitions(table, rejected))
    warehouse.append(
        table, anti_join_null_safe(rejected.distinct(), existing, table.key)
    )
