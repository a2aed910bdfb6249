"""Stage landed files as raw rows and track each one in the registry."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.json_text import is_json
from airshed.operators.incremental import with_surrogate_keys
from airshed.plans.ledger import FAILED, INGEST, OK, RUNNING, logged_errors
from airshed.plans.registry import CHECKSUM, EMPTY_CHECKSUM, get_loads_with_status
from airshed.runtime.scratch import ScratchDir
from airshed.runtime.session import run_concurrently
from airshed.runtime.sizing import repartition_small_input
from airshed.sources.landing import FileBatch
from airshed.sources.warehouse import Warehouse
from airshed.tables import RAW, REGISTRY


@dataclass(frozen=True)
class IngestResult:
    """Counts of accepted files, rejected files and inserted raw rows.

    All inserted ids are greater than ``keys_after``. ``files`` is the output of
    ``inspect_pending_files``, materialized in the ingest's scratch directory.
    """

    files: DataFrame = field(repr=False)
    accepted: int
    refused: int
    rows: int
    keys_after: int


def ingest(
    warehouse: Warehouse, batch: FileBatch, scratch: ScratchDir | None = None
) -> IngestResult:
    """Stage every file in the batch whose load is not yet ``ok``.

    A file with any malformed line is rejected entirely and registered as ``failed``. The others
    go from ``running`` to ``ok`` once all their lines are staged, with raw ids ordered by landing
    time, load id and line position. Rows left by an interrupted ingest are replaced, so the job
    is idempotent and can be retried from any point without losing or duplicating lines.
    """
    spark = warehouse.spark
    scratch = scratch or ScratchDir(spark)
    with logged_errors(warehouse, INGEST):
        (loads_df, metrics), max_raw_id = run_concurrently(
            spark,
            lambda: scratch.measure(
                inspect_pending_files(batch, warehouse.read(REGISTRY)),
                accepted="count_if(bad_lines = 0)",
                refused="count_if(bad_lines > 0)",
                months=REGISTRY.partitioning.labels,
            ),
            lambda: warehouse.highest_key(RAW),
        )
        if not metrics["accepted"] and not metrics["refused"]:
            return IngestResult(loads_df, 0, 0, 0, max_raw_id)
        run_concurrently(
            spark,
            lambda: warehouse.upsert(REGISTRY, _build_running_entries(loads_df)),
            lambda: _delete_staged_rows(warehouse, loads_df.select("load_id")),
        )
        write_result = warehouse.append(
            RAW, _build_raw_rows(batch.lines, loads_df, max_raw_id)
        )
        run_concurrently(
            spark,
            lambda: warehouse.upsert(
                REGISTRY, _build_finished_entries(loads_df), metrics["months"]
            ),
            lambda: warehouse.index_loads(RAW),
        )
    return IngestResult(
        loads_df, metrics["accepted"], metrics["refused"], write_result.rows, max_raw_id
    )


def inspect_pending_files(batch: FileBatch, registry_df: DataFrame) -> DataFrame:
    """Return the files that are not yet ``ok``, with ``lines``, ``bad_lines`` and ``checksum``."""
    ok_loads_df = get_loads_with_status(registry_df, OK)
    file_stats_df = (
        repartition_small_input(
            batch.lines.join(ok_loads_df, "load_id", "left_anti"), "load_id", "position"
        )
        .groupBy("load_id")
        .agg(
            expr("count(*) AS lines"),
            expr(f"count_if(NOT {is_json('payload')}) AS bad_lines"),
            expr(f"{CHECKSUM} AS checksum"),
        )
    )
    return (
        batch.files.join(ok_loads_df, "load_id", "left_anti")
        .join(file_stats_df, "load_id", "left")
        .selectExpr(
            "* EXCEPT (lines, bad_lines, checksum)",
            "coalesce(lines, 0) AS lines",
            "coalesce(bad_lines, 0) AS bad_lines",
            f"coalesce(checksum, {EMPTY_CHECKSUM}) AS checksum",
            "current_timestamp() AS started_at",
        )
    )


def _delete_staged_rows(warehouse: Warehouse, loads_df: DataFrame) -> None:
    partitions = warehouse.locate(
        RAW, lambda df: df.join(loads_df, "load_id", "left_semi")
    )
    warehouse.delete(RAW, loads_df, partitions)


def _build_raw_rows(
    lines_df: DataFrame, loads_df: DataFrame, max_raw_id: int
) -> DataFrame:
    accepted_df = loads_df.filter("bad_lines = 0").select("load_id", "src", "landed_at")
    order = ("landed_at", "load_id", "position")
    keyed_df = with_surrogate_keys(
        lines_df.join(accepted_df, "load_id"), "raw_id", max_raw_id, order
    )
    return keyed_df.selectExpr("*", "current_timestamp() AS loaded_at")


def _build_running_entries(loads_df: DataFrame) -> DataFrame:
    return loads_df.selectExpr(
        "* EXCEPT (checksum)",
        "timestamp(NULL) AS finished_at",
        f"'{RUNNING}' AS status",
        "0L AS rows_ingested",
        "string(NULL) AS checksum",
    )


def _build_finished_entries(loads_df: DataFrame) -> DataFrame:
    return loads_df.selectExpr(
        "* EXCEPT (checksum)",
        "current_timestamp() AS finished_at",
        f"if(bad_lines = 0, '{OK}', '{FAILED}') AS status",
        "if(bad_lines = 0, lines, 0) AS rows_ingested",
        "if(bad_lines = 0, checksum, NULL) AS checksum",
    )
