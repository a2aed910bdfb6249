"""Streaming jobs that stage, normalize and load measurements."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from airshed.plans.ingest import ingest
from airshed.plans.ledger import DONE, LOAD_STAR, OK, Run, StepResult, run_task
from airshed.plans.quarantine import normalize_or_quarantine
from airshed.plans.registry import filter_ok_loads
from airshed.plans.star import load_clean_rows
from airshed.runtime.files import read_json_file, write_json_file
from airshed.runtime.scratch import ScratchDir
from airshed.sources.landing import from_bodies, from_folder, watch_folder
from airshed.sources.warehouse import Warehouse
from airshed.streaming.batches import checkpoint, for_each_batch
from airshed.tables import CLEAN, FACT, REGISTRY


def stage_files(
    warehouse: Warehouse, files_stream: DataFrame, feed: str = "all"
) -> DataStreamWriter:
    """Stage and register each incoming file exactly once. Each ``feed`` has its own checkpoint."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            ingest(warehouse, from_bodies(scratch.keep(batch_df)), scratch)

    return for_each_batch(warehouse, f"stage_files/{feed}", files_stream, process_batch)


def stage_folder(
    warehouse: Warehouse, landing_dir: str, src: str, max_files: int = 10_000
) -> DataStreamWriter:
    """Stage and register the files in a landing directory, like ``stage_files``.

    Only file paths are streamed, up to ``max_files`` per micro-batch, so a large file can be read
    by multiple tasks.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            with ScratchDir(warehouse.spark) as scratch:
                ingest(
                    warehouse,
                    from_folder(warehouse.spark, landing_dir, src, paths),
                    scratch,
                )

    paths_stream = watch_folder(warehouse.spark, landing_dir, max_files)
    return for_each_batch(warehouse, f"stage_folder/{src}", paths_stream, process_batch)


def normalize_rows(warehouse: Warehouse, raw_stream: DataFrame) -> DataStreamWriter:
    """Normalize incoming raw rows into the clean layer, deduplicating against its full history.

    Invalid rows are quarantined and do not stop the stream.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        normalize_or_quarantine(warehouse, batch_df)

    return for_each_batch(warehouse, "normalize_rows", raw_stream, process_batch)


def load_continuously(
    warehouse: Warehouse, name: str, raw_stream: DataFrame
) -> DataStreamWriter:
    """Normalize rows from ``ok`` loads and load them into the star schema.

    Each micro-batch is one audited run. Rows whose load is not yet published are skipped; add the
    load gate upstream to wait for those loads.
    """
    job_name = "load_continuously"
    # High-water mark: the last clean_id known to be in the star schema. A retried batch inserts no
    # new clean rows, but must still load those inserted by its first attempt.
    high_water_mark_path = f"{checkpoint(warehouse, job_name)}/loaded_clean_id"

    def load_new_rows() -> StepResult:
        last_loaded_id = read_json_file(warehouse.spark, high_water_mark_path) or 0
        with warehouse.changes(CLEAN, FACT) as changed_months:
            result = load_clean_rows(
                warehouse,
                warehouse.read(CLEAN, changed_months).filter(
                    f"clean_id > {last_loaded_id}"
                ),
            )
            write_json_file(
                warehouse.spark, high_water_mark_path, warehouse.highest_key(CLEAN)
            )
        return result

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run = Run.start(warehouse, name)
        with run.failing_on_error(), warehouse.scratch() as scratch:
            published_df = filter_ok_loads(batch_df, warehouse.read(REGISTRY), scratch)
            normalize_or_quarantine(warehouse, published_df, run.id)
            run_task(warehouse, LOAD_STAR, load_new_rows, run.id)
        run.finish(OK, DONE)

    return for_each_batch(warehouse, job_name, raw_stream, process_batch)
