"""The scheduled ETL cycle that loads landed files into the fact table."""

from pyspark.sql import DataFrame

from airshed.plans.ingest import IngestResult, ingest
from airshed.plans.per_load import run_each_load
from airshed.sources.landing import FileBatch
from airshed.sources.warehouse import Warehouse


def run_cycle(
    warehouse: Warehouse, pipeline_name: str, batch: FileBatch
) -> tuple[IngestResult, DataFrame]:
    """Stage new files, load the accepted ones in landing order, and return both results.

    If the cycle is interrupted after staging, ``run_each_load`` processes the remaining loads.
    """
    ingest_result = ingest(warehouse, batch)
    accepted_df = ingest_result.files.filter("bad_lines = 0")
    queue_df = accepted_df.selectExpr("load_id", "struct(landed_at, load_id) AS turn")
    return ingest_result, run_each_load(warehouse, pipeline_name, queue_df)
