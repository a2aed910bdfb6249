"""Buffer raw rows until their load is published, with no timeout.

A stream-stream join would keep every row in state indefinitely and process a whole load in one
task. Instead, only pending rows are kept, in a table. That table and the published loads table are
bucketed by a hash of the load id, and a batch touches only the buckets of its own loads. Rows are
tagged with their batch id, so a replayed batch appends only what its first attempt did not.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from airshed.operators.incremental import deduplicate_keep_first
from airshed.operators.joins import with_hash_join_hint
from airshed.plans.ledger import OK
from airshed.runtime.scratch import ScratchDir
from airshed.runtime.session import run_concurrently
from airshed.sources.warehouse import Partitions, Warehouse
from airshed.streaming.batches import for_each_batch
from airshed.tables import RAW, Partitioning, Table

NUM_BUCKETS = 64
_LOAD_PARTITIONING = Partitioning(
    "bucket", f"pmod(xxhash64(load_id), {NUM_BUCKETS})", grain="bucket"
)
_PUBLICATION_COLUMNS = {"src_ref": "string", "published_at": "timestamp"}
_RAW_BATCH_COLUMNS = {**RAW.columns, "batch_id": "int"}

PUBLISHED = Table(
    "stg",
    "gate_loads",
    {"load_id": "string"} | _PUBLICATION_COLUMNS,
    ("load_id",),
    _LOAD_PARTITIONING,
)
HELD = Table("stg", "gate_held", _RAW_BATCH_COLUMNS, RAW.key, _LOAD_PARTITIONING)
RELEASED = Table(
    "stg",
    "gate_released",
    _RAW_BATCH_COLUMNS | _PUBLICATION_COLUMNS,
    RAW.key,
    RAW.partitioning,
)


def gate_loads(
    warehouse: Warehouse, raw_df: DataFrame, registry_df: DataFrame
) -> DataStreamWriter:
    """Write each raw row to ``RELEASED`` exactly once, as soon as its load is registered ``ok``."""
    publications_df = registry_df.filter(f"status = '{OK}'").selectExpr(
        "load_id", "src_ref", "finished_at AS published_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.scratch() as scratch:
            _process_batch(warehouse, batch_df, batch_id, scratch)

    combined_df = raw_df.unionByName(publications_df, allowMissingColumns=True)
    return for_each_batch(warehouse, "gate_loads", combined_df, process_batch)


def _process_batch(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int, scratch: ScratchDir
) -> None:
    """Record newly published loads, release the rows of published loads, and buffer the rest."""

    def build_partitions_expr(table: Table, condition: str) -> str:
        return f"collect_set(if({condition}, {table.partitioning.expression}, NULL))"

    def append_idempotently(
        table: Table, df: DataFrame, partitions: Partitions
    ) -> None:
        if partitions:
            written_df = warehouse.read(table, partitions).filter(
                f"batch_id = {batch_id}"
            )
            metadata_columns = {
                "batch_id": lit(batch_id),
                "label": expr(table.partitioning.expression),
            }
            missing_df = (
                df
                if written_df.isEmpty()
                else df.join(written_df, "raw_id", "left_anti")
            )
            warehouse.append(
                table,
                missing_df.withColumns(metadata_columns).hint("rebalance", "label"),
            )

    batch_df, buckets = scratch.measure(
        batch_df,
        touched=_LOAD_PARTITIONING.labels,
        with_news=build_partitions_expr(PUBLISHED, "raw_id IS NULL"),
    )
    existing_loads_df = warehouse.read(PUBLISHED, buckets["with_news"])
    publications_df = batch_df.filter("raw_id IS NULL").select(*PUBLISHED.columns)
    new_loads_df = deduplicate_keep_first(
        publications_df, ["load_id"], ["published_at"]
    ).join(existing_loads_df, "load_id", "left_anti")
    warehouse.replace(
        PUBLISHED, existing_loads_df.unionByName(new_loads_df), buckets["with_news"]
    )

    held_df = warehouse.read(HELD, buckets["with_news"]).filter(
        f"batch_id < {batch_id}"
    )
    candidates_df = batch_df.filter("raw_id IS NOT NULL").selectExpr(
        *RAW.columns, f"{batch_id} AS batch_id"
    )
    candidates_df = candidates_df.unionByName(held_df)
    load_ids_df = candidates_df.select("load_id").distinct()
    published_df, metrics = scratch.measure(
        warehouse.read(PUBLISHED, buckets["touched"]).join(
            load_ids_df, "load_id", "left_semi"
        ),
        size="count(*)",
    )
    published_df = with_hash_join_hint(
        published_df.withColumn("free", lit(True)), metrics["size"]
    )
    flagged_df, affected_partitions = scratch.measure(
        candidates_df.join(published_df, "load_id", "left"),
        days=build_partitions_expr(RELEASED, "free"),
        waiting=build_partitions_expr(HELD, "free IS NULL"),
        freed=build_partitions_expr(HELD, f"free AND batch_id < {batch_id}"),
    )
    run_concurrently(
        warehouse.spark,
        lambda: append_idempotently(
            RELEASED, flagged_df.filter("free"), affected_partitions["days"]
        ),
        lambda: append_idempotently(
            HELD, flagged_df.filter("free IS NULL"), affected_partitions["waiting"]
        ),
    )
    warehouse.delete(HELD, published_df.select("load_id"), affected_partitions["freed"])
