"""Load registry helpers and filters by load status or load id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, desc, expr, lit

from airshed.operators.joins import with_hash_join_hint
from airshed.plans.ledger import OK
from airshed.runtime.scratch import ScratchDir
from airshed.sources.warehouse import Warehouse
from airshed.tables import REGISTRY, Table

# Aggregate checksum of a load's payloads. A sum of hashes is order-independent, so it can be
# computed across any number of tasks, and unlike XOR it still detects duplicate lines.
CHECKSUM = (
    "md5(concat_ws(':', count(*), sum(CAST(xxhash64(payload) AS decimal(20, 0)))))"
)
EMPTY_CHECKSUM = "md5('0')"


def get_loads_with_status(registry: DataFrame, status: str) -> DataFrame:
    """Return the ``load_id`` of each registry entry with exactly this status."""
    return registry.filter(col("status") == status).select("load_id")


def filter_ok_loads(
    df: DataFrame, registry: DataFrame, scratch: ScratchDir | None = None
) -> DataFrame:
    """Keep only rows from published loads. A partially staged load is never published.

    The registry is joined against distinct load ids. Regardless of registry size, there are usually
    few loads to exclude, in which case the rows are filtered during the scan without a shuffle.
    """
    scratch = scratch or ScratchDir(df.sparkSession)
    df = df.filter("load_id IS NOT NULL")
    published = get_loads_with_status(registry, OK).withColumn("published", lit(True))
    loads = df.select("load_id").distinct().join(published, "load_id", "left")
    unpublished, metrics = scratch.measure(
        loads.filter("published IS NULL"), size="count(*)"
    )
    return df.join(
        with_hash_join_hint(unpublished, metrics["size"]), "load_id", "left_anti"
    )


def filter_by_load(df: DataFrame, load_id: str) -> DataFrame:
    """Filter to a single load. UUIDs are stored in lowercase but may be passed in any case."""
    return df.filter(col("load_id").isin(load_id, load_id.lower()))


def read_load(warehouse: Warehouse, table: Table, load_id: str | None) -> DataFrame:
    """Read a table's rows for one load, or all rows if ``load_id`` is None."""
    if load_id is None:
        return warehouse.read(table)
    return warehouse.find(table, lambda df: filter_by_load(df, load_id))


def read_loads(
    warehouse: Warehouse, table: Table, loads: DataFrame | None
) -> DataFrame:
    """Read a table's rows whose ``load_id`` is in ``loads``, or all rows if ``loads`` is None."""
    if loads is None:
        return warehouse.read(table)
    return warehouse.find(table, lambda df: df.join(loads, "load_id", "left_semi"))


def find_largest_load(raw: DataFrame) -> str | None:
    """Return the id of the load with the most staged rows, breaking ties by smallest id."""
    largest = raw.groupBy("load_id").count().orderBy(desc("count"), "load_id").first()
    return largest.load_id if largest else None


def compute_staged_totals(raw: DataFrame) -> DataFrame:
    """Compute each load's actual row count and checksum from its staged rows."""
    return raw.groupBy("load_id").agg(
        expr("count(*) AS staged"), expr(f"{CHECKSUM} AS staged_checksum")
    )


def set_status(warehouse: Warehouse, load_id: str, status: str) -> None:
    """Manually set a registered load's status to publish or unpublish it."""
    entry = filter_by_load(warehouse.read(REGISTRY), load_id)
    if entry.isEmpty():
        raise LookupError(f"load {load_id} is not registered")
    updates = {"status": lit(status), "finished_at": current_timestamp()}
    warehouse.upsert(REGISTRY, entry.withColumns(updates))
