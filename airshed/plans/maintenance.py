"""Maintenance jobs that rewrite existing rows. Refresh the rollup for any months they change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.operators.incremental import deduplicate_keep_first
from airshed.operators.joins import join_null_safe
from airshed.plans.ledger import FAILED
from airshed.plans.registry import get_loads_with_status
from airshed.runtime.scratch import ScratchDir
from airshed.sources.warehouse import Warehouse
from airshed.tables import (
    CLEAN,
    DIM_LOCATION,
    FACT,
    FACT_NATURAL_KEY,
    LOCATION_NATURAL_KEY,
    REGISTRY,
)


def retract_failed_loads(warehouse: Warehouse) -> DataFrame:
    """Delete the clean rows and facts of loads that were marked ``failed`` after loading.

    Clean rows are deleted first, so a star load after an interruption cannot reinsert the facts.
    Returns the ``removed``, ``loads_removed`` and ``kept`` counts per table and month.
    """
    failed_loads_df = get_loads_with_status(warehouse.read(REGISTRY), FAILED)
    group_cols = ["table_name", "month_id"]
    removed_counts_df, affected_months = ScratchDir(warehouse.spark).measure(
        _get_loads_by_month(warehouse)
        .join(failed_loads_df, "load_id", "left_semi")
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS removed"),
            expr("count(DISTINCT load_id) AS loads_removed"),
        ),
        of_clean=f"collect_set(if(table_name = '{CLEAN.name}', month_id, NULL))",
        of_facts=f"collect_set(if(table_name = '{FACT.name}', month_id, NULL))",
    )
    warehouse.delete(CLEAN, failed_loads_df, affected_months["of_clean"])
    warehouse.delete(FACT, failed_loads_df, affected_months["of_facts"])
    remaining_counts_df = (
        _get_loads_by_month(warehouse)
        .groupBy(*group_cols)
        .agg(expr("count(*) AS kept"))
    )
    return removed_counts_df.join(remaining_counts_df, group_cols, "full").fillna(0)


def _get_loads_by_month(warehouse: Warehouse) -> DataFrame:
    clean_df, facts_df = (
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.partitioning.expression} AS month_id",
            "load_id",
        )
        for table in (CLEAN, FACT)
    )
    return clean_df.unionByName(facts_df)


def find_duplicate_locations(locations_df: DataFrame) -> DataFrame:
    """Map each duplicate's ``location_sk`` to ``survivor_sk``, the lowest key in its group."""
    duplicates_df = (
        locations_df.groupBy(*LOCATION_NATURAL_KEY)
        .agg(expr("min(location_sk) AS survivor_sk"), expr("count(*) AS members"))
        .filter("members > 1")
    )
    return join_null_safe(locations_df, duplicates_df, LOCATION_NATURAL_KEY).select(
        "location_sk", "survivor_sk"
    )


def merge_duplicate_locations(warehouse: Warehouse) -> DataFrame:
    """Merge duplicate location members and deduplicate their facts.

    Facts are remapped before any member is deleted, so none is ever orphaned and a rerun completes
    an interrupted merge. Returns the original, kept and removed fact counts for each member of a
    duplicate group.
    """
    scratch = ScratchDir(warehouse.spark)
    key_mapping_df = scratch.keep(
        find_duplicate_locations(warehouse.read(DIM_LOCATION))
    )
    remapped_df, metrics = scratch.measure(
        warehouse.read(FACT)
        .join(key_mapping_df, "location_sk")
        .withColumnsRenamed({"location_sk": "former_sk", "survivor_sk": "location_sk"}),
        months=FACT.partitioning.labels,
    )
    deduplicated_df = deduplicate_keep_first(remapped_df, FACT_NATURAL_KEY, ["fact_id"])
    unaffected_df = warehouse.read(FACT, metrics["months"]).join(
        key_mapping_df, "location_sk", "left_anti"
    )
    warehouse.replace(
        FACT,
        unaffected_df.unionByName(deduplicated_df.drop("former_sk")),
        metrics["months"],
    )
    warehouse.delete(
        DIM_LOCATION,
        key_mapping_df.filter("location_sk != survivor_sk").select("location_sk"),
    )

    original_key = expr("former_sk AS location_sk")
    counts_before_df = remapped_df.groupBy(original_key).agg(
        expr("count(*) AS facts_before")
    )
    counts_after_df = deduplicated_df.groupBy(original_key).agg(
        expr("count(*) AS facts_kept")
    )
    return (
        key_mapping_df.join(counts_before_df, "location_sk", "left")
        .join(counts_after_df, "location_sk", "left")
        .fillna(0)
        .selectExpr("*", "facts_before - facts_kept AS facts_removed")
    )
