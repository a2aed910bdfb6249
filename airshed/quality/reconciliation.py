"""Reconciliation across warehouse layers and detection of overlapping loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.calendar import utc_day
from airshed.operators.components import find_connected_components, with_component
from airshed.operators.joins import join_group_summary
from airshed.plans.ledger import OK
from airshed.plans.readings import extract_readings
from airshed.runtime.scratch import ScratchDir


def reconcile_loads(registry: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare each load's declared and staged row counts, and detect refetched loads.

    ``repeat_of`` is the ID of the earliest ``ok`` load with the same feed and checksum.
    """
    staged_counts = raw.groupBy("load_id").agg(expr("count(*) AS staged"))
    checksummed_loads = registry.filter(f"status = '{OK}' AND checksum IS NOT NULL")
    originals = (
        checksummed_loads.groupBy("src", "checksum")
        .agg(
            expr("min(struct(started_at, load_id)).load_id AS repeat_of"),
            expr("count(*) AS fetches"),
        )
        .filter("fetches > 1")
    )
    duplicates = join_group_summary(
        checksummed_loads, originals, ["src", "checksum"]
    ).filter("load_id != repeat_of")
    return (
        registry.join(duplicates.select("load_id", "repeat_of"), "load_id", "left")
        .join(staged_counts, "load_id", "full")
        .fillna(0, "staged")
        .selectExpr(
            "load_id",
            "status",
            "rows_ingested AS declared",
            "staged",
            f"""CASE
                WHEN status IS NULL THEN 'unregistered'
                WHEN status != '{OK}' THEN 'not_ok'
                WHEN staged = rows_ingested THEN 'match'
                WHEN staged = 0 THEN 'not_staged'
                ELSE 'miscounted'
            END AS finding""",
            "repeat_of",
        )
    )


def reconcile_facts(clean: DataFrame, facts: DataFrame) -> DataFrame:
    """Count clean readings with zero, one or multiple matching facts, per feed and day."""
    fact_counts = facts.groupBy(expr("fact_dedup_key AS dedup_key")).agg(
        expr("count(*) AS facts")
    )
    has_location_name = "location_name IS NOT NULL"
    return (
        clean.join(fact_counts, "dedup_key", "left")
        .groupBy("src", expr(f"{utc_day('measured_at_utc')} AS date_id"))
        .agg(
            expr("count(*) AS clean_rows"),
            expr("count_if(location_name IS NULL) AS unnamed"),
            expr(f"count_if({has_location_name} AND facts IS NULL) AS missing"),
            expr(f"count_if({has_location_name} AND facts = 1) AS loaded_once"),
            expr(f"count_if({has_location_name} AND facts > 1) AS loaded_repeatedly"),
        )
    )


def find_duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Find readings delivered more than once and flag conflicting units or positions.

    Unit and position are not part of the dedup key, so deduplication hides these conflicts.
    """
    # Duplicates conflict if their min and max hashes differ. xxhash64 skips nulls, so the
    # IS NULL flags distinguish a missing latitude from a missing longitude.
    unit_hash = "xxhash64(unit)"
    position_hash = "xxhash64(lat, lat IS NULL, lon, lon IS NULL)"
    per_load_stats = (
        extract_readings(raw)
        .groupBy("dedup_key", "load_id")
        .agg(
            expr("count(*) AS copies"),
            expr("min(raw_id) AS raw_id"),
            expr(f"min({unit_hash}) AS least_unit"),
            expr(f"max({unit_hash}) AS greatest_unit"),
            expr(f"min({position_hash}) AS least_position"),
            expr(f"max({position_hash}) AS greatest_position"),
        )
    )
    return (
        per_load_stats.groupBy("dedup_key")
        .agg(
            expr("sum(copies) AS copies"),
            expr("count(*) AS loads"),
            expr("min(raw_id) AS first_raw_id"),
            expr("min_by(load_id, raw_id) AS first_load_id"),
            expr("min(least_unit) != max(greatest_unit) AS unit_conflict"),
            expr("min(least_position) != max(greatest_position) AS position_conflict"),
        )
        .filter("copies > 1")
    )


def group_overlapping_loads(raw: DataFrame) -> DataFrame:
    """Group loads that share readings, directly or transitively, into connected components.

    A reading is stored under the first load that delivered it, so rolling back a load requires
    replaying its group. Each load is linked to one anchor load per reading rather than to every
    load that shares the reading.
    """
    scratch = ScratchDir(raw.sparkSession)
    key_load_pairs = scratch.keep(
        extract_readings(raw).select("dedup_key", "load_id").distinct()
    )
    anchors = (
        key_load_pairs.groupBy("dedup_key")
        .agg(expr("min(load_id) AS anchor"), expr("count(*) AS loads"))
        .filter("loads > 1")
    )
    edges = scratch.keep(
        join_group_summary(key_load_pairs, anchors, ["dedup_key"])
        .groupBy(expr("load_id AS a"), expr("anchor AS b"))
        .agg(expr("count(*) AS shared_keys"))
    )
    loads = (
        raw.selectExpr("load_id AS node", "0L AS shared_keys")
        .unionByName(edges.selectExpr("a AS node", "shared_keys"))
        .groupBy("node")
        .agg(expr("sum(shared_keys) AS shared_keys"))
    )
    components = find_connected_components(edges, scratch)
    groups = components.groupBy("component").agg(
        expr("min(node) AS group_id"), expr("count(*) AS group_loads")
    )
    return join_group_summary(
        with_component(loads, components), groups, ["component"], "left"
    ).selectExpr(
        "node AS load_id",
        "coalesce(group_id, node) AS group_id",
        "coalesce(group_loads, 1) AS group_loads",
        "shared_keys",
    )
