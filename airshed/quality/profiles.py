"""Feed profiling: payload keys, units, location names, date coverage, lag and freshness."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.calendar import (
    SECONDS_PER_DAY,
    month_id,
    seconds_between,
    utc_day,
)
from airshed.functions.json_text import (
    json_type,
    parse_tagged_members,
    strip_string_tag,
)
from airshed.operators.incremental import deduplicate_keep_first
from airshed.operators.joins import join_group_summary
from airshed.operators.quantiles import percentile, rank_values
from airshed.plans.dimensions import filter_named_locations
from airshed.plans.ledger import FAILED, OK
from airshed.runtime.sizing import repartition_small_input


def profile_payload_keys(raw: DataFrame) -> DataFrame:
    """Return payload counts and first/last seen times per feed, top-level key and JSON type.

    Non-object payloads are counted under a null key with the type ``not_object``.
    """
    shape_expr = f"transform({parse_tagged_members('payload')}, m -> (m.key, {json_type('m.value')} AS type))"
    # Feeds have few distinct payload shapes, so aggregate first to reduce the rows to explode.
    shape_counts = (
        repartition_small_input(raw, "raw_id")
        .groupBy("src", expr(f"{shape_expr} AS shape"))
        .agg(
            expr("count(*) AS payloads"),
            expr("min(loaded_at) AS first_seen"),
            expr("max(loaded_at) AS last_seen"),
        )
    )
    # Keep each key's last occurrence: sort by key and position, then compare with the next key.
    sorted_members_expr = (
        "sort_array(transform(shape, (m, i) -> struct(m.key, i, m.type)))"
    )
    deduped_members_expr = (
        "filter(by_key, (m, i) -> NOT m.key <=> get(by_key, i + 1).key)"
    )
    return (
        shape_counts.selectExpr("*", f"{sorted_members_expr} AS by_key")
        .selectExpr(
            "*", f"explode(coalesce({deduped_members_expr}, array(NULL))) AS member"
        )
        .groupBy(
            "src",
            expr(f"{strip_string_tag('member.key')} AS key_name"),
            expr("coalesce(member.type, 'not_object') AS json_type"),
        )
        .agg(
            expr("sum(payloads) AS payloads"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
    )


def profile_unit_usage(clean: DataFrame, parameters: DataFrame) -> DataFrame:
    """Return the distribution of units for each parameter.

    The star schema stores only one unit per parameter, so averages can mix different units.
    """
    usage = clean.groupBy("parameter_code", "unit").agg(
        expr("count(*) AS readings"), expr("count(DISTINCT src) AS sources")
    )
    defaults = deduplicate_keep_first(parameters, ["parameter_code"], ["parameter_sk"])
    return usage.join(defaults, "parameter_code", "left").selectExpr(
        *usage.columns,
        "readings / sum(readings) OVER (PARTITION BY parameter_code) AS share",
        "unit_default",
        "unit <=> unit_default AS is_default",
    )


def profile_date_coverage(clean: DataFrame) -> DataFrame:
    """Summarize the days and months each load covers, to show the impact of rolling it back."""
    daily_counts = clean.groupBy(
        "load_id", expr(f"{utc_day('measured_at_utc')} AS day")
    ).agg(expr("count(*) AS readings"))
    months_expr = f"sort_array(collect_set(lpad({month_id('day')}, 6, '0')))"
    return daily_counts.groupBy("load_id").agg(
        expr("sum(readings) AS readings"),
        expr("min(day) AS first_day"),
        expr("max(day) AS last_day"),
        expr("int(count(*)) AS days"),
        expr("int(datediff(max(day), min(day)) + 1 - count(*)) AS empty_days"),
        expr(f"array_join({months_expr}, ',') AS months"),
    )


def profile_arrival_lag(clean: DataFrame) -> DataFrame:
    """Summarize measurement-to-arrival lag per feed and count late arrivals for earlier months."""
    measured_month, inserted_month = (
        month_id(utc_day(column)) for column in ("measured_at_utc", "inserted_at")
    )
    lags = clean.selectExpr(
        "src",
        f"{seconds_between('measured_at_utc', 'inserted_at')} AS lag",
        f"{measured_month} < {inserted_month} AS reopens",
    )
    return (
        rank_values(lags, ["src"], "lag", "count_if(reopens) AS reopening")
        .groupBy("src")
        .agg(
            expr("sum(copies) AS readings"),
            expr(f"{percentile('lag', 50)} AS p50_seconds"),
            expr(f"{percentile('lag', 95)} AS p95_seconds"),
            expr("max(lag) AS max_seconds"),
            expr(f"sum(if(lag > {SECONDS_PER_DAY}, copies, 0)) AS over_a_day"),
            expr("sum(reopening) AS earlier_month"),
        )
    )


def profile_freshness(
    registry: DataFrame, clean: DataFrame, silent_days: int = 2
) -> DataFrame:
    """Return each feed's last successful load time, failures since then and silent station count.

    A station is silent if its latest row arrived more than ``silent_days`` days before the
    feed's latest row.
    """
    last_success = registry.groupBy("src").agg(
        expr(f"max(started_at) FILTER (WHERE status = '{OK}') AS last_ok_load_at")
    )
    failure_counts = (
        join_group_summary(
            registry.filter(f"status = '{FAILED}'"), last_success, ["src"]
        )
        .filter("last_ok_load_at IS NULL OR started_at > last_ok_load_at")
        .groupBy("src")
        .agg(expr("count(*) AS failed_since"))
    )
    stations = (
        filter_named_locations(clean)
        .groupBy("src", "location_name")
        .agg(expr("max(inserted_at) AS seen"))
    )
    feeds = stations.groupBy("src").agg(expr("max(seen) AS last_arrival_at"))
    is_silent = f"{seconds_between('seen', 'last_arrival_at')} > {silent_days * SECONDS_PER_DAY}"
    station_counts = (
        join_group_summary(stations, feeds, ["src"])
        .groupBy("src", "last_arrival_at")
        .agg(
            expr("count(*) AS stations"),
            expr(f"count_if({is_silent}) AS silent_stations"),
        )
    )
    return (
        last_success.join(failure_counts, "src", "left")
        .join(station_counts, "src", "full")
        .fillna(0)
    )


def find_name_variants(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Find location names that differ only in case, whitespace or Unicode form.

    The rollup treats these as separate locations. Each variant is returned with its fact count
    and ``usual_name``, the spelling with the most facts.
    """
    normalized_name_expr = (
        r"collate(trim(regexp_replace(location_name, r'[\h\v]+', ' ')), 'UNICODE_CI')"
    )
    name_counts = (
        locations.join(facts.groupBy("location_sk").count(), "location_sk", "left")
        .groupBy("location_name")
        .agg(expr("coalesce(sum(count), 0) AS facts"))
        .selectExpr("*", f"{normalized_name_expr} AS folded")
    )
    canonical_names = (
        name_counts.groupBy("folded")
        .agg(
            expr("min(struct(-facts, location_name)).location_name AS usual_name"),
            expr("count(*) AS spellings"),
        )
        .filter("spellings > 1")
    )
    return join_group_summary(name_counts, canonical_names, ["folded"]).drop("folded")
