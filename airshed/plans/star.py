"""Load clean rows into the star schema: dimensions first, then the facts that reference them.

The job processes all clean rows in scope, not only those added by the previous step, so an
interrupted run is completed by the next one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.calendar import utc_day
from airshed.operators.incremental import (
    select_marked_rows,
    prefilter_by_values,
    find_new_row_markers,
    with_surrogate_keys,
)
from airshed.operators.joins import (
    with_hash_join_hint,
    join_group_summary,
    join_null_safe,
)
from airshed.plans import dimensions
from airshed.plans.ledger import LOAD_STAR, StepResult, run_task
from airshed.plans.registry import read_load
from airshed.runtime.scratch import ScratchDir
from airshed.runtime.session import run_concurrently
from airshed.sources.warehouse import Warehouse
from airshed.tables import (
    CLEAN,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PARAMETER,
    FACT,
    FACT_NATURAL_KEY,
    LOCATION_NATURAL_KEY,
    STAR_TABLES,
)

# ``FACT_NATURAL_KEY`` as a delimited string; unambiguous because only the last part is free text.
_FACT_KEY_EXPR = """concat_ws(
    '|', date_id, location_sk, parameter_sk, unix_micros(measured_at_utc), fact_dedup_key
)"""


@dataclass(frozen=True)
class BatchSummary:
    """Row count and month partitions of a batch of clean rows.

    ``extremes`` is a much smaller DataFrame covering the same parameters, locations and date range.
    """

    readings: int
    months: list[int]
    extremes: DataFrame


def load_star(
    warehouse: Warehouse, load_id: str | None = None, run_id: str | None = None
) -> StepResult:
    """Insert missing facts for clean rows with a location name, for one load or all loads.

    If ``run_id`` is given, the step is logged under that run.
    """

    def run_step() -> StepResult:
        return load_clean_rows(warehouse, read_load(warehouse, CLEAN, load_id))

    return run_task(warehouse, LOAD_STAR, run_step, run_id, load_id)


def load_clean_rows(
    warehouse: Warehouse, clean: DataFrame, turn: Sequence[str] = ()
) -> StepResult:
    """Load the given clean rows, scanning them for the batch summary, key hashes and facts.

    If ``turn`` columns are given, the result is equivalent to grouping the rows by those columns
    and loading each group separately, in order.
    """
    with ScratchDir(warehouse.spark) as scratch:
        summary, *_ = run_concurrently(
            warehouse.spark,
            lambda: summarize_batch(clean, scratch, turn),
            *(
                partial(warehouse.highest_key, table)
                for table in STAR_TABLES
                if table.serial
            ),
        )
        load_dimensions(warehouse, summary.extremes, turn)
    return append_new_facts(warehouse, clean, summary, turn)


def summarize_batch(
    clean: DataFrame, scratch: ScratchDir, turn: Sequence[str] = ()
) -> BatchSummary:
    """Aggregate clean rows by location, parameter code, unit and month in a single pass."""
    month = expr(f"{CLEAN.partitioning.expression} AS month_id")
    groups = clean.groupBy(
        *LOCATION_NATURAL_KEY, "parameter_code", "unit", *turn, month
    ).agg(
        expr("min(clean_id) AS clean_id"),
        expr("array(min(measured_at_utc), max(measured_at_utc)) AS times"),
        expr("count(*) AS readings"),
    )
    groups, metrics = scratch.measure(
        groups, size="sum(readings)", months="collect_set(month_id)"
    )
    boundary_rows = groups.selectExpr("*", "explode(times) AS measured_at_utc")
    return BatchSummary(metrics["size"] or 0, metrics["months"], boundary_rows)


def load_dimensions(
    warehouse: Warehouse, clean: DataFrame, turn: Sequence[str] = ()
) -> dict[str, int]:
    """Insert missing parameters, locations and dates, and return the insert count per table."""
    insert_counts = run_concurrently(
        warehouse.spark,
        lambda: dimensions.load_parameters(warehouse, clean, turn),
        lambda: dimensions.load_locations(warehouse, clean),
        lambda: dimensions.load_dates(
            warehouse, dimensions.get_date_ranges(clean, turn)
        ),
    )
    return dict(
        zip((DIM_PARAMETER.name, DIM_LOCATION.name, DIM_DATE.name), insert_counts)
    )


def append_new_facts(
    warehouse: Warehouse,
    clean: DataFrame,
    summary: BatchSummary,
    turn: Sequence[str] = (),
) -> StepResult:
    """Append missing facts for clean rows that have matching dimension rows.

    The duplicate check considers only existing facts with the batch's months and dedup keys.
    """
    dedup_keys = clean.selectExpr("dedup_key AS fact_dedup_key")
    existing = prefilter_by_values(
        warehouse.read(FACT, summary.months), dedup_keys, summary.readings
    )
    dimension_dfs = map(warehouse.read, (DIM_LOCATION, DIM_PARAMETER))
    facts = build_facts(
        clean, *(with_hash_join_hint(df, df.count()) for df in dimension_dfs), turn
    )
    # Sorting by time limits each task to one or two months and each file to a narrow time range.
    # On equal timestamps, the reading loaded last (usually a correction) gets the highest id.
    sort_columns = ("measured_at_utc", *turn, "clean_id")
    max_fact_id = warehouse.highest_key(FACT)
    markers = find_new_row_markers(
        facts, existing.dropna(subset=FACT_NATURAL_KEY), _FACT_KEY_EXPR, sort_columns
    )
    with warehouse.scratch() as scratch:
        new_facts = select_marked_rows(
            facts, markers, _FACT_KEY_EXPR, sort_columns, "fact_dedup_key", scratch
        )
        write_result = warehouse.append(
            FACT, with_surrogate_keys(new_facts, "fact_id", max_fact_id, sort_columns)
        )
    return StepResult(
        summary.readings, write_result.rows, write_result.partitions, max_fact_id
    )


def with_location_key(clean: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the lowest ``location_sk`` matching each row's natural key, dropping unmatched rows."""
    key_lookup = locations.groupBy(*LOCATION_NATURAL_KEY).agg(
        expr("min(location_sk) AS location_sk")
    )
    return join_null_safe(
        dimensions.filter_named_locations(clean), key_lookup, LOCATION_NATURAL_KEY
    )


def with_parameter_key(clean: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add ``parameter_sk`` by parameter code, ignoring the unit and dropping unmatched rows."""
    key_lookup = parameters.groupBy("parameter_code").agg(
        expr("min(parameter_sk) AS parameter_sk")
    )
    return join_group_summary(clean, key_lookup, ["parameter_code"])


def build_facts(
    clean: DataFrame,
    locations: DataFrame,
    parameters: DataFrame,
    turn: Sequence[str] = (),
) -> DataFrame:
    """Build fact rows from clean rows, keeping ``clean_id``; ``fact_id`` is not yet assigned."""
    return with_parameter_key(
        with_location_key(clean, locations), parameters
    ).selectExpr(
        *turn,
        "clean_id",
        f"{utc_day('measured_at_utc')} AS date_id",
        "location_sk",
        "parameter_sk",
        "measured_at_utc",
        "value_num",
        "load_id",
        "dedup_key AS fact_dedup_key",
    )


def get_inserted_facts(warehouse: Warehouse, result: StepResult) -> DataFrame:
    """Return the facts inserted by the latest star schema load."""
    return warehouse.read(FACT, result.partitions).filter(
        f"fact_id > {result.keys_after}"
    )


def with_natural_keys(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Replace the facts' dimension surrogate keys with the corresponding natural keys."""
    return (
        facts.join(warehouse.read(DIM_LOCATION), "location_sk")
        .join(warehouse.read(DIM_PARAMETER), "parameter_sk")
        .selectExpr(
            "fact_id",
            "date_id",
            *LOCATION_NATURAL_KEY,
            "parameter_code",
            "measured_at_utc",
            "value_num",
            "load_id",
            "fact_dedup_key",
        )
    )
