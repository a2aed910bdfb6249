"""Parse staged JSON into typed, deduplicated rows in the clean layer."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import current_timestamp, expr

from airshed.functions.calendar import month_id, utc_day
from airshed.functions.identifiers import FINGERPRINT_SEPARATOR, concat_parts
from airshed.operators.incremental import (
    can_prefilter,
    select_with_digest,
    select_marked_rows,
    prefilter_by_values,
    find_new_row_markers,
    with_surrogate_keys,
)
from airshed.plans.ledger import NORMALIZE, OK, DataError, StepResult, run_task
from airshed.plans.readings import FINGERPRINT_FIELDS, parse_readings
from airshed.plans.registry import (
    get_loads_with_status,
    filter_ok_loads,
    read_load,
    read_loads,
)
from airshed.runtime.scratch import ScratchDir, materialize
from airshed.runtime.session import run_concurrently
from airshed.sources.warehouse import Warehouse
from airshed.tables import CLEAN, RAW, REGISTRY

READING_COLUMNS = [
    name for name in CLEAN.columns if name not in ("clean_id", "inserted_at")
]

# Prefiltering a rescan parses new rows twice, so it only helps up to this fraction of new rows.
_MAX_REPARSE_FRACTION = 0.25

# Aggregate expression for the message and SQLSTATE of the first validation error, by raw id.
FIRST_VALIDATION_ERROR = """min(if(faults IS NULL, NULL, struct(
    raw_id,
    format_string(
        'raw row %d of load %s: %s in field %s%s', raw_id, load_id, faults[0].reason,
        faults[0].field, coalesce(concat(': "', faults[0].found, '"'), '')
    ) AS message,
    CASE faults[0].reason
        WHEN 'missing' THEN '23502' WHEN 'bad_timestamp' THEN '22007' ELSE '22P02'
    END AS sql_state
)))"""

# Equal fingerprints imply the same timestamp string, unless a field contains the separator and
# another part of the fingerprint input could be mistaken for the timestamp.
_TIME_IS_AMBIGUOUS = rf"""
    contains(concat_ws('', {', '.join(FINGERPRINT_FIELDS)}), '{FINGERPRINT_SEPARATOR}')
    AND regexp_count({concat_parts(*FINGERPRINT_FIELDS)}, r'[{FINGERPRINT_SEPARATOR}] *\d{{4}}-\d\d-\d\d') > 1
"""


@dataclass(frozen=True)
class ParsedBatch:
    """Parsed rows materialized in the scratch directory, and the clean layer's state at parse time.

    ``history`` has the ``dedup_key`` of every existing reading that the batch duplicates, and may
    include others.
    """

    rows: DataFrame
    size: int
    first_fault: Row | None
    history: DataFrame
    highest_clean_id: int

    @property
    def sound(self) -> DataFrame:
        """The readings that passed validation."""
        return self.rows.filter("is_reading AND faults IS NULL")

    def require_sound(self) -> None:
        """Raise ``DataError`` if any reading is invalid, even a duplicate."""
        if self.first_fault:
            raise DataError(self.first_fault.message, self.first_fault.sql_state)


def parse_batch(
    warehouse: Warehouse, raw_df: DataFrame, scratch: ScratchDir
) -> ParsedBatch:
    """Parse and validate ``raw_df`` in one pass, without modifying the warehouse."""
    parsed_df = parse_readings(raw_df).selectExpr(
        "raw_id",
        *READING_COLUMNS,
        "is_reading",
        "faults",
        "if(faults IS NULL, NULL, payload) AS payload",
        f"{_TIME_IS_AMBIGUOUS} AS time_is_ambiguous",
    )
    # An existing duplicate is in the same month partition as the reading. A one-day margin on
    # each side covers imported rows whose timezone-naive timestamps were not parsed as UTC.
    day = utc_day("measured_at_utc")
    (materialized_df, metrics), max_clean_id = run_concurrently(
        warehouse.spark,
        lambda: scratch.measure(
            parsed_df,
            size="count(*)",
            first_fault=FIRST_VALIDATION_ERROR,
            months_before=f"collect_set({month_id(f'{day} - 1')})",
            months_after=f"collect_set({month_id(f'{day} + 1')})",
            ambiguous="count_if(time_is_ambiguous)",
        ),
        lambda: warehouse.highest_key(CLEAN),
    )
    months = (
        None
        if metrics["ambiguous"]
        else {*metrics["months_before"], *metrics["months_after"]}
    )
    existing_keys_df = warehouse.search(CLEAN, months).select("dedup_key")
    history = prefilter_by_values(
        existing_keys_df, materialized_df.select("dedup_key"), metrics["size"]
    )
    return ParsedBatch(
        materialized_df, metrics["size"], metrics["first_fault"], history, max_clean_id
    )


def parse_ok_loads(warehouse: Warehouse, scratch: ScratchDir) -> ParsedBatch:
    """Run ``parse_batch`` on all ``ok`` loads. The batch's ``size`` is their total row count.

    If the input is large and mostly from previously normalized loads, every row is still parsed
    and validated, but the batch may omit valid readings that are already in the clean layer.
    """
    raw_df = filter_ok_loads(warehouse.read(RAW), warehouse.read(REGISTRY), scratch)
    load_counts_df, metrics = scratch.measure(
        raw_df.groupBy("load_id").count(), size="nvl(sum(count), 0)"
    )
    row_count = metrics["size"]
    if not can_prefilter(row_count):
        clean_df = warehouse.read(CLEAN)
        pending_df = load_counts_df.join(
            clean_df.select("load_id").distinct(), "load_id", "left_anti"
        )
        if (
            pending_df.selectExpr("nvl(sum(count), 0)").first()[0]
            <= row_count * _MAX_REPARSE_FRACTION
        ):
            raw_df = _filter_invalid_or_new(raw_df, clean_df, scratch)
    return replace(parse_batch(warehouse, raw_df, scratch), size=row_count)


def _filter_invalid_or_new(
    raw_df: DataFrame, clean_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return a superset of the raw rows whose reading is invalid or missing from ``clean_df``."""
    readings_df = parse_readings(raw_df).filter("is_reading")
    invalid_or_new_df = select_with_digest(
        readings_df, "if(faults IS NULL, dedup_key, NULL)", "raw_id"
    ).join(select_with_digest(clean_df, "dedup_key"), "_digest", "left_anti")
    raw_ids_df, metrics = scratch.measure(
        invalid_or_new_df.select("raw_id"), size="count(*)"
    )
    return prefilter_by_values(raw_df, raw_ids_df, metrics["size"])


def find_new_reading_markers(
    readings_df: DataFrame, history: DataFrame, order: Sequence[str] = ("raw_id",)
) -> DataFrame:
    """Return a marker for the first row, by ``order``, of each fingerprint not in ``history``."""
    return find_new_row_markers(readings_df, history, "dedup_key", order)


def append_new_readings(
    warehouse: Warehouse,
    batch: ParsedBatch,
    readings_df: DataFrame,
    order: Sequence[str] = ("raw_id",),
) -> StepResult:
    """Deduplicate a batch's ``readings_df`` and append the new rows, assigning ids by ``order``."""
    readings_df = readings_df.select(*order, *READING_COLUMNS)
    markers_df = find_new_reading_markers(readings_df, batch.history, order)
    with warehouse.scratch() as scratch:
        new_df = select_marked_rows(
            readings_df, markers_df, "dedup_key", order, "dedup_key", scratch
        )
        keyed_df = with_surrogate_keys(
            new_df, "clean_id", batch.highest_clean_id, order
        )
        write_result = warehouse.append(
            CLEAN, keyed_df.withColumn("inserted_at", current_timestamp())
        )
    return StepResult(
        batch.size, write_result.rows, write_result.partitions, batch.highest_clean_id
    )


def get_inserted_readings(warehouse: Warehouse, result: StepResult) -> DataFrame:
    """Return the clean rows inserted by the latest normalization."""
    return warehouse.read(CLEAN, result.partitions).filter(
        f"clean_id > {result.keys_after}"
    )


def normalize(
    warehouse: Warehouse, load_id: str | None = None, run_id: str | None = None
) -> StepResult:
    """Normalize all ``ok`` loads, or only ``load_id`` regardless of its status.

    The step is all-or-nothing: any invalid reading raises ``DataError`` before data is written.
    Existing rows are never updated, so a reading keeps the id of the load that first inserted it.
    If ``run_id`` is given, the step is recorded under that run.
    """

    def run_step() -> StepResult:
        with warehouse.scratch() as scratch:
            if load_id is None:
                batch = parse_ok_loads(warehouse, scratch)
            else:
                batch = parse_batch(
                    warehouse, read_load(warehouse, RAW, load_id), scratch
                )
            batch.require_sound()
            return append_new_readings(warehouse, batch, batch.sound)

    return run_task(warehouse, NORMALIZE, run_step, run_id, load_id)


FUNNEL_COLUMNS = {
    "load_id": "string",
    "staged": "bigint",
    "dropped": "bigint",
    "duplicates": "bigint",
    "added": "bigint",
    "unnamed": "bigint",
}


def normalize_pending(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Like ``normalize``, but parse only the ``ok`` loads that have no clean rows yet.

    Returns a funnel report of row counts per load. ``unnamed`` counts inserted rows that have no
    location name and so will never be loaded into the fact table.
    """
    reports = []

    def run_step() -> StepResult:
        normalized_loads_df = warehouse.read(CLEAN).select("load_id").distinct()
        ok_loads_df = get_loads_with_status(warehouse.read(REGISTRY), OK)
        with warehouse.scratch() as scratch:
            pending_df = scratch.keep(
                ok_loads_df.join(normalized_loads_df, "load_id", "left_anti")
            )
            batch = parse_batch(
                warehouse, read_loads(warehouse, RAW, pending_df), scratch
            )
            batch.require_sound()
            result = append_new_readings(warehouse, batch, batch.sound)
            reports.append(
                materialize(
                    _build_funnel_report(
                        batch.rows, get_inserted_readings(warehouse, result)
                    )
                )
            )
        return result

    run_task(warehouse, NORMALIZE, run_step, run_id)
    return reports.pop()


def _build_funnel_report(parsed_df: DataFrame, inserted_df: DataFrame) -> DataFrame:
    staged_counts_df = parsed_df.groupBy("load_id").agg(
        expr("count(*) AS staged"), expr("count_if(NOT is_reading) AS dropped")
    )
    inserted_counts_df = inserted_df.groupBy("load_id").agg(
        expr("count(*) AS added"), expr("count_if(location_name IS NULL) AS unnamed")
    )
    return (
        staged_counts_df.join(inserted_counts_df, "load_id", "left")
        .fillna(0)
        .selectExpr("*", "staged - dropped - added AS duplicates")
        .selectExpr(*FUNNEL_COLUMNS)
    )
