"""Schemas, keys and partitioning for the core warehouse tables.

``stg`` holds raw input, ``proc`` typed and deduplicated readings, ``dm`` the star schema, and
``svc`` logs and precomputed results. Tables used by a single job are declared next to that job.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.calendar import day_id, month_id, utc_day

LAYERS = ("stg", "proc", "dm", "svc")


@dataclass(frozen=True)
class Partitioning:
    """An integer partition column and the SQL expression that computes it.

    Rows with the same ``grain`` value are written together, unless there are too many for one
    task. Without a grain, rows are distributed by the table's key.
    """

    column: str
    expression: str
    grain: str | None = None

    @property
    def labels(self) -> str:
        """An aggregate expression that collects the distinct partition values."""
        return f"collect_set({self.expression})"


def by_month(date_expr: str) -> Partitioning:
    """Partition by calendar month, with YYYYMM partition values."""
    return Partitioning("month_id", month_id(date_expr), grain=date_expr)


def by_day(date_expr: str) -> Partitioning:
    """Partition by calendar day, with YYYYMMDD partition values."""
    return Partitioning("day_id", day_id(date_expr), grain=date_expr)


# Spark overwrites a partition only after its new files are complete, but truncates an unpartitioned
# table before writing. Tables without a natural partition column therefore get a constant one.
SINGLE_PARTITION = Partitioning("part", "0")


@dataclass(frozen=True)
class Table:
    """A Parquet table. ``key`` is the primary key and ``sort`` is the sort order within each file.

    A ``serial`` table has a monotonically increasing surrogate key whose values are never reused.
    """

    layer: str
    name: str
    columns: dict[str, str] = field(compare=False)
    key: tuple[str, ...]
    partitioning: Partitioning = SINGLE_PARTITION
    sort: tuple[str, ...] = ()
    serial: bool = False

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def no_rows(self) -> str:
        """A query for an empty relation, written so the optimizer can eliminate joins with it."""
        null_exprs = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return f"SELECT {null_exprs} WHERE false"

    @property
    def conformed(self) -> list[str]:
        """Expressions that cast columns to their declared types and derive the partition column."""
        partitioning = self.partitioning
        data_columns = {
            name: dtype
            for name, dtype in self.columns.items()
            if name != partitioning.column
        }
        casts = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in data_columns.items()
        ]
        return [*casts, f"int({partitioning.expression}) AS {partitioning.column}"]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return spark.sql(self.no_rows)


LANDED_FILES = Table(
    "stg",
    "landed_files",
    {
        "load_id": "string",
        "src": "string",
        "src_ref": "string",
        "landed_at": "timestamp",
        "body": "string",
    },
    key=("load_id",),
)

API_ANSWERS = Table(
    "stg",
    "api_answers",
    {
        "answer_id": "bigint",
        "load_id": "string",
        "src": "string",
        "request": "string",
        "page": "int",
        "fetched_at": "timestamp",
        "http_status": "int",
        "headers": "array<struct<name: string, value: string>>",
        "body": "string",
    },
    key=("answer_id",),
)

PAYLOAD_CORRECTIONS = Table(
    "stg",
    "payload_corrections",
    {
        "correction_id": "bigint",
        "raw_id": "bigint",
        "payload": "string",
        "corrected_at": "timestamp",
        "note": "string",
    },
    key=("correction_id",),
)

LOGGER_READINGS = Table(
    "stg",
    "logger_readings",
    {
        "reading_id": "bigint",
        "location_sk": "bigint",
        "parameter_sk": "bigint",
        "measured_at_utc": "timestamp",
        "value_num": "double",
    },
    key=("reading_id",),
)

RAW = Table(
    "stg",
    "measurements_raw",
    {
        "raw_id": "bigint",
        "load_id": "string",
        "src": "string",
        "payload": "string",
        "loaded_at": "timestamp",
    },
    key=("raw_id",),
    partitioning=by_day(utc_day("loaded_at")),
    sort=("raw_id",),
    serial=True,
)

REGISTRY = Table(
    "stg",
    "load_registry",
    {
        "load_id": "string",
        "src": "string",
        "src_ref": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "status": "string",
        "rows_ingested": "bigint",
        "checksum": "string",
        "bad_lines": "bigint",
    },
    key=("load_id",),
    partitioning=by_month(utc_day("started_at")),
    sort=("load_id",),
)

CLEAN = Table(
    "proc",
    "measurements_clean",
    {
        "clean_id": "bigint",
        "src": "string",
        "external_id": "string",
        "dedup_key": "string",
        "measured_at_utc": "timestamp",
        "location_name": "string",
        "latitude": "double",
        "longitude": "double",
        "parameter_code": "string",
        "unit": "string",
        "value_num": "double",
        "load_id": "string",
        "inserted_at": "timestamp",
    },
    key=("clean_id",),
    partitioning=by_month(utc_day("measured_at_utc")),
    sort=("clean_id",),
    serial=True,
)

DIM_DATE = Table(
    "dm",
    "dim_date",
    {
        "date_id": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "day": "int",
        "dow": "int",
        "iso_week": "int",
    },
    key=("date_id",),
    sort=("date_id",),
)

DIM_LOCATION = Table(
    "dm",
    "dim_location",
    {
        "location_sk": "bigint",
        "location_name": "string",
        "latitude": "double",
        "longitude": "double",
        "src": "string",
    },
    key=("location_sk",),
    sort=("location_sk",),
    serial=True,
)

DIM_PARAMETER = Table(
    "dm",
    "dim_parameter",
    {"parameter_sk": "bigint", "parameter_code": "string", "unit_default": "string"},
    key=("parameter_sk",),
    serial=True,
)

FACT = Table(
    "dm",
    "fact_measurement",
    {
        "fact_id": "bigint",
        "date_id": "date",
        "location_sk": "bigint",
        "parameter_sk": "bigint",
        "measured_at_utc": "timestamp",
        "value_num": "double",
        "load_id": "string",
        "fact_dedup_key": "string",
    },
    key=("fact_id",),
    partitioning=by_month("date_id"),
    sort=("measured_at_utc",),
    serial=True,
)

DAILY_AGG = Table(
    "svc",
    "daily_agg",
    {
        "date_id": "date",
        "location_name": "string",
        "parameter_code": "string",
        "value_avg": "double",
        "value_min": "double",
        "value_max": "double",
        "samples": "bigint",
    },
    key=("date_id", "location_name", "parameter_code"),
    partitioning=by_month("date_id"),
    sort=("date_id",),
)

RUNS = Table(
    "svc",
    "etl_run",
    {
        "run_id": "string",
        "pipeline_name": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "status": "string",
        "rows_in": "bigint",
        "rows_out": "bigint",
        "msg": "string",
        "applied_event_id": "bigint",
    },
    key=("run_id",),
    partitioning=by_month(utc_day("started_at")),
)

RUN_EVENTS = Table(
    "svc",
    "run_events",
    {
        "event_id": "bigint",
        "run_id": "string",
        "kind": "string",
        "occurred_at": "timestamp",
        "pipeline_name": "string",
        "task_name": "string",
        "rows_in": "bigint",
        "rows_out": "bigint",
        "status": "string",
        "msg": "string",
        "started_at": "timestamp",
    },
    key=("event_id",),
    partitioning=by_month(utc_day("occurred_at")),
    serial=True,
)

ERROR_LOG = Table(
    "svc",
    "error_log",
    {
        "error_id": "bigint",
        "run_id": "string",
        "task_name": "string",
        "occurred_at": "timestamp",
        "phase": "string",
        "context": "string",
        "message": "string",
        "detail": "string",
    },
    key=("error_id",),
    partitioning=by_month(utc_day("occurred_at")),
    serial=True,
)

INPUT_TABLES = (LANDED_FILES, API_ANSWERS, PAYLOAD_CORRECTIONS, LOGGER_READINGS)
STAR_TABLES = (DIM_PARAMETER, DIM_LOCATION, DIM_DATE, FACT)
LOG_TABLES = (RUNS, RUN_EVENTS, ERROR_LOG)
CORE_TABLES = (RAW, REGISTRY, CLEAN, *STAR_TABLES, DAILY_AGG, *LOG_TABLES)

# Natural keys that identify duplicate location and fact rows.
LOCATION_NATURAL_KEY = ("src", "location_name", "latitude", "longitude")
FACT_NATURAL_KEY = (
    "date_id",
    "location_sk",
    "parameter_sk",
    "measured_at_utc",
    "fact_dedup_key",
)
