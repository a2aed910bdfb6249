"""Pipeline run health metrics and error summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.calendar import MICROS_PER_SECOND, utc_day, week_start
from airshed.functions.json_text import extract_string_field
from airshed.operators.quantiles import median, rank_values
from airshed.operators.slicing import SlicedWindow, running_sum
from airshed.plans.ledger import FAILED

_WEEKLY_GROUP_KEYS = ["pipeline_name", "week_start"]


def compute_weekly_run_health(runs: DataFrame) -> DataFrame:
    """Compute run health metrics per pipeline and week.

    Includes failed and unfinished runs, output rows, median duration and overlapping starts.
    """
    runs = runs.selectExpr(
        "*",
        f"{week_start(utc_day('started_at'))} AS week_start",
        "unix_micros(finished_at) - unix_micros(started_at) AS micros",
    )
    counts = runs.groupBy(*_WEEKLY_GROUP_KEYS).agg(
        expr("count(*) AS runs"),
        expr(f"count_if(status = '{FAILED}') AS failed"),
        expr("count_if(finished_at IS NULL) AS unfinished"),
        expr("sum(rows_out) AS rows_out"),
    )
    durations = (
        rank_values(runs.filter("micros IS NOT NULL"), _WEEKLY_GROUP_KEYS, "micros")
        .groupBy(*_WEEKLY_GROUP_KEYS)
        .agg(expr(f"{median('micros')} / {MICROS_PER_SECOND} AS median_seconds"))
    )
    return counts.join(durations, _WEEKLY_GROUP_KEYS, "left").join(
        _count_overlapping_starts(runs), _WEEKLY_GROUP_KEYS
    )


def _count_overlapping_starts(runs: DataFrame) -> DataFrame:
    """Count runs per pipeline and week that started while another run was active.

    Uses a sweep line to avoid a self-join. Only finished runs contribute active intervals.
    """
    events = runs.selectExpr("*", "if(micros > 0, 1, 0) AS lasts").selectExpr(
        "pipeline_name",
        """inline(array(
            struct(started_at AS instant, lasts AS opens, lasts AS lasting, 1 - lasts AS other),
            struct(finished_at AS instant, -lasts AS opens, 0 AS lasting, 0 AS other)
        ))""",
    )
    events = events.filter("instant IS NOT NULL")
    totals_by_timestamp = events.groupBy("pipeline_name", "instant").agg(
        *(
            expr(f"sum({column}) AS {column}")
            for column in ("opens", "lasting", "other")
        )
    )
    concurrency = SlicedWindow(events, ["pipeline_name"], ["instant"]).scan(
        totals_by_timestamp, open_runs=running_sum("opens")
    )
    # A run with a positive duration is included in open_runs at its own start time.
    overlap_count_expr = (
        "sum(if(open_runs > 1, lasting, 0) + if(open_runs > 0, other, 0))"
    )
    week_col = expr(f"{week_start(utc_day('instant'))} AS week_start")
    return concurrency.groupBy("pipeline_name", week_col).agg(
        expr(f"{overlap_count_expr} AS overlapping")
    )


def with_context_load_id(errors: DataFrame) -> DataFrame:
    """Add a ``load_id`` column extracted from each error's JSON context, or null if absent."""
    return errors.selectExpr(
        "*", f"{extract_string_field('context', 'load_id')} AS load_id"
    )


def summarize_errors(errors: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate errors by feed, phase and state code.

    Includes the number of affected runs and loads, and the latest message.
    """
    return (
        with_context_load_id(errors)
        .join(registry.select("load_id", "src"), "load_id", "left")
        .groupBy("src", "phase", "detail")
        .agg(
            expr("count(*) AS errors"),
            expr("count(DISTINCT run_id) AS runs"),
            expr("count(DISTINCT load_id) AS loads"),
            expr("max(occurred_at) AS last_at"),
            expr("max_by(message, struct(occurred_at, error_id)) AS last_message"),
        )
    )
