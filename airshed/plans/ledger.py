"""Audit log of pipeline runs, their steps and their errors.

Events are append-only and written as they occur, so a crashed run still shows its progress.
``get_current_runs`` merges the events with the run table on read; ``apply_events`` persists
the result.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from airshed.runtime.scratch import ScratchDir
from airshed.sources.records import create_dataframe
from airshed.sources.warehouse import Warehouse
from airshed.tables import ERROR_LOG, RUN_EVENTS, RUNS

RUNNING, OK, FAILED = "running", "ok", "failed"
DONE = "done"
MESSAGE_SEPARATOR = " | "

# Default SQLSTATE for errors that do not provide one.
INTERNAL_ERROR = "XX000"


@dataclass(frozen=True)
class Task:
    """The name and phase that identify a pipeline task in the logs."""

    name: str
    phase: str


INGEST = Task("raw_ingest", "extract")
NORMALIZE = Task("normalize_from_raw", "transform")
LOAD_STAR = Task("load_star_from_clean", "load")
WHOLE_RUN = Task("etl_end_to_end", "overall")


@dataclass(frozen=True)
class StepResult:
    """A task's row counts and written partitions. All inserted keys exceed ``keys_after``."""

    rows_in: int
    rows_out: int
    partitions: frozenset[int]
    keys_after: int


class DataError(Exception):
    """Raised when data cannot be loaded. ``sql_state`` is the five-character SQLSTATE code."""

    def __init__(self, message: str, sql_state: str):
        super().__init__(message)
        self.sql_state = sql_state


class Run:
    """A pipeline run in the audit log. Create one with ``start`` or attach to one by its id."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.id = run_id.lower()
        self._warehouse = warehouse

    @classmethod
    def start(cls, warehouse: Warehouse, pipeline_name: str) -> Self:
        """Create a run with a new id and record it as running."""
        run = cls(warehouse, str(uuid.uuid4()))
        run._record("start", pipeline_name=pipeline_name)
        return run

    def log_step(
        self, task: Task, result: StepResult, started_at: datetime | None = None
    ) -> StepResult:
        """Record a completed task. Its row counts are added to the run's totals."""
        counts = {"rows_in": result.rows_in, "rows_out": result.rows_out}
        self._record_task(task, started_at, status=OK, msg=DONE, **counts)
        return result

    def log_failure(self, task: Task, error: Exception, started_at: datetime) -> None:
        """Record a failed task, with no row counts. The run stays open."""
        self._record_task(
            task, started_at, status=FAILED, msg=_get_error_message(error)
        )

    def finish(self, status: str = OK, message: str | None = None) -> None:
        """Close the run, appending ``message`` to any existing messages."""
        self._record("finish", status=status, msg=message)

    @contextmanager
    def failing_on_error(self, load_id: str | None = None) -> Iterator[None]:
        """If the block raises, log a run-level error, close the run as failed and re-raise."""
        try:
            with logged_errors(self._warehouse, WHOLE_RUN, self.id, load_id):
                yield
        except Exception as error:
            self.finish(FAILED, _get_error_message(error))
            raise

    def _record_task(
        self, task: Task, started_at: datetime | None, **details: Any
    ) -> None:
        self._record("step", task_name=task.name, started_at=started_at, **details)

    def _record(self, kind: str, **details: Any) -> None:
        warehouse = self._warehouse
        event = {
            "event_id": warehouse.highest_key(RUN_EVENTS) + 1,
            "run_id": self.id,
            "kind": kind,
            "occurred_at": datetime.now(UTC),
            **details,
        }
        warehouse.append(
            RUN_EVENTS, create_dataframe(warehouse.spark, RUN_EVENTS.columns, [event])
        )


def run_task(
    warehouse: Warehouse,
    task: Task,
    task_fn: Callable[[], StepResult],
    run_id: str | None = None,
    load_id: str | None = None,
) -> StepResult:
    """Call ``task_fn`` and log any error. Given a ``run_id``, record timing, status and counts."""
    run = run_id and Run(warehouse, run_id)
    started_at = datetime.now(UTC)
    try:
        with logged_errors(warehouse, task, run_id, load_id):
            result = task_fn()
    except Exception as error:
        if run:
            run.log_failure(task, error, started_at)
        raise
    return run.log_step(task, result, started_at) if run else result


@contextmanager
def logged_errors(
    warehouse: Warehouse,
    task: Task,
    run_id: str | None = None,
    load_id: str | None = None,
) -> Iterator[None]:
    """If the block raises, write the error to the error log and re-raise."""
    try:
        yield
    except Exception as error:
        entry = {
            "error_id": warehouse.highest_key(ERROR_LOG) + 1,
            "run_id": run_id and run_id.lower(),
            "task_name": task.name,
            "occurred_at": datetime.now(UTC),
            "phase": task.phase,
            "context": json.dumps({"load_id": load_id and load_id.lower()}),
            "message": _get_error_message(error),
            "detail": _get_sql_state(error),
        }
        warehouse.append(
            ERROR_LOG, create_dataframe(warehouse.spark, ERROR_LOG.columns, [entry])
        )
        raise


def _get_error_message(error: Exception) -> str:
    return str(error) or type(error).__name__


def _get_sql_state(error: Exception) -> str:
    if isinstance(error, DataError):
        return error.sql_state
    if isinstance(error, PySparkException):
        return error.getSqlState() or INTERNAL_ERROR
    return INTERNAL_ERROR


def _changed_runs_query(runs: str, events: str) -> str:
    """Return SQL for the updated state of each run that has unapplied events.

    Events are deduplicated and ordered by id, because clocks are unreliable. A run missing from
    the run table is created from its first start event; without one, its events are ignored.
    A new message replaces an empty one, so empty messages are kept only after a non-empty one.
    """
    return f"""
        WITH calls AS (
            SELECT run_id,
                min(struct(event_id, pipeline_name, occurred_at))
                    FILTER (WHERE kind = 'start') AS opening,
                max(struct(event_id, status, occurred_at))
                    FILTER (WHERE kind = 'finish') AS closing,
                sum(rows_in) FILTER (WHERE kind = 'step') AS more_in,
                sum(rows_out) FILTER (WHERE kind = 'step') AS more_out,
                collect_list(struct(event_id, msg))
                    FILTER (WHERE kind = 'finish' AND msg IS NOT NULL) AS messages,
                max(event_id) AS last_event_id
            FROM (SELECT DISTINCT * FROM {events})
                LEFT JOIN (SELECT run_id, applied_event_id FROM {runs}) USING (run_id)
            WHERE applied_event_id IS NULL OR event_id > applied_event_id
            GROUP BY run_id
        ),
        known AS (
            SELECT *, array_compact(array_prepend(sort_array(messages).msg, msg)) AS notes,
                int(array_position(transform(notes, note -> note != ''), true)) AS first_real
            FROM calls LEFT JOIN {runs} USING (run_id)
            WHERE started_at IS NOT NULL OR opening IS NOT NULL
        )
        SELECT run_id,
            coalesce(pipeline_name, opening.pipeline_name) AS pipeline_name,
            coalesce(started_at, opening.occurred_at) AS started_at,
            coalesce(closing.occurred_at, finished_at) AS finished_at,
            if(closing IS NULL, nvl(status, '{RUNNING}'), nvl(closing.status, '{OK}')) AS status,
            coalesce(rows_in, 0) + coalesce(more_in, 0) AS rows_in,
            coalesce(rows_out, 0) + coalesce(more_out, 0) AS rows_out,
            if(
                first_real = 0,
                get(notes, 0),
                array_join(slice(notes, first_real, size(notes)), '{MESSAGE_SEPARATOR}')
            ) AS msg,
            last_event_id AS applied_event_id
        FROM known"""


def current_runs_query(runs: str, events: str) -> str:
    """Return the SQL for ``get_current_runs`` over the two named relations."""
    columns = ", ".join(name for name in RUNS.columns if name != "applied_event_id")
    return f"""
        WITH changed AS ({_changed_runs_query(runs, events)})
        SELECT {columns} FROM {runs} LEFT ANTI JOIN changed USING (run_id)
        UNION ALL SELECT {columns} FROM changed"""


def task_log_query(events: str) -> str:
    """Return the SQL for ``build_task_log`` over the named relation."""
    return f"""
        SELECT DISTINCT event_id AS task_id, run_id, task_name, started_at,
            occurred_at AS finished_at, coalesce(status, '{OK}') AS status,
            coalesce(rows_in, 0) AS rows_in, coalesce(rows_out, 0) AS rows_out, msg
        FROM {events} WHERE kind = 'step'"""


def get_current_runs(warehouse: Warehouse) -> DataFrame:
    """Return the current state of every run, including events not yet merged into the run table."""
    return _query_ledger(warehouse, current_runs_query)


def apply_events(warehouse: Warehouse) -> None:
    """Upsert new and changed runs into the run table. This operation is idempotent."""
    with ScratchDir(warehouse.spark) as scratch:
        changed_df = _query_ledger(warehouse, _changed_runs_query)
        changed_df, metrics = scratch.measure(
            changed_df, months=RUNS.partitioning.labels
        )
        warehouse.upsert(RUNS, changed_df, metrics["months"])


def build_task_log(events: DataFrame) -> DataFrame:
    """Return one row per completed or failed step. ``started_at`` is null for imported steps."""
    return events.sparkSession.sql(task_log_query("{events}"), events=events)


def _query_ledger(
    warehouse: Warehouse, build_query: Callable[[str, str], str]
) -> DataFrame:
    runs = warehouse.read(RUNS)
    events = warehouse.read(RUN_EVENTS)
    return warehouse.spark.sql(
        build_query("{runs}", "{events}"), runs=runs, events=events
    )
