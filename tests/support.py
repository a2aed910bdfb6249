"""Helpers for building test data and comparing results."""

import importlib.util
import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed import Warehouse
from airshed.queries import Query
from airshed.runtime import settings
from airshed.tables import RAW, REGISTRY, Table

ABSENT = object()

# Simulate cluster-scale input: disable automatic broadcast joins and limit the rows per task.
LARGE_INPUT_CONF = {
    settings.TASK_ROWS: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def load(load_number: int) -> str:
    return f"00000000-0000-4000-8000-{load_number:012d}"


def payload(**overrides: Any) -> str:
    """Build a valid synthetic JSON reading and apply overrides; ``ABSENT`` removes a key."""
    reading = {
        "date_utc": "2024-12-30T10:00:00Z",
        "location": "North",
        "lat": "50.45",
        "lon": "30.52",
        "parameter": "pm25",
        "unit": "µg/m³",
        "value": "10",
        **overrides,
    }
    return json.dumps(
        {key: value for key, value in reading.items() if value is not ABSENT}
    )


def make_arrow_table(
    schema: Table | str, rows: Sequence[Mapping[str, Any] | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(getattr(schema, "schema", schema))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: Table | str, rows: Sequence) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_rows(warehouse: Warehouse, table: Table, rows: Sequence) -> None:
    warehouse.append(table, frame(warehouse.spark, table, rows).coalesce(1))


def stage(
    warehouse: Warehouse,
    load_number: int,
    payloads: Sequence[str],
    status: str | None = "ok",
) -> None:
    """Append a load directly to the raw table and register it unless ``status`` is ``None``."""
    now = parse_utc("2025-01-05T00:00")
    rows = [
        (load_number * 1000 + i, load(load_number), "feed_a", p, now)
        for i, p in enumerate(payloads)
    ]
    append_rows(warehouse, RAW, rows)
    if status:
        append_rows(
            warehouse,
            REGISTRY,
            [(load(load_number), "feed_a", None, now, now, status, len(rows))],
        )


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in canonical order, optionally selecting only ``columns``."""
    if isinstance(data, DataFrame):
        data = (data.selectExpr(*columns) if columns else data).toArrow()
    elif columns:
        data = data.select(columns)
    return sorted(zip(*(column.to_pylist() for column in data.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    def to_sortable(value: Any) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.6g}"))
        if isinstance(value, list | dict):
            return (1, repr(value))
        return (0,) if value is None else (1, value)

    return [to_sortable(value) for value in row]


def _alike(first: Any, second: Any) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-8, abs_tol=1e-10)
    return first == second


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_alike, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def group_by_label(pairs: Iterable[tuple]) -> set[frozenset]:
    """Group ``(item, label)`` pairs by label and return the item sets without their labels."""
    members = defaultdict(set)
    for item, label in pairs:
        members[label].add(item)
    return set(map(frozenset, members.values()))


def connected_sets(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of a graph by merging node sets for each edge."""
    component_by_node: dict[Any, frozenset] = {}
    for edge in edges:
        first, second = (
            component_by_node.get(node, frozenset([node])) for node in edge
        )
        if first is not second:
            component_by_node |= dict.fromkeys(first | second, first | second)
    return set(component_by_node.values())


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def list_data_files(
    warehouse: Warehouse, table: Table, partition: str = "*"
) -> set[Path]:
    return set(Path(warehouse.path(table)).glob(f"{partition}/*.parquet"))


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given Parquet files so that any attempt to read them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path in original_contents:
        path.write_text("not parquet")
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_operator_columns(df: DataFrame, operator: str) -> list[set[str]]:
    """Return the output columns of each physical plan node named ``operator``."""
    column_sets = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == operator:
            column_sets.append(set(node.schema().fieldNames()))
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return column_sets


def run_sql(export_dir: Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``export_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in export_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has no exact SQL equivalent."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)
