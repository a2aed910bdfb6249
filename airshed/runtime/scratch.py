"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, is unaffected by changes to its
source tables, and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airshed.runtime.files import resolve_path

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
    return context.getCheckpointDir()


def observe_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, Observation]:
    """Attach aggregate expressions that are computed while ``rows`` is written."""
    observation = Observation()
    metrics = [F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()]
    return rows.observe(observation, *metrics), observation


class ScratchDir:
    """A temporary directory for intermediate tables.

    It is deleted at the end of a ``with`` block, or otherwise when the application exits.
    ``codec`` defaults to the session's Parquet compression codec.
    """

    def __init__(self, spark: SparkSession, codec: str | None = None):
        self.spark, self.codec = spark, codec
        self.folder = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/airshed-{uuid.uuid4().hex}"
        )
        self._file_system, self._made = resolve_path(spark, self.folder)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._file_system.cancelDeleteOnExit(self._made)
        self._file_system.delete(self._made, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Eagerly write ``rows`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path, compression=self.codec)
        return self.spark.read.schema(rows.schema).parquet(path)

    def measure(
        self, rows: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` like ``keep`` and compute the named aggregates in the same pass."""
        rows, observation = observe_metrics(rows, **metric_exprs)
        return self.keep(rows), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch space for reuse until the application exits."""
    return ScratchDir(rows.sparkSession).keep(rows)
