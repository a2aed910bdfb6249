"""Backfill a streaming job by replaying stored tables in ordered chunks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from airshed.runtime.scratch import ScratchDir
from airshed.sources.warehouse import CODEC
from airshed.streaming.batches import run_available_now, watch
from airshed.tables import Table

# Small files let many tasks read a chunk in parallel, even if only a few tasks wrote it.
_ROWS_PER_FILE = 50_000


@dataclass(frozen=True)
class Backlog:
    """A table's rows to replay, and a non-null integer expression giving their arrival order."""

    table: Table
    rows: DataFrame
    arrival: str

    def instalments(self, n_chunks: int) -> list[DataFrame]:
        """Split the rows by arrival order into consecutive chunks of roughly equal size."""
        percentiles = ", ".join(f"{index / n_chunks}D" for index in range(n_chunks))
        (lower_bounds,) = self.rows.selectExpr(
            f"percentile_approx({self.arrival}, array({percentiles}), 100)"
        ).collect()[0]
        bound_checks = (
            f"int({self.arrival} >= {bound}L)" for bound in (lower_bounds or [])[1:]
        )
        chunk_index_expr = " + ".join(["0", *bound_checks])
        return [
            self.rows.filter(f"{chunk_index_expr} = {index}")
            for index in range(n_chunks)
        ]


def replay(
    job: Callable[..., DataStreamWriter], *backlogs: Backlog, n_chunks: int = 2
) -> None:
    """Replay the backlogs through a job that takes one input stream per backlog.

    After each chunk is written, the job resumes from its checkpoint, processes all available data
    and stops, so micro-batches follow arrival order exactly and never exceed one chunk. Rows are
    copied without a shuffle so that rows from the same load stay together and compress well.
    """
    spark = backlogs[0].rows.sparkSession
    with ScratchDir(spark) as scratch:
        input_dirs = {
            backlog.table: f"{scratch.folder}/{backlog.table.name}"
            for backlog in backlogs
        }
        for chunks in zip(*(backlog.instalments(n_chunks) for backlog in backlogs)):
            for input_dir, chunk_df in zip(input_dirs.values(), chunks):
                writer = chunk_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
                writer.parquet(input_dir, mode="append", compression=CODEC)
            run_available_now(
                job(
                    *(
                        watch(spark, input_dir, table)
                        for table, input_dir in input_dirs.items()
                    )
                )
            )
