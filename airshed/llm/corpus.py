"""Shared helpers for reading document text and joining results back to the documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from airshed.runtime.scratch import ScratchDir
from airshed.runtime.session import configure
from airshed.runtime.sizing import repartition_small_input

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BROADCAST_IDS = 2_000_000
ROW_KEY = ["id", "version"]


def configure_corpus_session(spark: SparkSession) -> SparkSession:
    """Configure the session and set a byte limit for Arrow batches unless one is already set."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; repartition small ``documents`` input across all cores."""
    df = configure_corpus_session(spark).read.parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )
    return repartition_small_input(df, "doc_id") if name == "documents" else df


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and sanitized ``text`` of each document."""
    configure_corpus_session(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), sanitized_text())


def doc_join_key() -> Column:
    """Return ``doc_id`` as a non-null join key. Null IDs share a key with document 0."""
    return coalesce(col("doc_id").cast("long"), lit(0)).alias("id")


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which distinguish texts even with duplicate or null IDs."""
    return [doc_join_key(), xxhash64("doc_id", "text").alias("version")]


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table (IDs and at most a few numbers) to join with documents.

    A table with at most ``MAX_BROADCAST_IDS`` rows is broadcast to avoid shuffling document text.
    Larger tables use a regular shuffle join, with the same result.
    """
    lookup, metrics = ScratchDir(rows.sparkSession).measure(rows, size="count(*)")
    return broadcast(lookup) if metrics["size"] <= MAX_BROADCAST_IDS else lookup


def packed(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each document in a ``doc`` struct alongside ``columns`` to avoid name collisions."""
    return docs.select(struct("*").alias("doc"), *columns)


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep documents whose ``doc_join_key`` is in ``ids.id``, or drop them with ``left_anti``."""
    return packed(docs, doc_join_key()).join(ids, "id", how).select("doc.*")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
