"""Read JSON Lines files from the landing zone. Each file is one load."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.functions.identifiers import derived_uuid
from airshed.runtime.files import resolve_path

_GLOB_SYNTAX = re.compile(r"[\\*?{}\[\]]")


@dataclass(frozen=True)
class FileBatch:
    """A batch of files waiting to be staged.

    ``files`` has ``load_id``, ``src``, ``src_ref`` and ``landed_at``, even for files with no lines.
    ``lines`` has ``load_id``, ``payload`` and a ``position`` that sorts in file order.
    """

    files: DataFrame
    lines: DataFrame


def from_bodies(landed_df: DataFrame) -> FileBatch:
    """Build a batch from files that a fetcher stored as table rows, with their text in ``body``."""
    lines_df = landed_df.selectExpr(
        "load_id", r"posexplode(split(body, '\n')) AS (position, line)"
    )
    return FileBatch(landed_df.drop("body"), _extract_payloads(lines_df))


def from_folder(
    spark: SparkSession, folder: str, src: str, file_paths: Sequence[str] | None = None
) -> FileBatch:
    """Read all plain or compressed text files under a folder, splitting large plain files.

    A file's load id is derived from ``src`` and its path relative to ``folder``, so reprocessing
    the same folder stages only new files. Spark ignores zero-byte files.
    ``file_paths`` restricts the read to the files with those full paths.
    """
    paths = (
        folder
        if file_paths is None
        else [_GLOB_SYNTAX.sub(r"\\\g<0>", path) for path in file_paths]
    )
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    position_expr = (
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS position"
    )
    lines_df = _select_with_load_metadata(
        text_df, folder, src, position_expr, "value AS line"
    )
    return FileBatch(
        _select_with_load_metadata(files_df, folder, src), _extract_payloads(lines_df)
    )


def watch_folder(spark: SparkSession, folder: str, max_files: int) -> DataFrame:
    """Stream the ``path`` of each new file under a folder, up to ``max_files`` per micro-batch."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return spark.readStream.load(
        folder,
        "binaryFile",
        schema,
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_files,
    ).select("path")


def _select_with_load_metadata(
    scan_df: DataFrame, folder: str, src: str, *columns: str
) -> DataFrame:
    """Select the given columns from a file scan, plus load metadata for each row's source file."""
    file_system, folder_path = resolve_path(scan_df.sparkSession, folder)
    prefix = file_system.makeQualified(folder_path).toUri().getRawPath().rstrip("/")
    encoded_path_expr = (
        f"substr(parse_url(_metadata.file_path, 'PATH'), {len(prefix) + 2})"
    )
    return (
        scan_df.selectExpr(
            f"url_decode(replace({encoded_path_expr}, '+', '%2B')) AS src_ref",
            "_metadata.file_modification_time AS landed_at",
            *columns,
        )
        .withColumn("src", lit(src))
        .selectExpr(f"{derived_uuid('src', 'src_ref')} AS load_id", "*")
    )


def _extract_payloads(lines_df: DataFrame) -> DataFrame:
    """Strip the carriage return from CRLF line endings and drop blank lines."""
    payload_expr = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    return lines_df.filter(r"line NOT RLIKE r'^[ \t]*+\r?\z'").selectExpr(
        "load_id", "position", f"{payload_expr} AS payload"
    )
