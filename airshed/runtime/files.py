"""File utilities for Hadoop-compatible file systems."""

import json
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Read a file written by ``write_json_file``; return ``None`` if it is missing or truncated."""
    file_system, hadoop_path = resolve_path(spark, path)
    if (
        not file_system.exists(hadoop_path)
        or not file_system.getFileStatus(hadoop_path).getLen()
    ):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        content = stream.readAllBytes()
    return json.loads(content) if content.endswith(b"\n") else None


def write_json_file(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value to a file as a single line of JSON."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(f"{json.dumps(value)}\n".encode())
