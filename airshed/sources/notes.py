"""Sidecar table metadata that lets incremental jobs avoid scanning a table's full history.

The metadata holds the highest key and a per-partition version stamp that changes on every write.
A writer invalidates the stamps before it starts. If it crashes, or if the table is new to this
library, the stamps are reset and downstream consumers treat the whole table as changed, once.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from airshed.runtime.files import read_json_file, write_json_file

# Key of the default version stamp, which covers partitions that have no stamp of their own.
_REMAINDER = "rest"


class MetadataStore:
    """The table metadata stored in one folder, loaded at construction time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        stamps = self._read("stamps")
        self.are_void = stamps is None
        self._stamps = stamps or {_REMAINDER: uuid.uuid4().hex}
        self.highest_key: int = self._read("highest_key") or 0

    def begin_write(self) -> None:
        """Invalidate the stored version stamps until ``end_write`` is called."""
        self._write("stamps", None)

    def end_write(self, partitions: Iterable[int], highest_key: int | None) -> None:
        """Record the partitions that a write changed and the highest key that it stored."""
        if highest_key is not None and highest_key > self.highest_key:
            self.highest_key = highest_key
            self._write("highest_key", highest_key)
        self._stamps |= dict.fromkeys(map(str, partitions), uuid.uuid4().hex)
        self._write("stamps", self._stamps)

    @contextmanager
    def catching_up(self, consumer: str) -> Iterator[set[int] | None]:
        """Yield the partitions changed since ``consumer`` last synced, or ``None`` for all."""
        seen_stamps = self._read(f"seen_by_{consumer}") or {}
        changed_partitions = {
            name
            for name, stamp in self._stamps.items()
            if seen_stamps.get(name) != stamp
        }
        yield (
            None
            if _REMAINDER in changed_partitions
            else set(map(int, changed_partitions))
        )
        if changed_partitions:
            self._write(f"seen_by_{consumer}", self._stamps)

    def _read(self, name: str):
        return read_json_file(self._spark, f"{self._folder}/{name}")

    def _write(self, name: str, value: object) -> None:
        write_json_file(self._spark, f"{self._folder}/{name}", value)
