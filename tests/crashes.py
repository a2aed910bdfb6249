"""Fault injection: a warehouse that simulates a process crash at a chosen write."""

from airshed import Warehouse
from airshed.tables import Table


class SimulatedCrash(BaseException):
    """Extends ``BaseException`` to bypass cleanup in ``except Exception`` handlers."""


class CrashingWarehouse(Warehouse):
    """Shares storage with ``original`` and crashes just before or after a write to ``table``."""

    def __init__(
        self,
        original: Warehouse,
        table: Table,
        after: bool = False,
        error: type[BaseException] = SimulatedCrash,
    ):
        super().__init__(original.spark, original.root)
        self._fatal = table
        self._after = after
        self._error = error

    def _write(self, table, df, mode):
        if table != self._fatal:
            return super()._write(table, df, mode)
        if self._after:
            super()._write(table, df, mode)
        raise self._error
