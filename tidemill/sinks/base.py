"""The sink interface that jobs write to."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame


class Sink(ABC):
    """An output that accepts rows in numbered loads. Streaming jobs use their trigger IDs as load IDs."""

    # Whether the sink merges rows with the same key across loads. If not, the job merges them before writing.
    merges_loads = False

    @abstractmethod
    def write(self, df: DataFrame, load: int) -> None:
        """Write a load. Must be idempotent: retrying the same load, e.g. after a crash, leaves one copy."""

    def has_loads(self) -> bool:
        """Return whether any load IDs are in use, in which case restarting from 0 would overwrite stored rows."""
        return False
