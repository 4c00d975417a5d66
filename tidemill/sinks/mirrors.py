"""Keeping a database or search index equal to a folder table, however the stream is cut into triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import LookupTable
from tidemill.sinks.base import Sink
from tidemill.sinks.folder_table import FolderTable


class MirrorSink(Sink):
    """Merges each load into ``table``, then hands ``target`` the merged rows of every ``key`` that it touched.

    The target only has to replace what it holds for those keys. Rows whose ``time`` lies before all of the
    load must not matter to the result, as earlier batches and older documents do not; Parquet statistics
    then skip the bulk of the table.
    """

    merges_loads = True

    def __init__(self, table: FolderTable, target: Sink, key: str, time: str):
        self.table = table
        self.target = target
        self._key = key
        self._time = time

    def write(self, rows: DataFrame, load: int) -> None:
        self.table.write(rows, load)
        written = self.table.read(since=load)
        times = written.select(F.col(self._time).alias("time"))
        (earliest,) = times.agg(F.min("time").cast("bigint")).first()
        if earliest is not None:
            recent = F.col(self._time) >= F.lit(earliest).cast(
                times.schema["time"].dataType
            )
            touched = LookupTable(written.select(self._key).distinct(), self._key)
            self.target.write(
                self.table.read(
                    only=lambda rows: touched.join(rows.filter(recent), "left_semi")
                ),
                load,
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def has_loads(self) -> bool:
        return self.table.has_loads() or self.target.has_loads()


def build_merging_sink(
    table: FolderTable, target: Sink | None, key: str, time: str
) -> Sink:
    """A job's output: its own ``table`` without a target, and a mirror of that for one that cannot merge."""
    if target is None:
        return table
    return target if target.merges_loads else MirrorSink(table, target, key, time)
