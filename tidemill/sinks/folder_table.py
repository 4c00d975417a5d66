"""Parquet tables that support idempotent appends, incremental aggregation and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill.sinks.base import Sink
from tidemill.sinks.load_folders import LoadFolders, Part

MergeFunction = Callable[[DataFrame], DataFrame]

# Block sizes, in loads. Once a block has ended, its folders are compacted into one.
GATHER_SPANS = (32, 1024, 32_768)


class FolderTable(Sink):
    """A table with one Parquet folder per load.

    Without ``merge``, the table is the union of its loads. Otherwise ``merge`` is applied to that union on
    read, e.g. to sum counts per key or keep the latest row per key. It is also applied to each load on
    write, so merging partial results must be equivalent to merging all rows at once. Write cost then
    depends on the size of the load, not the table. With ``sides``, each load is partitioned by that
    expression in a single pass, e.g. into accepted and rejected rows.

    Every write goes to a new folder and becomes visible only once Spark has marked it complete. Nothing is
    modified in place, so a crash at any point leaves the table readable.
    """

    merges_loads = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
        *,
        sides: Column | None = None,
    ):
        self._spark = spark
        self._folders = LoadFolders(spark, path, GATHER_SPANS)
        self._merge = merge
        self._sides = sides
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def write(self, rows: DataFrame, load: int = 0) -> None:
        """Write ``rows``, projected to the table schema. Rewriting a load replaces its previous version."""
        self._store(
            self._merged(self._columns_of(rows)), self._folders.new_part(load, load)
        )
        for source_parts, compacted_part in self._folders.due_for_gathering(load):
            self._store(self._read(source_parts), compacted_part)
        self._folders.retire()

    def read(
        self,
        *,
        since: int = 0,
        before: int | None = None,
        only: MergeFunction | None = None,
    ) -> DataFrame:
        """Read the current table, or its state ``before`` a load, which must be the latest or a future one.

        ``since`` prunes folders that contain only earlier loads, and ``only`` filters rows before the merge.
        """
        return self._read(self._folders.current(before, since), only)

    def last_load(self, before: int | None = None) -> int | None:
        parts = self._folders.current(before)
        return parts[-1].last if parts else None

    def next_load(self) -> int:
        last_load = self.last_load()
        return 0 if last_load is None else last_load + 1

    def has_loads(self) -> bool:
        return self.last_load() is not None

    def compact(self, prune: MergeFunction | None = None) -> None:
        """Rewrite the table as one merged folder, keeping only the rows that ``prune`` returns, if given."""
        parts = self._folders.current()
        if len(parts) > 1 or (parts and prune):
            compacted_df = (
                self._columns_of(prune(self._read(parts)))
                if prune
                else self._read(parts)
            )
            self._store(
                compacted_df, self._folders.new_part(parts[0].first, parts[-1].last)
            )

    def superseded(self) -> list[str]:
        """List the folders that new reads no longer use. They may be deleted while no compaction is running."""
        return [f"{self.path}/{part.name}" for part in self._folders.superseded()]

    def _columns_of(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(f"`{name.replace('`', '``')}`" for name in self.schema.names)
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self._columns_of(self._merge(rows)) if self._merge else rows

    def _store(self, rows: DataFrame, part: Part) -> None:
        rows = rows.to(self.schema)
        writer = (
            rows.write
            if self._sides is None
            else rows.withColumn("side", self._sides).write.partitionBy("side")
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self.path}/{part.name}"
        )
        self._folders.completed(part)

    def _read(
        self, parts: Sequence[Part], only: MergeFunction | None = None
    ) -> DataFrame:
        reader = self._spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*(f"{self.path}/{part.name}" for part in parts))
        if not parts:
            return df.limit(0)
        df = self._columns_of(only(df)) if only else df
        return self._merged(df) if len(parts) > 1 else df


class LoadOffsetSink(Sink):
    """Offsets load numbers by ``first_load``, so a new job whose triggers start at 0 can continue a table."""

    merges_loads = True

    def __init__(self, table: FolderTable, first_load: int):
        self._table = table
        self._first_load = first_load

    def write(self, rows: DataFrame, load: int) -> None:
        self._table.write(rows, self._first_load + load)

    def has_loads(self) -> bool:
        return self._table.next_load() > self._first_load
