"""Console sink for previewing results on standard output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tidemill.sinks.base import Sink


class ConsoleSink(Sink):
    """Prints each load's first ``limit`` rows (all if ``None``), untruncated. Set ``order`` for repeatable output."""

    def __init__(
        self,
        title: str,
        limit: int | None = 20,
        order: Sequence[Column | str] = (),
        *,
        schema: bool = False,
    ):
        self._title = title
        self._limit = limit
        self._order = order
        self._schema = schema

    def write(self, df: DataFrame, load: int = 0) -> None:
        print(f"{self._title}, trigger {load}")
        if self._schema:
            df.printSchema()
        limit = df.count() if self._limit is None else self._limit
        (df.orderBy(*self._order) if self._order else df).show(limit, truncate=False)
