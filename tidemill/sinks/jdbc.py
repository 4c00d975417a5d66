"""Idempotent batch writes to a database table over JDBC."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.sinks.base import Sink
from tidemill.storage import cached

LOAD_COLUMN = "load_no"

_MAX_ATTEMPTS = 3


class JdbcTable(Sink):
    """A database table whose rows are tagged with their load number. It is created if missing.

    A load overwrites all rows for each ``batch_start`` it contains, so it must contain complete batches.

    Spark commits each task's rows separately, so a crash can leave a partial load, and losing an executor
    just after a commit duplicates that task's rows. Each write therefore also deletes the rows with its
    load number, and retries if the final row count is wrong. Index ``batch_start`` and ``load_no`` once the
    table grows. ``properties`` are Spark's JDBC options, such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        schema: str,
        properties: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self.table = table
        self.schema = StructType.fromDDL(schema)
        columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        self._append(spark.range(0).select(*columns), None)

    def write(self, rows: DataFrame, load: int) -> None:
        with cached(rows.to(self.schema)) as load_df:
            row_count = load_df.count()
            batch_starts = (
                load_df.select(F.unix_millis("batch_start"))
                .distinct()
                .toLocalIterator()
            )
            java_timestamp = getattr(self._spark._jvm, "java.sql.Timestamp")
            self._delete(
                "batch_start", (java_timestamp(millis) for (millis,) in batch_starts)
            )
            for _ in range(_MAX_ATTEMPTS):
                self._delete(LOAD_COLUMN, [load])
                self._append(load_df, load)
                if (
                    self._stored().filter(F.col(LOAD_COLUMN) == load).count()
                    == row_count
                ):
                    return
        raise RuntimeError(
            f"{self.table} does not hold the {row_count} rows of load {load} after {_MAX_ATTEMPTS} attempts"
        )

    def read(self) -> DataFrame:
        return self._stored().select(*self.schema.names)

    def has_loads(self) -> bool:
        return not self._stored().filter(F.col(LOAD_COLUMN).isNotNull()).isEmpty()

    def _stored(self) -> DataFrame:
        return self._spark.read.jdbc(self._url, self.table, properties=self._properties)

    def _append(self, df: DataFrame, load: int | None) -> None:
        tagged_df = df.withColumn(LOAD_COLUMN, F.lit(load).cast("bigint"))
        tagged_df.write.jdbc(
            self._url, self.table, mode="append", properties=self._properties
        )

    def _delete(self, name: str, values: Iterable[object]) -> None:
        jvm = self._spark._jvm
        quoted_column = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._url
        ).quoteIdentifier(name)
        properties = jvm.java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with (
            closing(
                jvm.java.sql.DriverManager.getConnection(self._url, properties)
            ) as connection,
            closing(
                connection.prepareStatement(
                    f"DELETE FROM {self.table} WHERE {quoted_column} = ?"
                )
            ) as statement,
        ):
            for value in values:
                statement.setObject(1, value)
                statement.addBatch()
            statement.executeBatch()
