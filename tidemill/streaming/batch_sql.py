"""Run user-supplied SQL on each batch of a stream."""

from __future__ import annotations

from functools import reduce
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.functions.times import floor_time
from tidemill.operators.joins import LookupTable
from tidemill.storage import cut_lineage, scratch_folder
from tidemill.streaming.job import StreamJob

# Maximum number of batches per Spark job when a statement must be planned separately for each batch.
_BATCHES_AT_ONCE = 32


class BatchSql(StreamJob):
    """Runs ``statement`` for each batch, exposing only that batch's rows as ``view``.

    The statement is wrapped in a lateral subquery over the list of batches. Spark's optimizer decorrelates
    it into one query that carries the batch key through every aggregation, join and limit, so any backlog
    is processed in a single pass. Statements that Spark cannot decorrelate, such as those with grouping
    sets or subquery expressions, are planned per batch against that batch's partition directory.

    ``schema`` is the stream's schema and must include ``arrived_at``. Arbitrary SQL results cannot be
    merged, so input rows are retained and a batch is fully recomputed when a later trigger adds rows to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        statement: str,
        view: str,
        batch_seconds: int,
    ):
        super().__init__(spark, folder, batch_seconds)
        self.statement = statement
        self.view = view
        self.batch_seconds = batch_seconds
        self.batches = self.table("batches", "_batch bigint, _trigger bigint")
        self.rows = self.table("rows", f"_batch bigint, {schema.toDDL()}")
        result_schema = self._run_on(self.rows.read(before=0)).schema
        self.results = self.table(
            "results", f"_batch bigint, _trigger bigint, {result_schema.toDDL()}"
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        batch_key = F.unix_seconds(floor_time("arrived_at", self.batch_seconds))
        self.rows.write(df.withColumn("_batch", batch_key), trigger_id)
        new_df = self.rows.read(since=trigger_id)
        self.batches.write(
            new_df.select("_batch")
            .distinct()
            .withColumn("_trigger", F.lit(trigger_id)),
            trigger_id,
        )
        affected_batches = self.batches.read(since=trigger_id).select("_batch")
        # Skip loads that predate the affected batches. A live run reads only the current and previous loads.
        min_trigger_id, min_batch, max_batch = (
            self.batches.read()
            .join(affected_batches, "_batch")
            .agg(F.min("_trigger"), F.min("_batch"), F.max("_batch"))
            .first()
        )
        stored_df = self.rows.read(since=min_trigger_id).filter(
            F.col("_batch").between(min_batch, max_batch)
        )
        if min_batch == max_batch:
            result_df = self._run_on(stored_df).withColumn("_batch", F.lit(min_batch))
        elif (result_df := self._run_on_all(stored_df, affected_batches)) is None:
            result_df = self._run_on_each(
                LookupTable(affected_batches, "_batch").join(stored_df, "left_semi"),
                affected_batches,
            )
        self.results.write(
            result_df.withColumn("_trigger", F.lit(trigger_id)), trigger_id
        )

    def report(self) -> DataFrame:
        """Return the latest result for each batch, with ``batch_start`` as the first column."""
        latest_triggers = (
            self.batches.read()
            .groupBy("_batch")
            .agg(F.max("_trigger").alias("_trigger"))
        )
        latest_results = LookupTable(latest_triggers, "_batch", "_trigger").join(
            self.results.read(), "left_semi"
        )
        return latest_results.select(
            F.timestamp_seconds("_batch").alias("batch_start"), "*"
        ).drop("_batch", "_trigger")

    def _run_on_all(self, df: DataFrame, batches: DataFrame) -> DataFrame | None:
        """Build a single query for all batches, or return ``None`` if the optimizer cannot decorrelate it."""
        subquery = self._scoped(
            "{rows} AS _stored WHERE _stored._batch = _batches._own"
        )
        query = f"SELECT _batches._own AS _batch, _answer.* FROM {{batches}} AS _batches, LATERAL ({subquery}) AS _answer"
        try:
            result_df = self.spark.sql(query, rows=df, batches=batches.toDF("_own"))
            plan = result_df._jdf.queryExecution().optimizedPlan().toString()
        except (PySparkException, Py4JJavaError):
            return None
        return None if "outer(_own#" in plan else result_df

    def _run_on_each(self, df: DataFrame, batches: DataFrame) -> DataFrame:
        with scratch_folder(self.spark) as folder:
            df.write.partitionBy("_batch").parquet(f"{folder}/rows")
            reader = self.spark.read.schema(df.schema)
            batch_results = (
                self._run_on(
                    reader.parquet(f"{folder}/rows/_batch={batch_key}")
                ).withColumn("_batch", F.lit(batch_key))
                for (batch_key,) in batches.toLocalIterator()
            )
            chunk_results = []
            while chunk := list(islice(batch_results, _BATCHES_AT_ONCE)):
                chunk_results.append(cut_lineage(reduce(DataFrame.union, chunk)))
            return reduce(DataFrame.union, chunk_results)

    def _run_on(self, df: DataFrame) -> DataFrame:
        return self.spark.sql(self._scoped("{rows}"), rows=df)

    def _scoped(self, source: str) -> str:
        """Wrap the statement with a CTE over ``source``, which scopes the view to the query, not the session."""
        statement = (
            self.statement.strip()
            .removesuffix(";")
            .replace("{", "{{")
            .replace("}", "}}")
        )
        return f"WITH {self.view} AS (SELECT * EXCEPT (_batch) FROM {source})\nSELECT * FROM (\n{statement}\n)"
