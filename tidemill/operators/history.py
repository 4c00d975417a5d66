"""Transaction history snapshots, either static or incrementally refreshed from a growing table.

Alongside the detail rows, a snapshot stores each customer's row count (``weight``) and count of rows with a
null ``txnno`` (``keyless``). One lookup per trigger can therefore serve the totals, index and rejects.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import HOUR, add_seconds, batch_start, floor_time
from tidemill.operators.joins import LookupTable
from tidemill.operators.keyed import KeyedTable, LookupKeys
from tidemill.operators.merging import sum_by_key
from tidemill.operators.scans import OrderedRows
from tidemill.session import rows_per_bucket
from tidemill.storage import WorkFolder, cut_lineage

HISTORY_COUNTS_SCHEMA = "batch_start timestamp, snapshot_rows bigint, table_rows bigint"

# Sentinel ``visible_from`` for rows without a load time: an epoch second earlier than any timestamp.
_ALWAYS_VISIBLE = -(2**62)


class HistoryLookup(NamedTuple):
    """The subset of history needed by a set of transactions. Joining to it is equivalent to joining to the full history.

    ``by_customer`` has ``txnno``, ``amount`` and ``visible_from``, the epoch second from which transactions
    can match the row. ``weights`` is keyed by ``custid`` and, for a growing history, also by ``batch_start``.
    """

    by_customer: LookupTable
    weights: LookupTable


class _LoadStats(NamedTuple):
    """Row counts per ``visible_from`` (``sizes``), the total row count, and the latest load time in microseconds."""

    sizes: DataFrame
    row_count: int
    last: int | None


class HistorySnapshot:
    """A point-in-time snapshot of the history. Later changes to the table are not visible."""

    def __init__(self, history: DataFrame):
        self._table = KeyedTable(
            _union_with_weights(_rows(history, F.lit(_ALWAYS_VISIBLE))), "custid"
        )

    @classmethod
    def of_table(cls, spark: SparkSession, table_name: str) -> HistorySnapshot:
        return cls(spark.table(table_name))

    def matching(self, transactions: DataFrame) -> HistoryLookup:
        return _split_details_and_weights(self._table.matching(transactions))

    def keyless_part(self, lookup: HistoryLookup) -> HistoryLookup:
        """Return the history needed for joined pairs with a null ``txnno``, given a result of ``matching``.

        If the trigger matched most of the snapshot, reuse a subset computed once instead of filtering again.
        """
        return (
            self._keyless
            if 2 * lookup.by_customer.count >= self._table.whole.count
            else _filter_keyless_history(lookup)
        )

    def close(self) -> None:
        self._table.close()

    @cached_property
    def _keyless(self) -> HistoryLookup:
        keyless_df = self._table.whole.rows.filter(
            "keyless > 0 OR (weight IS NULL AND txnno IS NULL)"
        )
        return _split_details_and_weights(LookupTable(keyless_df, "custid"))


class GrowingHistory:
    """A snapshot of a catalog table that is updated incrementally by ``refresh``.

    If the table has a ``loaded_at`` column, a batch sees the rows loaded as of its start, so a backlog or replay
    gives the same result as the live batch. A refresh then appends only the new rows to the snapshot, a Parquet
    table partitioned by a hash of ``custid``. Without that column, every batch sees the whole table.
    The snapshot is rebuilt when the table has changed other than by newer loads, or when its
    partitions have grown to twice their target size.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        batch_seconds: int,
        *,
        weights_only: bool = False,
    ):
        self._spark = spark
        self._name = table
        self._batch_seconds = batch_seconds
        self._stored = _compute_weights if weights_only else _union_with_weights
        self._folder: WorkFolder | None = None
        self._snapshot: DataFrame | None = None
        self._loads: _LoadStats | None = None
        self._bucket_count = 0
        self._files: set[str] = set()
        self.row_count = 0
        self.refresh()

    def refresh(self) -> None:
        """Sync the snapshot with the source table, skipping the read if its input files are unchanged."""
        source_df = self._open()
        input_files = set(source_df.inputFiles())
        if input_files and input_files == self._files:
            return
        may_be_append_only = self._snapshot is not None and self._files <= input_files
        if not (may_be_append_only and self._take_later_loads(source_df)):
            self._take_anew(source_df)
        self._files, self.row_count = input_files, self._loads.row_count

    def matching(self, transactions: DataFrame) -> HistoryLookup:
        keys = LookupKeys(transactions, "custid")
        lookup = keys.lookup(self._rows_for(transactions, keys))
        batches = transactions.dropna(subset="custid").select(
            "custid", batch_start(self._batch_seconds)
        )
        loads = lookup.rows.dropna(subset=["custid", "weight"]).select(
            "custid", "visible_from", "weight", "keyless"
        )
        weights = _cumulative_load_totals(batches, loads, ["custid"]).filter(
            "weight > 0"
        )
        return HistoryLookup(
            _select_detail_rows(lookup), keys.lookup(weights, "batch_start")
        )

    def keyless_part(self, lookup: HistoryLookup) -> HistoryLookup:
        """Return the history needed for joined pairs with a null ``txnno``, given a result of ``matching``."""
        return _filter_keyless_history(lookup)

    def table_sizes(self, messages: DataFrame) -> DataFrame:
        """Return ``batch_start, table_rows``: the number of history rows visible to each non-empty batch."""
        sizes = _cumulative_load_totals(
            messages.select(batch_start(self._batch_seconds)),
            self._loads.sizes.drop("loaded_at"),
            [],
        )
        return sizes.withColumnRenamed("weight", "table_rows")

    def close(self) -> None:
        if self._folder:
            self._folder.close()
        self._folder = self._snapshot = None

    def _open(self) -> DataFrame:
        # A path-based table has no catalog entry to refresh, and its files are listed again anyway.
        if self._spark.catalog.tableExists(self._name):
            self._spark.catalog.refreshTable(self._name)
        table = self._spark.table(self._name)
        return (
            table
            if "loaded_at" in table.columns
            else table.withColumn("loaded_at", F.lit(None).cast("timestamp"))
        )

    def _take_later_loads(self, table: DataFrame) -> bool:
        """Append the rows loaded since the last refresh. Return False if a full rebuild is needed instead."""
        loaded_at = F.col("loaded_at")
        watermark = self._loads.last
        new_rows = table.filter(
            loaded_at.isNotNull()
            if watermark is None
            else loaded_at > F.timestamp_micros(F.lit(watermark))
        )
        load_stats = _count_loads(new_rows, self._batch_seconds, earlier=self._loads)
        if (
            load_stats.row_count != table.count()
            or self._buckets_for(load_stats) > 2 * self._bucket_count
        ):
            return False
        if load_stats.row_count > self.row_count:
            self._append(new_rows, load_stats)
        return True

    def _take_anew(self, table: DataFrame) -> None:
        load_stats = _count_loads(table, self._batch_seconds)
        self.close()
        self._folder, self._bucket_count = WorkFolder(
            self._spark, "history"
        ), self._buckets_for(load_stats)
        self._append(table, load_stats)

    def _buckets_for(self, load_stats: _LoadStats) -> int:
        return load_stats.row_count // rows_per_bucket(self._spark) + 1

    def _append(self, history: DataFrame, load_stats: _LoadStats) -> None:
        # Invalidate the snapshot first so that a partial write forces a rebuild on the next refresh.
        self._snapshot = None
        rows = self._with_bucket(
            self._stored(_rows(history, _visible_from(self._batch_seconds)))
        )
        # Rebalancing splits a hot customer's bucket across as many tasks and files as needed.
        writer = (
            rows.hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", "custid")
            .write.partitionBy("bucket")
        )
        writer.mode("append").option("parquet.page.row.count.limit", 1024).parquet(
            self._folder.path
        )
        self._snapshot, self._loads = (
            self._spark.read.schema(rows.schema).parquet(self._folder.path),
            load_stats,
        )

    def _rows_for(self, transactions: DataFrame, keys: LookupKeys) -> DataFrame:
        prefiltered = keys.keep(self._snapshot)
        if not keys.listed:
            # A backlog leaves no partitions to prune, and downstream joins drop Bloom filter false positives.
            return prefiltered.drop("bucket")
        # Dynamic partition pruning requires a comparison predicate on the other side, so use one to drop nulls.
        customer_counts = (
            transactions.groupBy("custid")
            .agg(F.count("custid").alias("facts"))
            .filter("facts > 0")
        )
        customers = self._with_bucket(customer_counts.select("custid"))
        return prefiltered.join(
            F.broadcast(customers), ["bucket", "custid"], "left_semi"
        ).drop("bucket")

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        custid = F.col("custid").cast("bigint")
        return rows.withColumns(
            {"custid": custid, "bucket": F.pmod(F.xxhash64(custid), self._bucket_count)}
        )


def customer_weights(history: DataFrame) -> KeyedTable:
    """Return only each customer's ``weight``, for jobs that do not need the detail rows."""
    weights = _compute_weights(
        _rows(history.dropna(subset="custno"), F.lit(_ALWAYS_VISIBLE))
    )
    return KeyedTable(weights.select("custid", "weight"), "custid")


def snapshot_drift(
    messages: DataFrame, snapshot: DataFrame, appends: DataFrame, batch_seconds: int
) -> DataFrame:
    """Compare the snapshot's row count with the table's row count as of each non-empty batch."""
    loads = appends.select(
        _visible_from(batch_seconds).alias("visible_from"), F.lit(1).alias("appended")
    )
    append_totals = _cumulative_load_totals(
        messages.select(batch_start(batch_seconds)), loads, []
    )
    return append_totals.withColumn(
        "snapshot_rows", snapshot.agg(F.count("*")).scalar()
    ).select(
        "batch_start",
        "snapshot_rows",
        (F.col("snapshot_rows") + F.col("appended")).alias("table_rows"),
        (F.col("appended") > 0).alias("is_stale"),
    )


def merge_history_counts(counts: DataFrame) -> DataFrame:
    """Merge to one row per batch, setting ``snapshot_rows`` to the previous batch's ``table_rows`` if there is one."""
    batches = counts.groupBy("batch_start").agg(
        F.min("snapshot_rows").alias("snapshot_rows"),
        F.max("table_rows").alias("table_rows"),
    )
    timeline = OrderedRows.in_blocks(
        batches, [], ["batch_start"], floor_time("batch_start", HOUR)
    )
    with_previous = timeline.scan(previous={"held": F.col("table_rows")}).rows
    return with_previous.withColumn(
        "snapshot_rows", F.coalesce("held", "snapshot_rows")
    )


def _count_loads(
    history: DataFrame, batch_seconds: int, earlier: _LoadStats | None = None
) -> _LoadStats:
    """Compute load statistics in one pass over the load times of ``history``, merged with any ``earlier`` ones."""
    rows = history.select(
        _visible_from(batch_seconds).alias("visible_from"),
        F.lit(1).alias("weight"),
        "loaded_at",
    )
    grouped = (rows.unionByName(earlier.sizes) if earlier else rows).groupBy(
        "visible_from"
    )
    sizes = cut_lineage(
        grouped.agg(
            F.sum("weight").alias("weight"), F.max("loaded_at").alias("loaded_at")
        )
    )
    return _LoadStats(
        sizes,
        *sizes.agg(
            F.zeroifnull(F.sum("weight")), F.unix_micros(F.max("loaded_at"))
        ).first(),
    )


def _cumulative_load_totals(
    batches: DataFrame, loads: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute running totals of the value columns of ``loads`` per key, as of each ``batch_start``.

    The totals are computed in hourly blocks, over at most one row per batch. Those rows are read twice, within
    and across blocks, so they are materialized first.
    """
    sum_cols = [name for name in loads.columns if name not in (*keys, "visible_from")]
    batch_times = batches.withColumn("visible_from", F.unix_seconds("batch_start"))
    deltas = (
        batch_times.unionByName(loads, allowMissingColumns=True)
        .groupBy(*keys, "visible_from")
        .agg(
            F.max("batch_start").alias("batch_start"),
            *(F.zeroifnull(F.sum(name)).alias(f"new_{name}") for name in sum_cols),
        )
    )
    timeline = OrderedRows.in_blocks(
        cut_lineage(deltas), keys, ["visible_from"], F.expr(f"visible_from div {HOUR}")
    )
    running_totals = timeline.scan(
        running={name: F.col(f"new_{name}") for name in sum_cols}
    ).rows
    return running_totals.dropna(subset="batch_start").select(
        *keys, "batch_start", *sum_cols
    )


def _visible_from(batch_seconds: int) -> Column:
    """Return the start of the first batch in which a history row is visible, in epoch seconds."""
    start = floor_time("loaded_at", batch_seconds)
    first_batch = F.when(start == F.col("loaded_at"), start).otherwise(
        add_seconds(start, batch_seconds)
    )
    return F.coalesce(F.unix_seconds(first_batch), F.lit(_ALWAYS_VISIBLE))


def _rows(history: DataFrame, visible_from: Column) -> DataFrame:
    return history.select(
        F.col("custno").alias("custid"),
        visible_from.alias("visible_from"),
        "txnno",
        "amount",
    )


def _compute_weights(rows: DataFrame) -> DataFrame:
    """Count rows per customer and load. The schema includes the detail columns so both row types can share a table."""
    count_exprs = (
        F.count("*").alias("weight"),
        F.count_if(F.col("txnno").isNull()).alias("keyless"),
    )
    return rows.limit(0).unionByName(
        rows.groupBy("custid", "visible_from").agg(*count_exprs),
        allowMissingColumns=True,
    )


def _union_with_weights(rows: DataFrame) -> DataFrame:
    return _compute_weights(rows).unionByName(
        rows.dropna(subset="custid"), allowMissingColumns=True
    )


def _select_detail_rows(lookup: LookupTable) -> LookupTable:
    return lookup.part("weight IS NULL", "txnno", "amount", "visible_from")


def _split_details_and_weights(lookup: LookupTable) -> HistoryLookup:
    return HistoryLookup(
        _select_detail_rows(lookup),
        lookup.part("weight IS NOT NULL", "weight", "keyless"),
    )


def _filter_keyless_history(history: HistoryLookup) -> HistoryLookup:
    """Return the rows with a null ``txnno`` and the weights of the customers that have such rows."""
    keyless_details = history.by_customer.part(
        "txnno IS NULL", "txnno", "amount", "visible_from"
    )
    return HistoryLookup(
        keyless_details, history.weights.part("keyless > 0", "weight", "keyless")
    )
