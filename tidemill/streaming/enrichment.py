"""Streaming jobs that enrich transactions by joining them to stored history."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import enrichment
from tidemill.operators.enrichment import CITY_TOTALS_SCHEMA, DOCUMENTS_SCHEMA
from tidemill.operators.history import (
    HISTORY_COUNTS_SCHEMA,
    GrowingHistory,
    HistoryLookup,
    HistorySnapshot,
    merge_history_counts,
)
from tidemill.operators.keyed import KeyedTable
from tidemill.operators.logs import offset_ranges
from tidemill.operators.merging import sum_by_key
from tidemill.operators.transactions import CORE_FIELDS, decode_transactions
from tidemill.session import MAX_IN_LIST_KEYS, rows_per_task, run_concurrently
from tidemill.sinks.base import Sink
from tidemill.sinks.console import ConsoleSink
from tidemill.sinks.folder_table import FolderTable
from tidemill.sinks.mirrors import build_merging_sink
from tidemill.sinks.rejected_pairs import RejectedPairs
from tidemill.storage import cached
from tidemill.streaming.job import StreamJob

SPEND_FIELDS = ("custid", "city", "transactamt")

_log = logging.getLogger(__name__)


def totals_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the city totals table. A batch that spans triggers is merged on read into one row per city."""
    return FolderTable(
        spark,
        path,
        CITY_TOTALS_SCHEMA,
        partial(sum_by_key, keys=["batch_start", "city"]),
    )


def transaction_index(spark: SparkSession, path: str) -> FolderTable:
    """Return the table of enriched transactions, keyed by ``txnno``."""
    return FolderTable(spark, path, DOCUMENTS_SCHEMA, enrichment.merge_documents)


def _build_totals_sink(job: StreamJob, target: Sink | None) -> Sink:
    return build_merging_sink(
        totals_table(job.spark, f"{job.folder}/totals"),
        target,
        "batch_start",
        "batch_start",
    )


def _build_index_sink(job: StreamJob, target: Sink | None) -> Sink:
    return build_merging_sink(
        transaction_index(job.spark, f"{job.folder}/index"),
        target,
        "txnno",
        "log_position.second",
    )


class TransactionEnrichment(StreamJob):
    """Appends each trigger's city ``totals``, then upserts its enriched transactions into ``index``.

    Concurrently, offset ranges are written to ``offsets`` and joined pairs without a ``txnno`` to
    ``rejects``. All outputs share a single read of the messages and a single history lookup. A trigger
    with no transactions writes only its offsets.

    Totals are computed after the join, so an amount is counted once per history row of its customer.
    With ``count_once``, it is counted once if the customer has any history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: HistorySnapshot | GrowingHistory,
        batch_seconds: int = 1,
        *,
        totals: Sink | None = None,
        index: Sink | None = None,
        count_once: bool = False,
        preview: bool = False,
    ):
        super().__init__(spark, folder, batch_seconds)
        self.history = history
        self.batch_seconds = batch_seconds
        self.count_once = count_once
        self.preview = preview
        self.offsets = self.offsets_table()
        self.totals = _build_totals_sink(self, totals)
        self.index = _build_index_sink(self, index)
        self.rejects = RejectedPairs(spark, f"{folder}/rejects")

    def process(self, df: DataFrame, trigger_id: int) -> None:
        with cached(decode_transactions(df, keep_empty=True)) as decoded:
            messages = decoded.filter("pos IS NULL OR pos = 0")
            transactions = decoded.filter("pos IS NOT NULL")
            writes = [partial(self._record_batches, messages, trigger_id)]
            # count() materializes the cache so that the concurrent writes don't each recompute it.
            if row_count := transactions.count():
                writes.append(
                    partial(self._enrich, transactions, row_count, trigger_id)
                )
            run_concurrently(self.spark, *writes)

    def _record_batches(self, messages: DataFrame, trigger_id: int) -> None:
        self.offsets.write(offset_ranges(messages, self.batch_seconds), trigger_id)

    def _enrich(self, decoded: DataFrame, row_count: int, trigger_id: int) -> None:
        # Live triggers have few rows, so processing them in a single task is faster than even one shuffle.
        transactions = decoded.coalesce(1) if row_count <= MAX_IN_LIST_KEYS else decoded
        history = self.history.matching(transactions)
        rejected = enrichment.find_rejected_pair_sides(
            transactions, self.history.keyless_part(history), self.batch_seconds
        )
        write_accepted = partial(
            self._write_totals_then_index, transactions, history, trigger_id
        )
        run_concurrently(
            self.spark,
            write_accepted,
            partial(self.rejects.write, rejected, trigger_id),
        )

    def _write_totals_then_index(
        self, transactions: DataFrame, history: HistoryLookup, trigger_id: int
    ) -> None:
        batch_seconds = self.batch_seconds
        if self.preview:
            ConsoleSink("Transactions").write(
                transactions.select(*CORE_FIELDS), trigger_id
            )
            ConsoleSink("With history").write(
                enrichment.pairs(transactions, history, batch_seconds), trigger_id
            )
        totals = enrichment.city_totals(
            transactions, history.weights, batch_seconds, count_once=self.count_once
        )
        self.totals.write(totals, trigger_id)
        self.index.write(
            enrichment.build_index_documents(transactions, history), trigger_id
        )


class RefreshedEnrichment(TransactionEnrichment):
    """Extends ``TransactionEnrichment`` to refresh a ``GrowingHistory`` before every trigger.

    For each batch, ``history_counts`` holds the row count of the snapshot before the refresh and the row
    count of the refreshed table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: GrowingHistory,
        batch_seconds: int = 1,
        **options,
    ):
        super().__init__(spark, folder, history, batch_seconds, **options)
        self.history_counts = self.table(
            "history_counts", HISTORY_COUNTS_SCHEMA, merge_history_counts
        )
        self._rows_at_start = history.row_count

    def process(self, df: DataFrame, trigger_id: int) -> None:
        previous_count = self.history.row_count
        self.history.refresh()
        _log.info(
            "trigger %d: the snapshot had %d rows, and the table has %d",
            trigger_id,
            previous_count,
            self.history.row_count,
        )
        super().process(df, trigger_id)

    def _record_batches(self, messages: DataFrame, trigger_id: int) -> None:
        counts = self.history.table_sizes(messages).withColumn(
            "snapshot_rows", F.lit(self._rows_at_start)
        )
        write_counts = partial(self.history_counts.write, counts, trigger_id)
        run_concurrently(
            self.spark,
            write_counts,
            partial(super()._record_batches, messages, trigger_id),
        )


class TransactionIndexer(StreamJob):
    """Maintains only the ``index`` of enriched transactions by ``txnno``. Pairs without one go to ``rejects``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: HistorySnapshot,
        trigger_seconds: int = 1,
        *,
        index: Sink | None = None,
    ):
        super().__init__(spark, folder, trigger_seconds)
        self.history = history
        self.index = _build_index_sink(self, index)
        self.rejects = RejectedPairs(spark, f"{folder}/rejects")

    def process(self, df: DataFrame, trigger_id: int) -> None:
        with cached(decode_transactions(df)) as transactions:
            if row_count := transactions.count():
                history = self.history.matching(transactions)
                is_backlog = row_count > rows_per_task(self.spark)
                candidates = (
                    enrichment.prefilter_latest_transactions(transactions)
                    if is_backlog
                    else transactions
                )
                documents = enrichment.build_index_documents(candidates, history)
                rejected = enrichment.find_rejected_pair_sides(
                    transactions, self.history.keyless_part(history)
                )
                self.write_all(
                    trigger_id, (self.index, documents), (self.rejects, rejected)
                )


class HistoryJoin(StreamJob):
    """Joins each transaction to all of its customer's history rows and appends the result to ``pairs``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: HistorySnapshot,
        batch_seconds: int = 1,
    ):
        super().__init__(spark, folder, batch_seconds)
        self.history = history
        self.batch_seconds = batch_seconds
        self.pairs = self.table(
            "pairs", f"batch_start timestamp, {enrichment.PAIRS_SCHEMA}"
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        with cached(decode_transactions(df)) as transactions:
            history = self.history.matching(transactions)
            self.pairs.write(
                enrichment.pairs(transactions, history, self.batch_seconds), trigger_id
            )


class CityTotals(StreamJob):
    """Appends only city totals, which require just the history row count per customer."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights: KeyedTable,
        batch_seconds: int = 1,
        *,
        totals: Sink | None = None,
    ):
        super().__init__(spark, folder, batch_seconds)
        self.weights = weights
        self.batch_seconds = batch_seconds
        self.totals = _build_totals_sink(self, totals)

    def process(self, df: DataFrame, trigger_id: int) -> None:
        transactions = decode_transactions(df, SPEND_FIELDS)
        self.totals.write(
            enrichment.city_totals(transactions, self.weights, self.batch_seconds),
            trigger_id,
        )


class RefreshedCityTotals(StreamJob):
    """Appends only city totals, using a ``GrowingHistory`` that should be created with ``weights_only``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: GrowingHistory,
        batch_seconds: int = 1,
        *,
        totals: Sink | None = None,
    ):
        super().__init__(spark, folder, batch_seconds)
        self.history = history
        self.batch_seconds = batch_seconds
        self.totals = _build_totals_sink(self, totals)

    def process(self, df: DataFrame, trigger_id: int) -> None:
        self.history.refresh()
        with cached(decode_transactions(df, SPEND_FIELDS)) as transactions:
            weights = self.history.matching(transactions).weights
            self.totals.write(
                enrichment.city_totals(transactions, weights, self.batch_seconds),
                trigger_id,
            )
