"""A table of enriched transactions with primary key and text length constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import enrichment
from tidemill.operators.enrichment import DOCUMENTS_SCHEMA, PAIR_COLUMNS
from tidemill.operators.history import HistorySnapshot
from tidemill.session import run_concurrently
from tidemill.sinks.base import Sink
from tidemill.sinks.folder_table import FolderTable
from tidemill.sinks.rejected_pairs import RejectedPairs
from tidemill.storage import cached

MAX_TEXT_LENGTH = 100


class JoinedTable(Sink):
    """Joins each load of transactions to history and upserts the result into ``rows`` by ``txnno``.

    Pairs with a null key or overlong text go to ``quarantine`` with a rejection reason. They are rejected
    before the merge, so they never overwrite a valid pair.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: HistorySnapshot,
        max_length: int = MAX_TEXT_LENGTH,
    ):
        self._history = history
        self._max_length = max_length
        self.rows = FolderTable(
            spark,
            f"{folder}/rows",
            f"{DOCUMENTS_SCHEMA}, first_load bigint, last_load bigint",
            _merge,
        )
        self.quarantine = RejectedPairs(spark, f"{folder}/quarantine")

    def write(self, rows: DataFrame, load: int) -> None:
        with cached(rows) as transactions_df:
            history = self._history.matching(transactions_df)
            rejected_df = enrichment.find_rejected_pair_sides(
                transactions_df, history, max_length=self._max_length
            )
            valid_df = transactions_df.filter(
                enrichment.overlong_reason(self._max_length).isNull()
            )
            documents_df = enrichment.build_index_documents(valid_df, history)
            tagged_df = documents_df.withColumns(
                {"first_load": F.lit(load), "last_load": F.lit(load)}
            )
            write_quarantine = partial(self.quarantine.write, rejected_df, load)
            run_concurrently(
                rows.sparkSession,
                partial(self.rows.write, tagged_df, load),
                write_quarantine,
            )

    def has_loads(self) -> bool:
        return self.rows.has_loads()

    def outcomes(self, load: int) -> DataFrame:
        """Return each row labeled as ``kept``, ``inserted`` or ``updated`` by the loads from ``load`` onward."""
        outcome = F.when(F.col("last_load") < load, "kept").when(
            F.col("first_load") >= load, "inserted"
        )
        return self.rows.read().select(
            *PAIR_COLUMNS, outcome.otherwise("updated").alias("outcome")
        )


def _merge(rows: DataFrame) -> DataFrame:
    document = F.struct(*PAIR_COLUMNS[1:], "log_position")
    merged_df = rows.groupBy("txnno").agg(
        F.max_by(document, F.struct(*enrichment.DOCUMENT_ORDER)).alias("document"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
    return merged_df.select("txnno", "document.*", "first_load", "last_load")
