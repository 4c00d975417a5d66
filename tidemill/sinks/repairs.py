"""City totals and an index that can be backfilled with repaired messages, each applied exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.documents import ANY_DOCUMENT_SCHEMA, json_documents
from tidemill.operators import enrichment
from tidemill.operators.history import HistorySnapshot
from tidemill.operators.logs import MESSAGE_ID
from tidemill.operators.merging import earliest_by_key, net_count, sum_by_key
from tidemill.operators.transactions import decode_transactions
from tidemill.session import run_concurrently
from tidemill.sinks.folder_table import FolderTable
from tidemill.sources.tables import MESSAGES_SCHEMA
from tidemill.storage import cached, cut_lineage


class RepairableOutputs:
    """Maintains ``totals`` and an ``index`` of valid messages, and routes malformed ones to ``quarantine``.

    The quarantine is written last and determines the next load number. An interrupted load or replay can
    therefore be rerun safely: it overwrites its own partial output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: HistorySnapshot,
        batch_seconds: int = 1,
    ):
        self._history = history
        self._batch_seconds = batch_seconds
        sum_by_city = partial(sum_by_key, keys=["batch_start", "city"])
        self.totals = FolderTable(
            spark,
            f"{folder}/totals",
            f"{enrichment.CITY_TOTALS_SCHEMA}, repaired_pairs long",
            sum_by_city,
        )
        self.index = FolderTable(
            spark,
            f"{folder}/index",
            enrichment.DOCUMENTS_SCHEMA,
            enrichment.merge_documents,
        )
        self.quarantine = FolderTable(
            spark, f"{folder}/quarantine", f"{MESSAGES_SCHEMA}, held bigint", net_count
        )

    def load(self, messages_df: DataFrame) -> None:
        """Ingest a range of log messages that has not been loaded yet."""
        malformed_df = messages_df.filter(
            json_documents(F.col("msg_value"), ANY_DOCUMENT_SCHEMA).isNull()
        )
        self._write(
            messages_df, malformed_df.withColumn("held", F.lit(1)), repaired=False
        )

    def replay(self, repairs_df: DataFrame) -> None:
        """Reprocess and release each quarantined message using its earliest well-formed ``repaired_value``, if any.

        The message keeps its arrival time and log position, so it counts toward its original batch and never
        overwrites a newer pair.
        """
        valid_df = repairs_df.filter(
            json_documents(F.col("repaired_value"), ANY_DOCUMENT_SCHEMA).isNotNull()
        )
        earliest_df = earliest_by_key(
            valid_df, MESSAGE_ID, ["repaired_at", "repaired_value"]
        )
        released_df = cut_lineage(
            self.quarantine.read().join(
                earliest_df.select(*MESSAGE_ID, "repaired_value"), MESSAGE_ID
            )
        )
        if not released_df.isEmpty():
            repaired_df = released_df.withColumn("msg_value", F.col("repaired_value"))
            self._write(
                repaired_df,
                released_df.withColumn("held", -F.col("held")),
                repaired=True,
            )

    def _write(
        self,
        messages_df: DataFrame,
        quarantine_changes_df: DataFrame,
        *,
        repaired: bool,
    ) -> None:
        load = self.quarantine.next_load()
        with cached(decode_transactions(messages_df)) as transactions_df:
            history = self._history.matching(transactions_df)
            totals_df = enrichment.compare_city_totals(
                transactions_df, history.weights, self._batch_seconds
            ).withColumns(
                {
                    "transactsum": F.col("joined_sum"),
                    "repaired_pairs": F.col("joined_rows") if repaired else F.lit(0),
                }
            )
            write_index = partial(
                self.index.write,
                enrichment.build_index_documents(transactions_df, history),
                load,
            )
            run_concurrently(
                messages_df.sparkSession,
                partial(self.totals.write, totals_df, load),
                write_index,
            )
        self.quarantine.write(quarantine_changes_df, load)
