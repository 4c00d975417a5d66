"""Quarantine for transaction-history pairs rejected by a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.enrichment import DOCUMENTS_SCHEMA, PAIR_COLUMNS, is_visible
from tidemill.operators.joins import LookupTable
from tidemill.sinks.base import Sink
from tidemill.sinks.folder_table import FolderTable

_JOIN_KEYS = ["load", "custid", "reason"]


class RejectedPairs(Sink):
    """Stores the output of ``enrichment.find_rejected_pair_sides`` and joins the two sides on read."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{DOCUMENTS_SCHEMA}, visible_from bigint, reason string, pairs bigint, load bigint"
        self._sides = FolderTable(spark, path, schema)

    def write(self, rows: DataFrame, load: int) -> None:
        self._sides.write(rows.withColumn("load", F.lit(load)), load)

    def has_loads(self) -> bool:
        return self._sides.has_loads()

    def transactions(self) -> DataFrame:
        """Return each rejected transaction with its ``reason`` and its number of rejected ``pairs``."""
        return (
            self._sides.read()
            .dropna(subset="pairs")
            .drop("txnno", "amount", "visible_from")
        )

    def read(self) -> DataFrame:
        """Return every rejected pair with its ``reason``."""
        history_df = (
            self._sides.read()
            .filter(F.col("pairs").isNull())
            .select(*_JOIN_KEYS, "txnno", "amount", "visible_from")
        )
        pairs_df = (
            LookupTable(history_df, *_JOIN_KEYS)
            .join(self.transactions())
            .filter(is_visible())
        )
        return pairs_df.select(*PAIR_COLUMNS, "log_position", "reason")
