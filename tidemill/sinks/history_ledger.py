"""A history table that appends each day's transactions exactly once, with new transaction numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import utc_date
from tidemill.operators.logs import LOG_POSITION_SCHEMA, log_position
from tidemill.operators.scans import OrderedRows
from tidemill.operators.transactions import decode_transactions
from tidemill.sinks.folder_table import FolderTable
from tidemill.sources.tables import HISTORY


class HistoryLedger:
    """Stores history rows with their source ``log_position``, which is null for the initial rows.

    Each daily close is one atomic load and skips log positions that are already stored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = FolderTable(spark, path, f"{HISTORY}, {LOG_POSITION_SCHEMA}")

    def start(self, history_df: DataFrame) -> None:
        """Seed the table with ``history_df``, unless it is already initialized."""
        if not self._table.has_loads():
            self._table.write(
                self.read().unionByName(history_df, allowMissingColumns=True)
            )

    def close_day(self, messages_df: DataFrame) -> None:
        """Append new transactions that have a customer ID, numbered in log order after the maximum ``txnno``."""
        (min_arrival_seconds,) = messages_df.agg(
            F.unix_seconds(F.min("arrived_at"))
        ).first()
        existing_df = self.read().filter(
            F.col("log_position.second") >= min_arrival_seconds
        )
        transactions_df = decode_transactions(
            messages_df, ["custid", "transactamt"]
        ).dropna(subset="custid")
        incoming_df = transactions_df.select(
            F.col("custid").alias("custno"),
            F.col("transactamt").alias("amount"),
            utc_date(F.col("arrived_at")).alias("txndate"),
            F.lit(None).cast("string").alias("category"),
            log_position(),
        )
        new_df = incoming_df.join(existing_df, "log_position", "left_anti").withColumn(
            "ledger", F.lit(0)
        )
        ordered = OrderedRows.in_ranges(new_df, ["ledger"], ["log_position"])
        if not ordered.rows.isEmpty():
            (max_txnno,) = self.read().agg(F.max("txnno")).first()
            numbered_df = ordered.scan(running={"place": F.lit(1)}).rows
            self._table.write(
                numbered_df.withColumn("txnno", F.col("place") + (max_txnno or 0)),
                self._table.next_load(),
            )

    def read(self) -> DataFrame:
        """Read the full table in the schema that ``HistorySnapshot`` expects."""
        return self._table.read()
