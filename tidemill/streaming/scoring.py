"""Streaming jobs that score transactions with models trained on historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.keyed import KeyedTable
from tidemill.operators.scoring import (
    ALERTS_SCHEMA,
    PREDICTIONS_SCHEMA,
    AmountModel,
    detect_anomalies,
    compute_customer_baselines,
)
from tidemill.operators.transactions import decode_transactions
from tidemill.streaming.job import StreamJob

AMOUNT_FIELDS = ("custid", "transactamt")


class AnomalyAlerts(StreamJob):
    """Appends transactions whose amount is an outlier against the customer's baseline to ``alerts``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        trigger_seconds: int = 1,
        threshold: float = 3.0,
    ):
        super().__init__(spark, folder, trigger_seconds)
        self.baselines = compute_customer_baselines(history)
        self.threshold = threshold
        self.alerts = self.table("alerts", ALERTS_SCHEMA)

    def process(self, df: DataFrame, trigger_id: int) -> None:
        transactions = decode_transactions(df, AMOUNT_FIELDS)
        self.alerts.write(
            detect_anomalies(transactions, self.baselines, self.threshold), trigger_id
        )


class AmountPredictions(StreamJob):
    """Loads a saved ``AmountModel`` and appends its prediction for each transaction to ``predictions``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        means: KeyedTable,
        trigger_seconds: int = 1,
    ):
        super().__init__(spark, folder, trigger_seconds)
        self.model = AmountModel.load(spark, model_path)
        self.means = means
        self.predictions = self.table("predictions", PREDICTIONS_SCHEMA)

    def process(self, df: DataFrame, trigger_id: int) -> None:
        transactions = decode_transactions(df, AMOUNT_FIELDS)
        self.predictions.write(self.model.predict(transactions, self.means), trigger_id)
