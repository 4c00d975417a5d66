"""Anomaly detection and prediction for transaction amounts, based on customer history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.keyed import KeyedTable
from tidemill.operators.logs import RECORD_ID, RECORD_ID_SCHEMA

ALERTS_SCHEMA = f"{RECORD_ID_SCHEMA}, custid bigint, transactamt double, usual double, spread double, score double"
PREDICTIONS_SCHEMA = (
    f"{RECORD_ID_SCHEMA}, history_mean double, transactamt double, predicted double"
)

# Relative tolerance below which differences between means are treated as floating-point error.
_EPSILON = 1e-13


def _finite_amounts(history: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so this filter drops NaN as well as infinite and null amounts.
    finite = history.dropna(subset="custno").filter(F.abs("amount") < float("inf"))
    return finite.select(F.col("custno").alias("custid"), "amount")


def compute_customer_baselines(history: DataFrame, min_samples: int = 5) -> KeyedTable:
    """Compute the mean (``usual``) and standard deviation (``spread``) of each customer's finite amounts.

    Customers with fewer than ``min_samples`` amounts or with zero variance are excluded.
    """
    customer_stats = (
        _finite_amounts(history)
        .groupBy("custid")
        .agg(
            F.avg("amount").alias("usual"),
            F.stddev_samp("amount").alias("spread"),
            ((F.count("*") >= min_samples) & (F.min("amount") < F.max("amount"))).alias(
                "is_usable"
            ),
        )
    )
    return KeyedTable(customer_stats.filter("is_usable").drop("is_usable"), "custid")


def detect_anomalies(
    transactions: DataFrame, baselines: KeyedTable, threshold: float = 3.0
) -> DataFrame:
    """Return transactions more than ``threshold`` standard deviations from the customer's mean amount."""
    joined = baselines.join(transactions.select(*RECORD_ID, "custid", "transactamt"))
    z_score = F.try_divide(F.col("transactamt") - F.col("usual"), F.col("spread"))
    scored = joined.select(
        *RECORD_ID, "custid", "transactamt", "usual", "spread", z_score.alias("score")
    )
    return scored.filter(F.abs("score") > threshold)


def compute_customer_means(history: DataFrame) -> KeyedTable:
    """Compute the mean of each customer's finite amounts as ``history_mean``."""
    means = (
        _finite_amounts(history)
        .groupBy("custid")
        .agg(F.avg("amount").alias("history_mean"))
    )
    return KeyedTable(means, "custid")


@dataclass(frozen=True)
class AmountModel:
    """Least-squares regression of transaction amount on the customer's mean. ``intercept`` is None if untrained."""

    intercept: float | None
    slope: float

    @classmethod
    def fit(cls, transactions: DataFrame, means: KeyedTable) -> AmountModel:
        samples = means.join(transactions.select("custid", "transactamt").dropna())
        x, y = F.col("history_mean"), F.col("transactamt")
        has_variance = F.max(x) - F.min(x) > _EPSILON * F.max(F.abs(x))
        slope = F.when(has_variance, F.regr_slope(y, x)).otherwise(0.0)
        return cls(*samples.agg(F.avg(y) - slope * F.avg(x), slope).first())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AmountModel:
        return cls(
            *spark.read.schema("intercept double, slope double").parquet(path).first()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to ``path``, which must not already exist."""
        coefficients = (
            F.lit(value).cast("double").alias(name)
            for name, value in vars(self).items()
        )
        spark.range(0, 1, 1, 1).select(*coefficients).write.parquet(path)

    def predict(self, transactions: DataFrame, means: KeyedTable) -> DataFrame:
        """Return the ``predicted`` amount for each transaction whose customer has a historical mean."""
        matched = means.join(transactions.select(*RECORD_ID, "custid", "transactamt"))
        return matched.select(
            *RECORD_ID, "history_mean", "transactamt", self._line().alias("predicted")
        )

    def _line(self) -> Column:
        return F.lit(self.intercept).cast("double") + self.slope * F.col("history_mean")
