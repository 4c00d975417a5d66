"""Plans that enrich the transaction log with historical transactions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import SECOND
from tidemill.operators import enrichment
from tidemill.operators.customers import compare_spend_to_history
from tidemill.operators.enrichment import PAIR_COLUMNS
from tidemill.operators.history import (
    GrowingHistory,
    HistorySnapshot,
    customer_weights,
    snapshot_drift,
)
from tidemill.operators.keyed import KeyedTable
from tidemill.operators.scoring import AmountModel, compute_customer_means
from tidemill.operators.transactions import CORE_FIELDS, decode_transactions
from tidemill.plans.schedule import JOBS_RESTARTED, JOBS_STOPPED
from tidemill.sinks.base import Sink
from tidemill.sinks.history_ledger import HistoryLedger
from tidemill.sinks.joined_table import MAX_TEXT_LENGTH, JoinedTable
from tidemill.sinks.rejected_pairs import RejectedPairs
from tidemill.sinks.repairs import RepairableOutputs
from tidemill.sources.replay import Replay, arrival_midpoint
from tidemill.sources.tables import read_table, stream_table
from tidemill.storage import cached, new_work_folder
from tidemill.streaming.drills import crash_and_recover
from tidemill.streaming.enrichment import (
    SPEND_FIELDS,
    CityTotals,
    HistoryJoin,
    RefreshedCityTotals,
    RefreshedEnrichment,
    TransactionEnrichment,
    TransactionIndexer,
    totals_table,
    transaction_index,
)
from tidemill.streaming.job import StreamJob
from tidemill.streaming.resume import ResumedFromCommits
from tidemill.streaming.scoring import AMOUNT_FIELDS, AmountPredictions, AnomalyAlerts
from tidemill.streaming.stream_joins import LateHistoryMatch


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_messages")


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "txn_messages")


def _read_transactions(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = SPEND_FIELDS
) -> DataFrame:
    return decode_transactions(_read_messages(spark, data_dir), fields)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_history")


def _load_customer_weights(spark: SparkSession, data_dir: str) -> KeyedTable:
    return customer_weights(_history(spark, data_dir))


@contextmanager
def _temp_catalog_table(rows: DataFrame) -> Iterator[str]:
    """Register ``rows`` as a temporary view, yield its name, and drop it on exit."""
    view_name = f"txn_history_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)


def _snapshot(spark: SparkSession, data_dir: str) -> closing[HistorySnapshot]:
    with _temp_catalog_table(_history(spark, data_dir)) as view_name:
        return closing(HistorySnapshot.of_table(spark, view_name))


def _run_with_history_appends(
    spark: SparkSession,
    data_dir: str,
    make_job: Callable[..., StreamJob],
    *,
    weights_only: bool,
) -> StreamJob:
    """Run a job without restarting it, appending rows to its history table as the messages are replayed."""
    messages = _read_messages(spark, data_dir)
    split_times = [arrival_midpoint(messages)]
    with (
        Replay(messages, split_times) as message_replay,
        Replay(
            read_table(spark, data_dir, "history_appends"),
            split_times,
            time_column="loaded_at",
        ) as history_replay,
        _temp_catalog_table(
            history_replay.delivered().unionByName(
                _history(spark, data_dir), allowMissingColumns=True
            )
        ) as view_name,
        closing(
            GrowingHistory(spark, view_name, SECOND, weights_only=weights_only)
        ) as history,
    ):
        job = make_job(spark, new_work_folder(spark, "growing-history"), history)
        query = job.start(message_replay.stream(), paced=False)
        try:
            while history_replay.deliver() and message_replay.deliver():
                query.processAllAvailable()
        finally:
            query.stop()
    return job


def _documents_by_batch(index: DataFrame) -> DataFrame:
    return index.select(
        F.timestamp_seconds("log_position.second").alias("batch_start"), "city", "txnno"
    )


def txn_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into city totals and an index of enriched transactions, and return the totals."""
    with _snapshot(spark, data_dir) as history:
        job = TransactionEnrichment(
            spark, new_work_folder(spark, "enrichment"), history
        )
        job.drain(_stream_messages(spark, data_dir))
    return job.totals.read()


def txn_index_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and upsert enriched documents into an index keyed by transaction number."""
    with _snapshot(spark, data_dir) as history:
        job = TransactionIndexer(spark, new_work_folder(spark, "txn-index"), history)
        job.drain(_stream_messages(spark, data_dir))
    return job.index.read().select(*PAIR_COLUMNS)


def txn_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and join each transaction to all of its customer's historical transactions."""
    with _snapshot(spark, data_dir) as history:
        job = HistoryJoin(spark, new_work_folder(spark, "history-join"), history)
        job.drain(_stream_messages(spark, data_dir))
    return job.pairs.read()


def txn_resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    group_id: str = "txn_loader",
    restarted: datetime = JOBS_RESTARTED,
) -> DataFrame:
    """Resume the city totals job from committed offsets. Partitions without a commit start at ``restarted``."""
    commits = read_table(spark, data_dir, "offset_commits")
    with closing(_load_customer_weights(spark, data_dir)) as weights:
        job = CityTotals(spark, new_work_folder(spark, "city-totals"), weights)
        ResumedFromCommits(job, group_id, commits, since=restarted).drain(
            _stream_messages(spark, data_dir)
        )
    return job.totals.read()


def txn_enrichment_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the enrichment job between its two writes, recover, and aggregate both outputs by city."""
    work_dir = new_work_folder(spark, "enrichment-drill")
    totals = totals_table(spark, f"{work_dir}/totals")
    index = transaction_index(spark, f"{work_dir}/index")

    def make_job(index_sink: Sink) -> TransactionEnrichment:
        return TransactionEnrichment(
            spark, work_dir, history, totals=totals, index=index_sink
        )

    with (
        _snapshot(spark, data_dir) as history,
        Replay.in_halves(_read_messages(spark, data_dir)) as replay,
    ):
        crash_and_recover(make_job, index, replay, after_write=False)
    combined = totals.read().unionByName(
        index.read().select("city", "txnno"), allowMissingColumns=True
    )
    return combined.groupBy("city").agg(
        F.count("batch_start").alias("total_rows"),
        F.sum("transactsum").alias("transactsum"),
        F.count("txnno").alias("documents"),
    )


def txn_totals_refreshed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute city totals against a history table that receives appends while the job is running."""
    return _run_with_history_appends(
        spark, data_dir, RefreshedCityTotals, weights_only=True
    ).totals.read()


def txn_enrichment_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full enrichment job with history appends, and summarize history counts, totals and index by batch."""
    job = _run_with_history_appends(
        spark, data_dir, RefreshedEnrichment, weights_only=False
    )
    totals = (
        job.totals.read()
        .groupBy("batch_start")
        .agg(
            F.count("*").alias("total_rows"), F.sum("transactsum").alias("transactsum")
        )
    )
    doc_counts = (
        _documents_by_batch(job.index.read())
        .groupBy("batch_start")
        .agg(F.count("*").alias("documents"))
    )
    summary = (
        job.history_counts.read()
        .join(totals, "batch_start", "left")
        .join(doc_counts, "batch_start", "left")
    )
    return summary.fillna(0, ["total_rows", "documents"])


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log's totals, index and quarantine, replay the repairs twice, and aggregate by batch and city."""
    with _snapshot(spark, data_dir) as history:
        outputs = RepairableOutputs(spark, new_work_folder(spark, "repairs"), history)
        outputs.load(_read_messages(spark, data_dir))
        for _ in range(2):
            outputs.replay(read_table(spark, data_dir, "txn_repairs"))
    combined = outputs.totals.read().unionByName(
        _documents_by_batch(outputs.index.read()), allowMissingColumns=True
    )
    return combined.groupBy("batch_start", "city").agg(
        F.sum("transactsum").alias("transactsum"),
        F.sum("repaired_pairs").alias("repaired_pairs"),
        F.count("txnno").alias("documents"),
    )


def txn_history_rollover(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the idempotent end-of-day load twice, appending the log to history with new transaction numbers."""
    ledger = HistoryLedger(spark, target or new_work_folder(spark, "history"))
    ledger.start(
        _history(spark, data_dir).union(
            read_table(spark, data_dir, "history_appends").drop("loaded_at")
        )
    )
    for _ in range(2):
        ledger.close_day(_read_messages(spark, data_dir))
    return (
        ledger.read()
        .withColumn("added", F.col("log_position").isNotNull())
        .drop("log_position")
    )


def txn_late_history_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer transactions for customers without history, and emit them when their first history row arrives."""
    with closing(_load_customer_weights(spark, data_dir)) as known_customers:
        job = LateHistoryMatch(
            spark, new_work_folder(spark, "late-history"), known_customers
        )
        job.drain(
            job.combine(
                _stream_messages(spark, data_dir),
                stream_table(spark, data_dir, "history_appends"),
            )
        )
    return job.report()


def txn_joined_table_merge(
    spark: SparkSession, data_dir: str, first_load_until: datetime = JOBS_STOPPED
) -> DataFrame:
    """Load the earlier joined rows into a keyed table, upsert the later ones, and return each key's merge outcome."""
    transactions = _read_transactions(spark, data_dir, CORE_FIELDS)
    is_first_load = F.col("arrived_at") < F.lit(first_load_until)
    with _snapshot(spark, data_dir) as history:
        table = JoinedTable(spark, new_work_folder(spark, "joined-table"), history)
        table.write(transactions.filter(is_first_load), load=0)
        table.write(transactions.filter(~is_first_load), load=1)
    return table.outcomes(load=1)


def txn_rejected_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joined rows, transactions and customers by rejection reason for a keyed table with a 100-character text limit."""
    rejects = RejectedPairs(spark, new_work_folder(spark, "rejects"))
    with (
        _snapshot(spark, data_dir) as snapshot,
        cached(_read_transactions(spark, data_dir, CORE_FIELDS)) as transactions,
    ):
        history = snapshot.matching(transactions)
        rejects.write(
            enrichment.find_rejected_pair_sides(
                transactions, history, max_length=MAX_TEXT_LENGTH
            ),
            load=0,
        )
    return (
        rejects.transactions()
        .groupBy("reason")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.count("*").alias("transactions"),
            F.count_distinct("custid").alias("customers"),
        )
    )


def txn_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and emit an alert for each amount that is an outlier for its customer."""
    job = AnomalyAlerts(
        spark, new_work_folder(spark, "anomalies"), _history(spark, data_dir)
    )
    job.drain(_stream_messages(spark, data_dir))
    return job.alerts.read()


def txn_amount_model(
    spark: SparkSession, data_dir: str, train_until: datetime = JOBS_RESTARTED
) -> DataFrame:
    """Train and save an amount model on messages before ``train_until``, then score the rest as a stream."""
    work_dir = new_work_folder(spark, "amount-model")
    customer_means = compute_customer_means(_history(spark, data_dir))
    is_training = F.col("arrived_at") < F.lit(train_until)
    model = AmountModel.fit(
        _read_transactions(spark, data_dir, AMOUNT_FIELDS).filter(is_training),
        customer_means,
    )
    model.save(spark, f"{work_dir}/model")
    job = AmountPredictions(spark, work_dir, f"{work_dir}/model", customer_means)
    job.drain(_stream_messages(spark, data_dir).filter(~is_training))
    return job.predictions.read()


def txn_city_totals_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-batch city totals that count each transaction once with totals inflated by join fan-out."""
    return enrichment.compare_city_totals(
        _read_transactions(spark, data_dir),
        _load_customer_weights(spark, data_dir),
        SECOND,
    )


def city_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the city totals by hour, by city and overall."""
    return enrichment.roll_up_city_totals(
        enrichment.city_totals(
            _read_transactions(spark, data_dir),
            _load_customer_weights(spark, data_dir),
            SECOND,
        )
    )


def txn_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions dropped by the history join, each with a reason."""
    return enrichment.find_unmatched_transactions(
        _read_transactions(spark, data_dir), _load_customer_weights(spark, data_dir)
    )


def customer_spend_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's current and historical spend."""
    return compare_spend_to_history(
        _read_transactions(spark, data_dir, AMOUNT_FIELDS), _history(spark, data_dir)
    )


def history_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count drift between the history snapshot and the live table for each batch."""
    messages, appends = (
        read_table(spark, data_dir, name)
        for name in ("txn_messages", "history_appends")
    )
    return snapshot_drift(messages, _history(spark, data_dir), appends, SECOND)
