"""Results must stay correct when an executor is lost along with its shuffle files and cached blocks."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tidemill.operators.enrichment import PAIR_COLUMNS
from tidemill.operators.history import HistorySnapshot
from tidemill.operators.scans import OrderedRows
from tidemill.plans.enrichment_sql import TRANSACTION_INDEX
from tidemill.sources.tables import read_table, stream_table
from tidemill.streaming.enrichment import TransactionEnrichment


def simulate_executor_loss(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("as_if_large")
def test_micro_batch_recovers_from_executor_loss_between_writes(
    spark, stored_tables, tmp_path, monkeypatch
):
    data_dir = str(stored_tables / "sf0.001")
    job = TransactionEnrichment(
        spark,
        str(tmp_path),
        HistorySnapshot(read_table(spark, data_dir, "txn_history")),
    )
    original_write = job.index.write

    def write_after_executor_loss(df, load):
        simulate_executor_loss(spark)
        original_write(df, load)

    monkeypatch.setattr(job.index, "write", write_after_executor_loss)
    job.drain(
        stream_table(spark, data_dir, "txn_messages").repartition(3, "msg_offset")
    )
    assert_matches_sql(
        job.index.read().select(*PAIR_COLUMNS).toArrow(), TRANSACTION_INDEX, data_dir
    )


def test_sampled_range_boundaries_are_stable_after_executor_loss(spark):
    df = spark.range(5000).select(F.lit(0).alias("key"), "id")
    numbered_df = (
        OrderedRows.in_ranges(df, ["key"], ["id"], ranges=9)
        .scan(running={"n": F.lit(1)})
        .rows
    )
    simulate_executor_loss(spark)
    assert numbered_df.filter("n = id + 1").count() == 5000
