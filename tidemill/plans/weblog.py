"""Query plans for the web server's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import weblog
from tidemill.operators.graphs import page_rank
from tidemill.operators.profiles import decode_profiles, build_profile_index
from tidemill.sinks.folder_table import FolderTable
from tidemill.sources.tables import read_table
from tidemill.storage import new_work_folder


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.valid_requests(read_table(spark, data_dir, "weblog_lines"))


def weblog_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the log into a table in one pass, routing valid lines to ``requests`` and the rest to ``quarantine``."""
    is_valid = F.col("reason").isNull()
    destination = F.when(is_valid, "requests").otherwise("quarantine")
    table = FolderTable(
        spark,
        target or new_work_folder(spark, "weblog"),
        weblog.VALIDATED_LINES_SCHEMA,
        sides=destination,
    )
    table.write(weblog.validate_requests(read_table(spark, data_dir, "weblog_lines")))
    return table.read().filter(is_valid).drop("line_text", "reason")


def weblog_visits_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly requests, users and errors by country, looking up each user in the profile index."""
    index = build_profile_index(
        decode_profiles(read_table(spark, data_dir, "profile_messages")), ["country"]
    )
    return weblog.visits_by_country(_read_requests(spark, data_dir), index)


def weblog_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for the site's pages from visitors' page transitions."""
    return page_rank(
        weblog.page_transitions(_read_requests(spark, data_dir))
    ).withColumnRenamed("node", "page")
