"""Query plans for the profile log."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import SECOND
from tidemill.operators import profiles, visitors
from tidemill.operators.clustering import assign_regions
from tidemill.operators.logs import RECORD_ID, RECORD_ID_SCHEMA, is_uncommitted
from tidemill.plans.schedule import FEEDS_ENDED, JOBS_RESTARTED
from tidemill.sinks.folder_table import FolderTable, LoadOffsetSink
from tidemill.sources.replay import Replay
from tidemill.sources.tables import read_table, stream_table
from tidemill.storage import new_work_folder
from tidemill.streaming.drills import crash_and_recover
from tidemill.streaming.profiles import (
    ProfileIngestion,
    build_profile_documents,
    profile_index_table,
)
from tidemill.streaming.resume import ResumedFromCommits


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_messages")


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.decode_profiles(_read_messages(spark, data_dir))


def _build_index(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return profiles.build_profile_index(_read_profiles(spark, data_dir), columns)


def profile_ingestion_job(
    spark: SparkSession, data_dir: str, clock: datetime = FEEDS_ENDED
) -> DataFrame:
    """Stream the log into an index of cleaned, age-validated profiles keyed by username."""
    job = ProfileIngestion(spark, new_work_folder(spark, "profiles"), clock=clock)
    job.drain(stream_table(spark, data_dir, "profile_messages"))
    return job.index.read().select(*profiles.CURATED_COLUMNS)


def profile_ingestion_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the profile job between an index write and its commit, recover, and return each key's version."""
    work_dir = new_work_folder(spark, "profile-drill")
    index = profile_index_table(spark, f"{work_dir}/index")
    with Replay.in_halves(_read_messages(spark, data_dir)) as replay:
        crash_and_recover(
            lambda sink: ProfileIngestion(spark, work_dir, index=sink),
            index,
            replay,
            after_write=True,
        )
    return (
        index.read()
        .select("custid", "log_position.*", "age", "email", "version")
        .drop("second")
    )


def profile_resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    group_id: str = "profile_loader",
    restarted: datetime = JOBS_RESTARTED,
) -> DataFrame:
    """Seed the index with a consumer group's committed messages, resume the job, and flag the documents it wrote."""
    work_dir = new_work_folder(spark, "profile-resume")
    index = profile_index_table(spark, f"{work_dir}/index")
    job = ProfileIngestion(
        spark, work_dir, index=LoadOffsetSink(index, first_load=1), clock=restarted
    )
    resumed_job = ResumedFromCommits(
        job, group_id, read_table(spark, data_dir, "offset_commits"), since=restarted
    )
    is_new = is_uncommitted(resumed_job.positions)
    index.write(
        build_profile_documents(
            _read_messages(spark, data_dir).filter(~is_new), F.lit(restarted)
        )
    )
    resumed_job.drain(stream_table(spark, data_dir, "profile_messages"))
    documents = index.read().select("custid", "log_position.*", "age", "email")
    return documents.select(
        "custid", *RECORD_ID, "age", "email", is_new.alias("resumed")
    )


def profile_paged_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill curated profiles with a non-null page, as of their arrival time. A rerun overwrites the table."""
    schema = f"{RECORD_ID_SCHEMA}, {profiles.CURATED_SCHEMA}"
    table = FolderTable(
        spark, target or new_work_folder(spark, "profile-backfill"), schema
    )
    paged_profiles = profiles.filter_by_age(_read_profiles(spark, data_dir)).dropna(
        subset="page"
    )
    table.write(profiles.curate_profiles(paged_profiles, clock=F.col("arrived_at")))
    return table.read()


def profile_index_compaction(
    spark: SparkSession, data_dir: str, cutoff: datetime = JOBS_RESTARTED
) -> DataFrame:
    """Write per-batch index versions, then drop those not needed for reads at or after ``cutoff``."""
    schema = "custid string, batch_start timestamp, age bigint, email string, cell string, uscity string"
    table = FolderTable(spark, new_work_folder(spark, "profile-versions"), schema)
    table.write(
        profiles.build_index_versions(
            _read_profiles(spark, data_dir), ["age", "email", "cell", "uscity"], SECOND
        )
    )
    table.compact(partial(profiles.drop_old_versions, cutoff=cutoff))
    return table.read()


def profile_index_as_of(
    spark: SparkSession, data_dir: str, time: datetime = JOBS_RESTARTED
) -> DataFrame:
    """Return the index snapshot after the batch at ``time``, from a table compacted up to an hour earlier."""
    return profiles.index_as_of(
        profile_index_compaction(spark, data_dir, time - timedelta(hours=1)), time
    )


def profile_raw_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each full profile before filtering or cleaning, with its main fields flattened into columns."""
    return profiles.decode_raw_profiles(_read_messages(spark, data_dir))


def profile_first_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the username of the first profile in each message."""
    return profiles.extract_first_usernames(_read_messages(spark, data_dir))


def profile_ingestion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and profiles per hour by ingestion outcome: dropped, inserted or updated."""
    return visitors.ingestion_funnel(_read_messages(spark, data_dir))


def profile_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed with the change type and changed fields of each upsert."""
    return visitors.build_change_log(_read_profiles(spark, data_dir))


def profile_age_audit(
    spark: SparkSession, data_dir: str, clock: datetime = FEEDS_ENDED
) -> DataFrame:
    """Audit the index's age flags by country, separating incorrect ages from false positives."""
    return visitors.audit_ages(
        _build_index(spark, data_dir, "country", "born", "age"), clock.date()
    )


def profile_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count indexed visitors by country, state and age band, with subtotals."""
    return visitors.dashboard_counts(
        _build_index(spark, data_dir, "country", "state", "age")
    )


def profile_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate indexed visitors into 1-degree and 10-degree grid cells."""
    return visitors.aggregate_by_grid_cell(
        visitors.parse_coordinates(
            _build_index(spark, data_dir, "latitude", "longitude")
        )
    )


def profile_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster indexed visitors into eight regions by their coordinates."""
    return assign_regions(
        visitors.parse_coordinates(
            _build_index(spark, data_dir, "latitude", "longitude")
        ),
        regions=8,
    )


def profile_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group usernames into connected components linked by shared email addresses or cell numbers."""
    return visitors.resolve_identities(_read_profiles(spark, data_dir))
