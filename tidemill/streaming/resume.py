"""Resume a job from a consumer group's committed offsets and commit new offsets for that group."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.logs import PARTITION_KEYS, is_uncommitted, get_latest_commits
from tidemill.sinks.base import Sink
from tidemill.sources.tables import COMMITS_SCHEMA
from tidemill.storage import cut_lineage
from tidemill.streaming.job import StreamJob


class ResumedFromCommits(StreamJob):
    """Wraps a stateless job so that it receives only messages its consumer group has not yet consumed.

    Use this to take over from a consumer that tracked progress with offset commits instead of this job's
    checkpoint. ``positions`` holds one offset per partition and is applied as a source filter, so committed
    ranges of a stored log are skipped without being read. A partition with no commit is read from the
    source's starting position or, if ``since`` is given, from that arrival time onward.

    After a trigger's outputs are written, the group's new offsets are stored in ``commits`` with the same
    schema as the input commits. A job that resumes from them does not reprocess any messages.
    """

    def __init__(
        self,
        job: StreamJob,
        group_id: str,
        commits: DataFrame,
        *,
        since: datetime | None = None,
    ):
        super().__init__(job.spark, job.folder, job.trigger_seconds)
        self.job = job
        self.group_id = group_id
        self.since = since
        self.start_commits = cut_lineage(
            get_latest_commits(commits.filter(F.col("group_id") == group_id))
        )
        self.positions = {
            (row.topic, row.partition_no): row.committed_offset
            for row in self.start_commits.collect()
        }
        self.commits = self.table("commits", COMMITS_SCHEMA, _max_committed_offsets)

    def outputs(self) -> list[Sink]:
        return [*self.job.outputs(), self.commits]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_uncommitted(self.positions))

    def process(self, df: DataFrame, trigger_id: int) -> None:
        unconsumed_df = (
            df.filter(is_uncommitted(self.positions, self.since)) if self.since else df
        )
        if not self.since or not unconsumed_df.isEmpty():
            self.job.process(self.job.prepare(unconsumed_df), trigger_id)
        # Commit past every message in the trigger, processed or skipped, and never below the starting offsets.
        next_offsets = df.select(
            F.lit(self.group_id).alias("group_id"),
            *PARTITION_KEYS,
            (F.col("msg_offset") + 1).alias("next_offset"),
            F.current_timestamp().alias("committed_at"),
        )
        starting_offsets = self.start_commits.withColumnRenamed(
            "committed_offset", "next_offset"
        )
        self.commits.write(next_offsets.unionByName(starting_offsets), trigger_id)


def _max_committed_offsets(commits: DataFrame) -> DataFrame:
    by_partition = commits.groupBy("group_id", *PARTITION_KEYS)
    return by_partition.agg(
        F.max("next_offset").alias("next_offset"),
        F.max("committed_at").alias("committed_at"),
    )
