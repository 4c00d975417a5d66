"""Message log operators for ordering, offsets, commits, partition load and retries."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.times import DAY, HOUR, batch_start, floor_time
from tidemill.operators.joins import LookupTable
from tidemill.operators.merging import earliest_by_key, latest_by_key
from tidemill.operators.scans import OrderedRows

PARTITION_KEYS = ["topic", "partition_no"]
MESSAGE_ID = [*PARTITION_KEYS, "msg_offset"]
RECORD_ID = [*MESSAGE_ID, "pos"]

RECORD_ID_SCHEMA = "topic string, partition_no bigint, msg_offset bigint, pos int"
LOG_POSITION_SCHEMA = f"log_position struct<second bigint, {RECORD_ID_SCHEMA}>"
OFFSET_RANGES_SCHEMA = "batch_start timestamp, topic string, partition_no bigint, from_offset bigint, until_offset bigint, n bigint"


def log_position() -> Column:
    """Return the sort key for log order: arrival second, topic, partition, offset, position in the message."""
    return F.struct(F.unix_seconds("arrived_at").alias("second"), *RECORD_ID).alias(
        "log_position"
    )


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name as a leading ``feed`` column."""
    labeled_dfs = (
        df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def offset_ranges(messages: DataFrame, batch_seconds: int) -> DataFrame:
    """Return the offset range (end exclusive) that each batch read from each partition."""
    message_ranges = messages.select(
        batch_start(batch_seconds),
        *PARTITION_KEYS,
        F.col("msg_offset").alias("from_offset"),
        (F.col("msg_offset") + 1).alias("until_offset"),
        F.lit(1).alias("n"),
    )
    return merge_offset_ranges(message_ranges)


def merge_offset_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("batch_start", *PARTITION_KEYS).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("n").alias("n"),
    )


def find_offset_gaps(
    messages: DataFrame, by: Sequence[str] = (), block_bits: int = 18
) -> DataFrame:
    """Find the ranges of missing offsets between consecutive messages.

    Each partition is scanned in blocks of ``2 ** block_bits`` offsets, so task size is independent of partition
    size. Gaps between blocks are then found from the block boundaries alone.
    """
    keys = [*by, *PARTITION_KEYS]
    offsets = messages.select(
        *keys,
        "msg_offset",
        "arrived_at",
        F.shiftright("msg_offset", block_bits).alias("block"),
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("msg_offset")
    within_blocks = offsets.withColumn("before", F.lag("msg_offset").over(block_window))

    block_bounds = offsets.groupBy(*keys, "block").agg(
        F.min("msg_offset").alias("msg_offset"),
        F.min_by("arrived_at", "msg_offset").alias("arrived_at"),
        F.max("msg_offset").alias("before"),
    )
    across_blocks = block_bounds.withColumn(
        "before", F.lag("before").over(Window.partitionBy(*keys).orderBy("block"))
    )

    gaps = within_blocks.unionByName(across_blocks).select(
        *keys,
        (F.col("before") + 1).alias("from_offset"),
        F.col("msg_offset").alias("until_offset"),
        (F.col("msg_offset") - F.col("before") - 1).alias("missing"),
        F.col("arrived_at").alias("resumed_at"),
    )
    return gaps.filter("missing > 0")


def compute_partition_skew(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each partition's message count, its ratio to the topic mean, and the most frequent key."""
    key_counts = messages.groupBy(*by, *PARTITION_KEYS, "msg_key").agg(
        F.count("*").alias("n")
    )
    has_key = F.col("msg_key").isNotNull()
    partitions = key_counts.groupBy(*by, *PARTITION_KEYS).agg(
        F.sum("n").alias("messages"),
        F.min_by("msg_key", F.when(has_key, F.struct(-F.col("n"), "msg_key"))).alias(
            "top_key"
        ),
        F.max(F.when(has_key, F.col("n")).otherwise(0)).alias("top_key_messages"),
    )
    load_ratio = F.col("messages") / F.avg("messages").over(
        Window.partitionBy(*by, "topic")
    )
    return partitions.select(
        *by,
        *PARTITION_KEYS,
        "messages",
        load_ratio.alias("load_ratio"),
        "top_key",
        "top_key_messages",
    )


def find_multi_partition_keys(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find keys that span multiple partitions of a topic. ``strays`` counts messages outside the key's main partition."""
    key_counts = (
        messages.dropna(subset="msg_key")
        .groupBy(*by, *PARTITION_KEYS, "msg_key")
        .agg(F.count("*").alias("n"))
    )
    key_stats = key_counts.groupBy(*by, "topic", "msg_key").agg(
        F.count("*").alias("partitions"),
        F.min_by("partition_no", F.struct(-F.col("n"), "partition_no")).alias(
            "main_partition"
        ),
        F.sum("n").alias("messages"),
        (F.sum("n") - F.max("n")).alias("strays"),
    )
    return key_stats.filter("partitions > 1")


def batch_sizes(rows: DataFrame, batch_seconds: int) -> DataFrame:
    """Count the rows in each non-empty batch."""
    batch_counts = rows.groupBy(batch_start(batch_seconds)).agg(
        F.count("*").alias("records")
    )
    return batch_counts.withColumn("batch_seconds", F.lit(batch_seconds))


def with_idle_batches(sizes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the number of immediately preceding empty batches to each row of ``batch_sizes``; null for the first."""
    epoch_second = F.unix_seconds("batch_start")
    batches = OrderedRows.in_blocks(
        sizes, by, ["batch_start"], floor_time("batch_start", HOUR)
    )
    with_previous = batches.scan(previous={"previous_second": epoch_second}).rows
    idle_before = (
        (epoch_second - F.col("previous_second")) / F.col("batch_seconds")
    ).cast("bigint") - 1
    return with_previous.select(
        *by, "batch_start", "records", idle_before.alias("idle_before")
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit for each consumer group and partition, even if it moved the offset backward."""
    latest = latest_by_key(
        commits, ["group_id", *PARTITION_KEYS], ["committed_at", "next_offset"]
    )
    return latest.withColumnRenamed("next_offset", "committed_offset")


def find_commit_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits with a lower offset than the previous commit, with the difference in ``rewound``."""
    consumer_keys = ["group_id", *PARTITION_KEYS]
    deduplicated = commits.groupBy(*consumer_keys, "committed_at").agg(
        F.max("next_offset").alias("next_offset")
    )
    ordered = OrderedRows.in_ranges(deduplicated, consumer_keys, ["committed_at"])
    with_previous = ordered.scan(
        previous={"previous_offset": F.col("next_offset")}
    ).rows
    return with_previous.withColumn(
        "rewound", F.col("previous_offset") - F.col("next_offset")
    ).filter("rewound > 0")


def is_uncommitted(
    committed_offsets: Mapping[tuple[str, int], int], since: datetime | None = None
) -> Column:
    """Build a predicate for messages at or after the committed offset of their topic and partition.

    Without a committed offset, all messages match or, given ``since``, only those that arrived at or after it. The
    predicate is a binary search unrolled into literal comparisons, which Spark pushes down to the Parquet reader.
    """
    fallback = (
        f"arrived_at >= TIMESTAMP '{since.astimezone(UTC).isoformat()}'"
        if since
        else "true"
    )

    def build_predicate(offsets: list[tuple[int, int]]) -> str:
        mid = len(offsets) // 2
        partition, offset = offsets[mid]
        if not mid:
            return f"(partition_no = {partition} AND msg_offset >= {offset} OR partition_no != {partition} AND {fallback})"
        lower = build_predicate(offsets[:mid])
        upper = build_predicate(offsets[mid:])
        return f"(partition_no < {partition} AND {lower} OR partition_no >= {partition} AND {upper})"

    by_topic = defaultdict(list)
    for (topic, partition), offset in sorted(committed_offsets.items()):
        by_topic[topic].append((partition, offset))
    predicates = (
        (F.col("topic") == topic) & F.expr(build_predicate(offsets))
        for topic, offsets in by_topic.items()
    )
    return reduce(or_, predicates, ~F.col("topic").isin(*by_topic) & F.expr(fallback))


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the pending message count and oldest pending arrival time for each consumer group and partition.

    The committed offsets split a partition into ranges. Each message is counted once, in its range, regardless
    of the number of groups. A group's lag is the sum over the ranges from its committed offset onward.
    """
    latest_commits = get_latest_commits(commits).select(
        "group_id", *PARTITION_KEYS, "committed_offset"
    )
    boundaries = latest_commits.groupBy(*PARTITION_KEYS).agg(
        F.collect_set("committed_offset").alias("marks")
    )
    with_boundaries = LookupTable(boundaries, *PARTITION_KEYS).join(
        messages.select(*MESSAGE_ID, "arrived_at")
    )
    range_start = F.array_max(
        F.filter("marks", lambda offset: offset <= F.col("msg_offset"))
    )
    assigned = with_boundaries.select(
        *PARTITION_KEYS,
        range_start.alias("committed_offset"),
        "msg_offset",
        "arrived_at",
    )

    with_empty_ranges = assigned.unionByName(
        latest_commits.drop("group_id"), allowMissingColumns=True
    )
    range_stats = with_empty_ranges.groupBy(*PARTITION_KEYS, "committed_offset").agg(
        F.max("msg_offset").alias("last"),
        F.count("msg_offset").alias("n"),
        F.min("arrived_at").alias("oldest"),
    )
    partition_window = Window.partitionBy(*PARTITION_KEYS)
    pending_window = partition_window.orderBy(F.desc("committed_offset"))
    lags = range_stats.select(
        *PARTITION_KEYS,
        "committed_offset",
        (F.max("last").over(partition_window) + 1).alias("end_offset"),
        F.sum("n").over(pending_window).alias("pending"),
        F.min("oldest").over(pending_window).alias("oldest_pending"),
    )
    group_lags = latest_commits.join(lags, [*PARTITION_KEYS, "committed_offset"])
    return group_lags.select(
        *latest_commits.columns, "end_offset", "pending", "oldest_pending"
    )


def lag_timeline(
    messages: DataFrame, commits: DataFrame, step_seconds: int
) -> DataFrame:
    """Return each group's offset ``lag`` at the end of every time step in which a partition had messages or commits.

    A group is included from its first commit onward. A task holds one row per step for one day, regardless of traffic.
    """
    consumer_keys = ["group_id", *PARTITION_KEYS]
    end_offsets = messages.groupBy(
        *PARTITION_KEYS, floor_time("arrived_at", step_seconds).alias("step_start")
    ).agg((F.max("msg_offset") + 1).alias("end_offset"))
    step_commits = commits.groupBy(
        *consumer_keys, floor_time("committed_at", step_seconds).alias("step_start")
    ).agg(
        F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias(
            "committed_offset"
        )
    )
    group_end_offsets = end_offsets.join(
        commits.select(*consumer_keys).distinct(), PARTITION_KEYS
    )
    changes = step_commits.join(
        group_end_offsets, [*consumer_keys, "step_start"], "full"
    )
    timelines = OrderedRows.in_blocks(
        changes, consumer_keys, ["step_start"], floor_time("step_start", DAY)
    )
    filled = timelines.scan(
        previous={"before": F.col("committed_offset")},
        greatest={"end": F.col("end_offset")},
    ).rows
    committed_offset = F.coalesce("committed_offset", "before").alias(
        "committed_offset"
    )
    steps = filled.select(
        *consumer_keys, "step_start", committed_offset, F.col("end").alias("end_offset")
    )
    lag = F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0))
    return steps.dropna(subset="committed_offset").withColumn("lag", lag)


def collapse_retries(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by topic, key and value, keeping the earliest and summing ``copies``."""
    order_cols = ["arrived_at", "partition_no", "msg_offset"]
    return earliest_by_key(
        messages, ["topic", "msg_key", "msg_value"], order_cols, summed=["copies"]
    )
