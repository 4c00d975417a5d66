"""Run a stream job, a plan or table upkeep from the command line or through spark-submit."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from contextlib import closing
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.enrichment import CITY_TOTALS_SCHEMA
from tidemill.operators.history import GrowingHistory, HistorySnapshot
from tidemill.operators.profiles import decode_profiles
from tidemill.operators.transactions import FIELD_TYPES, decode_transactions
from tidemill.plans import (
    auctions,
    clicks,
    courses,
    enrichment,
    logs,
    profiles,
    transactions,
    weblog,
)
from tidemill.session import build_session
from tidemill.sinks.base import Sink
from tidemill.sinks.connectors import elasticsearch_index, phoenix_table
from tidemill.sinks.folder_table import FolderTable, LoadOffsetSink
from tidemill.sinks.jdbc import JdbcTable
from tidemill.sources.live import kafka_start_offsets, open_lines, open_messages
from tidemill.sources.tables import COMMITS_SCHEMA
from tidemill.sources.text_files import stream_text_folder
from tidemill.streaming.auctions import AuctionActivity, HighBids
from tidemill.streaming.batch_sql import BatchSql
from tidemill.streaming.clicks import (
    ClickReach,
    ClickSessions,
    ClickstreamWordCount,
    HeavyTokens,
    RunningCounts,
)
from tidemill.streaming.enrichment import (
    RefreshedCityTotals,
    RefreshedEnrichment,
    TransactionEnrichment,
    totals_table,
    transaction_index,
)
from tidemill.streaming.job import StreamJob
from tidemill.streaming.profiles import ProfileIngestion, profile_index_table
from tidemill.streaming.resume import ResumedFromCommits
from tidemill.streaming.transactions import CustomerStates, EventTimeTotals, RetryDedup
from tidemill.streaming.word_counts import PREVIEW_ROWS, FileWordCount, NewFileWordCount

Command = Callable[[SparkSession, Namespace], None]
TableFactory = Callable[[SparkSession, str], FolderTable]

# The jobs that need nothing but a source and a folder, and how each one's source is opened.
TRACKERS = {
    "high-bids": (HighBids, open_lines),
    "word-totals": (RunningCounts, open_messages),
    "sessions": (ClickSessions, open_messages),
    "reach": (ClickReach, open_messages),
    "heavy-words": (HeavyTokens, open_messages),
    "retries": (RetryDedup, open_messages),
    "customers": (CustomerStates, open_messages),
    "event-time": (EventTimeTotals, open_messages),
}
TABLES: dict[str, TableFactory] = {
    "totals": totals_table,
    "transactions": transaction_index,
    "profiles": profile_index_table,
}


def count_files(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder of text files and count the course names in each batch."""
    job_class = NewFileWordCount if args.skip_existing else FileWordCount
    job = job_class(spark, args.folder, args.batch_seconds, preview=args.preview)
    _run_job(job, stream_text_folder(spark, args.files, stamped=args.stamped), args)


def count_folder(spark: SparkSession, args: Namespace) -> None:
    """Count the course names of a folder of text files once, without a stream."""
    counts = courses.count_folder(spark, args.files)
    _write_or_show(
        counts if args.output else counts.orderBy(F.desc("n"), "coursename"), args
    )


def count_bids(spark: SparkSession, args: Namespace) -> None:
    """Count the bids of each batch, per item and in all, and save the counts as text."""
    job = AuctionActivity(
        spark,
        args.folder,
        args.batch_seconds,
        text_folder=args.text_folder,
        preview=args.preview,
    )
    _run_job(job, _open(open_lines, spark, args), args)


def count_clicks(spark: SparkSession, args: Namespace) -> None:
    """Count the words of each batch of a click topic, keeping its raw messages and offset ranges."""
    job = ClickstreamWordCount(
        spark, args.folder, args.batch_seconds, preview=args.preview
    )
    _run_message_job(job, args)


def enrich_transactions(spark: SparkSession, args: Namespace) -> None:
    """Join transactions to a snapshot of history, append city totals, and upsert the joined rows."""
    targets = {
        "totals": _build_totals_sink(spark, args),
        "index": _build_index_sink(spark, args, "txnno", transaction_index),
    }
    if args.refresh:
        job_class = RefreshedEnrichment
        history = GrowingHistory(spark, args.history_table, args.batch_seconds)
    else:
        job_class = TransactionEnrichment
        history = HistorySnapshot.of_table(spark, args.history_table)
    with closing(history):
        options = {"count_once": args.count_once, "preview": args.preview}
        _run_message_job(
            job_class(
                spark, args.folder, history, args.batch_seconds, **targets, **options
            ),
            args,
        )


def refreshed_totals(spark: SparkSession, args: Namespace) -> None:
    """Append city totals alone against a history table that grows."""
    with closing(
        GrowingHistory(spark, args.history_table, args.batch_seconds, weights_only=True)
    ) as history:
        job = RefreshedCityTotals(
            spark,
            args.folder,
            history,
            args.batch_seconds,
            totals=_build_totals_sink(spark, args),
        )
        _run_message_job(job, args)


def ingest_profiles(spark: SparkSession, args: Namespace) -> None:
    """Flatten, clean and age-check profiles, and upsert them by username."""
    index = _build_index_sink(spark, args, "custid", profile_index_table)
    job = ProfileIngestion(
        spark,
        args.folder,
        args.batch_seconds,
        index=index,
        clock=args.clock,
        preview=args.preview,
    )
    _run_message_job(job, args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement on each batch of a stream alone, and store the results."""
    stream = _open(open_lines if args.rows == "lines" else open_messages, spark, args)
    if args.rows == "transactions":
        stream = decode_transactions(stream, list(FIELD_TYPES))
    elif args.rows == "profiles":
        stream = decode_profiles(stream)
    job = BatchSql(
        spark,
        args.folder,
        stream.schema,
        args.statement,
        args.view or args.rows,
        args.batch_seconds,
    )
    _run_job(job, stream, args)
    _write_or_show(job.report(), args)


def track(spark: SparkSession, args: Namespace) -> None:
    """Keep one kind of summary of a stream up to date."""
    job_class, open_source = TRACKERS[args.what]
    _run_job(
        job_class(spark, args.folder, args.batch_seconds),
        _open(open_source, spark, args),
        args,
    )


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a plan over a folder of stored tables."""
    _write_or_show(discover_plans()[args.name](spark, args.data_dir), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a table's loads into one folder, and list the folders that are no longer needed."""
    table = TABLES[args.kind](spark, args.path)
    table.compact()
    print(*table.superseded(), sep="\n")


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every plan by name: the public functions of ``tidemill.plans`` that take a data folder."""
    return {
        name: function
        for module in (
            auctions,
            clicks,
            courses,
            enrichment,
            logs,
            profiles,
            transactions,
            weblog,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _open(
    open_source: Callable[..., DataFrame], spark: SparkSession, args: Namespace
) -> DataFrame:
    options = dict(args.kafka_option)
    return open_source(
        spark,
        args.source,
        args.topic,
        start=args.start,
        broker_time=args.broker_time,
        options=options,
    )


def _run_job(job: StreamJob, stream: DataFrame, args: Namespace) -> None:
    time_limit = (
        args.time_limit
        if args.time_limit is not None or args.drain
        else args.live_time_limit
    )
    job.run(stream, drain=args.drain, time_limit=time_limit or None)


def _run_message_job(job: StreamJob, args: Namespace) -> None:
    if args.commits:
        group, path = args.commits
        commits = (
            job.spark.read.schema(COMMITS_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
        job = ResumedFromCommits(job, group, commits, since=args.since)
        if args.source.startswith("kafka:"):
            args.start = _kafka_starting_offsets(job.positions, args)
    elif args.since:
        raise ValueError(
            "--since applies to partitions without a commit, and so needs --commits"
        )
    _run_job(job, _open(open_messages, job.spark, args), args)


def _kafka_starting_offsets(
    positions: dict[tuple[str, int], int], args: Namespace
) -> str:
    """Start at the commits, and a partition without one at ``--start``, or early enough for ``--since``."""
    if args.since and not args.broker_time:
        raise ValueError(
            "--since needs --broker-time on Kafka, where a message otherwise arrives when it is read"
        )
    otherwise = "earliest" if args.since else args.start
    partitions = {
        topic: int(count) for topic, count in args.partitions if topic in args.topic
    }
    if partitions.keys() == set(args.topic):
        return kafka_start_offsets(positions, partitions, otherwise)
    if otherwise != "earliest":
        raise ValueError(
            "to start at the commits and else at the latest offsets, give --partitions for each topic"
        )
    # Everything is fetched, and the job skips what is committed.
    return otherwise


def _build_totals_sink(spark: SparkSession, args: Namespace) -> Sink | None:
    if args.totals and args.totals.startswith("jdbc:"):
        return JdbcTable(
            spark, args.totals, args.totals_table, CITY_TOTALS_SCHEMA, args.credentials
        )
    return args.totals and LoadOffsetSink(
        totals_table(spark, args.totals), args.first_load
    )


def _build_index_sink(
    spark: SparkSession, args: Namespace, key: str, open_table: TableFactory
) -> Sink | None:
    scheme, _, rest = (args.index or "").partition("://")
    hosts, _, name = rest.partition("/")
    if scheme == "es":
        return elasticsearch_index(hosts, name, key, args.index_options)
    if scheme == "phoenix":
        return phoenix_table(hosts, name, args.index_options)
    return args.index and LoadOffsetSink(open_table(spark, args.index), args.first_load)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("a setting must read name=value")
    return name.strip(), value.strip()


def _settings_file(path: str) -> dict[str, str]:
    lines = (line.strip() for line in Path(path).read_text().splitlines())
    return dict(_setting(line) for line in lines if line and not line.startswith("#"))


def _time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _add_job_options(
    parser: ArgumentParser, batch_seconds: int, *, preview: bool = True
) -> None:
    parser.add_argument(
        "--folder",
        required=True,
        help="where the job keeps its progress and default outputs",
    )
    parser.add_argument(
        "--batch-seconds", type=int, default=batch_seconds, help="default: %(default)s"
    )
    parser.add_argument(
        "--drain", action="store_true", help="process what is there now, then stop"
    )
    parser.add_argument(
        "--time-limit",
        type=float,
        metavar="SECONDS",
        help="stop after this long; 0 for never",
    )
    if preview:
        parser.add_argument(
            "--preview", action="store_true", help="print a sample of each trigger"
        )
    parser.set_defaults(live_time_limit=None)


def _add_source_options(
    parser: ArgumentParser, start: str, *, resumable: bool = False
) -> None:
    parser.add_argument(
        "source",
        help="kafka://BROKERS, socket://HOST:PORT, text:FOLDER, stamped:FOLDER or Parquet",
    )
    parser.add_argument(
        "--topic", action="append", default=[], help="a topic to read; may be repeated"
    )
    parser.add_argument(
        "--start",
        default=start,
        help="Kafka offsets for a first start; default: %(default)s",
    )
    parser.add_argument(
        "--broker-time",
        action="store_true",
        help="batch by Kafka's timestamps, not by the clock",
    )
    parser.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
    )
    if resumable:
        parser.add_argument(
            "--commits",
            nargs=2,
            metavar=("GROUP", "PATH"),
            help="start from a group's commits",
        )
        parser.add_argument(
            "--partitions",
            action="append",
            default=[],
            type=_setting,
            metavar="TOPIC=N",
            help="to seek to them",
        )
        parser.add_argument(
            "--since",
            type=_time,
            help="where a partition has no commit, skip what came earlier",
        )
        parser.add_argument(
            "--first-load",
            type=int,
            default=0,
            help="to carry on folders that another job began",
        )


def _add_totals_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--history-table", required=True, help="a catalog table, or parquet.`PATH`"
    )
    parser.add_argument("--totals", help="a folder or a JDBC URL")
    parser.add_argument(
        "--totals-table",
        default="city_totals",
        help="the database table; default: %(default)s",
    )
    parser.add_argument(
        "--credentials",
        type=_settings_file,
        metavar="FILE",
        help="name=value lines for JDBC",
    )


def _add_index_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--index", help="a folder, es://NODES/INDEX or phoenix://ZOOKEEPER/TABLE"
    )
    parser.add_argument(
        "--index-options",
        type=_settings_file,
        metavar="FILE",
        help="name=value lines for it",
    )


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; default: print a sample",
    )


def build_parser() -> ArgumentParser:
    root = ArgumentParser(prog="tidemill", description=__doc__)
    root.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="NAME=VALUE"
    )
    commands = root.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        parser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        parser.set_defaults(command=command)
        return parser

    parser = add(count_files)
    parser.add_argument(
        "files",
        help="the folder to watch; a live run lasts 60 seconds unless told otherwise",
    )
    parser.add_argument(
        "--stamped", action="store_true", help="each line starts with its arrival time"
    )
    parser.add_argument(
        "--skip-existing",
        action="store_true",
        help="ignore files older than the first start",
    )
    _add_job_options(parser, 10)
    parser.set_defaults(live_time_limit=60)

    parser = add(count_folder)
    parser.add_argument("files")
    _add_output_option(parser)

    parser = add(count_bids)
    _add_source_options(parser, "latest")
    _add_job_options(parser, 10)
    parser.add_argument("--text-folder", help="where the (item,n) files go")

    parser = add(count_clicks)
    _add_source_options(parser, "earliest", resumable=True)
    _add_job_options(parser, 10)

    parser = add(enrich_transactions)
    _add_source_options(parser, "latest", resumable=True)
    _add_job_options(parser, 1)
    _add_totals_options(parser)
    _add_index_options(parser)
    parser.add_argument(
        "--count-once",
        action="store_true",
        help="count an amount once, not once per history row",
    )
    parser.add_argument(
        "--refresh",
        action="store_true",
        help="follow the history table, and record both row counts",
    )

    parser = add(refreshed_totals)
    _add_source_options(parser, "latest", resumable=True)
    _add_job_options(parser, 1, preview=False)
    _add_totals_options(parser)

    parser = add(ingest_profiles)
    _add_source_options(parser, "latest", resumable=True)
    _add_job_options(parser, 1)
    _add_index_options(parser)
    parser.add_argument(
        "--clock", type=_time, help="the time to check ages against; default: now"
    )

    parser = add(sql)
    _add_source_options(parser, "earliest")
    _add_job_options(parser, 10, preview=False)
    _add_output_option(parser)
    parser.add_argument("statement")
    parser.add_argument(
        "--rows",
        choices=["lines", "messages", "transactions", "profiles"],
        default="lines",
    )
    parser.add_argument(
        "--view", help="the name of a batch in the statement; default: that of --rows"
    )

    parser = add(track)
    parser.add_argument("what", choices=TRACKERS)
    _add_source_options(parser, "earliest")
    _add_job_options(parser, 10, preview=False)

    parser = add(plan)
    parser.add_argument(
        "name", choices=discover_plans(), metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("data_dir")
    _add_output_option(parser)

    parser = add(compact)
    parser.add_argument("kind", choices=TABLES)
    parser.add_argument("path")
    return root


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tidemill").setLevel(logging.INFO)
    args.command(
        spark
        or build_session(f"tidemill {args.command.__name__}", settings=dict(args.conf)),
        args,
    )
