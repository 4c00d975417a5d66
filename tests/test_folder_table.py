from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.rows import (
    make_api_response,
    timestamp_at,
    row_multiset,
    make_df,
    make_message,
    make_profile,
    collect_tuples,
)
from tidemill.operators import profiles
from tidemill.operators.merging import latest_by_key, sum_by_key
from tidemill.plans.profiles import profile_paged_backfill
from tidemill.session import RETENTION_SECONDS_CONF, session_settings
from tidemill.sinks import folder_table
from tidemill.sinks.folder_table import FolderTable
from tidemill.sinks.load_folders import LoadFolders
from tidemill.sources.tables import MESSAGES_SCHEMA

COUNTS_SCHEMA = "key string, n bigint"


@pytest.fixture
def counts(spark, tmp_path):
    return FolderTable(
        spark,
        str(tmp_path / "counts, with a comma"),
        COUNTS_SCHEMA,
        partial(sum_by_key, keys=["key"]),
    )


def fails_midway(rows):
    return rows.filter(F.raise_error("made-up failure").isNull())


def test_unwritten_table_is_empty(counts):
    assert not counts.has_loads()
    assert counts.read().columns == ["key", "n"]
    assert counts.read().isEmpty()


def test_write_rejects_missing_column(spark, counts):
    with pytest.raises(AnalysisException):
        counts.write(make_df(spark, [("a",)], "key string"))


def test_loads_are_merged_and_replay_is_idempotent(spark, counts):
    counts.write(make_df(spark, [("a", 1), ("a", 2), (None, None)], COUNTS_SCHEMA), 0)
    for _ in range(2):
        counts.write(make_df(spark, [("a", 10), ("b", 5)], COUNTS_SCHEMA), 1)
    assert dict(collect_tuples(counts.read())) == {"a": 13, "b": 5, None: None}
    assert dict(collect_tuples(counts.read(before=1))) == {"a": 3, None: None}
    assert dict(collect_tuples(counts.read(since=1))) == {"a": 10, "b": 5}
    assert (
        counts.last_load(),
        counts.last_load(before=1),
        counts.last_load(before=0),
    ) == (1, 0, None)


def test_upsert_replaces_entire_row_and_ignores_older_versions(spark, tmp_path):
    schema = "key string, version int, value string"
    index = FolderTable(
        spark,
        str(tmp_path),
        schema,
        partial(latest_by_key, keys=["key"], order=["version"]),
    )
    index.write(make_df(spark, [("a", 1, "old"), ("b", 5, "new")], schema), 0)
    index.write(make_df(spark, [("a", 2, None), ("b", 4, "late")], schema), 1)
    assert sorted(collect_tuples(index.read())) == [("a", 2, None), ("b", 5, "new")]


def test_failed_write_or_compaction_leaves_table_unchanged(spark, counts):
    df = make_df(spark, [("a", 1)], COUNTS_SCHEMA).repartition(2)
    counts.write(df, 0)
    for failing_operation in (
        lambda: counts.write(fails_midway(df), 1),
        lambda: counts.compact(fails_midway),
    ):
        with pytest.raises(Exception, match="made-up failure"):
            failing_operation()
        assert collect_tuples(counts.read()) == [("a", 1)]
    counts.write(df, 1)
    assert collect_tuples(counts.read()) == [("a", 2)]


def test_read_ignores_files_without_success_marker(spark, counts):
    writer = make_df(spark, [("a", 1)], COUNTS_SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{counts.path}/loads-000000000-000000000-try1")
    assert counts.read().isEmpty()


def test_compaction_preserves_rows_and_does_not_break_open_readers(spark, counts):
    for load_id in range(2):
        counts.write(make_df(spark, [("a", 1)], COUNTS_SCHEMA), load_id)
    pre_compaction_df = counts.read()
    counts.compact()
    counts.write(make_df(spark, [("a", 1)], COUNTS_SCHEMA), 1)
    assert (
        collect_tuples(pre_compaction_df) == collect_tuples(counts.read()) == [("a", 2)]
    )
    assert len({Path(file).parent for file in counts.read().inputFiles()}) == 1
    assert len(counts.superseded()) == 3


def test_auto_compaction_merges_loads_into_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder_table, "GATHER_SPANS", (3, 9))
    counts = FolderTable(
        spark, str(tmp_path), COUNTS_SCHEMA, partial(sum_by_key, keys=["key"])
    )
    load_ids = [0, 1, 2, 4, 5, 7, 8, 10, 11, 13]
    for load_id in load_ids:
        counts.write(
            make_df(spark, [("a", 1), (str(load_id), load_id)], COUNTS_SCHEMA), load_id
        )
    assert dict(collect_tuples(counts.read())) == {"a": len(load_ids)} | {
        str(load_id): load_id for load_id in load_ids
    }
    assert dict(collect_tuples(counts.read(before=13)))["a"] == len(load_ids) - 1
    assert len({Path(file).parent for file in counts.read().inputFiles()}) == 3


def test_external_compaction_between_writes_loses_no_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder_table, "GATHER_SPANS", (4,))
    table = FolderTable(spark, str(tmp_path), COUNTS_SCHEMA)
    for load_id in range(3, 9):
        table.write(make_df(spark, [("a", load_id)], COUNTS_SCHEMA), load_id)
        if load_id == 5:
            FolderTable(spark, str(tmp_path), COUNTS_SCHEMA).compact()
    assert sorted(collect_tuples(table.read(), "n")) == [
        (load_id,) for load_id in range(3, 9)
    ]


def test_writer_deletes_superseded_folders_from_its_own_run_only(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_table, "GATHER_SPANS", (2, 4))
    with session_settings(spark, {RETENTION_SECONDS_CONF: 0}):
        for load_ids in ([0], range(1, 7)):
            table = FolderTable(spark, str(tmp_path), COUNTS_SCHEMA)
            for load_id in load_ids:
                table.write(make_df(spark, [("a", load_id)], COUNTS_SCHEMA), load_id)
    assert sorted(collect_tuples(table.read(), "n")) == [
        (load_id,) for load_id in range(7)
    ]
    assert table.superseded() == [f"{tmp_path}/loads-000000000-000000000-try1"]
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 7 + 1
    )
    assert all(any(block_dir.iterdir()) for block_dir in tmp_path.rglob("block-*"))


def test_listing_cost_per_write_stays_bounded_as_loads_accumulate(
    tmp_path, monkeypatch
):
    listed_entry_counts = []

    class CountingLocation:
        def __init__(self, spark, path):
            self.path = Path(path)

        def holds(self, name):
            return (self.path / name).exists()

        def names(self):
            names = [entry.name for entry in self.path.glob("*")]
            listed_entry_counts[-1] += len(names)
            return names

    def commit_part(part):
        (tmp_path / part.name / "_SUCCESS").mkdir(parents=True)
        folders.completed(part)

    monkeypatch.setattr("tidemill.sinks.load_folders.Location", CountingLocation)
    folders = LoadFolders(None, str(tmp_path), folder_table.GATHER_SPANS)
    for load_id in range(4200):
        listed_entry_counts.append(0)
        commit_part(folders.new_part(load_id, load_id))
        for _, compacted_part in folders.due_for_gathering(load_id):
            commit_part(compacted_part)
    assert listed_entry_counts[4097:4128] == listed_entry_counts[97:128]
    # A write that completes a block also lists its few ancestor directories.
    assert max(listed_entry_counts[3073:]) <= max(listed_entry_counts[2049:3073]) + 10
    assert [
        load_id
        for part in folders.current()
        for load_id in range(part.first, part.last + 1)
    ] == list(range(4200))


def test_single_write_partitions_rows_by_side(spark, tmp_path):
    table = FolderTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        sides=F.when(F.col("n") > 0, "good").otherwise("bad"),
    )
    table.write(make_df(spark, [("a", 1), ("b", None)], COUNTS_SCHEMA))
    assert sorted(collect_tuples(table.read())) == [("a", 1), ("b", None)]
    assert collect_tuples(
        spark.read.parquet(str(next(tmp_path.glob("*/side=bad"))))
    ) == [("b", None)]


def test_backfill_is_idempotent(spark, stored_tables, tmp_path):
    first_run, second_run = (
        row_multiset(
            profile_paged_backfill(spark, stored_tables / "sf0.001", str(tmp_path))
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert set(second_run.values()) == {1}


def test_drop_old_versions_is_idempotent_and_preserves_reads_from_cutoff(
    spark, tmp_path
):
    updates = [("a", 0), ("a", 5), ("a", 10), ("a", 20), ("b", 1), ("b", 2), ("c", 30)]
    messages = [
        make_message(n, make_api_response(make_profile(name, age=30 + n)), second)
        for n, (name, second) in enumerate(updates)
    ]
    table = FolderTable(
        spark, str(tmp_path), "custid string, batch_start timestamp, age bigint"
    )
    table.write(
        profiles.build_index_versions(
            profiles.decode_profiles(make_df(spark, messages, MESSAGES_SCHEMA)),
            ["age"],
            1,
        )
    )
    all_versions_df = table.read()
    for _ in range(2):
        table.compact(partial(profiles.drop_old_versions, cutoff=timestamp_at(10)))
        assert sorted(collect_tuples(table.read(), "custid", "batch_start")) == [
            *updates[1:4],
            *updates[5:],
        ]
    for second in (10, 25, 30):
        assert row_multiset(
            profiles.index_as_of(table.read(), timestamp_at(second))
        ) == row_multiset(profiles.index_as_of(all_versions_df, timestamp_at(second)))
