"""Key lookups that read only the rows a trigger needs, regardless of table size."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import LookupTable
from tidemill.operators.sieves import bloom_prefilter
from tidemill.session import MAX_IN_LIST_KEYS, rows_per_bucket
from tidemill.storage import WorkFolder, cut_lineage


class LookupKeys:
    """The values of the integer key column ``name`` in ``facts``, which must return the same rows on every read.

    A live trigger has few keys, so they are ``listed`` in an IN predicate pushed down to the Parquet reader. A backlog
    would touch every file anyway, so it uses a Bloom filter. Both are prefilters and must be followed by a join.
    """

    def __init__(self, facts: DataFrame, name: str):
        self.name = name
        self._keys = facts.select(F.col(name).cast("bigint"))
        key_counts = self._keys.groupBy(name).agg(
            F.count("*").alias("facts"), F.xxhash64(name).alias("hash")
        )
        top_keys = (
            key_counts.orderBy(F.desc("facts")).limit(MAX_IN_LIST_KEYS + 1).collect()
        )
        self.most_facts = top_keys[0].facts if top_keys else 0
        self.hashes = {row[name]: row.hash for row in top_keys if row[name] is not None}
        self.listed = len(top_keys) <= MAX_IN_LIST_KEYS

    def keep(self, rows: DataFrame) -> DataFrame:
        """Filter to the rows that match one of the keys. The result may include false positives."""
        return (
            rows.filter(_build_in_predicate(self.name, set(self.hashes)))
            if self.listed
            else bloom_prefilter(rows, self._keys)
        )

    def lookup(self, rows: DataFrame, *extra_keys: str) -> LookupTable:
        """Materialize ``rows`` as a lookup table for joining to these facts."""
        return LookupTable(rows, self.name, *extra_keys, facts_per_key=self.most_facts)


class KeyedTable:
    """A materialized table for streaming lookups by an integer ``key``, at a cost that scales with the trigger size.

    The table is rewritten once, hash-partitioned and sorted by key, with small Parquet pages. A lookup
    reads only the partitions and pages that contain its keys. ``close`` deletes the files.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._folder = WorkFolder(rows.sparkSession, "keyed")
        self.whole = LookupTable(
            rows.withColumn(key, F.col(key).cast("bigint")),
            key,
            store=self._folder.store,
        )
        self._bucket_count = self.whole.count // rows_per_bucket(rows.sparkSession) + 1

    def matching(self, facts: DataFrame) -> LookupTable:
        """Return a lookup table whose join to ``facts`` is equivalent to joining the full table."""
        if self.whole.is_small:
            return self.whole
        keys = LookupKeys(facts, self._key)
        return keys.lookup(self.rows_for(keys))

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Like ``LookupTable.join``, for facts that are joined only once."""
        facts = facts if self.whole.is_small else cut_lineage(facts)
        return self.matching(facts).join(facts, how)

    def rows_for(self, keys: LookupKeys) -> DataFrame:
        if self.whole.is_small or not keys.listed:
            return keys.keep(self.whole.rows)
        buckets = {key_hash % self._bucket_count for key_hash in keys.hashes.values()}
        return keys.keep(
            self._in_buckets.filter(_build_in_predicate("bucket", buckets))
        ).drop("bucket")

    def close(self) -> None:
        self._folder.close()

    @cached_property
    def _in_buckets(self) -> DataFrame:
        path = f"{self._folder.path}/buckets"
        bucketed_df = self.whole.rows.withColumn(
            "bucket", F.pmod(F.xxhash64(self._key), self._bucket_count)
        )
        # Rebalancing splits a hot key's bucket across as many tasks and files as needed.
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", self._key
        )
        sorted_df.write.partitionBy("bucket").option(
            "parquet.page.row.count.limit", 1024
        ).parquet(path)
        return bucketed_df.sparkSession.read.schema(bucketed_df.schema).parquet(path)


def _build_in_predicate(column: str, values: set[int]) -> str:
    # Build a SQL string because ``isin`` would make one JVM call per value.
    return (
        f"{column} IN ({', '.join(f'{value}L' for value in sorted(values))})"
        if values
        else "false"
    )
