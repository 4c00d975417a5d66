"""A positional inverted index with phrase and proximity search. Uses only built-in Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.llm.documents import text_key, text_or_empty
from tidemill.operators.joins import LookupTable
from tidemill.operators.sieves import bloom_prefilter
from tidemill.storage import scratch_tables, materialize_as_parquet

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Sentinel term for the last posting of each document. Its position equals the word count.
_END_MARKER = ""

# Size of the id range that ``monotonically_increasing_id`` reserves for each partition.
_DOCS_PER_SHARD = 2**33


def index_terms(text: Column) -> Column:
    """Tokenize text into index terms: split on non-alphanumeric ASCII characters and lowercase A-Z."""
    return F.transform(_split_words(text), _lower_ascii)


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings ``term, doc, position``, where ``doc`` is a surrogate id for each indexed row.

    The index is sharded by document: each file holds the posting lists for its own documents, grouped by
    term. Building it therefore needs no shuffle, and a frequent term's postings are spread across all files.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, vocabulary: DataFrame | None = None
    ) -> PositionalIndex:
        """Index every row at ``path``. If ``vocabulary`` is given, only its ``term`` values are searchable."""
        numbered_docs = docs.select(
            F.monotonically_increasing_id().alias("doc"),
            F.struct("doc_id", text_key()).alias("owner"),
            "text",
        )
        words = numbered_docs.select(
            "doc",
            "owner",
            F.posexplode(F.array_append(_split_words(text_or_empty()), _END_MARKER)),
        )
        postings = words.select(
            _lower_ascii(F.col("col")).alias("term"),
            "doc",
            F.col("pos").alias("position"),
            F.when(F.col("col") == _END_MARKER, F.col("owner")).alias("owner"),
        )
        if vocabulary is not None:
            postings = bloom_prefilter(
                postings,
                vocabulary.select("term").union(
                    docs.sparkSession.range(1).select(F.lit(_END_MARKER))
                ),
            )
        # Sort by the term's hash instead of the term itself so Spark can use radix sort.
        postings.sortWithinPartitions(F.hash("term")).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.parquet(path))

    @property
    def documents(self) -> DataFrame:
        """``doc, doc_id, text_key, n_words`` for each indexed row, including rows with no words."""
        end_markers = self.postings.filter(F.col("term") == _END_MARKER)
        return end_markers.select(
            "doc", "owner.*", F.col("position").cast("bigint").alias("n_words")
        )

    def find(
        self, phrases: DataFrame, slop: int = 0, shards_per_batch: int = 4096
    ) -> DataFrame:
        """Return ``phrase, doc, start, length`` for every match of ``phrases`` (a unique ``phrase`` id and its ``terms``).

        The first term is at ``start``, and every other term is within ``slop`` of its expected position.
        A slop of 0 matches exact phrases; higher values allow insertions and transpositions. Candidate starts
        come from the posting list of the phrase's rarest term, shifted by its offset. They are intersected
        with the second rarest list first, so only a few candidates are checked against frequent terms.

        A Bloom filter drops postings of documents with no candidates before the shuffle. Large indexes are
        searched ``shards_per_batch`` shards at a time to avoid saturating the filter.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        with scratch_tables(phrases.sparkSession) as materialize:
            terms = materialize(
                self._by_rarity(phrases).withColumn(
                    "slack", F.when(F.col("offset") > 0, slop).otherwise(0)
                )
            )
            (max_doc,), step = (
                self.documents.agg(F.max("doc")).first(),
                shards_per_batch * _DOCS_PER_SHARD,
            )
            batch_filters = (
                F.col("doc").between(first_doc, first_doc + step - 1)
                for first_doc in range(0, (max_doc or 0) + 1, step)
            )
            batches = (
                PositionalIndex(self.postings.filter(batch_filter))
                for batch_filter in batch_filters
            )
            return reduce(DataFrame.union, (batch._search(terms) for batch in batches))

    def _search(self, terms: DataFrame) -> DataFrame:
        with scratch_tables(terms.sparkSession) as materialize:
            candidates = materialize(self._propose(terms.filter(F.col("rarity") == 1)))
            rarest_two = terms.filter(F.col("rarity") <= 2).withColumn(
                "needed", F.least("length", F.lit(2))
            )
            candidates = materialize(
                self._intersect(candidates, rarest_two).drop("length")
            )
            return materialize_as_parquet(
                self._intersect(
                    candidates, terms.withColumn("needed", F.col("length"))
                ),
                "matches",
            )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        terms = phrases.select(
            "phrase",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        term_counts = (
            bloom_prefilter(self.postings, terms.select("term")).groupBy("term").count()
        )
        rarity_window = Window.partitionBy("phrase").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        return (
            LookupTable(term_counts, "term")
            .join(terms, "left")
            .withColumn("rarity", F.row_number().over(rarity_window))
        )

    def _propose(self, terms: DataFrame) -> DataFrame:
        postings = LookupTable(terms, "term").join(self._lists_of(terms))
        return postings.select(
            "phrase",
            "doc",
            _explode_nearby_positions(F.col("position") - F.col("offset")).alias(
                "start"
            ),
        )

    def _intersect(self, candidates: DataFrame, terms: DataFrame) -> DataFrame:
        """Keep the candidate starts where all ``needed`` of the phrase's ``terms`` occur at an allowed position."""
        candidate_terms = LookupTable(terms, "phrase").join(candidates)
        allowed_positions = candidate_terms.withColumn(
            "position", _explode_nearby_positions(F.col("start") + F.col("offset"))
        )
        postings = bloom_prefilter(self._lists_of(terms), candidates.select("doc"))
        matched_terms = allowed_positions.join(
            postings, ["doc", "position", "term"], "left_semi"
        )
        match_counts = matched_terms.groupBy(
            *candidates.columns, "length", "needed"
        ).agg(F.count_distinct("offset").alias("found"))
        return match_counts.filter(F.col("found") == F.col("needed")).drop(
            "found", "needed"
        )

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        return bloom_prefilter(self.postings.drop("owner"), terms.select("term"))


def _explode_nearby_positions(position: Column) -> Column:
    return F.explode(F.sequence(position - F.col("slack"), position + F.col("slack")))


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATORS), "")


def _lower_ascii(word: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )
