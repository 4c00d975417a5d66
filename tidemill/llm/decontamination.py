"""Finding benchmark passages in training documents through a positional index. Built-in expressions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.documents import DOC_KEY_COLUMNS, join_doc_attributes, text_or_empty
from tidemill.llm.inverted_index import PositionalIndex, index_terms
from tidemill.operators.joins import LookupTable
from tidemill.storage import scratch_folder, materialize_as_parquet


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """For each row: ``doc_id, text_key, n_words, n_hit, item_ids, contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. Every ``window_words`` consecutive words of an item are a
    window, and a shorter item is one window. ``n_hit`` counts the words of a document inside an occurrence
    of a window, and ``item_ids`` lists the items of those windows. A document is contaminated if it has
    hits, and they make up ``min_percent`` of its words. With ``slop``, near matches count as well; see
    ``PositionalIndex.find``.

    Null and empty texts have no words, on either side, and long ones are read whole. Each row is judged
    alone, also if it is repeated or its id is null. A repeated item id is listed once; an item without an
    id makes hits but is not listed. Other columns are ignored. Without documents there are no rows, and
    without items no hits.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = materialize_as_parquet(_windows(benchmark, window_words), "windows")
    with scratch_folder(docs.sparkSession) as folder:
        index = PositionalIndex.build(
            docs, f"{folder}/index", windows.select(F.explode("terms").alias("term"))
        )
        matches = index.find(windows, slop)
        sizes = materialize_as_parquet(index.documents, "word-counts")

    found = sizes.join(_count_covered_words(matches), "doc", "left").join(
        _matched_items(matches, windows), "doc", "left"
    )
    hits = F.zeroifnull("n_hit")
    return found.select(
        *DOC_KEY_COLUMNS,
        "n_words",
        hits.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((hits > 0) & (100 * hits >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **rule: int) -> DataFrame:
    """The rows, with all their columns, that ``contamination`` does not mark under the same ``rule``."""
    marked = (
        detect_contamination(docs, benchmark, **rule)
        .filter("contaminated")
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    return join_doc_attributes(
        docs, materialize_as_parquet(marked, "contaminated"), "left_anti"
    )


def _windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Each distinct window once, with the items that hold it."""
    items = benchmark.select(
        "item_id", index_terms(text_or_empty()).alias("words")
    ).filter(F.size("words") > 0)
    firsts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    started = items.select("item_id", "words", F.explode(firsts).alias("first"))
    windows = started.select(
        "item_id", F.slice("words", F.col("first"), width).alias("terms")
    )
    shared = windows.groupBy("terms").agg(F.collect_set("item_id").alias("item_ids"))
    return shared.withColumn("phrase", F.monotonically_increasing_id())


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """The size of the union of each document's matches: each adds what lies beyond those before it."""
    end = F.col("start") + F.col("length")
    before = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added = F.greatest(end - F.greatest("start", F.max(end).over(before)), F.lit(0))
    return (
        matches.select("doc", added.alias("added"))
        .groupBy("doc")
        .agg(F.sum("added").alias("n_hit"))
    )


def _matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    held = LookupTable(windows.select("phrase", "item_ids"), "phrase").join(
        matches.select("doc", "phrase").distinct()
    )
    items = held.select("doc", F.explode("item_ids").alias("item_id"))
    return items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
