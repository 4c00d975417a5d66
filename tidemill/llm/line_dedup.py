"""Line-level deduplication: remove repeated runs of lines using a suffix array over line ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.documents import (
    DOC_KEY_COLUMNS,
    join_doc_attributes,
    text_key,
    temp_column_name,
    text_or_empty,
)
from tidemill.llm.suffix_array import (
    longest_common_prefixes,
    longest_previous_factors,
    suffix_array,
)
from tidemill.operators.joins import LookupTable
from tidemill.storage import scratch_tables, materialize_as_parquet

_HASH_COLUMNS = ("hash_a", "hash_b")

# A line of one or two words can repeat by chance, unless it is long (e.g. an address) or frequent (e.g. a footer).
_CHANCE_WORDS = 2
_LONG_CHARS = 50
_COMMON_COPIES = 20
# Per-line evidence that a run was copied. Scores are summed over a run, so two _WEAK lines equal one _SURE line.
_BLANK, _WEAK, _SURE = 0, 1, 2
# In scripts that are written without spaces, each character counts as a word.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
_WORD = rf"(?U)[{_UNSPACED_SCRIPTS}]|[^\s{_UNSPACED_SCRIPTS}]+"


def repeated_runs(docs: DataFrame, min_chars: int = 1, min_lines: int = 1) -> DataFrame:
    """Find the maximal runs of lines that also occur earlier in the corpus.

    Returns ``doc_id, text_key, first_line, n_lines, n_chars``. Lines are split on line feeds, indexed from 0
    and matched exactly by a 128-bit hash. An occurrence is earlier if it is in a document with a smaller id
    or at a lower line number in the same document. Runs may overlap but are never nested.

    Runs of any length are reported, except all-blank runs and coincidental repeats: runs whose only
    non-blank line has one or two words, is under 50 characters and occurs fewer than 20 times in the corpus.
    ``min_lines`` and ``min_chars`` (excluding line feeds) set additional minimum lengths.

    Null ids sort last, and ``text_key`` breaks ties between equal ids. Rows with the same id and text are
    treated as one document. Null and empty texts have no runs, long texts are not truncated, other columns
    are ignored, and empty input returns no rows.
    """
    if min_chars < 1 or min_lines < 1:
        raise ValueError("a run needs at least one line and one character")
    with scratch_tables(docs.sparkSession) as materialize:
        lines = materialize(_candidate_sequences(materialize(_hashed_lines(docs))))
        prefixes = longest_common_prefixes(
            suffix_array(lines, materialize), lines, materialize
        )
        matches = longest_previous_factors(prefixes, lines.count(), materialize).filter(
            F.col("length") >= min_lines
        )

        # Keep only the longest match ending on each line, since it contains all the others.
        last_pos = (F.col("pos") + F.col("length") - 1).alias("last")
        maximal_matches = matches.groupBy(last_pos).agg(
            F.min("pos").alias("pos"), F.max("length").alias("length")
        )
        running_totals = lines.select(
            F.col("pos").alias("last"),
            (F.col("chars_before") + F.col("chars")).alias("chars_through"),
            (F.col("evidence_before") + F.col("evidence")).alias("evidence_through"),
        )
        is_duplicate = F.col("evidence_through") - F.col("evidence_before") >= _SURE
        runs = (
            maximal_matches.join(running_totals, "last")
            .join(lines, "pos")
            .filter(is_duplicate)
            .select(
                *DOC_KEY_COLUMNS,
                F.col("line_no").alias("first_line"),
                F.col("length").cast("int").alias("n_lines"),
                (F.col("chars_through") - F.col("chars_before")).alias("n_chars"),
            )
        )
        return materialize_as_parquet(
            runs.filter(F.col("n_chars") >= min_chars), "repeated-runs"
        )


def delete_repeated_runs(
    docs: DataFrame,
    min_chars: int = 1,
    min_lines: int = 1,
    count_as: str = "lines_deleted",
) -> DataFrame:
    """Remove ``repeated_runs`` from each row's ``text`` and add the deleted line count as column ``count_as``.

    The first occurrence of each line is retained. A text with all its lines removed becomes empty, and null
    stays null. Other columns pass through unchanged, but an existing ``count_as`` column is replaced.
    """
    runs = repeated_runs(docs, min_chars, min_lines)
    delete_ranges = runs.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("first_line")).alias("starts"),
        F.sort_array(F.collect_list(F.col("first_line") + F.col("n_lines"))).alias(
            "ends"
        ),
    )
    temp_name = temp_column_name(docs)
    temp_col = F.col(temp_name)
    df = join_doc_attributes(
        docs, materialize_as_parquet(delete_ranges, "line-cuts"), "left"
    )
    # The explode stops Spark from inlining the split into the lambda below, where it would run once per range.
    ranges_with_lines = F.when(
        temp_col.isNotNull(), temp_col.withField("lines", F.split("text", "\n"))
    )
    df = df.withColumn(temp_name, F.explode(F.array(ranges_with_lines)))
    retained = F.struct(
        _retained_lines(temp_col).alias("kept"),
        F.array_size(temp_col["lines"]).alias("n_lines"),
    )
    df = df.withColumn(temp_name, F.explode(F.array(retained)))
    df = df.withColumn("text", F.coalesce(F.array_join(temp_col["kept"], "\n"), "text"))
    df = df.withColumn(
        temp_name, F.zeroifnull(temp_col["n_lines"] - F.array_size(temp_col["kept"]))
    )
    return (
        df
        if temp_name == count_as
        else df.drop(count_as).withColumnRenamed(temp_name, count_as)
    )


def _retained_lines(ranges: Column) -> Column:
    lines = ranges["lines"]
    keep_starts = F.array_prepend(ranges["ends"], 0)
    keep_ends = F.array_append(ranges["starts"], F.array_size(lines))

    def slice_lines(start: Column, end: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the entire lines array for every range.
        indices = F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())
        return F.transform(indices, lambda index: lines[index])

    return F.flatten(F.zip_with(keep_starts, keep_ends, slice_lines))


def _hashed_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select("doc_id", text_key(), "text")
    lines = keyed_docs.select(
        *DOC_KEY_COLUMNS,
        F.posexplode(F.split(text_or_empty(), "\n")).alias("line_no", "line"),
    )
    hash_cols = (F.xxhash64(F.lit(name), "line").alias(name) for name in _HASH_COLUMNS)
    evidence = _evidence_strength(F.col("line")).alias("evidence")
    return lines.select(
        *DOC_KEY_COLUMNS,
        "line_no",
        *hash_cols,
        F.length("line").alias("chars"),
        evidence,
    )


def _evidence_strength(line: Column) -> Column:
    is_strong = (F.length(line) >= _LONG_CHARS) | (
        F.regexp_count(line, F.lit(_WORD)) > _CHANCE_WORDS
    )
    return (
        F.when(~line.rlike(r"(?U)\S"), _BLANK).when(is_strong, _SURE).otherwise(_WEAK)
    )


def _candidate_sequences(lines: DataFrame) -> DataFrame:
    """Encode consecutive non-unique lines as sequences of ids, with positions in corpus order.

    A unique line cannot be part of a repeated run, so it acts as a sequence boundary.
    """
    duplicate_hashes = lines.groupBy(*_HASH_COLUMNS).count().filter(F.col("count") > 1)
    weak_counts = (
        lines.filter(F.col("evidence") == _WEAK)
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .count()
    )
    common_hashes = weak_counts.filter(F.col("count") >= _COMMON_COPIES).select(
        *_HASH_COLUMNS, F.lit(True).alias("is_common")
    )
    flagged = duplicate_hashes.join(common_hashes, list(_HASH_COLUMNS), "left")
    line_ids = LookupTable(
        flagged.select(
            *_HASH_COLUMNS, "is_common", F.monotonically_increasing_id().alias("symbol")
        ),
        *_HASH_COLUMNS,
    )
    evidence = F.when(F.col("is_common"), _SURE).otherwise(F.col("evidence"))
    symbols = (
        line_ids.join(lines)
        .withColumn("evidence", evidence)
        .drop(*_HASH_COLUMNS, "is_common")
        .distinct()
    )

    corpus_order = [F.asc_nulls_last("doc_id"), F.asc("text_key")]
    ordered = symbols.repartitionByRange(*corpus_order).sortWithinPartitions(
        *corpus_order, "line_no"
    )
    indexed = ordered.withColumn("pos", F.monotonically_increasing_id())
    running_window = Window.partitionBy(
        *DOC_KEY_COLUMNS, F.col("pos") - F.col("line_no")
    ).orderBy("pos")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return indexed.withColumns(
        {
            "start": F.min("pos").over(full_window),
            "end": F.max("pos").over(full_window) + 1,
            "chars_before": F.sum("chars").over(running_window) - F.col("chars"),
            "evidence_before": F.sum("evidence").over(running_window)
            - F.col("evidence"),
        }
    )
