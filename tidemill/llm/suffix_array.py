"""Generalized suffix arrays and longest common prefix (LCP) arrays of integer sequences, built by joins and sorts.

The input is a ``symbols`` table with columns ``pos, start, end, symbol``. ``pos`` is unique across all
sequences, and each sequence occupies the half-open range ``[start, end)``.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemill.llm.workers import prepare_workers
from tidemill.storage import Materializer

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def suffix_array(symbols: DataFrame, materialize: Materializer) -> DataFrame:
    """Assign each suffix a zero-based lexicographic ``rank``, breaking ties by position.

    Each row also includes ``before`` (the preceding symbol) and ``names`` (the ranks of its prefixes).
    """
    ordered = _rank_prefixes(symbols, materialize).orderBy("names", "pos")
    ordered = materialize(ordered.withColumn("rank", F.monotonically_increasing_id()))
    partition_id = F.shiftright("rank", _ROW_BITS)
    row_counts = dict(ordered.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    partition_offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[
        partition_id.cast("int")
    ]
    return ordered.withColumn(
        "rank", partition_offset + F.col("rank").bitwiseAND(2**_ROW_BITS - 1)
    )


def _rank_prefixes(symbols: DataFrame, materialize: Materializer) -> DataFrame:
    """Rank prefixes by prefix doubling: ``names[k]`` is an order-preserving id for a suffix's first 2^k symbols.

    Each iteration ranks the distinct pairs of adjacent prefixes. A suffix gets no more ranks once they cover
    its full length, and a sequence is finished once all its suffixes are covered, so later iterations
    process fewer rows.
    """
    length = F.col("end") - F.col("start")
    max_length = symbols.agg(F.max(length)).first()[0] or 0
    suffixes = symbols.select(
        "pos",
        "start",
        "end",
        F.lag("symbol").over(_sequence_window()).alias("before"),
        F.array("symbol").alias("names"),
    )
    columns, finished, width = suffixes.columns, [], 1
    while width < max_length:
        paired = materialize(
            suffixes.withColumn(
                "ahead", F.lead("names", width).over(_sequence_window())
            )
        )
        finished.append(paired.filter(length <= width).select(columns))
        active = paired.filter(F.col("ahead").isNotNull()).withColumn(
            "head", F.element_at("names", -1)
        )
        pairs = active.select("head", "ahead").distinct().orderBy("head", "ahead")
        ranked = active.join(
            materialize(pairs.withColumn("name", F.monotonically_increasing_id())),
            ["head", "ahead"],
        )
        short_suffixes = paired.filter((length > width) & F.col("ahead").isNull())
        suffixes = ranked.withColumn(
            "names", F.array_append("names", F.col("name"))
        ).select(columns)
        suffixes = suffixes.union(short_suffixes.select(columns))
        width = 2 * width
    return reduce(DataFrame.union, finished, suffixes)


def longest_common_prefixes(
    suffixes: DataFrame, symbols: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return ``rank, pos, lcp``: the LCP length of each suffix in a ``suffix_array`` and its predecessor.

    Prefix ranks bound that length to within a factor of two. Symbols are compared only between those bounds,
    and only for irreducible LCP values, which cannot be derived from the pair one position earlier. This
    takes O(n log n) comparisons at worst (Kärkkäinen et al., "Permuted longest-common-prefix
    array", 2009).
    """
    predecessors = suffixes.select(
        (F.col("rank") + 1).alias("rank"),
        F.struct("pos", "end", "before", "names").alias("other"),
    )
    matching_ranks = F.filter(
        F.zip_with("names", "other.names", lambda left, right: left == right),
        lambda is_equal: is_equal,
    )
    lcp_bound = F.pow(2, F.zeroifnull(F.array_size(matching_ranks))).cast("bigint")
    shorter_length = F.least(
        F.col("end") - F.col("pos"), F.col("other.end") - F.col("other.pos")
    )
    min_lcp = F.least(F.shiftright(lcp_bound, 1), shorter_length)
    max_lcp = F.when(F.col("before") == F.col("other.before"), min_lcp).otherwise(
        F.least(lcp_bound - 1, shorter_length)
    )
    pairs = materialize(
        suffixes.join(predecessors, "rank", "left").select(
            "rank",
            "pos",
            "start",
            F.col("other.pos").alias("other"),
            min_lcp.alias("low"),
            max_lcp.alias("high"),
        )
    )

    offsets = pairs.filter("low < high").select(
        "rank", "pos", "other", F.expr("explode(sequence(low, high - 1)) AS step")
    )
    probe_positions = offsets.select(
        "rank", "step", F.expr("explode(array(pos + step, other + step)) AS pos")
    )
    probes = probe_positions.join(symbols, "pos")
    comparisons = probes.groupBy("rank", "step").agg(
        (F.min("symbol") != F.max("symbol")).alias("differs")
    )
    mismatches = (
        comparisons.filter("differs")
        .groupBy("rank")
        .agg(F.min("step").alias("mismatch"))
    )
    # Match end positions are non-decreasing within a sequence, so a running max fills in the reducible LCP values.
    match_end = F.max(F.col("pos") + F.coalesce("mismatch", "high")).over(
        _sequence_window()
    )
    return pairs.join(mismatches, "rank", "left").select(
        "rank", "pos", (match_end - F.col("pos")).alias("lcp")
    )


def longest_previous_factors(
    prefixes: DataFrame,
    suffix_count: int,
    materialize: Materializer,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``pos, length``: the longest substring at each position that also starts at an earlier position.

    The length is the depth of the innermost LCP interval in which the suffix is not the earliest. An interval
    may contain a third of all suffixes, so the array is processed in blocks. Each block resolves all suffixes
    except the earliest of each interval that is open at its boundaries. Those are passed to the next level,
    which merges adjacent blocks.
    """
    prepare_workers()
    pending = prefixes.withColumn("length", F.lit(0).cast("bigint"))
    resolved, span = [], block_size
    while True:
        blocks = pending.withColumn("block", F.expr(f"rank div {span}")).groupBy(
            "block"
        )
        matches = materialize(
            blocks.applyInArrow(
                _resolve_block_matches,
                "rank bigint, pos bigint, lcp bigint, length bigint, open boolean",
            )
        )
        if span >= suffix_count:
            return reduce(DataFrame.union, resolved, matches).select("pos", "length")
        resolved.append(matches.filter("NOT open"))
        pending = matches.filter("open")
        span = span * block_size


def _resolve_block_matches(block: pa.Table) -> pa.Table:
    block = block.sort_by("rank")
    pos = block["pos"].to_numpy()
    lcp = block["lcp"].to_numpy().copy()
    next_lcp = np.append(lcp[1:], np.iinfo(np.int64).max)
    prev_match = _lcp_with_nearest_earlier(pos, lcp)
    next_match = _lcp_with_nearest_earlier(pos[::-1], next_lcp[::-1])[::-1]
    length = np.maximum.reduce([block["length"].to_numpy(), prev_match, next_match])

    # A suffix's LCP with any suffix outside the block is bounded by its LCP at the block boundary.
    is_open = length < np.maximum(
        np.minimum.accumulate(lcp), np.minimum.accumulate(next_lcp[::-1])[::-1]
    )
    open_indices = np.flatnonzero(is_open)
    lcp[open_indices] = np.minimum.reduceat(lcp, np.append(0, open_indices[:-1] + 1))
    return pa.table(
        {
            "rank": block["rank"],
            "pos": pos,
            "lcp": lcp,
            "length": length,
            "open": is_open,
        }
    )


def _lcp_with_nearest_earlier(positions: np.ndarray, lcp: np.ndarray) -> list[int]:
    """Return each suffix's LCP length with the nearest preceding entry that has a smaller position."""
    match_lengths, stack = [], []
    for position, match_length in zip(positions.tolist(), lcp.tolist(), strict=True):
        while stack and stack[-1][0] > position:
            match_length = min(match_length, stack.pop()[1])
        match_lengths.append(match_length if stack else 0)
        stack.append((position, match_length))
    return match_lengths


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("start").orderBy("pos")
