"""Near-duplicate detection that links SimHash fingerprints whose Hamming balls intersect."""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemill.llm.documents import DOC_KEY_COLUMNS, join_doc_attributes, text_key
from tidemill.llm.workers import map_texts
from tidemill.operators.graphs import connected_components
from tidemill.operators.joins import LookupTable
from tidemill.storage import scratch_tables, materialize_as_parquet

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15

# A Hamming ball of half this radius already contains 43,745 variants.
_MAX_SUPPORTED_DISTANCE = 6


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id, text_key, fingerprint, component_id, group_size, kept``. Fingerprints within Hamming
    distance ``max_distance`` are linked, and each connected component is a group. Its ``component_id`` is
    its smallest document id, and that document is marked ``kept``. Fingerprints are deduplicated before the
    search, so a large group of exact duplicates costs no more to search than one document.

    Texts without words, including nulls, have fingerprint zero and form a group. Long texts are not
    truncated. Null ids sort last, and ``text_key`` breaks ties between equal ids. Duplicate rows are each
    counted and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    doc_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY_COLUMNS)
    with scratch_tables(docs.sparkSession) as materialize:
        hashed_docs = materialize(
            docs.select(
                "doc_id",
                text_key(),
                fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
            )
        )
        fingerprints = materialize(
            hashed_docs.groupBy("fingerprint").agg(
                F.min(doc_key).alias("first"), F.count("*").alias("copies")
            )
        )
        groups = LookupTable(
            _duplicate_groups(
                fingerprints, link_fingerprints(fingerprints, max_distance)
            ),
            "fingerprint",
        )
        canonical_key = F.coalesce("first", doc_key)
        result = groups.join(hashed_docs, "left").select(
            *DOC_KEY_COLUMNS,
            "fingerprint",
            canonical_key["doc_id"].alias("component_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (canonical_key == doc_key).alias("kept"),
        )
        return materialize_as_parquet(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` group, with all its columns, even if that row is duplicated."""
    duplicates = near_duplicates(docs, shingle_words, max_distance).filter(
        F.col("group_size") > 1
    )
    key_counts = duplicates.groupBy(*DOC_KEY_COLUMNS, "kept").count()
    duplicate_keys = materialize_as_parquet(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)), "surplus"
    )
    deduped_canonical_docs = join_doc_attributes(
        docs, duplicate_keys.filter("kept"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return join_doc_attributes(docs, duplicate_keys, "left_anti").union(
        deduped_canonical_docs
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if more than half of the XXH64 shingle hashes have it set.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle is
    counted, and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        text,
        lambda texts: pa.array(map(_simhash, texts, repeat(shingle_words)), pa.int64()),
        "bigint",
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges ``a, b`` that connect all distinct ``fingerprint`` values within ``max_distance`` of each other.

    Any two such values share a bit-flipped variant halfway between them. Each fingerprint emits all variants
    within half the distance, and those sharing a variant are linked to the smallest one. This star graph has
    the same connected components as linking all pairs. For an odd distance the two radii differ, and the hub
    must be within the inner radius. The Hamming ball size bounds the rows per variant, so the shuffle has no
    hot keys.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    hamming_ball = [
        sum(1 << bit for bit in bits)
        for radius in range(outer_radius + 1)
        for bits in combinations(range(64), radius)
    ]
    masks = F.from_json(
        F.lit(str(np.array(hamming_ball, np.uint64).view(np.int64).tolist())),
        "array<bigint>",
    )
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("flips"))
    # Shuffle the bit mask instead of the fingerprint with each variant, because masks compress much better.
    variants = exploded.select(
        F.col("fingerprint").bitwiseXOR(F.col("flips")).alias("variant"), "flips"
    )

    source_fingerprint = F.col("variant").bitwiseXOR(F.col("flips"))
    hub = F.min(F.when(F.bit_count("flips") <= inner_radius, source_fingerprint)).over(
        Window.partitionBy("variant")
    )
    candidate_pairs = (
        variants.select(hub.alias("a"), source_fingerprint.alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
    return candidate_pairs.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    )


def _duplicate_groups(fingerprints: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the canonical document (``first``) and group size for each fingerprint in a multi-row group."""
    components = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "component"
    )
    members = fingerprints.join(components, "fingerprint", "left").filter(
        "component IS NOT NULL OR copies > 1"
    )
    members = materialize_as_parquet(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    group_stats = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("group_size")
    )
    return (
        LookupTable(group_stats, "component")
        .join(members.select("fingerprint", "component"))
        .drop("component")
    )


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += batch.size
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0])
