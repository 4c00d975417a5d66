"""Exact deduplication by content hash, confirmed byte for byte. Built-in expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.documents import text_or_empty
from tidemill.operators.joins import LookupTable
from tidemill.operators.sieves import bloom_prefilter
from tidemill.storage import materialize_as_parquet

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """For each row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the ``smallest`` or ``largest`` id stays. Rows are grouped by a 128-bit
    hash first. The texts whose hash may be shared are then compared in full, so a collision never merges
    different texts. Each task compares its own copies and shuffles one of them, however large the group.
    Rows find their group again, without their texts, by that hash and the SHA-256 together.

    A null text equals the empty one, and length makes no difference. A null id stays only if its group
    has no other. Repeated rows each count and each get a result; those that carry ``keep_id`` are all
    ``kept``. Other columns are ignored, and an empty table gives no rows.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(f"keep must be one of {list(_KEEP_AGGREGATES)}, not {keep!r}")
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "hash", content_hash(F.col("text"))
    )
    hashes = materialize_as_parquet(
        texts.select("doc_id", "hash", _text_digest()), "hashes"
    )
    shared = hashes.groupBy("hash").count().filter(F.col("count") > 1).select("hash")

    same_bytes = bloom_prefilter(texts, shared).groupBy("hash", "text")
    groups = same_bytes.agg(
        _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"), F.count("*").alias("copies")
    )
    groups = groups.filter(F.col("copies") > 1).select(
        "hash", _text_digest(), "keeper", "copies"
    )

    keep_id = F.coalesce("keeper", "doc_id")
    return (
        LookupTable(groups, "hash", "text_sha256")
        .join(hashes, "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("copies", F.lit(1)).alias("group_size"),
            F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
            "text_sha256",
        )
    )


def _text_digest() -> Column:
    return F.sha2("text", 256).alias("text_sha256")
