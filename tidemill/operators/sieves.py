"""Prefilter a large table with a fixed-size Bloom filter to reduce shuffle volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_BITS_CONF = "spark.tidemill.sieve.addressBits"


def bloom_prefilter(
    df: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return rows that may match ``keys`` on its columns or, with ``left_anti``, rows that definitely do not.

    There are no false negatives, but false positives are possible, so an exact join must follow. Keys are
    hashed into a broadcast bitmap of 2^26 bits by default. Its size is bounded regardless of key count; more
    keys only raise the false positive rate. The key columns must have the same types on both sides.
    """
    num_words = 2 ** (int(df.sparkSession.conf.get(BLOOM_FILTER_BITS_CONF, "26")) - 6)
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftright(key_hash, 6).bitwiseAND(num_words - 1)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return df.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0),
        how,
    )
