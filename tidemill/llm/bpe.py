"""Byte-level BPE encoding and decoding, with long texts distributed across tasks as overlapping chunks.

A chunk may begin mid-word, so its first pre-tokens are provisional. However, the split pattern has no
lookbehind: once two adjacent chunks share a pre-token boundary, they split identically from there on.
Adjacent chunks are merged at such a boundary within their overlap.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.documents import DOC_KEY_COLUMNS, text_key, text_or_empty
from tidemill.llm.vocabulary import Codec, Vocabulary
from tidemill.llm.workers import map_texts, prepare_workers

# The end of a chunk can truncate the last pre-token and change how the previous one matches.
_UNSTABLE_PIECES = 2

# Larger blocks have a smaller fraction of distinct pre-tokens, and only those need BPE merging.
_BLOCK_BYTES = 1 << 21

_RESULT_SCHEMA = "ids array<int>, decoded binary"


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row as ``doc_id, ids``, without special tokens. The ids match an unchunked encoding.

    Chunks start every ``chunk_chars`` characters and overlap by ``overlap``. Single-chunk texts are encoded
    within their input partition, without a shuffle. ``round_trip`` adds the ``decoded`` bytes of the ids,
    using the same Python worker; a separate ``decode`` call would need a second worker per task.

    Null and empty texts produce no ids. Every input row has an output row, including duplicates and rows
    with a null ``doc_id``. Other columns are ignored, and empty input produces no rows.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")

    def build_result(ids: pa.Array) -> pa.Array:
        decoded = (
            vocabulary.codec().decode(ids)
            if round_trip
            else pa.nulls(len(ids), pa.binary())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    def encode_unchunked(texts: list[str]) -> pa.Array:
        codec = vocabulary.codec()
        return build_result(codec.encode(map(codec.split, texts)))

    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    is_long = F.length("text") >= chunk_chars + overlap
    unchunked_result = map_texts(
        F.col("text"), encode_unchunked, _RESULT_SCHEMA, _BLOCK_BYTES
    )
    unchunked_df = texts_df.filter(~is_long).select(
        "doc_id", unchunked_result.alias("result")
    )
    chunks_df = _encode_chunks(
        _cut(texts_df.filter(is_long), chunk_chars, overlap),
        vocabulary,
        chunk_chars,
        overlap,
    )
    results_df = unchunked_df.union(
        _merge_chunks(chunks_df, vocabulary, build_result)
    ).select("doc_id", "result.*")
    return results_df if round_trip else results_df.drop("decoded")


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to concatenated bytes, which may be invalid UTF-8 as a token can hold a partial character.

    Null input returns null, and an out-of-vocabulary id raises an error.
    """
    prepare_workers()

    @F.arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return vocabulary.codec().decode(id_lists)

    return decoded(ids)


def _cut(texts_df: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks shuffled across tasks. Only a text's last chunk is shorter than ``stride + overlap``."""

    def split_into_chunks(texts: list[str]) -> pa.Array:
        chunk_lists = [
            [
                text[start : start + stride + overlap]
                for start in range(0, len(text) - overlap + 1, stride)
            ]
            for text in texts
        ]
        return pa.array(chunk_lists, pa.list_(pa.string()))

    chunk_lists_df = texts_df.select(
        "doc_id",
        text_key(),
        map_texts(F.col("text"), split_into_chunks, "array<string>").alias("chunks"),
    )
    chunks_df = chunk_lists_df.select(
        *DOC_KEY_COLUMNS, F.posexplode_outer("chunks").alias("chunk_no", "chunk")
    )
    return chunks_df.groupBy(*chunks_df.columns).agg(
        F.count("*").cast("int").alias("copies")
    )


def _encode_chunks(
    chunks_df: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    @F.arrow_udf("ids array<int>, in_step boolean")
    def encode_chunk_batch(texts: pa.Array, chunk_numbers: pa.Array) -> pa.Array:
        codec = vocabulary.codec()
        numbered_chunks = zip(texts.to_pylist(), chunk_numbers.to_pylist(), strict=True)
        pretokens, is_aligned = zip(
            *(
                _pretokenize_chunk(codec, *chunk, stride, overlap)
                for chunk in numbered_chunks
            ),
            strict=True,
        )
        return pa.StructArray.from_arrays(
            [codec.encode(pretokens), pa.array(is_aligned)], ["ids", "in_step"]
        )

    return chunks_df.select(
        *DOC_KEY_COLUMNS,
        "copies",
        "chunk_no",
        encode_chunk_batch("chunk", "chunk_no").alias("own"),
    )


def _pretokenize_chunk(
    codec: Codec, chunk: str, chunk_no: int, stride: int, overlap: int
) -> tuple[list[str], bool]:
    """Return the pre-tokens between a chunk's two split points, and whether it aligns with the next chunk.

    A split point is the last stable pre-token boundary in the overlap, so both chunks can compute it independently.
    """

    def find_split_point(overlap_text: str) -> int:
        return sum(map(len, codec.split(overlap_text)[:-_UNSTABLE_PIECES]))

    start = find_split_point(chunk[:overlap]) if chunk_no else 0
    pretokens = codec.split(chunk[start:])
    if len(chunk) < stride + overlap:
        return pretokens, True
    end = stride + find_split_point(chunk[stride:])
    boundaries = list(
        accumulate(map(len, pretokens[:-_UNSTABLE_PIECES]), initial=start)
    )
    if end in boundaries:
        return pretokens[: boundaries.index(end)], True
    return codec.split(chunk[start:end]), False


def _merge_chunks(
    chunks_df: DataFrame,
    vocabulary: Vocabulary,
    build_result: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Concatenate the token ids of each text's chunks.

    Adjacent chunks cannot align when one pre-token spans their entire overlap. The text from the first
    misaligned chunk onward is then decoded from its provisional ids and re-encoded in a single pass.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def merge_ids(aligned_ids: pa.Array, provisional_ids: pa.Array) -> pa.Array:
        codec = vocabulary.codec()
        reencoded_ids = codec.encode(
            codec.split(raw.decode())
            for raw in codec.decode(provisional_ids).to_pylist()
        )
        ids = [
            np.concatenate([head.values, tail.values])
            for head, tail in zip(aligned_ids, reencoded_ids, strict=True)
        ]
        return build_result(pa.array(ids, pa.list_(pa.int32())))

    grouped_df = chunks_df.groupBy(*DOC_KEY_COLUMNS, "copies").agg(
        F.sort_array(F.collect_list(F.struct("chunk_no", "own.ids")))["ids"].alias(
            "parts"
        ),
        F.coalesce(
            F.min(F.when(~F.col("own.in_step"), F.col("chunk_no"))),
            F.max("chunk_no") + 1,
        ).alias("sure"),
    )
    aligned_parts = F.slice("parts", 1, F.col("sure"))
    provisional_parts = F.slice("parts", F.col("sure") + 1, F.size("parts"))
    merged_df = grouped_df.withColumn(
        "result", merge_ids(F.flatten(aligned_parts), F.flatten(provisional_parts))
    )
    return merged_df.select(
        F.explode(F.array_repeat("doc_id", F.col("copies"))).alias("doc_id"), "result"
    )
