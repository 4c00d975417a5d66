import random
from base64 import b64decode
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents
from tidemill.llm import bpe, queries

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "l",
    "re",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "a",
    "Zoë",
    "7",
    "42",
    "!",
    "漢",
    "😀",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.rank_lines.splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
def test_codec_matches_tiktoken_and_round_trips(vocabulary, expected_ids, text):
    codec = vocabulary.codec()
    ids = codec.encode([codec.split(text)])
    assert ids.to_pylist() == [expected_ids(text)]
    assert codec.decode(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(32_768, 256), (40, 24), (9, 5)])
def test_chunked_encoding_matches_full_text_encoding(
    spark, vocabulary, expected_ids, chunk_chars, overlap
):
    rng = random.Random(overlap)
    rows = [(n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n))) for n in range(150)]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "a" + " " * 300 + "b <|endoftext|>"),
        *[(None, "one two " * 5000)] * 2,
    ]
    encoded_df = bpe.encode(
        documents(spark, rows), vocabulary, chunk_chars, overlap, round_trip=True
    )
    assert row_multiset(encoded_df, "*") == row_multiset(
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_decode_preserves_nulls_and_incomplete_utf8(spark, vocabulary, expected_ids):
    ids_df = spark.createDataFrame(
        [(1, None), (2, []), (3, expected_ids("𓀀")[:1])], "n int, ids array<int>"
    )
    decoded_df = ids_df.select("n", bpe.decode(F.col("ids"), vocabulary))
    assert dict(decoded_df.collect()) == {1: None, 2: b"", 3: b"\xf0"}


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_round_trip_report_matches_expected_digests(spark, stored_tables, expected_ids):
    def build_expected_row(doc):
        ids = expected_ids(doc["text"])
        hash_inputs = (",".join(map(str, ids)), doc["text"])
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    stored_docs = pq.read_table(
        stored_tables / "sf0.01" / "documents.parquet"
    ).to_pylist()
    assert row_multiset(
        queries.token_round_trip(spark, str(stored_tables / "sf0.01")), "*"
    ) == row_multiset(map(build_expected_row, stored_docs))
