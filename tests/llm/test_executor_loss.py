"""Verify that multi-step operators return the same rows when an executor is lost after each step."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import row_multiset, documents, generate_text
from tests.test_executor_loss import simulate_executor_loss
from tidemill.llm.chats import format_chats
from tidemill.llm.decontamination import detect_contamination
from tidemill.llm.exact_dedup import exact_duplicates
from tidemill.llm.line_dedup import repeated_runs
from tidemill.llm.simhash import near_duplicates

ROWS = [
    (doc_id, f"{generate_text(doc_id % 4, 20)}\n{generate_text(10 + doc_id % 6, 20)}")
    for doc_id in range(40)
]


def overlap_with_the_first_text(docs):
    return detect_contamination(
        docs, docs.filter("doc_id = 0").selectExpr("doc_id AS item_id", "text")
    )


def chats_of_three_texts(docs):
    return format_chats(
        docs.selectExpr(
            "doc_id div 3 AS conv_id",
            "doc_id % 3 AS turn",
            "'assistant' AS role",
            "text",
        )
    )


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicates,
        repeated_runs,
        near_duplicates,
        overlap_with_the_first_text,
        chats_of_three_texts,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, monkeypatch, operator):
    docs = documents(spark, ROWS).repartition(3)
    expected_rows = row_multiset(operator(docs), "*")
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    result_df = operator(docs)
    simulate_executor_loss(spark)
    assert expected_rows and row_multiset(result_df, "*") == expected_rows
