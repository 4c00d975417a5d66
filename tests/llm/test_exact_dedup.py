import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_equals_sql,
    row_multiset,
    documents,
    generate_text,
)
from tidemill.llm import exact_dedup, queries, queries_sql
from tidemill.llm.exact_dedup import exact_duplicates, md5_bytes
from tidemill.operators.joins import LookupTable

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, generate_text(doc_id % 7 if doc_id % 3 else 0, 5))
        for doc_id in range(60)
    ),
    (70, "Same"),
    (71, "same"),
    (72, "same "),
    (None, "same"),
]


def brute_force_dedup(rows, choose):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, sha256(
            (text or "").encode()
        ).hexdigest()


@pytest.mark.parametrize(
    ("keep", "choose", "content_hash"),
    [("smallest", min, md5_bytes), ("largest", max, lambda text: F.length(text) % 2)],
    ids=["smallest id", "largest id, with a hash that collides all the time"],
)
def test_groups_byte_identical_texts(spark, keep, choose, content_hash):
    assert row_multiset(
        exact_duplicates(documents(spark, ROWS), keep, content_hash), "*"
    ) == row_multiset(brute_force_dedup(ROWS, choose))


def test_handles_skewed_groups_without_broadcast(spark, as_if_large):
    assert row_multiset(exact_duplicates(documents(spark, ROWS)), "*") == row_multiset(
        brute_force_dedup(ROWS, min)
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, stored_tables):
    report_df = queries.exact_copies(spark, str(stored_tables / "sf0.01"))
    assert_equals_sql(report_df, queries_sql.EXACT_COPIES, stored_tables / "sf0.01")


def test_plan_preaggregates_text_before_single_shuffle_without_python_udfs(
    spark, stored_tables, monkeypatch, capsys
):
    def explain_and_build_lookup(groups_df, *keys):
        groups_df.explain()
        return LookupTable(groups_df, *keys)

    monkeypatch.setattr(exact_dedup, "LookupTable", explain_and_build_lookup)
    queries.exact_copies(spark, str(stored_tables / "sf0.01")).explain()
    plans = capsys.readouterr().out
    (exchange_child,) = re.findall(r"Exchange .*\btext#.*\n(.*)", plans)
    assert (
        "partial_count" in exchange_child
        and plans.count("text:string") == 1
        and "Python" not in plans
    )
