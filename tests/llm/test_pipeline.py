from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, main, run
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    row_multiset,
    documents,
    generate_text,
)
from tidemill.storage import materialize_as_parquet

ITEM = generate_text(1000, 30)
PASSAGE = generate_text(1001, 60)
ARTICLE = generate_text(1002, 4000)
CLEAN_ROWS = [(doc_id, generate_text(doc_id, 20 + 5 * doc_id)) for doc_id in range(40)]
# Synthetic texts, deliberately corrupted for the test.
LOW_QUALITY_ROWS = [
    (doc_id, generate_text(doc_id, 60).upper().replace(" ", "$$$ "))
    for doc_id in range(40, 70)
]
INJECTED_ROWS = [
    (100, f"{generate_text(100, 40)}\n{PASSAGE}"),
    (101, f"{PASSAGE}\n{generate_text(101, 40)}"),
    (102, CLEAN_ROWS[5][1]),
    (103, ARTICLE),
    (104, ARTICLE.replace(" ", "  ", 1)),
    (105, f"{generate_text(105, 50)} {ITEM}"),
]


def write_corpus(data_dir, rows):
    tables = {
        "documents": {
            "doc_id": pa.array(dict(rows), pa.int64()),
            "text": pa.array(dict(rows).values(), pa.string()),
        },
        "labels": {"doc_id": range(70), "quality": [1] * 40 + [0] * 30},
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each stage, in order."""
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), CLEAN_ROWS + LOW_QUALITY_ROWS
    )
    results = [
        documents(
            spark, CLEAN_ROWS + LOW_QUALITY_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS
        ).withColumn("n_chars", F.length("text"))
    ]
    for name, stage in STAGES:
        results.append(
            materialize_as_parquet(stage(spark, results[-1], data_dir), name)
        )
    return results


def test_each_stage_removes_only_expected_documents(outputs):
    ids = [row_multiset(df, "doc_id") for df in outputs]
    low_quality_ids, *removed_downstream = (
        {doc_id for (doc_id,) in before - after}
        for before, after in zip(ids, ids[1:], strict=False)
    )
    assert set(range(40, 70)) <= low_quality_ids <= {*range(40, 70), 903, -909}
    assert removed_downstream == [{102}, {104, 901, 902, 906}, {105}, set()]
    assert (ids[-1][906,], ids[-1][907,], ids[-1][None,], ids[-1][900,]) == (1, 2, 2, 1)


def test_all_stages_except_last_preserve_columns(outputs):
    for df in outputs[1:-1]:
        assert df.dtypes == outputs[0].dtypes
        assert_extra_columns_unchanged(df)
        assert df.filter(~F.col("n_chars").eqNullSafe(F.length("text"))).isEmpty()


def test_tokens_decode_to_cleaned_text(outputs):
    cleaned_rows = outputs[-2].select("doc_id", "text").collect()
    assert (dict(cleaned_rows)[100], dict(cleaned_rows)[101]) == (
        INJECTED_ROWS[0][1],
        generate_text(101, 40),
    )
    digests = (
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in cleaned_rows
    )
    assert row_multiset(outputs[-1], "doc_id", "decoded_sha256") == row_multiset(
        digests
    )


def test_cli_reports_each_stage_and_reuses_outputs_on_rerun(spark, tmp_path, capsys):
    args = [
        write_corpus(tmp_path, CLEAN_ROWS + LOW_QUALITY_ROWS + INJECTED_ROWS),
        str(tmp_path / "run"),
    ]
    main(args)
    report = capsys.readouterr().out
    stage_counts = zip(STAGES, [46, 45, 44, 43, 43], strict=True)
    expected_lines = [
        f"{name}: {count} documents stored" for (name, _), count in stage_counts
    ]
    assert [line.partition(" in ")[0] for line in report.splitlines()] == expected_lines
    main(args)
    assert capsys.readouterr().out == report.replace(
        "documents stored", "documents reused"
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    tokens_df = run(spark, write_corpus(tmp_path, []))
    assert (
        tokens_df.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and tokens_df.count() == 0
    )
