import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.corpus import row_multiset
from tidemill.llm.stages import files_digest, run_stages


def keep(condition):
    return lambda spark, docs_df, data_dir: docs_df.filter(condition)


EVEN = ("even", keep("id % 2 = 0"))
SMALL = ("small", keep("id < 6"))
POSITIVE = ("positive", keep("id > 0"))


def run_and_collect(spark, run_dir, stages, source="input"):
    results = list(run_stages(stages, spark.range(10), "", str(run_dir), source))
    return [result.reused for result in results], sorted(
        row_id for (row_id,) in row_multiset(results[-1].rows, "id").elements()
    )


def test_run_resumes_from_stage_that_failed_during_write(spark, tmp_path):
    def failing_stage(spark, docs_df, data_dir):
        return docs_df.filter(F.assert_true(F.col("id") < 8).isNull())

    with pytest.raises(PySparkException):
        run_and_collect(spark, tmp_path, [EVEN, ("small", failing_stage), POSITIVE])
    (partial_output,) = (tmp_path / "small").iterdir()

    assert run_and_collect(spark, tmp_path, [EVEN, SMALL, POSITIVE]) == (
        [True, False, False],
        [2, 4],
    )
    assert run_and_collect(spark, tmp_path, [EVEN, SMALL, POSITIVE]) == (
        [True, True, True],
        [2, 4],
    )
    assert partial_output.exists()


def test_output_is_reused_only_if_source_and_upstream_stages_match(spark, tmp_path):
    assert run_and_collect(spark, tmp_path, [EVEN, POSITIVE]) == (
        [False, False],
        [2, 4, 6, 8],
    )
    assert run_and_collect(spark, tmp_path, [EVEN, SMALL, POSITIVE]) == (
        [True, False, False],
        [2, 4],
    )
    assert run_and_collect(spark, tmp_path, [EVEN, POSITIVE], source="other") == (
        [False, False],
        [2, 4, 6, 8],
    )


def test_digest_changes_when_file_is_added_or_overwritten(spark, tmp_path):
    def write_and_digest(file_name, num_rows):
        pq.write_table(
            pa.table({"id": pa.array(range(num_rows), pa.int64())}),
            tmp_path / file_name,
        )
        return files_digest(spark.read.parquet(str(tmp_path)))

    digests = [
        write_and_digest(*file_spec)
        for file_spec in [("a", 0), ("a", 1), ("b", 1), ("b", 50)]
    ]
    assert len(set(digests)) == 4
    assert files_digest(spark.read.parquet(str(tmp_path))) == digests[-1]
