"""Small synthetic corpora and assertion helpers for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Names of the operators' intermediate and output columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "_work _work_ text_key hash salt count label score pos col start end rank names symbol fingerprint kept "
    "term doc position ids chunk matches lines_deleted n_tokens a.b c`d"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta vo ri an el"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return (
        " ".join(
            "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r "),
    (903, "!!! ??? 123"),
    (None, generate_text(904, 30)),
    (None, generate_text(905, 30)),
    (906, generate_text(906, 30)),
    (906, generate_text(906, 30)),
    (907, generate_text(907, 30)),
    (907, generate_text(908, 30)),
    (-909, "İstanbul ÉCOLE école 漢字 😀\x00 end"),
    (910, generate_text(910, 30_000)),
    (911, "x" * 70_000),
]


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame with extra columns that collide with the library's."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(
            name, pa.array([f"my {name}"] * len(table), pa.string())
        )
    return spark.createDataFrame(table).coalesce(3)


def row_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset, ignoring order but preserving duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_extra_columns_unchanged(df: DataFrame) -> None:
    assert df.columns[:2] == ["doc_id", "text"]
    assert {row[2 : 2 + len(CONFLICTING_COLUMNS)] for row in df.collect()} == {
        tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
    }


def assert_equals_sql(result_df: DataFrame, query: str, data_dir: Path) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert row_multiset(result_df, "*") == row_multiset(expected.fetchall())
