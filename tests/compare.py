"""Helpers for comparing a result against a DuckDB reference query over the same source tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tidemill.sources.tables import SCHEMAS


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(result: pa.Table, query: str, data_dir) -> int:
    """Assert that the schema and rows match the query result, ignoring row order, and return the row count."""
    actual = _strip_timezones(result)
    with connect(data_dir) as connection:
        expected = _strip_timezones(pa.table(connection.sql(query)))
    assert _schema_fields(actual) == _schema_fields(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows, strict=False):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _schema_fields(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, since floating-point sums may differ due to rounding."""
    sort_columns = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
