"""Extract positional fields from delimited lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for an expensive expression.

    Spark pushes a filter below a projection by inlining the expression, which would evaluate it
    twice. It cannot push the filter below a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_named_fields(
    lines: DataFrame, fields: Column, field_positions: Mapping[str, int]
) -> DataFrame:
    """Add ``field_count`` and a column for each entry in ``field_positions``, null where a line has too few fields."""
    field_columns = {
        name: F.get("_fields", position) for name, position in field_positions.items()
    }
    with_fields = with_column_no_pushdown(lines, "_fields", fields)
    return with_fields.withColumns(
        {"field_count": F.array_size("_fields"), **field_columns}
    ).drop("_fields")
