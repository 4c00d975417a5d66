"""Helpers for building small test inputs. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.sources.tables import MESSAGES_SCHEMA

START = datetime(2024, 1, 31, 18, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_message(
    offset: int,
    value,
    seconds: float = 0,
    *,
    key=None,
    topic: str = "t",
    partition: int = 0,
) -> tuple:
    """Build a message log row, serializing the value as JSON unless it is a string or None."""
    payload = value if value is None or isinstance(value, str) else json.dumps(value)
    return topic, partition, offset, timestamp_at(seconds), key, payload


def messages(spark: SparkSession, *values) -> DataFrame:
    return make_df(
        spark,
        [make_message(offset, value) for offset, value in enumerate(values)],
        MESSAGES_SCHEMA,
    )


def make_transaction(custid, city="Ashby", amount=1, **overrides) -> dict:
    return {
        "custid": custid,
        "firstname": "Noor",
        "city": city,
        "transactamt": amount,
        **overrides,
    }


def make_profile(
    username,
    age=33,
    birth_date="1990-06-15T08:30:00.000Z",
    *,
    place=("10.5", "20.5"),
    **overrides,
) -> dict:
    coordinates = dict(zip(("latitude", "longitude"), place, strict=True))
    return {
        "name": {"first": "Noor"},
        "location": {
            "city": "Ashby",
            "state": "Vale",
            "country": "Norland",
            "coordinates": coordinates,
        },
        "email": f"{username}@mail.example",
        "login": {"username": username},
        "dob": {"date": birth_date, "age": age},
        "cell": "(000) 555-0100",
        **overrides,
    }


def make_api_response(*profiles, page=1) -> dict:
    return {"results": list(profiles), "info": {"page": page}}


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, converting timestamps to seconds since ``START``."""

    def normalize(value):
        return (
            (value.astimezone(UTC) - START).total_seconds()
            if isinstance(value, datetime)
            else value
        )

    return [
        tuple(map(normalize, row))
        for row in (df.select(*columns) if columns else df).collect()
    ]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_tuples(df, *columns))


def append_parquet_file(folder: Path, rows, schema: str) -> None:
    """Add a Parquet file that a stream will read after those already in the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.glob("*.parquet")))
    staging_path = folder / ".incoming"
    pq.write_table(make_arrow_table(rows, schema), staging_path)
    os.utime(staging_path, (timestamp_at(file_index).timestamp(),) * 2)
    staging_path.rename(folder / f"{file_index:04d}.parquet")


class FileStreamSource:
    """A streaming file source in which each ``add`` call produces one micro-batch."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: str = MESSAGES_SCHEMA
    ):
        self._spark, self._schema = spark, schema
        self.folder = folder
        folder.mkdir(parents=True)

    def add(self, *rows) -> FileStreamSource:
        append_parquet_file(self.folder, rows, self._schema)
        return self

    def stream(self) -> DataFrame:
        return (
            self._spark.readStream.schema(self._schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )
