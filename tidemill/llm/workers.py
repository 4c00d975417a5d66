"""Helpers for applying Python functions to text on the executors, in blocks of bounded byte size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemill.storage import Location, new_work_folder

# Small enough for the arrays derived from a block to fit in the CPU cache.
BLOCK_BYTES = 1 << 18

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    text: Column,
    work: Callable[[list[str]], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``work`` to blocks of whole texts in an Arrow UDF. It must return one value per text.

    A block holds about ``block_bytes`` and may exceed that by its last text. Nulls are passed as empty
    strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    prepare_workers()

    @F.arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        blocks = slice_by_size(texts, pc.binary_length(texts).to_numpy(), block_bytes)
        return pa.concat_arrays(
            [
                work([raw.decode(errors="replace") for raw in block.to_pylist()])
                for block in blocks
            ]
        )

    return process_batch(F.coalesce(text, F.lit("")).cast("binary"))


def slice_by_size(
    values: pa.Array, sizes: np.ndarray, target_size: int
) -> Iterator[pa.Array]:
    """Split an array into consecutive slices whose ``sizes`` sum to about ``target_size``."""
    weights = sizes.astype(np.int64) + 1
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(weights) - weights) // target_size)) + 1
    )
    for start, end in zip(
        [0, *split_points], [*split_points, len(values)], strict=True
    ):
        yield values[start:end]


def list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.Array:
    """Group consecutive ``values`` into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def prepare_workers() -> None:
    """Make the library importable on the executors and cap the byte size of Arrow batches.

    Spark sizes batches by row count, a poor measure for text. A limit already set on the session is preserved.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "4m")
    _ship_package_once(spark.sparkContext.applicationId)


@cache
def _ship_package_once(application_id: str) -> None:
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("tidemill"), "tidemill"):
            archive.writestr(name, source)
    path = f"{new_work_folder(spark, f'tidemill-{application_id}')}.zip"
    Location(spark, path).write(buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
