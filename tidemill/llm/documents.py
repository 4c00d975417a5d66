"""Join computed attributes back to document rows, handling null and duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import fits_broadcast

DOC_KEY_COLUMNS = ("doc_id", "text_key")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_key() -> Column:
    """Hash the text to distinguish different documents that share an id."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def join_doc_attributes(docs: DataFrame, attributes: DataFrame, how: str) -> DataFrame:
    """Join documents to their materialized ``attributes`` on ``doc_id`` and ``text_key``.

    Join types that return the attributes put them in a single struct named ``temp_column_name(docs)``.
    The attributes are broadcast if their measured size is small enough, which avoids shuffling the text.
    """
    struct_name = temp_column_name(docs)
    packed = attributes.select(F.struct("*").alias(struct_name))
    join_condition = F.col("doc_id").eqNullSafe(F.col(struct_name)["doc_id"]) & (
        text_key() == F.col(struct_name)["text_key"]
    )
    return docs.join(
        F.broadcast(packed) if fits_broadcast(attributes) else packed,
        join_condition,
        how,
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``size`` rows of ``text, label``.

    ``labels`` has ``doc_id`` and ``label``. Null ids, labels other than 0 and 1, and extra columns in
    either input are ignored. Each id yields one example, using its maximum text and maximum label.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = (
        labels_by_id.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")).drop("doc_id")
    )
