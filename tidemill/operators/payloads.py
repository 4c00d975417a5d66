"""JSON payload profiling: schema inference, schema drift and malformed message detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.documents import (
    ANY_DOCUMENT_SCHEMA,
    json_documents,
    json_kind,
    json_shape,
    malformed_reason,
)
from tidemill.functions.times import hour_start
from tidemill.operators.joins import LookupTable
from tidemill.operators.logs import MESSAGE_ID
from tidemill.session import target_parallelism
from tidemill.storage import cut_lineage

_LEVELS_PER_PASS = 4
_CONTAINER_KINDS = ("object", "list")


def find_malformed_messages(
    messages: DataFrame, schema: str = ANY_DOCUMENT_SCHEMA
) -> DataFrame:
    """Return the messages that fail to parse with ``schema``, with their message ID, ``reason`` and raw value."""
    value = F.col("msg_value")
    malformed = messages.filter(json_documents(value, schema).isNull())
    return malformed.select(
        *MESSAGE_ID, malformed_reason(value, schema).alias("reason"), value
    )


def infer_schemas(messages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Infer, for each group, the ``data_type`` of every JSON ``path`` that holds a scalar or null.

    Paths have the form ``results[].dob.age``. The type is the narrowest of bigint, double, boolean and
    string that fits all values. Most messages differ only in their values, so each distinct shape is
    parsed and flattened just once.
    """
    group_shapes = messages.select(
        *by, json_shape(F.col("msg_value")).alias("msg_value")
    ).distinct()
    group_shapes = cut_lineage(
        group_shapes.withColumn("shape", F.unhex(F.md5("msg_value")))
    )
    # Repartition explicitly: the shapes are small in bytes, so Spark would otherwise flatten them all in one task.
    shapes = (
        group_shapes.select("shape", "msg_value")
        .distinct()
        .repartition(target_parallelism(messages.sparkSession), "shape")
    )
    leaves = LookupTable(_extract_leaf_paths(shapes), "shape")

    def all_kinds_in(*kinds: str) -> Column:
        return F.bool_and(F.when(F.col("kind") != "null", F.col("kind").isin(*kinds)))

    data_type = (
        F.when(all_kinds_in("integer"), "bigint")
        .when(all_kinds_in("integer", "fraction"), "double")
        .when(all_kinds_in("boolean"), "boolean")
        .otherwise("string")
    )
    return (
        leaves.join(group_shapes.drop("msg_value"))
        .groupBy(*by, "path")
        .agg(data_type.alias("data_type"))
    )


def _extract_leaf_paths(shapes: DataFrame) -> DataFrame:
    """Return ``shape, path, kind`` for each scalar or null, flattening any nesting depth a few levels per pass."""
    documents = shapes.select("shape", _explode_documents_as_maps().alias("fields"))
    nodes = documents.select("shape", F.explode("fields").alias("path", "node"))
    is_container = F.col("kind").isin(*_CONTAINER_KINDS)
    has_children = is_container & ~F.to_json("node").isin("{}", "[]")
    leaves = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _explode_containers(nodes)
        typed_nodes = nodes.withColumn("kind", json_kind(F.col("node")))
        materialized = cut_lineage(
            typed_nodes.withColumn("node", F.when(has_children, F.col("node")))
        )
        leaves.append(materialized.filter(~is_container).drop("node"))
        nodes = materialized.filter(F.col("node").isNotNull()).drop("kind")
        if nodes.isEmpty():
            return reduce(DataFrame.union, leaves).distinct()


def _explode_containers(nodes: DataFrame) -> DataFrame:
    """Explode each object or array into its children. Scalars and empty containers are left unchanged."""
    children = nodes.lateralJoin(
        nodes.sparkSession.tvf.variant_explode_outer(F.col("node").outer())
    )
    suffix = F.coalesce(
        F.concat(F.lit("."), "key"), F.when(F.col("pos").isNotNull(), "[]"), F.lit("")
    )
    return children.select(
        "shape",
        F.concat("path", suffix).alias("path"),
        F.coalesce("value", "node").alias("node"),
    )


def detect_schema_drift(
    messages: DataFrame, expected_kinds: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count, per hour, the documents in which each top-level field is missing, null, mistyped or undeclared.

    ``expected_kinds`` maps each declared field to its allowed JSON types, as returned by ``json_kind``.
    """
    documents = messages.select(
        "arrived_at", _explode_documents_as_maps().alias("fields")
    )
    present_fields = F.map_keys("fields")
    # Missing field names go after the present ones, so arrays_zip pads their values with null.
    field_names = F.concat(
        present_fields, F.array_except(F.lit(list(expected_kinds)), present_fields)
    )
    entries = F.posexplode(
        F.arrays_zip(field_names.alias("name"), F.map_values("fields").alias("value"))
    )
    exploded = documents.withColumn("present", F.size("fields")).select(
        "arrived_at", "present", entries
    )
    kind = F.when(
        F.col("pos") < F.col("present"),
        F.coalesce(json_kind(F.col("col.value")), F.lit("null")),
    )
    field_kinds = exploded.select(
        "arrived_at", F.col("col.name").alias("field_name"), kind.alias("kind")
    )
    kind_counts = field_kinds.groupBy(hour_start(), "field_name", "kind").agg(
        F.count("*").alias("n"), F.min("arrived_at").alias("first_seen")
    )

    name, kind = F.col("field_name"), F.col("kind")
    problem = (
        F.when(~name.isin(*expected_kinds), "undeclared")
        .when(kind.isNull(), "missing")
        .when(kind == "null", "null")
    )
    for field, allowed_kinds in expected_kinds.items():
        problem = problem.when(
            (name == field) & ~kind.isin(*allowed_kinds), "wrong_type"
        )
    violations = kind_counts.withColumn("problem", problem).dropna(subset="problem")
    return violations.groupBy("hour_start", "field_name", "problem").agg(
        F.sum("n").alias("n"), F.min("first_seen").alias("first_seen")
    )


def _explode_documents_as_maps() -> Column:
    return F.explode(json_documents(F.col("msg_value"), "map<string, variant>"))
