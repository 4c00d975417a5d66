"""Sinks for keyed stores accessed through Spark connectors. The deployment must supply the connector JAR."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tidemill.sinks.base import Sink

# Metadata columns used only by tables that merge rows across loads.
_MERGE_COLUMNS = ("log_position", "version")


@dataclass(frozen=True)
class ConnectorIndex(Sink):
    """A sink that upserts documents by key, which makes retrying a load idempotent.

    The store is last-write-wins, so jobs write through a ``MirrorSink``, which sends each key's latest
    document by log order even when triggers deliver documents out of order.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)
    mode: str = "append"

    def write(self, df: DataFrame, load: int) -> None:
        df.drop(*_MERGE_COLUMNS).write.format(self.format).options(**self.options).mode(
            self.mode
        ).save()


def elasticsearch_index(
    nodes: str, resource: str, id_column: str, options: Mapping[str, str] | None = None
) -> ConnectorIndex:
    """Create a sink for an Elasticsearch index, using ``id_column`` as the document ID."""
    default_options = {
        "es.nodes": nodes,
        "es.resource": resource,
        "es.mapping.id": id_column,
        "es.write.operation": "index",
        "es.spark.dataframe.write.null": "true",
    }
    return ConnectorIndex(
        "org.elasticsearch.spark.sql", {**default_options, **(options or {})}
    )


def phoenix_table(
    zookeeper_url: str, table: str, options: Mapping[str, str] | None = None
) -> ConnectorIndex:
    """Create a sink for an existing Phoenix table. The connector's ``overwrite`` mode upserts by primary key."""
    default_options = {"zkUrl": zookeeper_url, "table": table}
    return ConnectorIndex(
        "org.apache.phoenix.spark",
        {**default_options, **(options or {})},
        mode="overwrite",
    )
