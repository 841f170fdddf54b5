"""Read from the Spark catalog and publish labelled views to it."""

import re
import threading
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.sources.base import Source
from marketlake.sources.sql_text import build_schema_projection, identifier, literal
from marketlake.workspace import create_scratch_folder

# Schema for the catalog entries that point to stored tables and landing folders.
STORAGE_SCHEMA = "storage"

# Allowed values for a view's source system and owning team labels.
SOURCE_LABELS = ("mysql", "postgres", "spanner")
OWNER_LABELS = ("equipo_inventario", "logistica", "operaciones")

# Prefixed because Spark reserves the property name "owner".
_SOURCE_PROPERTY = "label.source"
_OWNER_PROPERTY = "label.owner"

_SCHEMA_LABEL_PATTERN = re.compile(r"\(label\.(\w+),(\w+)\)")

# Spark replaces a view by dropping it first, so lock each view to avoid races between threads.
_VIEW_LOCKS = defaultdict(threading.Lock)


@dataclass(frozen=True)
class Labels:
    """A view's source system and owning team."""

    source: str
    owner: str

    def __post_init__(self) -> None:
        if self.source not in SOURCE_LABELS:
            raise ValueError(
                f"source label must be one of {SOURCE_LABELS}, not {self.source!r}"
            )
        if self.owner not in OWNER_LABELS:
            raise ValueError(
                f"owner label must be one of {OWNER_LABELS}, not {self.owner!r}"
            )


def _qualify_name(schema: str, *parts: str) -> str:
    return identifier(*schema.split("."), *parts)


class CatalogSource(Source):
    """A source backed by the tables or views in one Spark catalog schema, using any connector."""

    def __init__(self, spark: SparkSession, schema: str):
        super().__init__(spark)
        self._schema = schema

    def stored_relation(self, name: str) -> str:
        return _qualify_name(self._schema, name)

    def stream(self, name: str) -> DataFrame:
        stream_df = self.spark.readStream.table(self.stored_relation(name))
        return stream_df.selectExpr(*build_schema_projection(schemas.TABLES[name]))


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """Create the schema if it does not exist."""
    if spark.catalog.databaseExists(_qualify_name(schema)):
        return
    statement = f"CREATE SCHEMA IF NOT EXISTS {_qualify_name(schema)}"
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        # Without a metastore the schema is lost when the application exits, so use a scratch folder.
        statement += f" LOCATION {literal(create_scratch_folder(spark, 'schema'))}"
    spark.sql(statement)


def label_schema(spark: SparkSession, schema: str, **labels: str) -> None:
    """Set labels on the schema, creating it if needed. Each label must be a single word."""
    ensure_schema(spark, schema)
    properties = (
        f"{literal(f'label.{key}')} = {literal(value)}" for key, value in labels.items()
    )
    spark.sql(
        f"ALTER SCHEMA {_qualify_name(schema)} SET PROPERTIES ({', '.join(properties)})"
    )


def get_schema_labels(spark: SparkSession, schema: str) -> dict[str, str]:
    """Return the schema's labels from the catalog."""
    metadata = dict(
        spark.sql(f"DESCRIBE SCHEMA EXTENDED {_qualify_name(schema)}").collect()
    )
    return dict(_SCHEMA_LABEL_PATTERN.findall(metadata["Properties"]))


def create_or_alter_view(
    spark: SparkSession, schema: str, name: str, query: str
) -> None:
    """Create the view ``schema.name``, or alter it atomically so it stays available to readers."""
    ensure_schema(spark, schema)
    with _VIEW_LOCKS[schema, name]:
        command = (
            "ALTER"
            if spark.catalog.tableExists(_qualify_name(schema, name))
            else "CREATE"
        )
        spark.sql(f"{command} VIEW {_qualify_name(schema, name)} AS {query}")


def publish_view(
    spark: SparkSession,
    schema: str,
    name: str,
    query: str,
    labels: Labels | None = None,
) -> DataFrame:
    """Create or replace the view ``schema.name`` and read it back from the catalog."""
    ensure_schema(spark, schema)
    properties = _format_table_properties(labels) if labels else ""
    with _VIEW_LOCKS[schema, name]:
        spark.sql(
            f"CREATE OR REPLACE VIEW {_qualify_name(schema, name)} {properties} AS {query}"
        )
        return read_view(spark, schema, name)


def set_labels(spark: SparkSession, schema: str, name: str, labels: Labels) -> None:
    """Set labels on an existing view."""
    spark.sql(
        f"ALTER VIEW {_qualify_name(schema, name)} SET {_format_table_properties(labels)}"
    )


def _format_table_properties(labels: Labels) -> str:
    return (
        f"TBLPROPERTIES ({literal(_SOURCE_PROPERTY)} = {literal(labels.source)}, "
        f"{literal(_OWNER_PROPERTY)} = {literal(labels.owner)})"
    )


def read_view(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """Read a published view, which reflects the current source data."""
    return spark.table(_qualify_name(schema, name))


def get_view_labels(spark: SparkSession, schema: str) -> dict[str, Labels]:
    """Return the labels of the schema's views from the catalog, keyed by view name."""
    views = spark.sql(f"SHOW VIEWS IN {_qualify_name(schema)}").collect()
    labels_by_view = {}
    for name in sorted(view.viewName for view in views if not view.isTemporary):
        with _VIEW_LOCKS[schema, name]:
            properties = dict(
                spark.sql(f"SHOW TBLPROPERTIES {_qualify_name(schema, name)}").collect()
            )
        if _SOURCE_PROPERTY in properties and _OWNER_PROPERTY in properties:
            labels_by_view[name] = Labels(
                properties[_SOURCE_PROPERTY], properties[_OWNER_PROPERTY]
            )
    return labels_by_view
