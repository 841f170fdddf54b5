"""Inspect source table schemas and copy the tables into the Raw layer."""

import functools
import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlake import schemas
from marketlake.operators.frames import literal_rows, union_all
from marketlake.operators.profiling import column_inventory, text_manifest, type_name
from marketlake.sources import Lake, SourceLike, open_source
from marketlake.sources.catalog import label_schema, get_schema_labels
from marketlake.workspace import run_concurrently

log = logging.getLogger(__name__)

# Source tables for the finance domain. These have no declared schemas.
FINANCE_DOMAIN = "finanzas"
FINANCE_TABLES = ("customer", "supplier", "orders", "lineitem")


def source_columns(
    spark: SparkSession,
    source: SourceLike,
    names: Sequence[str] = schemas.LOGISTICS_TABLES,
) -> DataFrame:
    """List the columns and types reported by the source, to verify them before building views."""
    tables = open_source(spark, source)
    columns = [
        (name, field.name, position, type_name(field.dataType))
        for name in names
        for position, field in enumerate(tables.own_schema(name), start=1)
    ]
    schema = (
        "table_name string, column_name string, ordinal_position int, data_type string"
    )
    return literal_rows(spark, columns, schema)


def raw_layer_copy(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    names: Sequence[str] = schemas.TRANSACTION_TABLES,
) -> DataFrame:
    """Overwrite Raw tables with unmodified copies of the source tables, and return a manifest.

    All tables are staged before any is published.
    """
    tables = open_source(spark, source)
    lake = Lake(spark, target)
    raw_tables = {name: lake.raw(name) for name in names}
    writes = [
        functools.partial(table.stage, tables.table(name))
        for name, table in raw_tables.items()
    ]
    for table, staged in zip(raw_tables.values(), run_concurrently(spark, *writes)):
        table.publish(staged)
    return text_manifest({name: table.read() for name, table in raw_tables.items()})


def domain_onboarding(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    domain: str = FINANCE_DOMAIN,
    names: Sequence[str] = FINANCE_TABLES,
) -> DataFrame:
    """Ingest a new domain's tables as is, without declared schemas, and profile each column.

    The copies overwrite ``<domain>_raw/<table>`` in the lake and are registered in the schema
    ``<domain>_raw``, which is labelled with its domain and layer. All source schemas are fetched
    before any rows are read, and all tables are staged before any is published.
    """
    if not re.fullmatch(r"\w+", domain, re.ASCII):
        raise ValueError(
            f"a domain is named by letters, digits and underscores, not {domain!r}"
        )
    tables = open_source(spark, source)
    lake = Lake(spark, target)
    schema = f"{domain}_raw"
    for name in names:
        log.info("%s has the columns %s", name, tables.own_schema(name).simpleString())
    label_schema(spark, schema, domain=domain, layer="raw")

    raw_tables = {name: lake.stored(f"{schema}/{name}") for name in names}
    writes = [
        functools.partial(table.stage, tables.own_rows(name))
        for name, table in raw_tables.items()
    ]
    for (name, table), staged in zip(
        raw_tables.items(), run_concurrently(spark, *writes)
    ):
        table.publish(staged)
        table.name_as(schema, re.sub(r"\W", "_", name, flags=re.ASCII))

    labels = get_schema_labels(spark, schema)
    return union_all(
        column_inventory(table.read()).select(
            lit(name).alias("table_name"),
            "*",
            *(
                lit(labels[label]).alias(f"{label}_label")
                for label in ("domain", "layer")
            ),
        )
        for name, table in raw_tables.items()
    )
