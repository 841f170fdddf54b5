"""Maintenance jobs for lake storage and the catalog."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.frames import literal_rows
from marketlake.plans.silver.views import SILVER_SCHEMA
from marketlake.sources import Lake
from marketlake.sources.catalog import Labels, get_view_labels, set_labels


def unused_folders(spark: SparkSession, target: str) -> DataFrame:
    """List data folders that no current table references, for a retention policy to expire.

    Nothing is deleted here. Any cleanup must allow for running jobs, which may still be reading an
    earlier version or writing a folder that they have not published yet.
    """
    lake = Lake(spark, target)
    tables = {name: lake.any_table(name) for name in lake.names()}
    unused = [
        (name, path)
        for name, table in tables.items()
        for path in table.unused_folders()
    ]
    return literal_rows(spark, unused, "table_name string, folder string")


def label_view(
    spark: SparkSession,
    view: str,
    source_label: str,
    owner_label: str,
    schema: str = SILVER_SCHEMA,
) -> DataFrame:
    """Set source and owner labels on a team-created view so that it is listed as a data product.

    Returns the labels of all views in the schema.
    """
    set_labels(spark, schema, view, Labels(source_label, owner_label))
    labels_by_view = get_view_labels(spark, schema)
    rows = [
        (name, labels.source, labels.owner) for name, labels in labels_by_view.items()
    ]
    return literal_rows(
        spark, rows, "view_name string, source_label string, owner_label string"
    )
