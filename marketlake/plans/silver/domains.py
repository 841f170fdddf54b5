"""Jobs that publish Silver views by domain and build the catalog of labelled data products."""

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from marketlake.operators.frames import union_all
from marketlake.operators.profiling import column_inventory, row_counts
from marketlake.plans.silver import views
from marketlake.plans.silver.sales import VALIDATED_SALES, publish_validated_sales
from marketlake.plans.silver.views import SILVER_SCHEMA
from marketlake.sources import Source, SourceLike, open_source
from marketlake.sources.catalog import (
    ensure_schema,
    get_view_labels,
    publish_view,
    read_view,
)
from marketlake.workspace import run_concurrently

Publishers = Mapping[str, Callable[[Source, str], DataFrame]]


def _build_publishers(*definitions: views.View) -> Publishers:
    return {view.name: view.publish for view in definitions}


_TRANSACTION_PUBLISHERS = {
    **_build_publishers(views.SILVER_PAYMENTS, views.SILVER_ORDERS),
    VALIDATED_SALES: publish_validated_sales,
}
_LOGISTICS_PUBLISHERS = _build_publishers(
    views.SILVER_CUSTOMERS, views.SILVER_REVIEWS, views.SILVER_GEOLOCATION
)
_LABELLED_PUBLISHERS = _build_publishers(
    views.SILVER_PRODUCTS, views.SILVER_ORDERS, views.SILVER_CUSTOMERS
)
_ALL_PUBLISHERS = {
    **_TRANSACTION_PUBLISHERS,
    **_LOGISTICS_PUBLISHERS,
    **_build_publishers(
        views.SILVER_PRODUCTS,
        views.TYPED_ITEMS,
        views.SILVER_ORDER_ITEMS,
        views.SILVER_SALES,
        views.CUSTOMER_PROFILE,
        views.TYPED_REVIEWS,
        views.TYPED_GEOLOCATION,
    ),
}


def _publish_all(
    publishers: Publishers, source: Source, schema: str
) -> dict[str, DataFrame]:
    ensure_schema(source.spark, schema)
    actions = [
        functools.partial(publish, source, schema) for publish in publishers.values()
    ]
    return dict(zip(publishers, run_concurrently(source.spark, *actions)))


def silver_layer(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish the Silver views of all three domains, e.g. during setup, and return row counts.

    No rows are quarantined here; each strict view's own job handles that.
    """
    return row_counts(
        _publish_all(_ALL_PUBLISHERS, open_source(spark, source), schema), "view_name"
    )


def transactions_federated_views(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish payments, orders and validated sales as federated views and return row counts."""
    return row_counts(
        _publish_all(_TRANSACTION_PUBLISHERS, open_source(spark, source), schema),
        "view_name",
    )


def logistics_federated_views(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish customers, reviews and geolocation as federated views and return row counts."""
    return row_counts(
        _publish_all(_LOGISTICS_PUBLISHERS, open_source(spark, source), schema),
        "view_name",
    )


def publish_source_view(
    spark: SparkSession,
    source: SourceLike,
    view: str,
    name: str | None = None,
    schema: str = SILVER_SCHEMA,
) -> DataFrame:
    """Publish a source-defined view as a pass-through Silver view and return its column metadata.

    Only the source view's name is required; the Silver view reuses it unless ``name`` is given. No
    data is copied, and a database source runs the view's joins and filters on every read.
    """
    query = f"SELECT * FROM {open_source(spark, source).stored_relation(view)}"
    return column_inventory(publish_view(spark, schema, name or view, query))


def data_product_catalog(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish each domain's main view with source and owner labels, and list all labelled views."""
    published = _publish_all(_LABELLED_PUBLISHERS, open_source(spark, source), schema)
    return union_all(
        (published.get(name) or read_view(spark, schema, name)).agg(
            lit(name).alias("view_name"),
            lit(labels.source).alias("source_label"),
            lit(labels.owner).alias("owner_label"),
            count("*").alias("row_count"),
        )
        for name, labels in get_view_labels(spark, schema).items()
    )
