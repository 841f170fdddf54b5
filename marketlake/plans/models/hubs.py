"""Choose delivery hub sites by clustering customer locations."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, hypot, lit, max_by, struct

from marketlake.plans.analytics.geography import (
    COORDINATE_COLUMNS,
    compute_zip_centres,
    count_customers_per_zip,
)
from marketlake.sources import SourceLike, open_source
from marketlake.workspace import materialize

# Convergence tolerance: maximum distance in degrees between a hub and its cluster centroid.
_TOLERANCE = 0.02

Site = tuple[float, float]


def delivery_hub_clusters(
    spark: SparkSession, source: SourceLike, hubs: int = 12
) -> DataFrame:
    """Assign each zip code with customers to its nearest hub using customer-weighted k-means.

    Returns fewer than ``hubs`` clusters only if there are fewer distinct zip code centres.
    """
    if hubs < 2:
        raise ValueError("hubs must be at least 2")
    tables = open_source(spark, source)
    zips = materialize(
        compute_zip_centres(tables).join(count_customers_per_zip(tables), "zip_code")
    )
    sites = (
        [(0.0, 0.0)]
        if zips.isEmpty()
        else _refine_hubs(zips, _fit_k_means(zips, hubs), hubs)
    )
    assignments = zips.withColumn("hub", _nearest_hub(sorted(sites)))
    return assignments.select(
        "zip_code", "customers", "hub.hub_id", "hub.hub_lat", "hub.hub_lng"
    )


def _fit_k_means(zips: DataFrame, hubs: int) -> list[Site]:
    points = zips.withColumn("features", array_to_vector(array(*COORDINATE_COLUMNS)))
    k_means = KMeans(
        k=hubs, weightCol="customers", tol=_TOLERANCE / 2, maxIter=100, seed=1
    )
    model = k_means.fit(points)
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]


def _nearest_hub(sites: list[Site]) -> Column:
    candidates = (
        struct(
            hypot(col("latitude") - lat, col("longitude") - lng).alias("distance"),
            lit(hub_id).alias("hub_id"),
            lit(lat).alias("hub_lat"),
            lit(lng).alias("hub_lng"),
        )
        for hub_id, (lat, lng) in enumerate(sites, start=1)
    )
    return array_min(array(*candidates))


def _refine_hubs(zips: DataFrame, sites: list[Site], hubs: int) -> list[Site]:
    """Iterate k-means until it converges with no empty clusters, which MLlib does not guarantee.

    Empty clusters are reseeded at the farthest zip codes of the widest clusters.
    """
    coordinates = struct(*COORDINATE_COLUMNS)
    centroid = [
        F.sum(col(axis) * col("customers")) / F.sum("customers")
        for axis in COORDINATE_COLUMNS
    ]
    while True:
        zips_by_hub = zips.withColumn("hub", _nearest_hub(sites)).groupBy(
            "hub.hub_lat", "hub.hub_lng"
        )
        clusters = zips_by_hub.agg(
            array(*centroid).alias("mean"),
            F.max("hub.distance").alias("reach"),
            max_by(coordinates, "hub.distance").alias("farthest"),
            (F.min(coordinates) != F.max(coordinates)).alias("can_split"),
        ).collect()
        split_candidates = sorted(
            (c for c in clusters if c.can_split), key=lambda c: -c.reach
        )
        new_sites = [
            tuple(c.farthest) for c in split_candidates[: hubs - len(clusters)]
        ]
        active_sites = [(c.hub_lat, c.hub_lng) for c in clusters]
        sites = [tuple(c.mean) for c in clusters]
        if not new_sites and max(map(math.dist, active_sites, sites)) <= _TOLERANCE:
            return active_sites
        sites += new_sites
