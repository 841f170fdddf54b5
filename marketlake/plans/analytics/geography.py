"""Geographic analytics for customers and sales.

The geolocation table has many points per zip code, some of them incorrect. A zip code's centre is
the median latitude and median longitude of its points, which makes it robust to outliers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, trim, try_divide, upper, when

from marketlake.functions import casts, text
from marketlake.functions.geo import distance_km
from marketlake.operators.components import connected_components
from marketlake.operators.frames import all_not_null
from marketlake.operators.groups import Groups
from marketlake.operators.joins import skew_join
from marketlake.operators.proximity import neighbourhoods
from marketlake.operators.quantiles import medians, most_frequent
from marketlake.plans import entities
from marketlake.sources import Source, SourceLike, open_source
from marketlake.workspace import materialize

COORDINATE_COLUMNS = ("latitude", "longitude")

_GRID_CELLS_PER_DEGREE = 2


def _read_coordinates(source: Source) -> DataFrame:
    return (
        source.table("raw_geolocation")
        .where(all_not_null("zip_code"))
        .select(
            "zip_code",
            casts.finite_number("lat").alias("latitude"),
            casts.finite_number("lng").alias("longitude"),
            "state",
        )
    )


def _has_valid_coordinates() -> Column:
    return (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def compute_zip_centres(source: Source) -> DataFrame:
    """Return the median ``latitude`` and ``longitude`` of each ``zip_code`` with a valid point."""
    points = _read_coordinates(source)
    zip_groups = Groups.measure(points, "zip_code")
    return medians(
        points.where(_has_valid_coordinates()), zip_groups, COORDINATE_COLUMNS
    )


def count_customers_per_zip(source: Source) -> DataFrame:
    """Return the number of accounts in each ``zip_code`` as ``customers``."""
    return (
        entities.accounts(source).groupBy("zip_code").agg(count("*").alias("customers"))
    )


def zip_centres(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per zip code with its centre and most frequent state, avoiding join fan-out."""
    tables = open_source(spark, source)
    state_counts = (
        _read_coordinates(tables)
        .where(_has_valid_coordinates())
        .groupBy("zip_code", "state")
        .count()
    )
    zip_states = state_counts.groupBy("zip_code").agg(
        F.sum("count").alias("points"), most_frequent("state", "count").alias("state")
    )
    centres_with_state = compute_zip_centres(tables).join(zip_states, "zip_code")
    return centres_with_state.select("zip_code", "points", *COORDINATE_COLUMNS, "state")


def geolocation_outliers(
    spark: SparkSession, source: SourceLike, far_km: float = 50.0
) -> DataFrame:
    """Return points that have out-of-range coordinates or are far from their zip code's centre.

    ``reason`` is ``OUT_OF_RANGE`` or ``FAR``. Only ``FAR`` rows have a great-circle ``distance_km``.
    """
    tables = open_source(spark, source)
    centre_columns = ("centre_latitude", "centre_longitude")
    points = _read_coordinates(tables).where(all_not_null(*COORDINATE_COLUMNS))
    with_centre = skew_join(
        points,
        compute_zip_centres(tables).toDF("zip_code", *centre_columns),
        "zip_code",
        "left",
    )
    distance = when(
        _has_valid_coordinates(), distance_km(COORDINATE_COLUMNS, centre_columns)
    )
    with_distance = with_centre.withColumn("distance_km", distance)
    reason = when(~_has_valid_coordinates(), "OUT_OF_RANGE").when(
        col("distance_km") > far_km, "FAR"
    )
    flagged = with_distance.select(
        "zip_code", *COORDINATE_COLUMNS, reason.alias("reason"), "distance_km"
    )
    return flagged.where(all_not_null("reason"))


def city_name_standards(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Map each spelling of a city name to its most frequent spelling in the same state.

    Spellings match if they differ only in case, accents, Unicode form or whitespace.
    """
    tables = open_source(spark, source)
    addresses = tables.table("raw_customers").select("customer_state", "customer_city")
    all_cities = (
        tables.table("raw_geolocation").select("state", "city").union(addresses)
    )
    state = upper(trim("state")).alias("state")
    city_counts = (
        all_cities.where(all_not_null("state", "city"))
        .groupBy(state, "city")
        .agg(count("*").alias("occurrences"))
    )
    with_city_key = materialize(
        city_counts.withColumn(
            "city_key", text.collapse_spaces(text.normalize_text("city"))
        )
    )
    spellings = with_city_key.where(col("city_key") != "")
    canonical_names = spellings.groupBy("state", "city_key").agg(
        most_frequent("city", "occurrences").alias("standard_city")
    )
    city_mapping = skew_join(spellings, canonical_names, ["state", "city_key"])
    return city_mapping.select(
        "state", "city", "city_key", "occurrences", "standard_city"
    )


def sales_geo_grid(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate sales, orders, revenue and mean freight on a half-degree grid by buyer location.

    Each sale is located at the centre of its buyer's zip code. The cell index is
    ``floor(degrees * 2)``, so -23.1 is in cell -47.
    """
    tables = open_source(spark, source)
    measures = {
        "total_sales": count("*"),
        "order_count": lit(1),
        "revenue": F.sum("price"),
        "freight": F.sum("freight"),
        "freighted": count("freight"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    # Pre-aggregate to one row per key before each join to avoid skew on order, account or zip code.
    per_order = (
        entities.sales(tables)
        .groupBy("order_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    orders = entities.orders(tables)
    accounts = entities.accounts(tables)
    per_account = (
        per_order.join(orders, "order_id").groupBy("customer_id").agg(*sum_exprs)
    )
    per_zip = (
        per_account.join(accounts, "customer_id").groupBy("zip_code").agg(*sum_exprs)
    )
    cell_keys = [
        floor(col(coordinate) * _GRID_CELLS_PER_DEGREE).cast("int").alias(name)
        for coordinate, name in zip(COORDINATE_COLUMNS, ("cell_lat", "cell_lng"))
    ]
    per_cell = (
        per_zip.join(compute_zip_centres(tables), "zip_code")
        .groupBy(*cell_keys)
        .agg(*sum_exprs)
    )
    with_mean = per_cell.withColumn("mean_freight", try_divide("freight", "freighted"))
    return with_mean.drop("freight", "freighted")


def nearby_customers(
    spark: SparkSession, source: SourceLike, radius_km: float = 25.0
) -> DataFrame:
    """Count zip codes and accounts within ``radius_km`` of each zip code to compare depot sites.

    Distances are between centres. ``nearby_zips`` excludes the zip code itself, while
    ``nearby_customers`` includes its ``own_customers``.
    """
    tables = open_source(spark, source)
    centres_with_counts = compute_zip_centres(tables).join(
        count_customers_per_zip(tables), "zip_code", "left"
    )
    zips = materialize(centres_with_counts.fillna({"customers": 0}))
    points = zips.withColumnsRenamed({"zip_code": "id", "customers": "weight"})
    nearby_counts = (
        neighbourhoods(points, radius_km)
        .groupBy(col("id").alias("zip_code"))
        .agg(
            (F.sum("points") - 1).alias("nearby_zips"),
            F.sum("weight").alias("nearby_customers"),
        )
    )
    own_counts = zips.select("zip_code", col("customers").alias("own_customers"))
    return own_counts.join(nearby_counts, "zip_code")


def delivery_zones(
    spark: SparkSession, source: SourceLike, radius_km: float = 10.0
) -> DataFrame:
    """Assign each zip code to a delivery zone, a connected component of neighbouring zip codes.

    Two zip codes are neighbours if their centres are within ``radius_km``. Each zone is identified
    by its minimum zip code.
    """
    zips = materialize(compute_zip_centres(open_source(spark, source)))
    points = zips.withColumnRenamed("zip_code", "id").withColumn("weight", lit(1))
    edges = neighbourhoods(points, radius_km).select("id", "least_id")
    zones = connected_components(zips.select("zip_code"), edges)
    return zones.toDF("zip_code", "zone_id", "zone_zips")
