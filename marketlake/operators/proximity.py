"""Fixed-radius neighbour search that avoids all-pairs comparisons in dense areas.

Points on the unit sphere are indexed in a 3D grid of cells as wide as the radius, so a point's
neighbours are in the 27 cells around it. Only sparse cells are compared point by point. Dense cells
are subdivided into bounding boxes: boxes fully inside the radius are aggregated, those fully
outside are pruned, and only those crossing the boundary are refined further. The result is exact.
"""

import functools
import itertools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, lit, struct

from marketlake.functions.geo import chord_length, unit_vector
from marketlake.operators.frames import union_all
from marketlake.operators.groups import Groups
from marketlake.operators.joins import skew_join
from marketlake.workspace import materialize

POINTS_PER_CELL = 512

_AXES = ("x", "y", "z")
_CUTS_PER_LEVEL = 4
# At this level cells are a trillionth of the radius wide, which is the limit of double precision.
_MAX_LEVEL = 20


def neighbourhoods(
    points: DataFrame, radius_km: float, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Summarize the points within ``radius_km`` of each point, itself included, in disjoint groups.

    ``points`` has a unique ``id``, ``latitude``, ``longitude`` and an integer ``weight``, and is
    read several times. The result has one row per ``id`` and group, with the group's number of
    ``points``, total ``weight`` and ``least_id``. Points in a group are also within the radius of
    one another, so edges from ``id`` to ``least_id`` give the same connectivity as all pairs would.
    """
    radius = chord_length(radius_km)
    vectors = points.withColumns(unit_vector(("latitude", "longitude")))
    candidates = vectors.select("id", *_AXES, col("weight").cast("long"))
    # Each probe joins to many points, so use more partitions than the input size suggests.
    partitioned = candidates.repartition(
        points.sparkSession.sparkContext.defaultParallelism, "id"
    )
    probes = _expand_to_neighbour_cells(
        partitioned.select("id", *_AXES, _grid_cell(radius, 0).alias("cell"))
    )
    matches = []
    for level in itertools.count():
        indexed = candidates.withColumn("cell", _grid_cell(radius, level))
        sparse, dense = indexed, None
        if level < _MAX_LEVEL:
            sparse, dense = Groups.measure(
                indexed, "cell", limit=points_per_cell
            ).split(indexed)
        matches.append(_match_sparse_points(probes, sparse, radius))
        if dense is None:
            break
        candidates = materialize(dense)
        boxes = materialize(
            _find_boxes_in_radius(probes, candidates, radius, level + 1)
        )
        matches.append(
            boxes.where("is_inside").select("id", "points", "weight", "least_id")
        )
        probes = boxes.where(~col("is_inside")).select(
            "id", *_AXES, col("box").alias("cell")
        )
        if probes.isEmpty():
            break
    return union_all(matches)


def _grid_cell(radius: float, level: int) -> Column:
    cells_per_unit = _CUTS_PER_LEVEL**level / radius
    return struct(*(floor(col(axis) * cells_per_unit).alias(axis) for axis in _AXES))


def _expand_to_neighbour_cells(probes: DataFrame) -> DataFrame:
    offsets = explode(lit([-1, 0, 1]))
    for axis in _AXES:
        probes = probes.withColumn(f"step_{axis}", offsets)
    cell_coords = [
        (col(f"cell.{axis}") + col(f"step_{axis}")).alias(axis) for axis in _AXES
    ]
    return probes.select("id", *_AXES, struct(*cell_coords).alias("cell"))


def _is_within_radius(radius: float, axis_distance: Callable[[str], Column]) -> Column:
    squares = (axis_distance(axis) * axis_distance(axis) for axis in _AXES)
    return functools.reduce(operator.add, squares) <= radius * radius


def _match_sparse_points(
    probes: DataFrame, sparse: DataFrame, radius: float
) -> DataFrame:
    candidates = sparse.withColumnsRenamed(
        {"id": "least_id", **{a: f"other_{a}" for a in _AXES}}
    )
    is_neighbour = _is_within_radius(
        radius, lambda axis: col(axis) - col(f"other_{axis}")
    )
    neighbours = skew_join(probes, candidates, "cell").where(is_neighbour)
    return neighbours.select(
        "id", lit(1).cast("long").alias("points"), "weight", "least_id"
    )


def _find_boxes_in_radius(
    probes: DataFrame, dense: DataFrame, radius: float, level: int
) -> DataFrame:
    """Join each probe to its cell's boxes that are partly or fully (``is_inside``) in range."""
    boxes = dense.groupBy("cell", _grid_cell(radius, level).alias("box")).agg(
        count("*").alias("points"),
        F.sum("weight").alias("weight"),
        F.min("id").alias("least_id"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    intersects = _is_within_radius(
        radius, lambda a: expr(f"greatest(low_{a} - {a}, {a} - high_{a}, 0)")
    )
    covers = _is_within_radius(
        radius, lambda a: expr(f"greatest({a} - low_{a}, high_{a} - {a})")
    )
    return (
        skew_join(probes, boxes, "cell")
        .where(intersects)
        .select(
            "id",
            *_AXES,
            "box",
            "points",
            "weight",
            "least_id",
            covers.alias("is_inside"),
        )
    )
