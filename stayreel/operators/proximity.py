"""Distance-based (single-linkage) clustering of geographic points."""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    expr,
    floor,
    radians,
    sin,
    struct,
)

from stayreel.functions.geography import EARTH_RADIUS_KM
from stayreel.operators.graphs import connected_components
from stayreel.operators.joins import spread_join
from stayreel.sources.workspace import materialize

_AXES = ("x", "y", "z")

# Subdivisions per axis for a dense cell, and the maximum refinement depth. At that depth a cell is millimetres wide.
_SPLIT_FACTOR = 4
_MAX_LEVEL = 12

# Per-axis distance templates: between two points, and the minimum and maximum between two bounding boxes.
_POINT_GAP_SQL = "spot_a.{axis} - spot_b.{axis}"
_MIN_GAP_SQL = "greatest(0, box_a.low.{axis} - box_b.high.{axis}, box_b.low.{axis} - box_a.high.{axis})"
_MAX_GAP_SQL = "greatest(box_a.high.{axis} - box_b.low.{axis}, box_b.high.{axis} - box_a.low.{axis})"


def cluster_by_proximity(
    points: DataFrame, max_distance_km: float, max_comparisons: int = 4_096
) -> DataFrame:
    """Add a ``cluster`` label to points with a ``latitude`` and ``longitude``.

    Points share a label if they are connected by a path whose hops are each at most ``max_distance_km``. The label
    is an opaque identifier.

    Points are projected onto the unit sphere, so the date line and the poles need no special handling, and assigned
    to cubic grid cells small enough that any two points in a cell are linked. Points in the same cell are therefore
    never compared, and two neighbouring cells only need to be checked for at least one link between them.
    """
    max_distance = 2 * math.sin(min(max_distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    cell_size = 0.999 * max_distance / math.sqrt(3)
    lat = radians("latitude")
    lon = radians("longitude")
    coordinates = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    projected = points.withColumn(
        "_spot", struct(*[value.alias(axis) for axis, value in zip(_AXES, coordinates)])
    )
    projected = materialize(
        projected.withColumn("_cube", _grid_cell(cell_size).cast("string"))
    )

    links = _find_linked_cells(
        projected.select("_spot").distinct(), cell_size, max_distance, max_comparisons
    )
    components = connected_components(
        links.select(col("a").cast("string"), col("b").cast("string"))
    )
    labelled = spread_join(
        projected, components.toDF("_cube", "cluster"), "_cube", "left"
    )
    return labelled.select(
        *points.columns, coalesce("cluster", "_cube").alias("cluster")
    )


def _grid_cell(cell_size: float) -> Column:
    return struct(
        *[floor(col("_spot")[axis] / cell_size).alias(axis) for axis in _AXES]
    )


def _compute_bounding_boxes(
    points: DataFrame, cell_size: float, parent_cell_size: float
) -> DataFrame:
    """Return the parent cell, point count and bounding box of each non-empty cell of the given size."""
    low, high = (
        struct(*[agg_func(f"_spot.{axis}").alias(axis) for axis in _AXES])
        for agg_func in (F.min, F.max)
    )
    box = struct(
        "cube", count("*").alias("points"), low.alias("low"), high.alias("high")
    )
    with_cells = points.withColumns(
        {"parent": _grid_cell(parent_cell_size), "cube": _grid_cell(cell_size)}
    )
    return materialize(
        with_cells.groupBy("parent", "cube").agg(box.alias("box")).drop("cube")
    )


def _find_linked_cells(
    points: DataFrame, cell_size: float, max_distance: float, max_comparisons: int
) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) linked by two points within ``max_distance`` of each other.

    Bounding boxes resolve most pairs. Of the rest, sparse pairs are resolved by comparing their points,
    and dense pairs are subdivided into smaller cells with tighter bounding boxes.
    """
    may_link = _is_within_distance(_MIN_GAP_SQL, max_distance)
    must_link = _is_within_distance(_MAX_GAP_SQL, max_distance)
    has_few_points = col("box_a.points") <= max_comparisons / col("box_b.points")
    pairs = _find_neighbour_cells(_compute_bounding_boxes(points, cell_size, cell_size))
    links = []
    for level in itertools.count():
        pairs = materialize(pairs.filter(may_link))
        is_sparse = has_few_points | (level == _MAX_LEVEL)
        verified = _filter_by_point_distance(
            pairs.filter(~must_link & is_sparse), points, cell_size, max_distance
        )
        links.append(
            materialize(
                verified.union(pairs.filter(must_link).select("a", "b")).distinct()
            )
        )

        unresolved = pairs.filter(~is_sparse).join(links[-1], ["a", "b"], "left_anti")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, links)
        pairs = _refine_box_pairs(
            unresolved,
            _compute_bounding_boxes(points, cell_size / _SPLIT_FACTOR, cell_size),
            may_link,
        )
        cell_size /= _SPLIT_FACTOR


def _find_neighbour_cells(boxes: DataFrame) -> DataFrame:
    """Return each unordered pair of non-empty cells close enough to be linked, with ``box_a`` and ``box_b``."""
    offsets = ", ".join(
        f"struct{offset}"
        for offset in itertools.product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    )
    with_offsets = boxes.toDF("a", "box_a").selectExpr(
        "*", f"inline(array({offsets})) AS (x, y, z)"
    )
    neighbour = struct(*[(col("a")[axis] + col(axis)).alias(axis) for axis in _AXES])
    return with_offsets.select("a", "box_a", neighbour.alias("b")).join(
        boxes.toDF("b", "box_b"), "b"
    )


def _filter_by_point_distance(
    pairs: DataFrame, points: DataFrame, cell_size: float, max_distance: float
) -> DataFrame:
    """Keep the pairs whose two boxes contain points within ``max_distance`` of each other."""
    for side in ("a", "b"):
        cell_points = points.select(
            _grid_cell(cell_size).alias("cube"), col("_spot").alias(f"spot_{side}")
        )
        pairs = pairs.withColumn("cube", col(f"box_{side}.cube")).join(
            cell_points, "cube"
        )
    return pairs.filter(_is_within_distance(_POINT_GAP_SQL, max_distance)).select(
        "a", "b"
    )


def _refine_box_pairs(
    pairs: DataFrame, child_boxes: DataFrame, may_link: Column
) -> DataFrame:
    """Replace both boxes of each pair with their child boxes, pruning pairs that are too far apart."""
    for side in ("a", "b"):
        parents = pairs.withColumn("parent", col(f"box_{side}.cube")).drop(
            f"box_{side}"
        )
        pairs = (
            parents.join(child_boxes.toDF("parent", f"box_{side}"), "parent")
            .drop("parent")
            .filter(may_link)
        )
    return pairs


def _is_within_distance(gap_sql: str, max_distance: float) -> Column:
    """Check whether the Euclidean distance given by a per-axis SQL template is at most ``max_distance``."""
    return (
        expr(" + ".join(f"pow({gap_sql.format(axis=axis)}, 2)" for axis in _AXES))
        <= max_distance**2
    )
