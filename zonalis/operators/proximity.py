"""Exact nearest-neighbour search and distance-based station clustering without a cross join.

Inputs have a ``site`` and its position ``spot``, a unit vector. Stations are dense in cities and
absent from oceans, so a uniform grid would be skewed. Instead, only dense regions are subdivided.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalis.functions.globe import EARTH_RADIUS_KM, chord, chord_to_km
from zonalis.scale.components import connected_components
from zonalis.scale.joins import join_skewed, join_lookup
from zonalis.scale.scratch import materialize

# Boxes with at most this many points are searched by brute force; the rest are subdivided.
MAX_LEAF_POINTS = 64
_SPLITS_PER_AXIS = 4

# Chord lengths within this tolerance (under a micrometre on the ground) are treated as ties.
_TIE_TOLERANCE = 1e-13


def nearest(
    queries: DataFrame,
    targets: DataFrame,
    group_col: str,
    leaf_spots: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Add ``nearest_site`` and ``km`` to each query that has a target matching on ``group_col``.

    Ties are broken by the lowest site code. All queries traverse a bounding-box tree together,
    with one join per level, pruning boxes that are farther away than the closest target seen.
    """
    unique_targets = targets.groupBy(group_col, "spot").agg(F.min("site").alias("site"))
    points = unique_targets.selectExpr("*", "bigint(0) AS parent", "bigint(0) AS box")
    active_queries = queries.selectExpr(
        "*", "bigint(0) AS parent", "double('inf') AS bound"
    )
    matches = []
    while True:
        boxes = materialize(_summarize_boxes(points, group_col, leaf_spots))
        leaves = boxes.filter("is_leaf")
        internal_boxes = boxes.filter("NOT is_leaf")
        candidate_boxes = _find_candidate_children(
            active_queries, boxes.drop("members"), group_col
        )
        if internal_boxes.isEmpty():
            matches.append(_search_leaves(candidate_boxes, leaves, group_col))
            break
        candidate_boxes = materialize(candidate_boxes)
        matches.append(_search_leaves(candidate_boxes, leaves, group_col))
        active_queries = (
            candidate_boxes.filter("NOT is_leaf")
            .drop("is_leaf")
            .withColumnRenamed("box", "parent")
        )
        points = materialize(_split_boxes(points, internal_boxes, group_col))

    matches_by_query = reduce(DataFrame.unionByName, matches).groupBy(*queries.columns)
    return _select_nearest(
        matches_by_query.agg(F.collect_list("closest").alias("candidates"))
    ).select(
        *queries.columns,
        F.expr("closest.site AS nearest_site"),
        chord_to_km(F.col("closest.chord")).alias("km"),
    )


def cluster_by_distance(stations: DataFrame, radius_km: float) -> DataFrame:
    """Cluster stations by single linkage with a distance threshold of ``radius_km``.

    Returns ``(site, group_site)``, where ``group_site`` is the lowest site code in the cluster.
    Space is partitioned into cubes whose diagonal equals the radius, so stations in the same cube
    are connected without a distance check. Two nearby cubes are connected if any station's nearest
    neighbour in the other cube is within the radius.
    """
    side_length = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2) / math.sqrt(3)
    cube_index = F.array(
        *(F.expr(f"floor(spot.{axis} / {side_length})") for axis in "xyz")
    )
    binned_stations = stations.withColumn("cube", cube_index)
    station_nodes = materialize(
        join_skewed(
            binned_stations, _summarize_cubes(binned_stations), ["cube"], "inner"
        )
    )

    queries = station_nodes.selectExpr(
        "site", "spot", "node", "explode(adjacent) AS other"
    )
    neighbours = nearest(
        queries, station_nodes.selectExpr("site", "spot", "node AS other"), "other"
    )
    components = connected_components(
        neighbours.filter(F.col("km") <= radius_km).select("node", "other")
    )
    clustered = join_skewed(station_nodes, components, ["node"], "left")
    return clustered.selectExpr("site", "ifnull(root, node) AS group_site")


def _summarize_cubes(binned_stations: DataFrame) -> DataFrame:
    """Return each non-empty cube's ``node`` (lowest site code) and the ``adjacent`` nodes to search."""
    cubes = binned_stations.groupBy("cube").agg(F.min("site").alias("node"))
    # The radius spans under two cubes per axis. Use only forward offsets to check each pair once.
    offsets = [
        offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    adjacency = (
        cubes.selectExpr(
            "cube AS origin", f"inline(array{tuple(offsets)}) AS (dx, dy, dz)"
        )
        .withColumn(
            "cube", F.expr("array(origin[0] + dx, origin[1] + dy, origin[2] + dz)")
        )
        .join(cubes, "cube")
        .groupBy(F.col("origin").alias("cube"))
        .agg(F.collect_list("node").alias("adjacent"))
    )
    return cubes.join(adjacency, "cube", "left")


def _summarize_boxes(points: DataFrame, group_col: str, leaf_spots: int) -> DataFrame:
    """Return each box's bounds, a representative point (``example``) and, for leaves, its ``members``."""
    boxes = points.groupBy(group_col, "parent", "box").agg(
        (F.count("*") <= leaf_spots).alias("is_leaf"),
        _xyz_struct("min(spot.{0})").alias("low"),
        _xyz_struct("max(spot.{0})").alias("high"),
        F.min("spot").alias("example"),
    )
    leaves = boxes.filter("is_leaf").select(group_col, "box")
    members = (
        join_skewed(points, leaves, [group_col, "box"], "left_semi")
        .groupBy(group_col, "box")
        .agg(F.expr("collect_list(struct(site, spot)) AS members"))
    )
    return boxes.join(members, [group_col, "box"], "left")


def _split_boxes(
    points: DataFrame, internal_boxes: DataFrame, group_col: str
) -> DataFrame:
    """Subdivide the bounds of each non-leaf box and assign its points to the child boxes."""
    extents = internal_boxes.select(group_col, "box", "low", "high")
    longest_side = "greatest(high.x - low.x, high.y - low.y, high.z - low.z)"
    cell = _xyz_struct(
        f"least(floor((spot.{{0}} - low.{{0}}) / {longest_side} * {_SPLITS_PER_AXIS}), {_SPLITS_PER_AXIS - 1})"
    )
    return join_lookup(
        points, extents, [group_col, "box"], "inner", spread_by="site"
    ).select(
        group_col,
        "spot",
        "site",
        F.col("box").alias("parent"),
        F.xxhash64("box", cell).alias("box"),
    )


def _find_candidate_children(
    queries: DataFrame, boxes: DataFrame, group_col: str
) -> DataFrame:
    """Return the child boxes that could still contain each query's nearest target."""
    children = join_lookup(
        queries, boxes, [group_col, "parent"], "inner", spread_by="site"
    )
    query_point = F.col("spot")
    upper_bound = F.min(chord(query_point, F.col("example"))).over(
        Window.partitionBy(group_col, "site")
    )
    box_distance = chord(
        query_point, _xyz_struct("greatest(low.{0}, least(high.{0}, spot.{0}))")
    )
    return (
        children.withColumn("bound", F.least("bound", upper_bound))
        .filter(box_distance <= F.col("bound") + _TIE_TOLERANCE)
        .drop("parent", "low", "high", "example")
    )


def _search_leaves(
    candidate_boxes: DataFrame, leaves: DataFrame, group_col: str
) -> DataFrame:
    """Find the ``closest`` member in each of a query's candidate leaves."""

    def to_candidate(member: Column) -> Column:
        distance = chord(F.col("spot"), member["spot"])
        return F.struct(member["site"].alias("site"), distance.alias("chord"))

    members = leaves.select(group_col, "box", "members")
    candidate_leaves = join_lookup(
        candidate_boxes.filter("is_leaf"),
        members,
        [group_col, "box"],
        "inner",
        spread_by="site",
    )
    return _select_nearest(
        candidate_leaves.withColumn("candidates", F.transform("members", to_candidate))
    )


def _select_nearest(df: DataFrame) -> DataFrame:
    """Add ``closest``, the nearest of the ``candidates``, breaking ties by the lowest site code."""
    return df.withColumn("shortest", F.expr("array_min(candidates.chord)")).selectExpr(
        "*",
        f"array_min(filter(candidates, c -> c.chord <= shortest + {_TIE_TOLERANCE})) AS closest",
    )


def _xyz_struct(template: str) -> Column:
    """Build a ``struct(x, y, z)`` from a SQL template with ``{0}`` as the axis placeholder."""
    return F.struct(*(F.expr(f"{template.format(axis)} AS {axis}") for axis in "xyz"))
