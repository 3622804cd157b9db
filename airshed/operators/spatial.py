"""Exact geospatial proximity searches that avoid all-pairs comparisons in dense areas.

Positions are converted to 3D Cartesian coordinates and bucketed into cubic grid cells, so the
antimeridian and the poles need no special handling. Positions are deduplicated before any join. The
grid only prunes candidates: results are always determined by great-circle distance.

Inputs must have the columns `id` (unique), `latitude` and `longitude`.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
)

from airshed.functions.geo import (
    to_cartesian,
    chord_km,
    great_circle_distance,
    is_valid_position,
)
from airshed.operators.components import connected_components
from airshed.operators.joins import lookup_join
from airshed.operators.union import union_all
from airshed.scratch import Workspace, materialize

# A cell with more points than this is subdivided instead of being compared point by point.
CELL_CAPACITY = 32
# Number of subcells along each axis of a subdivided cell.
_DIVISIONS = 4
# Floating-point tolerance for pruning cells, and the cell size below which subdivision stops.
_TOLERANCE_KM = 1e-8
_AXES = ("x", "y", "z")


def nearest_within(points: DataFrame, targets: DataFrame, max_km: float) -> DataFrame:
    """Find each point's nearest target within `max_km`, returning `id`, `nearest_id` and `distance_km`.

    Ties are broken by the smallest target id. `nearest_id` and `distance_km` are null if no target
    is in range or the point's position is invalid.
    """
    if max_km <= 0:
        raise ValueError("max_km must be positive")
    radius = chord_km(max_km) + _TOLERANCE_KM
    cell_size = 2 * radius
    join_keys = ["latitude", "longitude"]
    probes = _distinct_points(points).select(
        struct("point.latitude", "point.longitude").alias("probe"),
        "point",
        explode(
            _overlapping_cells(col("point"), col("point"), radius, cell_size)
        ).alias("cell"),
    )
    with Workspace(points.sparkSession) as workspace:
        matches = _search_cells(
            probes, _distinct_points(targets), cell_size, max_km, workspace
        )
        nearest = materialize(
            matches.select(
                "probe.*", col("target.id").alias("nearest_id"), "distance_km"
            )
        )
    return lookup_join(points, nearest, join_keys).select(
        "id", "nearest_id", "distance_km"
    )


def cluster_by_distance(points: DataFrame, link_km: float) -> DataFrame:
    """Cluster points using single linkage with an inclusive distance threshold of `link_km`.

    Returns one row per `id`, with the smallest id in its cluster as `cluster_id`, and the
    `cluster_size`. A point with an invalid position forms a singleton cluster.

    Cells are small enough that all points in a cell are connected without comparison. This reduces the
    problem to a graph of cells, each with a bounded number of neighbours regardless of point density.
    """
    if link_km <= 0:
        raise ValueError("link_km must be positive")
    cell_size = (chord_km(link_km) - _TOLERANCE_KM) / math.sqrt(3)
    is_valid = is_valid_position("latitude", "longitude")
    gridded = (
        points.filter(is_valid)
        .select(_point_struct().alias("point"))
        .withColumn("cell", _grid_cell(col("point"), cell_size))
    )
    with Workspace(points.sparkSession) as workspace:
        cells = workspace.keep(_summarise_cells(gridded, "cell"))
        labelled = _connect_cells(
            cells, _distinct_points(points), cell_size, link_km, workspace
        )
        clusters = labelled.groupBy("component").agg(
            F.min("node").alias("cluster_id"), F.sum("points").alias("cluster_size")
        )
        clustered = lookup_join(
            gridded,
            materialize(lookup_join(labelled, clusters, ["component"])),
            ["cell"],
        )
    singletons = points.filter(~is_valid).select(
        "id", col("id").alias("cluster_id"), lit(1).alias("cluster_size")
    )
    return clustered.select("point.id", "cluster_id", "cluster_size").unionByName(
        singletons
    )


def _connect_cells(
    cells: DataFrame,
    points: DataFrame,
    cell_size: float,
    link_km: float,
    workspace: Workspace,
) -> DataFrame:
    """Label each cell with its connected `component`, using its first point's id as the graph `node`.

    Comparing only the first points of nearby cells is enough to connect the interior of dense areas.
    For nearby cells still in different components, each point of one probes the other for an edge.
    """
    pairs = workspace.keep(
        _find_nearby_cell_pairs(cells, cell_size, chord_km(link_km) + _TOLERANCE_KM)
    )
    is_linked = _distance_km(col("a.first"), col("b.first")) <= link_km
    edge_columns = (col("a.first.id").alias("src"), col("b.first.id").alias("dst"))
    labelled = cells.select(
        "cell",
        "points",
        col("first.id").alias("node"),
        col("first.id").alias("component"),
    )
    labelled = _merge_components(
        labelled, pairs.filter(is_linked).select(*edge_columns), workspace
    )

    unresolved = pairs.filter(~is_linked).select(col("a.cell").alias("home"), "b.cell")
    for join_key, endpoint in [("home", "src"), ("cell", "dst")]:
        unresolved = unresolved.join(
            labelled.select("cell", "component").toDF(join_key, endpoint), join_key
        )
    unresolved, unresolved_count = workspace.keep_counted(
        unresolved.filter(col("src") != col("dst"))
    )
    if not unresolved_count:
        return labelled
    probes = lookup_join(
        points.withColumn("home", _grid_cell(col("point"), cell_size)),
        unresolved,
        ["home"],
        "inner",
    )
    probes = probes.select(
        struct("src", "dst", "point.id").alias("probe"), "point", "cell"
    )
    edges = (
        _search_cells(probes, points, cell_size, link_km, workspace)
        .select("probe.src", "probe.dst")
        .distinct()
    )
    return _merge_components(labelled, edges, workspace)


def _find_nearby_cell_pairs(
    cells: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Find cell pairs (`a`, `b`) whose bounding boxes are within `radius`, by joining on blocks of 64 cells."""
    block_size = cell_size * _DIVISIONS
    left = cells.select(
        struct("*").alias("a"),
        explode(_overlapping_cells(col("low"), col("high"), radius, block_size)).alias(
            "block"
        ),
    )
    right = cells.select(
        struct("*").alias("b"), _grid_cell(col("first"), block_size).alias("block")
    )
    a, b = col("a"), col("b")
    within_radius = _box_distance(a["low"], a["high"], b["low"], b["high"]) <= radius
    return (
        left.join(right, "block")
        .filter((a["first"]["id"] < b["first"]["id"]) & within_radius)
        .drop("block")
    )


def _merge_components(
    labelled: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    def relabel(components: DataFrame) -> DataFrame:
        merged = lookup_join(
            labelled, components.toDF("component", "merged"), ["component"]
        )
        return workspace.keep(
            merged.withColumn("component", coalesce("merged", "component")).drop(
                "merged"
            )
        )

    return connected_components(edges, relabel)


def _search_cells(
    probes: DataFrame,
    targets: DataFrame,
    cell_size: float,
    max_km: float,
    workspace: Workspace,
) -> DataFrame:
    """For each `probe`, find the `target` nearest to its `point` in its candidate cells of `cell_size` km.

    Probes are joined directly to the targets in sparse cells. Dense cells are subdivided, and
    subcells that cannot contain a target closer than the best one so far are pruned.
    """
    point = col("point")
    probes = probes.withColumn("reach", lit(chord_km(max_km) + _TOLERANCE_KM))
    candidates = []
    while True:
        gridded = targets.select("point", _grid_cell(point, cell_size).alias("cell"))
        dense_cells = _find_dense_cells(gridded, cell_size, workspace)
        sparse_targets = (
            gridded
            if dense_cells is None
            else lookup_join(gridded, dense_cells, ["cell"], "left_anti")
        )
        candidates.append(
            lookup_join(
                probes,
                sparse_targets.withColumnRenamed("point", "target"),
                ["cell"],
                "inner",
            )
        )
        if dense_cells is None:
            break
        probes, probe_count = workspace.keep_counted(
            _expand_to_subcells(lookup_join(probes, dense_cells, ["cell"], "inner"))
        )
        if not probe_count:
            break
        targets = workspace.keep(
            lookup_join(gridded, dense_cells, ["cell"], "left_semi").select("point")
        )
        cell_size /= _DIVISIONS

    return (
        union_all(candidates)
        .filter(_chord_distance(point, col("target")) <= col("reach"))
        .withColumn("distance_km", _distance_km(point, col("target")))
        .filter(col("distance_km") <= max_km)
        .groupBy("probe")
        .agg(F.min(struct("distance_km", "target")).alias("best"))
        .select("probe", "best.*")
    )


def _find_dense_cells(
    gridded: DataFrame, cell_size: float, workspace: Workspace
) -> DataFrame | None:
    """Return the cells over capacity with summaries of their up to 64 non-empty subcells (`parts`), or None."""
    if cell_size < _TOLERANCE_KM:
        return None
    subcells = _summarise_cells(
        gridded.withColumn("part", _grid_cell(col("point"), cell_size / _DIVISIONS)),
        "cell",
        "part",
    )
    cells = subcells.groupBy("cell").agg(
        F.sum("points").alias("points"),
        collect_list(struct("part", "first", "low", "high")).alias("parts"),
    )
    dense_cells, count = workspace.keep_counted(
        cells.filter(col("points") > CELL_CAPACITY).drop("points")
    )
    return dense_cells if count else None


def _expand_to_subcells(probes: DataFrame) -> DataFrame:
    """Tighten each probe's search radius and replace its dense cells with the subcells still in range."""
    point, radius = col("point"), col("reach")
    upper_bounds = transform(
        "parts", lambda subcell: _chord_distance(point, subcell["first"])
    )
    nearby = F.filter(
        "parts",
        lambda subcell: _box_distance(point, point, subcell["low"], subcell["high"])
        <= radius,
    )
    return (
        probes.withColumn(
            "reach", least(radius, array_min(upper_bounds) + _TOLERANCE_KM)
        )
        .select("probe", "point", "reach", inline(nearby))
        .withColumn("reach", F.min(radius).over(Window.partitionBy("probe")))
        .filter(_box_distance(point, point, col("low"), col("high")) <= radius)
        .select("probe", "point", col("part").alias("cell"), "reach")
    )


def _summarise_cells(gridded: DataFrame, *cell_columns: str) -> DataFrame:
    """Compute each cell's point count (`points`), lowest-id point (`first`) and bounding box (`low`, `high`)."""
    return gridded.groupBy(*cell_columns).agg(
        F.count("*").alias("points"),
        F.min("point").alias("first"),
        _struct_per_axis(lambda axis: F.min(f"point.{axis}")).alias("low"),
        _struct_per_axis(lambda axis: F.max(f"point.{axis}")).alias("high"),
    )


def _distinct_points(points: DataFrame) -> DataFrame:
    valid = points.filter(is_valid_position("latitude", "longitude"))
    return (
        valid.groupBy("latitude", "longitude")
        .agg(F.min("id").alias("id"))
        .select(_point_struct().alias("point"))
    )


def _point_struct() -> Column:
    cartesian_columns = (
        column.alias(axis)
        for axis, column in to_cartesian("latitude", "longitude").items()
    )
    return struct("id", "latitude", "longitude", *cartesian_columns)


def _grid_cell(point: Column, cell_size: float) -> Column:
    return _struct_per_axis(lambda axis: floor(point[axis] / cell_size))


def _overlapping_cells(
    low: Column, high: Column, radius: float, cell_size: float
) -> Column:
    """Return all cells that overlap a bounding box expanded by `radius` on every side."""
    xs, ys, zs = (
        sequence(
            floor((low[a] - radius) / cell_size), floor((high[a] + radius) / cell_size)
        )
        for a in _AXES
    )

    def cells_at(x: Column, y: Column) -> Column:
        return transform(zs, lambda z: struct(x.alias("x"), y.alias("y"), z.alias("z")))

    return flatten(
        transform(xs, lambda x: flatten(transform(ys, lambda y: cells_at(x, y))))
    )


def _box_distance(
    low_a: Column, high_a: Column, low_b: Column, high_b: Column
) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes. For a point, pass equal corners."""
    x, y, z = (
        greatest(low_a[axis] - high_b[axis], low_b[axis] - high_a[axis], lit(0.0))
        for axis in _AXES
    )
    return sqrt(F.pow(x, 2) + F.pow(y, 2) + F.pow(z, 2))


def _chord_distance(a: Column, b: Column) -> Column:
    x, y, z = (F.pow(a[axis] - b[axis], 2) for axis in _AXES)
    return sqrt(x + y + z)


def _distance_km(a: Column, b: Column) -> Column:
    return great_circle_distance(
        a["latitude"], a["longitude"], b["latitude"], b["longitude"], "km"
    )


def _struct_per_axis(build_column: Callable[[str], Column]) -> Column:
    return struct(*(build_column(axis).alias(axis) for axis in _AXES))
