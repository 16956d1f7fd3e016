"""Exact single-linkage clustering of geographic points with a distance threshold.

Space is partitioned into cubic grid cells small enough that all points in a cell are linked without comparison. Two
nearby cells are unlinked if their bounding boxes are too far apart, and linked if two of their sampled points
(``witnesses``) are close enough. A pair of dense cells that neither test resolves is subdivided and tested again.
Every comparison therefore involves a bounded number of points, however skewed the data is.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acequia.operators.cleaning import union_all
from acequia.operators.graph import connected_components
from acequia.operators.skew import join_lookup
from acequia.runtime import materialize, checkpoint_df

EARTH_RADIUS_METRES = 6_371_000.0
WITNESSES = 16
AXES = "xyz"

# Linked points are at most this many cells apart on any axis. Cells are joined in blocks of BLOCK_CELLS per side.
NEIGHBOUR_RADIUS_CELLS = 2
BLOCK_CELLS = 8


def _to_cartesian(lat_col: str, lon_col: str) -> Column:
    lat, lon = F.radians(lat_col), F.radians(lon_col)
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(
        *[
            (EARTH_RADIUS_METRES * coord).alias(axis)
            for axis, coord in zip(AXES, unit_vector)
        ]
    )


def _grid_cell(cell_size: float, depth: int) -> Column:
    return F.struct(
        *[
            F.floor(F.col(f"point.{axis}") / cell_size * 2.0**depth).alias(axis)
            for axis in AXES
        ]
    )


def _compute_bounding_boxes(points_df: DataFrame) -> DataFrame:
    """Return each ``cell``'s parent and root cells, minimum point ID, point count, bounding box and sampled points."""
    boxes_df = points_df.groupBy("cell", "parent", "root").agg(
        F.min("id").alias("first"),
        F.count("*").alias("size"),
        F.struct(*[F.min(f"point.{axis}").alias(axis) for axis in AXES]).alias("low"),
        F.struct(*[F.max(f"point.{axis}").alias(axis) for axis in AXES]).alias("high"),
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("id"), "id")
    )
    sample_df = points_df.select("cell", "point", sample_rank.alias("place")).filter(
        F.col("place") <= WITNESSES
    )
    return checkpoint_df(
        boxes_df.join(
            sample_df.groupBy("cell").agg(F.collect_list("point").alias("witnesses")),
            "cell",
        )
    )


def _is_within_distance(offsets: list[Column], max_chord: float) -> Column:
    return sum(offset * offset for offset in offsets) <= max_chord * max_chord


def _boxes_within_distance(max_chord: float) -> Column:
    a_low, a_high, b_low, b_high = map(F.col, ("a.low", "a.high", "b.low", "b.high"))
    gaps = [
        F.greatest(a_low[axis] - b_high[axis], b_low[axis] - a_high[axis], F.lit(0.0))
        for axis in AXES
    ]
    return _is_within_distance(gaps, max_chord)


def _find_neighbour_pairs(boxes_df: DataFrame) -> DataFrame:
    """Return the cell pairs ``a`` < ``b`` where ``b`` lies in or near the block of ``a``."""
    replicated_df = boxes_df
    for axis in AXES:
        block_bounds = [
            F.floor((F.col(f"cell.{axis}") + offset) / BLOCK_CELLS)
            for offset in (-NEIGHBOUR_RADIUS_CELLS, NEIGHBOUR_RADIUS_CELLS)
        ]
        replicated_df = replicated_df.withColumn(
            axis, F.explode(F.sequence(*block_bounds))
        )
    blocked_df = boxes_df.withColumns(
        {axis: F.floor(F.col(f"cell.{axis}") / BLOCK_CELLS) for axis in AXES}
    )
    return (
        blocked_df.alias("a")
        .join(replicated_df.alias("b"), list(AXES))
        .filter(F.col("a.first") < F.col("b.first"))
    )


def _classify_cell_pairs(pairs_df: DataFrame, max_chord: float) -> DataFrame:
    """Keep the cell pairs whose bounding boxes are within range, and flag those confirmed as ``linked``."""
    is_linked = F.exists(
        "a.witnesses",
        lambda p: F.exists(
            "b.witnesses",
            lambda q: _is_within_distance([p[i] - q[i] for i in AXES], max_chord),
        ),
    )
    return pairs_df.filter(_boxes_within_distance(max_chord)).select(
        *[
            F.col(f"{side}.{name}").alias(f"{name}_{side}")
            for name in ("root", "cell")
            for side in "ab"
        ],
        is_linked.alias("linked"),
        (F.greatest("a.size", "b.size") > WITNESSES).alias("dense"),
    )


def _find_linked_cells(
    points_df: DataFrame, boxes_df: DataFrame, max_chord: float, cell_size: float
) -> DataFrame:
    """Return the pairs of root cells, ``a`` and ``b``, connected by at least one pair of linked points."""
    pairs_df = _find_neighbour_pairs(boxes_df)
    edge_dfs = []
    root_cols = ["root_a", "root_b"]
    is_unresolved = F.col("dense") & ~F.col("linked")
    for depth in itertools.count(1):
        classified_df = checkpoint_df(_classify_cell_pairs(pairs_df, max_chord))
        edge_dfs.append(classified_df.filter("linked").select(*root_cols))
        if classified_df.filter(is_unresolved).isEmpty():
            return union_all(edge_dfs).toDF("a", "b")
        unresolved_df = materialize(
            classified_df.filter(is_unresolved).join(
                edge_dfs[-1].distinct(), root_cols, "left_anti"
            ),
            "cells",
        )
        cells_df = unresolved_df.select(
            F.explode(F.array("cell_a", "cell_b")).alias("cell")
        ).distinct()
        points_df = join_lookup(points_df, cells_df, ["cell"], "left_semi")
        points_df = checkpoint_df(
            points_df.withColumns(
                {"parent": F.col("cell"), "cell": _grid_cell(cell_size, depth)}
            )
        )
        child_boxes_df = _compute_bounding_boxes(points_df)
        pairs_df = unresolved_df.select("cell_a", "cell_b")
        for side in "ab":
            pairs_df = pairs_df.join(
                child_boxes_df.alias(side),
                F.col(f"cell_{side}") == F.col(f"{side}.parent"),
            )


def cluster_points(
    df: DataFrame, id_col: str, lat_col: str, lon_col: str, max_metres: float
) -> DataFrame:
    """Add a ``cluster`` label shared by points that are transitively connected by distances of at most ``max_metres``.

    Distances are great-circle distances on a sphere. ``id_col`` must be unique.
    """
    max_chord = (
        2 * EARTH_RADIUS_METRES * math.sin(max_metres / (2 * EARTH_RADIUS_METRES))
    )
    cell_size = 0.999 * max_chord / math.sqrt(3)
    gridded_df = df.withColumn("point", _to_cartesian(lat_col, lon_col)).withColumn(
        "cell", _grid_cell(cell_size, 0)
    )
    gridded_df = checkpoint_df(
        gridded_df.withColumn("root", F.col("cell").cast("string"))
    )
    points_df = gridded_df.select(
        F.col(id_col).alias("id"),
        "point",
        "cell",
        F.col("cell").alias("parent"),
        "root",
    )

    components_df = connected_components(
        _find_linked_cells(
            points_df, _compute_bounding_boxes(points_df), max_chord, cell_size
        )
    )
    labelled_df = join_lookup(
        gridded_df, components_df.withColumnRenamed("node", "root"), ["root"]
    )
    return labelled_df.select(
        *df.columns, F.coalesce("component", "root").alias("cluster")
    )
