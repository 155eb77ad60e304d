"""Group rows by proximity in two dimensions, without pairwise comparisons.

Points are bucketed into a square grid whose cell width is the distance threshold. All rows in a
cell are linked, and any other link must lead to one of the eight adjacent cells. The groups are
therefore the connected components of a graph of cells, where duplicate rows collapse to one node.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.measures import floor_divide
from tripmart.operators.graphs import connected_components
from tripmart.operators.joins import join_skewed_groups
from tripmart.storage.scratch import materialize

# Offsets to four of a cell's eight neighbours. The other four are covered by symmetry.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
GRID_COLUMNS_PER_BUCKET = 4_096
EDGE_COLUMNS = ("source", "target")


def proximity_groups(
    df: DataFrame,
    equal: Sequence[str],
    x: str,
    y: str,
    reach: int,
    row_id: Sequence[str],
) -> DataFrame:
    """Return ``row_id``, ``group_first`` and ``group_size`` for each row linked to another row.

    Two rows are linked if they match on ``equal`` and differ by at most ``reach`` in each of the
    integer columns ``x`` and ``y``. Rows with a null in any of these columns are excluded.
    Grouping is transitive. ``group_first`` is a struct of the group's minimum ``row_id``.
    """
    cell_keys = [*equal, "_column", "_line"]
    grid_points = df.dropna(subset=[*equal, x, y]).select(
        *row_id,
        *equal,
        floor_divide(x, reach).alias("_column"),
        floor_divide(y, reach).alias("_line"),
        F.pmod(x, reach).alias("_x"),
        F.pmod(y, reach).alias("_y"),
    )
    points = materialize(_drop_isolated_points(grid_points, equal, row_id))
    # Materialize to pin the non-deterministic cell ids. They do not appear in the output.
    cells = materialize(
        points.groupBy(*cell_keys)
        .agg(
            F.count("*").alias("cell_size"),
            F.min(F.struct(*row_id)).alias("cell_first"),
            F.array(F.min("_x"), F.max("_x")).alias("x_range"),
            F.array(F.min("_y"), F.max("_y")).alias("y_range"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(_find_cell_edges(cells, points, cell_keys, reach))
    labelled = materialize(
        cells.join(components, "node", "left").select(
            *cell_keys,
            "cell_size",
            "cell_first",
            F.coalesce("component", "node").alias("component"),
        )
    )
    groups = materialize(
        labelled.groupBy("component")
        .agg(
            F.min("cell_first").alias("group_first"),
            F.sum("cell_size").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
    )
    members = join_skewed_groups(
        points, labelled, cell_keys, size="cell_size", row_id=row_id
    )
    members = join_skewed_groups(
        members, groups, ["component"], size="group_size", row_id=row_id
    )
    return members.select(*row_id, "group_first", "group_size")


def _drop_isolated_points(
    points: DataFrame, equal: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Drop points that have no other point in the same or an adjacent grid column.

    This prefilter removes most rows and shuffles only three numbers per row to find them. Hash
    collisions and bucket boundaries only keep extra rows, which the later exact steps handle.
    """
    hashed = points.withColumn("_plane", F.xxhash64(*equal))
    grid_col = F.col("_column")
    bucket_window = Window.partitionBy(
        "_plane", floor_divide(grid_col, GRID_COLUMNS_PER_BUCKET)
    ).orderBy(grid_col)
    is_candidate = (
        (F.col("count") > 1)
        | (F.lag(grid_col).over(bucket_window) == grid_col - 1)
        | (F.lead(grid_col).over(bucket_window) == grid_col + 1)
        | F.pmod(grid_col, GRID_COLUMNS_PER_BUCKET).isin(0, GRID_COLUMNS_PER_BUCKET - 1)
    )
    candidate_counts = materialize(
        hashed.groupBy("_plane", "_column")
        .count()
        .withColumn("_kept", is_candidate)
        .filter("_kept")
    )
    candidates = join_skewed_groups(
        hashed, candidate_counts, ["_plane", "_column"], size="count", row_id=row_id
    )
    return candidates.select(*points.columns)


def _find_cell_edges(
    cells: DataFrame, points: DataFrame, cell_keys: Sequence[str], reach: int
) -> DataFrame:
    """Return the pairs of adjacent cells connected by at least one pair of linked points.

    Coordinates are relative to each cell's corner and oriented from the source (near) cell to the
    target (far) cell. A target point is then within ``reach`` of a source point if and only if
    neither of its coordinates is greater. For orthogonal neighbours only one axis matters, so the
    cells' ranges are sufficient. Diagonal neighbours need a point-level check.
    """
    neighbours = materialize(_find_candidate_neighbours(cells, cell_keys))
    dx = F.col("dx")
    dy = F.col("dy")
    target_flag = F.col("far")
    diagonal_cells = (
        neighbours.filter(dx * dy != 0)
        .withColumn("far", F.explode(F.lit([0, 1])))
        .withColumns(_shift_cell(target_flag - 1))
    )
    y_ranges = points.groupBy(*cell_keys, "_x").agg(
        F.array(F.min("_y"), F.max("_y")).alias("y_range")
    )
    projected_points = y_ranges.join(diagonal_cells, list(cell_keys)).select(
        *EDGE_COLUMNS,
        (dx * F.col("_x")).alias("x"),
        F.when(target_flag == 0, F.greatest(*_project_range(dy, "y_range"))).alias(
            "near_y"
        ),
        F.when(target_flag == 1, F.least(*_project_range(dy, "y_range"))).alias(
            "far_y"
        ),
    )
    orthogonal_edges = neighbours.filter(dx * dy == 0).select(*EDGE_COLUMNS)
    return orthogonal_edges.union(
        _sweep_cell_pairs(projected_points, strip_width=math.isqrt(reach))
    )


def _sweep_cell_pairs(projected_points: DataFrame, strip_width: int) -> DataFrame:
    """Return the cell pairs where a target point is at or below a source point in both x and y.

    Uses a running minimum along x, computed within narrow strips and then across them so that a
    dense cell is not processed by a single task.
    """
    strip_window = Window.partitionBy(*EDGE_COLUMNS, "strip").orderBy("x")
    preceding_strips = (
        Window.partitionBy(*EDGE_COLUMNS)
        .orderBy("strip")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        projected_points.withColumn("strip", floor_divide("x", strip_width))
        .withColumn("linked", F.min("far_y").over(strip_window) <= F.col("near_y"))
        .groupBy(*EDGE_COLUMNS, "strip")
        .agg(
            F.bool_or("linked").alias("linked"),
            F.min("far_y").alias("far_y"),
            F.max("near_y").alias("near_y"),
        )
        .withColumn(
            "linked",
            F.col("linked")
            | (F.min("far_y").over(preceding_strips) <= F.col("near_y")),
        )
        .filter("linked")
        .select(*EDGE_COLUMNS)
        .distinct()
    )


def _find_candidate_neighbours(cells: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """Return adjacent cells with bounding boxes in range, plus the offset and target cell keys."""
    offsets = (
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
        for dx, dy in NEIGHBOUR_OFFSETS
    )
    bounding_boxes = cells.select(*cell_keys, "node", "x_range", "y_range")
    source_cells = bounding_boxes.toDF(*cell_keys, "source", "near_x", "near_y").select(
        "*", F.inline(F.array(*offsets))
    )
    target_cells = bounding_boxes.toDF(*cell_keys, "target", "far_x", "far_y")

    def is_within_threshold(axis: str) -> Column:
        direction = F.col(f"d{axis}")
        return F.least(*_project_range(direction, f"far_{axis}")) <= F.greatest(
            *_project_range(direction, f"near_{axis}")
        )

    return (
        source_cells.withColumns(_shift_cell(F.lit(1)))
        .join(target_cells, list(cell_keys))
        .filter(is_within_threshold("x") & is_within_threshold("y"))
        .select(*cell_keys, "dx", "dy", "source", "target")
    )


def _shift_cell(steps: Column) -> dict[str, Column]:
    return {
        "_column": F.col("_column") + steps * F.col("dx"),
        "_line": F.col("_line") + steps * F.col("dy"),
    }


def _project_range(direction: Column, range_col: str) -> tuple[Column, Column]:
    return direction * F.col(range_col)[0], direction * F.col(range_col)[1]
