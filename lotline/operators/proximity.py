"""Compute exact sums over all points within a radius, avoiding pairwise joins in dense areas.

Target points are pre-aggregated by grid cell. A probe uses a cell's total if the cell is fully within the radius and
skips it if fully outside. Cells on the boundary are checked point by point if sparse, and subdivided if dense.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.frames import union_all
from lotline.operators.lookup import Lookup
from lotline.operators.spatial_join import BoxGrid
from lotline.runtime import (
    checkpoint,
    run_in_parallel,
    materialize,
    materialize_with_metrics,
)

DENSE_CELL_THRESHOLD = 32
_CELL_SPLIT_FACTOR = 4
# Stop subdividing cells at this size in feet, the limit of coordinate precision.
_MIN_CELL_SIZE = 1e-9


def _grid_cell_id(cell_size: float) -> Column:
    return F.expr(f"concat(floor(x / {cell_size}D), '/', floor(y / {cell_size}D))")


def _block_size(radius: float) -> float:
    return radius / 1.5


def point_block_id(radius: float) -> Column:
    """Return the block (coarsest cell) id of ``x``, ``y``. Points in the same block are less than ``radius`` apart."""
    return _grid_cell_id(_block_size(radius))


def _aggregate_cells(targets: DataFrame, *keys: str) -> DataFrame:
    bounds = F.expr(
        "struct(min(x) AS west, min(y) AS south, max(x) AS east, max(y) AS north) AS bounds"
    )
    return targets.groupBy(*keys).agg(
        F.count("*").alias("n_points"), F.sum("weight").alias("weight"), bounds
    )


def weights_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius: float,
    few: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return partial sums of target ``weight`` within ``radius``, for each probe ``x``, ``y`` and target ``block``.

    Both inputs must hold distinct points ``x``, ``y``, and targets must have a ``weight``. The radius is inclusive.
    """

    def in_radius(dx: str, dy: str) -> Column:
        return F.expr(f"({dx}) * ({dx}) + ({dy}) * ({dy})") <= radius * radius

    intersects = in_radius(
        "greatest(bounds.west - x, x - bounds.east, 0)",
        "greatest(bounds.south - y, y - bounds.north, 0)",
    )
    is_covered = in_radius(
        "greatest(x - bounds.west, bounds.east - x)",
        "greatest(y - bounds.south, bounds.north - y)",
    )

    cell_size = _block_size(radius)
    targets = targets.select(
        "x", "y", "weight", _grid_cell_id(cell_size).alias("square")
    )
    cells = checkpoint(_aggregate_cells(targets, "square"))
    search_bbox = {
        "min_x": F.col("bounds.west") - radius,
        "min_y": F.col("bounds.south") - radius,
        "max_x": F.col("bounds.east") + radius,
        "max_y": F.col("bounds.north") + radius,
    }
    pairs = BoxGrid.build(
        cells.withColumns({"block": F.col("square"), **search_bbox})
    ).containing(probes.select("x", "y"))

    partial_sums = []
    while True:
        is_dense = (F.col("n_points") > few) & F.lit(cell_size > _MIN_CELL_SIZE)
        candidates = pairs.filter(intersects).select(
            "x", "y", "block", "square", "n_points", "weight", is_covered.alias("whole")
        )
        (candidates, metrics), (dense, sparse) = run_in_parallel(
            probes.sparkSession,
            lambda: materialize_with_metrics(
                candidates, to_split=F.count_if(is_dense & ~F.col("whole"))
            ),
            lambda: _split_dense_and_sparse(targets, cells.filter(is_dense)),
        )
        on_boundary = candidates.filter("NOT whole").drop("weight")
        partial_sums.append(candidates.filter("whole"))
        partial_sums.append(
            sparse.join(on_boundary.filter(~is_dense), "inner").filter(
                in_radius("x - target_x", "y - target_y")
            )
        )
        if not metrics["to_split"]:
            return union_all(
                *(df.select("x", "y", "block", "weight") for df in partial_sums)
            )

        cell_size /= _CELL_SPLIT_FACTOR
        child_columns = {"parent": F.col("square"), "square": _grid_cell_id(cell_size)}
        targets = materialize(
            dense.join(targets, "left_semi").withColumns(child_columns)
        )
        children = Lookup.build(_aggregate_cells(targets, "parent", "square"), "parent")
        cells = children.table
        pairs = children.join(
            on_boundary.filter(is_dense).selectExpr(
                "x", "y", "block", "square AS parent"
            ),
            "inner",
        )


def _split_dense_and_sparse(
    targets: DataFrame, dense_cells: DataFrame
) -> tuple[Lookup, Lookup]:
    """Return a lookup of dense cell ids and a lookup of the target points in all other cells."""
    dense = Lookup.build(dense_cells.select("square"), "square")
    sparse_points = dense.join(targets, "left_anti").selectExpr(
        "square", "x AS target_x", "y AS target_y", "weight"
    )
    return dense, Lookup.build(sparse_points, "square")
