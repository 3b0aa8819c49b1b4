"""Spatial joins as equi-joins on grid cells (Patel and DeWitt, "Partition Based Spatial-Merge Join", 1996).

A layer mixes house lots with tracts that are miles wide, so no single cell size suits it. Each bounding box is
indexed at the grid level that fits its size, and each point probes its cell at every level in use.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.geometry import (
    BBOX_COLUMNS,
    bounding_box,
    cell_index_sql,
    is_valid_point,
    polygon_edges,
    shape_area,
)
from lotline.functions.topology import (
    MAX_UNBANDED_EDGES,
    band_at,
    edge_bands,
    single_band,
    band_covers_point,
)
from lotline.operators.frames import with_costly_column
from lotline.operators.lookup import Lookup, estimate_table_bytes
from lotline.runtime import Saver, checkpoint_observed, materialize

DEFAULT_CELL_FEET = 512
GRID_RATIO = 8
# A box moves to a finer grid if more than this many boxes of its size would fit along a cell, keeping cells sparse.
_MAX_BOXES_ACROSS = 32
_MIN_GRID_LEVEL = -6
# Chosen so that a mask with one bit per subcell fits in a positive 64-bit integer.
_SUBCELLS_PER_SIDE = 7


def filter_valid_shapes(features: DataFrame) -> DataFrame:
    """Keep features whose ``geometry`` is a valid shape and add its ``area``."""
    return with_costly_column(features, "area", shape_area("geometry")).filter(
        "area IS NOT NULL"
    )


def filter_valid_points(features: DataFrame) -> DataFrame:
    """Keep features whose ``geometry`` is a valid point and replace it with ``x`` and ``y`` columns."""
    return (
        features.filter(is_valid_point("geometry"))
        .select("*", "geometry.x", "geometry.y")
        .drop("geometry")
    )


def _cell_size(cells_across: int) -> Column:
    """Return the default cell size, or the nearest coarser or finer size if the box is too large or small for it."""
    length_in_cells = f"greatest(max_x - min_x, max_y - min_y) / {DEFAULT_CELL_FEET}"
    coarser_offset = (
        f"greatest(ceil(log({GRID_RATIO}, {length_in_cells} / {cells_across})), 0)"
    )
    finer_offset = f"least(greatest(floor(log({GRID_RATIO}, {length_in_cells} * {_MAX_BOXES_ACROSS})), {_MIN_GRID_LEVEL}), 0)"
    return F.expr(
        f"{DEFAULT_CELL_FEET} * pow({GRID_RATIO}, {coarser_offset} + {finer_offset})"
    )


def _cell_index_sql(coordinate: str) -> str:
    return cell_index_sql(coordinate, "cell_size")


def _cell_id_sql(x: str, y: str) -> str:
    return f"xxhash64(cell_size, {_cell_index_sql(x)}, {_cell_index_sql(y)})"


def _subcell_mask_sql(
    column: str, row: str, min_x: str, min_y: str, max_x: str, max_y: str
) -> str:
    """Return SQL for a bitmask of the subcells that a bounding box intersects within one cell."""

    def axis_mask_sql(cell_index: str, low: str, high: str, stride: int) -> str:
        first, last = (
            f"int(least(greatest(({bound} / cell_size - {cell_index}) * {_SUBCELLS_PER_SIDE}, 0), {_SUBCELLS_PER_SIDE - 1}))"
            for bound in (low, high)
        )
        return f"((shiftleft(1L, {stride} * ({last} + 1)) - shiftleft(1L, {stride} * {first})) DIV {2**stride - 1})"

    return f"{axis_mask_sql(column, min_x, max_x, 1)} * {axis_mask_sql(row, min_y, max_y, _SUBCELLS_PER_SIDE)}"


def _explode_to_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box to one row per ``cell`` it intersects at its ``cell_size``, with subcell mask ``_patches``."""
    return (
        boxes.selectExpr(
            "*",
            f"explode(sequence({_cell_index_sql('min_x')}, {_cell_index_sql('max_x')})) AS _column",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_cell_index_sql('min_y')}, {_cell_index_sql('max_y')})) AS _row",
        )
        .withColumn(
            "_patches", F.expr(_subcell_mask_sql("_column", "_row", *BBOX_COLUMNS))
        )
        .selectExpr(
            "* EXCEPT (_column, _row)", "xxhash64(cell_size, _column, _row) AS cell"
        )
    )


@dataclass(frozen=True)
class BoxGrid:
    """Multi-level grid index over rows with the ``BBOX_COLUMNS`` columns."""

    cells: Lookup
    cell_sizes: tuple[float, ...]

    @classmethod
    def build(
        cls, boxes: DataFrame, cells_across: int = 8, save: Saver = checkpoint_observed
    ) -> "BoxGrid":
        """Index each box at a grid level where it is at most ``cells_across`` cells long."""
        box_cells = _explode_to_cells(
            boxes.withColumn("cell_size", _cell_size(cells_across))
        )
        saved, metrics = save(
            box_cells,
            n_bytes=estimate_table_bytes(box_cells),
            sizes=F.collect_set("cell_size"),
        )
        return cls(
            Lookup(saved, ("cell",), metrics["n_bytes"]),
            tuple(sorted(metrics["sizes"])) or (DEFAULT_CELL_FEET,),
        )

    def on_each_grid(self, df: DataFrame) -> DataFrame:
        sizes_sql = ", ".join(f"double('{size}')" for size in self.cell_sizes)
        return df.withColumn("cell_size", F.expr(f"explode(array({sizes_sql}))"))

    def containing(self, points: DataFrame) -> DataFrame:
        """Join each point (``x``, ``y``) to every box that contains it, boundaries included."""
        probes = self.on_each_grid(points.filter("x IS NOT NULL"))
        subcell_mask = _subcell_mask_sql(
            _cell_index_sql("x"), _cell_index_sql("y"), "x", "y", "x", "y"
        )
        probes = probes.selectExpr(
            "* EXCEPT (cell_size)",
            f"{_cell_id_sql('x', 'y')} AS cell",
            f"{subcell_mask} AS _patch",
        )
        # The masks avoid shuffling a box to a cell where none of its subcells contains a point.
        pairs = self.cells.join(probes, "inner", masks=("_patch", "_patches")).drop(
            "_patch", "_patches"
        )
        return pairs.filter(
            "min_x <= x AND x <= max_x AND min_y <= y AND y <= max_y"
        ).drop("cell", "cell_size")


@dataclass(frozen=True)
class ShapeGrid:
    """Grid index over a layer's polygons for point-in-polygon joins."""

    polygons: BoxGrid
    attributes: tuple[str, ...]

    @classmethod
    def build(
        cls, shapes: DataFrame, cells_across: int = 8, save: Saver = checkpoint_observed
    ) -> "ShapeGrid":
        """Index valid shapes, keeping other columns as attributes. Fewer cells mean fewer copies of large polygons."""
        # Polygons with few edges stay in ``_polygon``, half the size of an edge list. The rest become ``bands``.
        needs_bands = (
            F.size(F.flatten("_polygon")) - F.size("_polygon") > MAX_UNBANDED_EDGES
        )
        polygons = (
            shapes.selectExpr("* EXCEPT (geometry)", "explode(geometry) AS _polygon")
            .withColumns(
                {
                    "edges": F.when(needs_bands, polygon_edges("_polygon")),
                    **bounding_box("flatten(_polygon)"),
                }
            )
            .withColumn(
                "bands",
                F.when(F.isnotnull("edges"), edge_bands("edges", "min_y", "max_y")),
            )
            .withColumn("_polygon", F.when(F.isnull("edges"), F.col("_polygon")))
            .drop("edges")
        )
        attributes = tuple(name for name in shapes.columns if name != "geometry")
        return cls(BoxGrid.build(polygons, cells_across, save), attributes)

    def hits(self, points: DataFrame) -> DataFrame:
        """Join points (``x``, ``y``) to the attributes of each covering polygon, including boundaries but not holes."""
        if self.polygons.cells.fits_broadcast:
            return self._test_each(points)
        # The join needs a shuffle anyway, so deduplicate coordinates to test each location only once.
        matches = self._test_each(
            materialize(points.select("x", "y").dropna().distinct())
        )
        return (
            Lookup.build(matches, "x", "y")
            .join(points, "inner")
            .select(*points.columns, *self.attributes)
        )

    def _test_each(self, points: DataFrame) -> DataFrame:
        full_band = single_band(polygon_edges("_polygon"))
        band = F.when(F.isnull("bands"), full_band).otherwise(
            band_at("bands", "min_y", "max_y", "y")
        )
        # Keep the exact predicate out of the join condition so the join can use whole-stage codegen.
        candidates = with_costly_column(self.polygons.containing(points), "_band", band)
        return candidates.filter(band_covers_point("_band", "x", "y")).select(
            *points.columns, *self.attributes
        )

    def touching(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the distinct combinations of ``keys`` and the attributes of the shapes their points intersect."""
        return self.hits(points).select(*keys, *self.attributes).distinct()


def find_intersecting_boxes(boxes: DataFrame, id_column: str) -> DataFrame:
    """Return each pair of different rows with intersecting bounding boxes once, as structs ``a`` and ``b``.

    Each box probes its own grid level and all coarser ones. A pair that shares several cells is emitted only by
    the cell containing the south-west corner of the intersection, so no shuffle is needed to deduplicate.
    """
    grid = BoxGrid.build(boxes)
    row_struct = f"struct({', '.join(boxes.columns)})"
    unique_boxes = grid.cells.table.filter(
        f"cell = {_cell_id_sql('min_x', 'min_y')}"
    ).withColumnRenamed("cell_size", "own_size")
    probes = _explode_to_cells(
        grid.on_each_grid(unique_boxes.drop("cell")).filter("cell_size >= own_size")
    )
    pairs = grid.cells.join(
        probes.selectExpr("cell", "own_size", f"{row_struct} AS a"), "inner"
    )
    return pairs.filter(
        f"""
        a.min_x <= max_x AND min_x <= a.max_x AND a.min_y <= max_y AND min_y <= a.max_y
        AND (own_size < cell_size OR a.{id_column} < {id_column})
        AND cell = {_cell_id_sql("greatest(a.min_x, min_x)", "greatest(a.min_y, min_y)")}"""
    ).selectExpr("a", f"{row_struct} AS b")
