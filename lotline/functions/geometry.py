"""Planar geometry expressions for points and shapes.

A point is ``struct<x, y>``. A shape is an array of polygons, a polygon an array of closed rings (shell first,
then holes, in either winding order) and a ring an array of points. The expressions are written as SQL strings, where
nested lambdas are more readable and need one JVM call instead of hundreds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.sql import let

POINT_TYPE = "struct<x: double, y: double>"
SHAPE_TYPE = f"array<array<array<{POINT_TYPE}>>>"
BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")

# Spark orders NaN above infinity, so a "< infinity" check excludes both.
_INFINITY = "double('inf')"


def _is_finite_sql(point: str) -> str:
    return f"coalesce(abs({point}.x) < {_INFINITY} AND abs({point}.y) < {_INFINITY}, false)"


def _ring_area_sql(ring: str) -> str:
    """Build SQL for a ring's shoelace area, or null if the ring is open or has fewer than four vertices.

    Only coordinate differences are multiplied, to preserve precision.
    """
    return f"""
        IF(size({ring}) >= 4 AND {ring}[0] = element_at({ring}, -1),
           abs(aggregate(sequence(1, size({ring}) - 2), 0D, (twice, i) ->
               twice + ({ring}[i].x - {ring}[0].x) * ({ring}[i + 1].y - {ring}[i - 1].y))) / 2,
           NULL)"""


def _shape_area_sql(shape: str) -> str:
    """Build SQL for a shape's area. Null and non-finite vertices propagate, so they need no separate check."""
    polygon_area = f"""
        aggregate(transform(part, (ring, ring_no) -> IF(ring_no = 0, 1D, -1D) * {_ring_area_sql("ring")}),
                  0D, (net, signed) -> net + signed, net -> IF(net > 0 AND net < {_INFINITY}, net, NULL))"""
    return f"aggregate({shape}, 0D, (total, part) -> total + {polygon_area}, total -> IF(total > 0, total, NULL))"


def ring_edges_sql(ring: str) -> str:
    """Build SQL for a ring's edges as ``struct<x1, y1, x2, y2>``, with y1 <= y2 regardless of winding order."""
    return f"""
        zip_with(slice({ring}, 1, size({ring}) - 1), slice({ring}, 2, size({ring}) - 1), (tail, head) ->
          IF(tail.y <= head.y,
             named_struct('x1', tail.x, 'y1', tail.y, 'x2', head.x, 'y2', head.y),
             named_struct('x1', head.x, 'y1', head.y, 'x2', tail.x, 'y2', tail.y)))"""


def _polygon_edges_sql(polygon: str) -> str:
    return f"flatten(transform({polygon}, ring -> {ring_edges_sql('ring')}))"


def is_valid_point(point: str) -> Column:
    """Check whether both coordinates are non-null and finite. Never returns null."""
    return F.expr(_is_finite_sql(point))


def shape_area(shape: str) -> Column:
    """Return the area of the shells minus the holes, or null if the shape is invalid.

    A valid shape has at least one polygon, each with a positive area and closed rings of four or more finite vertices.
    """
    return F.expr(_shape_area_sql(shape))


def bounding_box(vertices: str) -> dict[str, Column]:
    """Return the bounding box of an array of points, keyed by ``BBOX_COLUMNS``."""
    return {
        name: F.expr(f"array_{name[:3]}({vertices}.{name[-1]})")
        for name in BBOX_COLUMNS
    }


def shape_bounding_box(shape: str) -> dict[str, Column]:
    return bounding_box(f"flatten(flatten({shape}))")


def polygon_edges(polygon: str) -> Column:
    """Return the edges of all rings of a valid polygon."""
    return F.expr(_polygon_edges_sql(polygon))


def edges_by_polygon(shape: str) -> Column:
    """Return one array of edges per polygon of a valid shape."""
    return F.expr(f"transform({shape}, part -> {_polygon_edges_sql('part')})")


def interior_point(shape: str) -> Column:
    """Return a point inside the shape, even if its centroid is outside, or null if the shape is invalid.

    Each polygon is intersected with a horizontal scanline near its middle that avoids vertices. The result is the
    midpoint of the widest interior span. Ties go to the first polygon, then to the leftmost span.
    """
    y_between_vertices = """
        (array_max(filter(heights, y -> y <= middle)) + array_min(filter(heights, y -> y > middle))) / 2"""
    scanline_y = let(
        "heights",
        "flatten(part).y",
        let(
            "middle",
            "(array_min(heights) + array_max(heights)) / 2",
            y_between_vertices,
        ),
    )
    crossings = f"""
        sort_array(transform(filter({_polygon_edges_sql("part")}, e -> e.y1 <= scan AND scan < e.y2),
                             e -> e.x1 + (scan - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)))"""
    spans = """
        transform(xs, (east, i) -> IF(i % 2 = 0, NULL, named_struct(
          'narrowness', xs[i - 1] - east,
          'part_no', part_no,
          'point', named_struct('x', (xs[i - 1] + east) / 2, 'y', scan))))"""
    polygon_spans = let("scan", scanline_y, let("xs", crossings, spans))
    all_spans = f"flatten(transform({shape}, (part, part_no) -> {polygon_spans}))"
    return F.expr(
        f"IF({_shape_area_sql(shape)} IS NULL, NULL, array_min({all_spans}).point)"
    )


def cell_index_sql(coordinate: str, cell_size: str) -> str:
    """Build SQL for a coordinate's grid cell index. Extreme values are clamped to avoid overflow."""
    return f"floor(least(greatest({coordinate} / {cell_size}, -1E18), 1E18))"


def point_invalid_reason(point: str) -> Column:
    """Return the reason a point is invalid, or null if it is valid."""
    return F.expr(
        f"CASE WHEN {point} IS NULL THEN 'missing' WHEN NOT {_is_finite_sql(point)} THEN 'bad_coordinate' END"
    )


def shape_invalid_reason(shape: str) -> Column:
    """Return the first reason a shape is invalid, or null if it is valid."""
    rings = f"flatten({shape})"
    return F.expr(f"""
        CASE
          WHEN {_shape_area_sql(shape)} IS NOT NULL THEN NULL
          WHEN {shape} IS NULL THEN 'missing'
          WHEN size({shape}) = 0
            OR exists({shape}, part -> part IS NULL OR size(part) = 0)
            OR exists({rings}, ring -> ring IS NULL OR size(ring) = 0) THEN 'empty'
          WHEN exists(flatten({rings}), vertex -> NOT {_is_finite_sql("vertex")}) THEN 'bad_coordinate'
          WHEN exists({rings}, ring -> size(ring) < 4) THEN 'short_ring'
          WHEN exists({rings}, ring -> ring[0] != element_at(ring, -1)) THEN 'open_ring'
          ELSE 'no_area'
        END""")
