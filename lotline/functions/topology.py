"""Spatial predicates for points, edges and shapes, with no tolerance. Shapes must be valid and edges have y1 <= y2."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.geometry import ring_edges_sql
from lotline.functions.sql import let

# Up to this many edges, a full scan is cheaper than building a band index.
MAX_UNBANDED_EDGES = 24
# Number of fine bands per coarse band.
_FINE_BANDS = 3


def _orientation_sql(edge: str, x: str, y: str) -> str:
    """Build SQL that returns 1 if the point is left of the edge's line, -1 if right of it and 0 if collinear."""
    return f"signum(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def _point_in_polygon_sql(edges: str, x: str, y: str) -> str:
    """Build SQL for a ray-casting point-in-polygon test (even-odd rule) that includes the boundary.

    Each edge crossed by a ray in the +x direction flips the sign, and an edge through the point sets it to zero.
    """
    orientation = _orientation_sql("e", x, y)
    flipped_sign = f"IF({y} < e.y2, -sign, sign)"
    return f"""
        aggregate({edges}, 1, (sign, e) -> CASE
          WHEN {y} < e.y1 OR {y} > e.y2 OR {x} > e.x1 AND {x} > e.x2 THEN sign
          WHEN {x} < e.x1 AND {x} < e.x2 OR {orientation} > 0 THEN {flipped_sign}
          WHEN {orientation} = 0 THEN 0
          ELSE sign END) <= 0"""


def _straddle_sign_sql(line: str, edge: str) -> str:
    """Build SQL that is negative if the edge's endpoints are on opposite sides of the line, or 0 if one is on it."""
    return f"{_orientation_sql(line, f'{edge}.x1', f'{edge}.y1')} * {_orientation_sql(line, f'{edge}.x2', f'{edge}.y2')}"


def _band_index_sql(y: str, min_y: str, max_y: str, n_bands: str) -> str:
    return f"CAST(least(({y} - {min_y}) / ({max_y} - {min_y}) * {n_bands}, {n_bands} - 1) AS int)"


def _bands(edges: str, min_y: str, max_y: str) -> str:
    """Build SQL that buckets n edges by overlap into O(sqrt(n)) horizontal bands, in a coarse and then a fine pass."""
    n_coarse = f"CAST(sqrt(size({edges})) AS int)"
    n_bands = f"({n_coarse} * {_FINE_BANDS})"
    band_ranges = f"""
        transform({edges}, e -> named_struct(
          'lowest', {_band_index_sql("e.y1", min_y, max_y, n_bands)},
          'highest', {_band_index_sql("e.y2", min_y, max_y, n_bands)},
          'edge', e))"""
    coarse = (
        f"filter(reaches, r -> r.lowest < base + {_FINE_BANDS} AND base <= r.highest)"
    )
    fine = f"""
        transform(sequence(base, base + {_FINE_BANDS - 1}), n ->
          filter(coarse, r -> r.lowest <= n AND n <= r.highest).edge)"""
    bands = f"flatten(transform(sequence(0, {n_bands} - 1, {_FINE_BANDS}), base -> {let('coarse', coarse, fine)}))"
    return let("reaches", band_ranges, bands)


def edge_bands(edges: str, min_y: str, max_y: str) -> Column:
    """Index a polygon for ``band_covers_point`` as an array of horizontal bands, each with its overlapping ``edges``.

    The number of bands grows with the edge count. Each band's ``stretches`` field holds the x extent of its edges and
    a central edge-free x interval inside the polygon. Those four bounds resolve most points without an edge scan.
    """
    min_x = "array_min(concat(band.x1, band.x2))"
    max_x = "array_max(concat(band.x1, band.x2))"
    gap = f"""named_struct(
        'west', array_max(transform(band, e -> IF(e.x1 <= middle, greatest(e.x1, e.x2), NULL))),
        'east', array_min(transform(band, e -> IF(e.x1 > middle, least(e.x1, e.x2), NULL))),
        'y', {min_y} + ({max_y} - {min_y}) * (band_no + 0.5D) / size(bands))"""
    is_inside = let(
        "x", "(gap.west + gap.east) / 2", _point_in_polygon_sql("band", "x", "gap.y")
    )
    x_intervals = f"""named_struct(
        'west', {min_x}, 'east', {max_x}, 'inside_from', gap.west, 'inside_to', IF({is_inside}, gap.east, NULL))"""
    band_structs = f"""
        transform(bands, (band, band_no) -> named_struct(
          'edges', band, 'stretches', {let("middle", f"({min_x} + {max_x}) / 2", let("gap", gap, x_intervals))}))"""
    return F.expr(let("bands", _bands(edges, min_y, max_y), band_structs))


def single_band(edges: Column) -> Column:
    """Wrap all edges of a polygon in a single band for ``band_covers_point``."""
    return F.struct(edges.alias("edges"), F.lit(None).alias("stretches"))


def band_at(bands: str, min_y: str, max_y: str, y: str) -> Column:
    """Return the band from ``edge_bands`` that contains ``y``, which must be between ``min_y`` and ``max_y``."""
    return F.expr(f"{bands}[{_band_index_sql(y, min_y, max_y, f'size({bands})')}]")


def band_covers_point(band: str, x: str, y: str) -> Column:
    """Check whether a point is inside a polygon or on its boundary, given the band from ``band_at`` for its y."""
    return F.expr(f"""
        CASE
          WHEN {x} < {band}.stretches.west OR {x} > {band}.stretches.east THEN false
          WHEN {x} > {band}.stretches.inside_from AND {x} < {band}.stretches.inside_to THEN true
          ELSE {_point_in_polygon_sql(f"{band}.edges", x, y)}
        END""")


def covers_any_point(points: str, shape_edges: str) -> Column:
    """Check whether any point in an array is inside a shape or on its boundary, given its ``edges_by_polygon``."""
    return F.expr(
        f"exists({points}, spot -> exists({shape_edges}, outline -> {_point_in_polygon_sql('outline', 'spot.x', 'spot.y')}))"
    )


def edges_intersect(edge_a: str, edge_b: str) -> Column:
    """Check whether two edges intersect, including at their endpoints."""
    return F.expr(
        f"""
        {edge_a}.y1 <= {edge_b}.y2 AND least({edge_a}.x1, {edge_a}.x2) <= greatest({edge_b}.x1, {edge_b}.x2)
        AND {edge_b}.y1 <= {edge_a}.y2 AND least({edge_b}.x1, {edge_b}.x2) <= greatest({edge_a}.x1, {edge_a}.x2)
        AND {_straddle_sign_sql(edge_a, edge_b)} <= 0 AND {_straddle_sign_sql(edge_b, edge_a)} <= 0"""
    )


def distance_to_edge(edge: str, x: str, y: str) -> Column:
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    rel_x = f"({x} - {edge}.x1)"
    rel_y = f"({y} - {edge}.y1)"
    fraction = f"least(greatest(try_divide({rel_x} * {dx} + {rel_y} * {dy}, {dx} * {dx} + {dy} * {dy}), 0D), 1D)"
    return F.expr(f"hypot({rel_x} - {fraction} * {dx}, {rel_y} - {fraction} * {dy})")


def has_self_intersection(shape: str) -> Column:
    """Check whether two edges of the same ring cross at a single point that is not an endpoint of either.

    Only edges that share a band are compared.
    """
    band_has_crossing = f"""
        exists(band, one -> exists(band, other -> one.y1 <= other.y1 AND other.y1 < one.y2
          AND {_straddle_sign_sql("one", "other")} < 0 AND {_straddle_sign_sql("other", "one")} < 0))"""
    bands = f"""
        IF(size(outline.edges) <= {MAX_UNBANDED_EDGES} OR outline.low = outline.high,
           array(outline.edges),
           {_bands("outline.edges", "outline.low", "outline.high")})"""
    outline = f"named_struct('edges', {ring_edges_sql('ring')}, 'low', array_min(ring.y), 'high', array_max(ring.y))"
    ring_has_crossing = let(
        "outline", outline, f"exists({bands}, band -> {band_has_crossing})"
    )
    return F.expr(f"exists(flatten({shape}), ring -> {ring_has_crossing})")
