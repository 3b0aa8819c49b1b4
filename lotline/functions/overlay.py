"""Polygon intersection and union, the only geometry operations that Spark built-ins can't express.

Horizontal lines through every vertex and edge intersection split the plane into slabs. Within a slab the edges keep
their left-to-right order, so they bound trapezoids that are either fully covered or not covered at all. This also
holds for holes, concave shapes and self-intersecting rings. The sweep is vectorized over the rows of an Arrow batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.geometry import SHAPE_TYPE
from lotline.runtime import register_modules_by_value

# Approximate sum of squared vertex counts per chunk of rows. Bounds the memory used by a task.
_SWEEP_CHUNK_BUDGET = 2_000_000
# Slivers thinner than this (in feet) are rounding artifacts along shared edges.
_SLIVER_TOLERANCE = 1e-7


def intersection_area(shape_a: str, shape_b: str, window: Column) -> Column:
    """Return the intersection area of two valid shapes within a window (a struct of min x, min y, max x, max y)."""
    register_modules_by_value(__name__)
    return F.arrow_udf(_intersection_area, "double")(shape_a, shape_b, window)


def decompose_into_trapezoids(shape: str, window: Column) -> Column:
    """Clip a valid shape to a window and return it as a shape of non-overlapping trapezoids."""
    register_modules_by_value(__name__)
    return F.arrow_udf(_decompose_into_trapezoids, SHAPE_TYPE)(shape, window)


def _intersection_area(
    shape_a: pa.Array, shape_b: pa.Array, window: pa.Array
) -> pa.Array:
    areas = np.zeros(len(window))
    for row, x, y in _sweep_in_chunks([shape_a, shape_b], window):
        np.add.at(areas, row, (x[1] - x[0] + x[2] - x[3]) * (y[2] - y[0]) / 2)
    return pa.array(areas)


def _decompose_into_trapezoids(shape: pa.Array, window: pa.Array) -> pa.Array:
    row, x, y = (
        np.concatenate(parts, axis=-1)
        for parts in zip(*_sweep_in_chunks([shape], window), strict=True)
    )
    non_sliver = (x[1] - x[0] + x[2] - x[3] > _SLIVER_TOLERANCE) & (
        y[2] - y[0] > _SLIVER_TOLERANCE
    )
    row, ring_order = row[non_sliver], [0, 1, 2, 3, 0]
    min_x, min_y, _, _ = _struct_fields_to_numpy(window)
    x = (x[ring_order][:, non_sliver] + min_x[row]).T.ravel()
    y = (y[ring_order][:, non_sliver] + min_y[row]).T.ravel()
    offsets = np.arange(len(row) + 1)
    rings = pa.ListArray.from_arrays(
        offsets * len(ring_order), pa.StructArray.from_arrays([x, y], ["x", "y"])
    )
    polygons = pa.ListArray.from_arrays(offsets, rings)
    return pa.ListArray.from_arrays(
        np.searchsorted(row, np.arange(len(shape) + 1)), polygons
    )


def _struct_fields_to_numpy(structs: pa.Array) -> list[np.ndarray]:
    return [field.to_numpy() for field in structs.flatten()]


def _unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array, returning the elements and their parent indices."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().to_numpy()
    )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of (i, value) for every value in each ``range(starts[i], stops[i])``."""
    sizes = stops - starts
    index = np.repeat(np.arange(len(sizes)), sizes)
    return index, np.arange(len(index)) + (stops - np.cumsum(sizes))[index]


def _build_edge_table(
    shapes: pa.Array, owner: int, min_x: np.ndarray, min_y: np.ndarray
) -> np.ndarray:
    """Build an array with one (row, owner, polygon, x1, y1, x2, y2) column per edge.

    ``owner`` is the index of the input shape. Coordinates are relative to the lower-left corner of each row's window.
    """
    polygons, polygon_to_row = _unnest(shapes)
    rings, ring_to_polygon = _unnest(polygons)
    vertices, vertex_to_ring = _unnest(rings)
    polygon = ring_to_polygon[vertex_to_ring]
    row = polygon_to_row[polygon]
    x, y = _struct_fields_to_numpy(vertices)
    x, y = x - min_x[row], y - min_y[row]
    start = np.flatnonzero(vertex_to_ring[:-1] == vertex_to_ring[1:])
    return np.stack(
        [
            row[start],
            np.full(len(start), owner),
            polygon[start],
            x[start],
            y[start],
            x[start + 1],
            y[start + 1],
        ]
    )


def _sweep_in_chunks(
    shapes: list[pa.Array], window: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield intersection trapezoids per chunk of rows, treating each window's vertical sides as an extra shape."""
    min_x, min_y, max_x, max_y = _struct_fields_to_numpy(window)
    rows = np.arange(len(window))
    zeros = np.zeros(len(window))
    height = max_y - min_y
    sides = [
        np.stack([rows, zeros + len(shapes), rows, x, zeros, x, height])
        for x in (zeros, max_x - min_x)
    ]
    edges = np.hstack(
        [
            *(
                _build_edge_table(shape, owner, min_x, min_y)
                for owner, shape in enumerate(shapes)
            ),
            *sides,
        ]
    )
    row = edges[0].astype(int)
    chunk_ids = (np.cumsum(np.bincount(row) ** 2) // _SWEEP_CHUNK_BUDGET)[row]
    sort_order = np.argsort(chunk_ids, kind="stable")
    for edge_indices in np.split(
        sort_order, np.flatnonzero(np.diff(chunk_ids[sort_order])) + 1
    ):
        yield _find_intersection_trapezoids(
            _ClippedEdges(edges[:, edge_indices], height), len(shapes) + 1
        )


class _ClippedEdges:
    """Non-horizontal edges clipped to their window's y range and sorted by row and lower endpoint.

    Each y coordinate is encoded as the complex number row + y * i, so that NumPy sorts by row and then by y.
    """

    def __init__(self, table: np.ndarray, window_height: np.ndarray):
        y_bounds = table[0] + 1j * np.clip(
            np.sort(table[[4, 6]], axis=0), 0, window_height[table[0].astype(int)]
        )
        edge_indices = np.flatnonzero(y_bounds[0] != y_bounds[1])
        edge_indices = edge_indices[np.argsort(y_bounds[0, edge_indices])]
        self.low, self.high = y_bounds[:, edge_indices]
        self.row, self.owner, self.polygon, self._x1, self._y1, x2, y2 = table[
            :, edge_indices
        ]
        self._slope = (x2 - self._x1) / (y2 - self._y1)

    def x_at(self, edge: np.ndarray, y: np.ndarray) -> np.ndarray:
        return self._x1[edge] + (y - self._y1[edge]) * self._slope[edge]

    def cuts(self) -> np.ndarray:
        """Return the encoded y values of all edge endpoints and crossings. Slab n lies between cuts n and n + 1."""
        edge_a, edge_b = _expand_ranges(
            np.arange(len(self.low)) + 1, np.searchsorted(self.low, self.high)
        )
        bottom = self.low.imag[edge_b]
        top = np.minimum(self.high.imag[edge_a], self.high.imag[edge_b])
        dx_bottom, dx_top = (
            self.x_at(edge_a, y) - self.x_at(edge_b, y) for y in (bottom, top)
        )
        crossed = np.flatnonzero(dx_bottom * dx_top < 0)
        crossings = (
            self.low[edge_b[crossed]]
            + 1j * ((top - bottom) * dx_bottom)[crossed] / (dx_bottom - dx_top)[crossed]
        )
        return np.unique(np.concatenate([self.low, self.high, crossings]))

    def covered_spans(self, cuts: np.ndarray, n_owners: int) -> np.ndarray:
        """Return one (slab, left edge, right edge) column per span covered by all input shapes."""
        edge, slab = _expand_ranges(
            np.searchsorted(cuts, self.low), np.searchsorted(cuts, self.high)
        )
        x = self.x_at(edge, (cuts.imag[slab] + cuts.imag[slab + 1]) / 2)
        # Even-odd rule: from left to right, a polygon's edges alternate between entry (+1) and exit (-1).
        delta = np.empty(len(edge), dtype=int)
        delta[
            np.lexsort((x, self.polygon[edge] * n_owners + self.owner[edge], slab))
        ] = np.resize([1, -1], len(edge))
        sweep_order = np.lexsort((-delta, x, slab))
        edge, slab, delta = edge[sweep_order], slab[sweep_order], delta[sweep_order]
        covered = np.all(
            [
                np.cumsum(delta * (self.owner[edge] == owner)) > 0
                for owner in range(n_owners)
            ],
            axis=0,
        )
        starts, ends = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).T
        return np.stack([slab[starts], edge[starts], edge[ends]])


def _find_intersection_trapezoids(
    edges: _ClippedEdges, n_owners: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and corner x and y coordinates of the trapezoids covered by all input shapes.

    Corners are ordered counterclockwise from the lower left.
    """
    cuts = edges.cuts()
    spans = edges.covered_spans(cuts, n_owners)
    # Merge vertically adjacent spans bounded by the same two edges into one trapezoid.
    spans = spans[:, np.lexsort(spans)]
    is_boundary = np.any(
        np.diff(spans, prepend=-2, append=-2) != [[1], [0], [0]], axis=0
    )
    (first_slab, left, right), last_slab = (
        spans[:, is_boundary[:-1]],
        spans[0, is_boundary[1:]],
    )
    y = cuts.imag[[first_slab, first_slab, last_slab + 1, last_slab + 1]]
    return (
        edges.row[left].astype(int),
        edges.x_at(np.stack([left, right, right, left]), y),
        y,
    )
