"""Brute-force reference implementations of the library's computations, using exact arithmetic where it matters."""

import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from xml.dom import minidom


def polygon_edges(shape: list) -> list[list[tuple]]:
    """Return each polygon's edges as (x1, y1, x2, y2) tuples of exact fractions."""
    return [
        [
            tuple(map(Fraction, (a["x"], a["y"], b["x"], b["y"])))
            for ring in polygon
            for a, b in pairwise(ring)
        ]
        for polygon in shape
    ]


def bounds(shape: list) -> tuple[float, float, float, float]:
    xs, ys = zip(
        *((v["x"], v["y"]) for polygon in shape for ring in polygon for v in ring),
        strict=True,
    )
    return min(xs), min(ys), max(xs), max(ys)


def is_valid_shape(shape: list | None) -> bool:
    def is_valid_ring(ring: list | None) -> bool:
        is_finite = all(
            v and all(c is not None and math.isfinite(c) for c in v.values())
            for v in ring or []
        )
        return bool(ring) and len(ring) >= 4 and is_finite and ring[0] == ring[-1]

    def area(ring: list) -> Fraction:
        return abs(
            sum(x1 * y2 - x2 * y1 for x1, y1, x2, y2 in polygon_edges([[ring]])[0])
        )

    return bool(shape) and all(
        p and all(map(is_valid_ring, p)) and area(p[0]) > sum(map(area, p[1:]))
        for p in shape
    )


def _crossings(edges: list[tuple], x: Fraction) -> list[Fraction]:
    return sorted(
        y1 + (x - x1) * (y2 - y1) / (x2 - x1)
        for x1, y1, x2, y2 in edges
        if (x1 > x) != (x2 > x)
    )


def touches(
    polygons: list[list[tuple]], x: float | Fraction, y: float | Fraction
) -> bool:
    x, y = Fraction(x), Fraction(y)
    on_edge = any(
        (x - x1) * (x - x2) <= 0
        and (y - y1) * (y - y2) <= 0
        and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
        for edges in polygons
        for x1, y1, x2, y2 in edges
    )
    return on_edge or any(
        sum(crossing_y > y for crossing_y in _crossings(edges, x)) % 2
        for edges in polygons
    )


def intersection_area(*shapes: list) -> float:
    """Compute the intersection area of all shapes by decomposing them into vertical slabs in which no edges cross."""
    edges_by_shape = [polygon_edges(shape) for shape in shapes]
    edges = [
        edge for polygons in edges_by_shape for polygon in polygons for edge in polygon
    ]
    min_x = max(bounds(shape)[0] for shape in shapes)
    max_x = min(bounds(shape)[2] for shape in shapes)
    edges = [
        edge
        for edge in edges
        if max(edge[0], edge[2]) >= min_x and min(edge[0], edge[2]) <= max_x
    ]
    slab_boundaries = {x for edge in edges for x in edge[::2]}
    for (x1, y1, x2, y2), (x3, y3, x4, y4) in combinations(edges, 2):
        if determinant := (x2 - x1) * (y4 - y3) - (y2 - y1) * (x4 - x3):
            x = (
                x1
                + (x2 - x1)
                * ((x3 - x1) * (y4 - y3) - (y3 - y1) * (x4 - x3))
                / determinant
            )
            if (x - x1) * (x - x2) < 0 and (x - x3) * (x - x4) < 0:
                slab_boundaries.add(x)
    area = Fraction(0)
    for left, right in pairwise(
        sorted(x for x in slab_boundaries if min_x <= x <= max_x)
    ):
        crossings = [
            [_crossings(polygon, (left + right) / 2) for polygon in polygons]
            for polygons in edges_by_shape
        ]
        for low, high in pairwise(
            sorted({y for shape in crossings for polygon in shape for y in polygon})
        ):
            if all(
                any(sum(y <= low for y in polygon) % 2 for polygon in shape)
                for shape in crossings
            ):
                area += (right - left) * (high - low)
    return float(area)


def components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(nodes) for nodes in component_by_node.values() if len(nodes) > 1}


def read_sheet_cells(
    source_file: str, content: bytes
) -> dict[int, dict[int, str]] | None:
    """Read a workbook's first sheet into values keyed by row and column. Cells must have explicit A1 references."""
    if not source_file.lower().endswith(".xlsx") or not zipfile.is_zipfile(
        io.BytesIO(content)
    ):
        return None
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(package.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for match in element.getElementsByTagName(tag)
            for node in match.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    strings = [get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")]
    rows = defaultdict(dict)
    for cell in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        value = (
            strings[int(get_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else get_text(cell, "v") + get_text(cell, "t")
        )
        if value:
            cell_ref = cell.getAttribute("r")
            rows[int(cell_ref[1:])][ord(cell_ref[0]) - ord("A") + 1] = value
    return dict(rows)


def parse_sheet_lines(
    rows: dict[int, dict[int, str]], header_row: int, normalize
) -> tuple[set[str], list[dict]]:
    """Return a sheet's normalized column names and its lines as dicts, with the row number as ``line_id``."""
    columns = {
        normalize(name): column
        for column, name in sorted(rows.get(header_row, {}).items(), reverse=True)
    }
    lines = [
        {name: cells.get(column) for name, column in columns.items()}
        | {"line_id": row_no}
        for row_no, cells in rows.items()
        if row_no > header_row
    ]
    return set(columns), lines


def parse_date(text: str | None) -> datetime | None:
    text = (text or "").strip(" ")
    formats = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"[\d-]{10} [\d:]{8}": "%Y-%m-%d %H:%M:%S",
        r".*/\d{4}": "%m/%d/%Y",
    }
    for pattern, date_format in formats.items():
        if re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, date_format)
            except ValueError:
                return None
    return (
        datetime(1899, 12, 30) + timedelta(int(text))
        if re.fullmatch(r"\d{5}", text)
        else None
    )
