"""Tests for geometry and spatial joins against hand-computed cases and an exact brute-force reference."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotline.functions.geometry import (
    POINT_TYPE,
    SHAPE_TYPE,
    interior_point,
    shape_area,
    shape_invalid_reason,
)
from lotline.functions.projection import STATE_PLANE
from lotline.operators.dissolve import TILE_KEY, dissolve, collect_project_shapes
from lotline.operators.spatial_join import ShapeGrid, find_intersecting_boxes
from lotline.plans.density import dissolve_condo_projects
from lotline.plans.layers import overlapping_parcels
from tests import brute_force
from tests.builders import box, point, ring
from tests.town import INVALID_SHAPES, random_point, random_shape


def make_shapes_df(spark, shapes):
    return spark.createDataFrame(
        list(enumerate(shapes)), f"fid bigint, geometry {SHAPE_TYPE}"
    )


def read_valid_features(data_dir: str, table: str) -> list[dict]:
    features = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [
        feature
        for feature in features
        if brute_force.is_valid_shape(feature["geometry"])
    ]


def test_area_and_interior_point(spark):
    concave_ring = ring(
        (0, 0), (10, 0), (10, 10), (8, 10), (8, 2), (2, 2), (2, 10), (0, 10)
    )
    large_offset = 10**9
    shapes = [
        [[box(0, 0, 10, 10), box(4, 4, 7, 6)]],
        [[concave_ring]],
        [[concave_ring[::-1]]],
        [[box(0, 0, 1, 8)], [box(5, 0, 8, 1)]],
        [[box(large_offset, large_offset, large_offset + 0.5, large_offset + 0.25)]],
    ]
    result_df = make_shapes_df(spark, shapes).select(
        shape_area("geometry"), interior_point("geometry")
    )
    assert result_df.collect() == [
        (94, (2, 5)),
        (52, (1, 6)),
        (52, (1, 6)),
        (11, (6.5, 0.5)),
        (0.125, (large_offset + 0.25, large_offset + 0.125)),
    ]


def test_invalid_shapes_return_reason_and_null_measurements(spark):
    cases = [
        (reason, shape) for reason, shapes in INVALID_SHAPES.items() for shape in shapes
    ]
    result_df = make_shapes_df(spark, [shape for _, shape in cases]).select(
        shape_invalid_reason("geometry"),
        shape_area("geometry"),
        interior_point("geometry"),
    )
    assert result_df.collect() == [(reason, None, None) for reason, _ in cases]


def test_projection_round_trip(spark):
    coords = [(-109.5, 44.25), (-114.0, 46.875), (-104.0, 49.0), (-60.0, 10.0)]
    projected_df = spark.createDataFrame(
        [(coord,) for coord in coords], f"place {POINT_TYPE}"
    ).select(STATE_PLANE.project(F.col("place")).alias("feet"))
    rows = projected_df.withColumn(
        "back", STATE_PLANE.unproject(F.col("feet"))
    ).collect()
    assert tuple(rows[0].feet) == pytest.approx((1968503.937, 0), abs=1e-6)
    assert tuple(rows[1].feet) == pytest.approx((844312.87, 989289.50), abs=0.01)
    for coord, row in zip(coords, rows, strict=True):
        assert row.back == pytest.approx(coord, abs=1e-9)


def random_star_ring(rng: random.Random, radius: float, n_vertices: int) -> list[dict]:
    """Generate a random star-shaped ring around the origin, with vertices snapped to a 25-foot grid."""
    polar_coords = (
        (2 * math.pi * k / n_vertices, radius * rng.uniform(0.7, 1))
        for k in range(n_vertices)
    )
    return ring(
        *(
            (25 * round(r * math.cos(angle) / 25), 25 * round(r * math.sin(angle) / 25))
            for angle, r in polar_coords
        )
    )


def test_grid_join_matches_brute_force(spark):
    rng = random.Random(5)
    shapes = [random_shape(rng, size=size) for size in (2, 10, 400) for _ in range(8)]
    shapes += [
        [[random_star_ring(rng, 700, 200), random_star_ring(rng, 200, 30)]],
        [[random_star_ring(rng, 600, 90)]],
        [[random_star_ring(rng, 10**6, 40)]],
    ]
    points = (
        [random_point(rng) for _ in range(300)]
        + shapes[-3][0][0][:40]
        + [point(512, -512), point(0, 0)]
    )
    shape_edges = [brute_force.polygon_edges(shape) for shape in shapes]
    expected = {
        (point_id, fid)
        for point_id, pt in enumerate(points)
        for fid, polygons in enumerate(shape_edges)
        if brute_force.touches(polygons, **pt)
    }
    grid = ShapeGrid.build(make_shapes_df(spark, shapes))
    rows = [(point_id, *pt.values()) for point_id, pt in enumerate(points)] + [
        (-1, None, None)
    ]
    matches_df = grid.touching(
        spark.createDataFrame(rows + rows[:50], "number int, x double, y double"),
        ["number"],
    )
    assert len(grid.polygons.cell_sizes) >= 3
    assert sorted(matches_df.collect()) == sorted(expected)


def test_small_shapes_do_not_skew_grid_cells(spark):
    unit_squares = [[[box(x, y, x + 1, y + 1)]] for x in range(60) for y in range(60)]
    grid = ShapeGrid.build(
        make_shapes_df(spark, [*unit_squares, [[box(0, 0, 60, 60)]]])
    )
    assert (
        grid.polygons.cells.table.groupBy("cell").count().agg(F.max("count")).first()[0]
        < 100
    )
    matches_df = grid.touching(spark.sql("SELECT 8D AS x, 0.5D AS y"), [])
    assert sorted(row.fid for row in matches_df.collect()) == [420, 480, 3600]


def test_intersecting_box_pairs_are_returned_exactly_once(spark):
    rng = random.Random(2)
    corners = [
        (rng.randrange(-20, 20) * 128.0, rng.randrange(-20, 20) * 128.0)
        for _ in range(150)
    ]
    sizes = [0, 1, 128, 256, 512, 5_000, 90_000]
    boxes = [
        (fid, x, y, x + rng.choice(sizes), y + rng.choice(sizes))
        for fid, (x, y) in enumerate(corners)
    ]
    expected = [
        (a[0], b[0])
        for a, b in combinations(boxes, 2)
        if all(a[k] <= b[k + 2] and b[k] <= a[k + 2] for k in (1, 2))
    ]
    boxes_df = spark.createDataFrame(
        boxes, "fid int, min_x double, min_y double, max_x double, max_y double"
    )
    pairs_df = find_intersecting_boxes(boxes_df, "fid").selectExpr(
        "least(a.fid, b.fid)", "greatest(a.fid, b.fid)"
    )
    assert sorted(pairs_df.collect()) == expected


@pytest.mark.parametrize("tables", ["town_dir", "sample_dir"])
def test_parcel_overlaps_match_exact_intersection_area(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    parcels = sorted(
        read_valid_features(data_dir, "parcels"), key=lambda parcel: parcel["fid"]
    )
    expected = {}
    for (a, box_a), (b, box_b) in combinations(
        [(p, brute_force.bounds(p["geometry"])) for p in parcels], 2
    ):
        if (
            box_a[0] < box_b[2]
            and box_b[0] < box_a[2]
            and box_a[1] < box_b[3]
            and box_b[1] < box_a[3]
        ):
            if (
                area := brute_force.intersection_area(a["geometry"], b["geometry"])
            ) > 10:
                expected[
                    a["fid"],
                    b["fid"],
                    bool(a["parcelid"]) and a["parcelid"] == b["parcelid"],
                ] = area
    rows = overlapping_parcels(spark, data_dir).collect()
    assert len(rows) == len(expected) > 20
    assert {
        (row.fid_a, row.fid_b, row.same_id): row.overlap_sqft for row in rows
    } == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("tables", ["town_dir", "sample_dir"])
def test_dissolved_projects_match_exact_union_area(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    footprints = defaultdict(list)
    for condo in read_valid_features(data_dir, "condos"):
        if condo["name"] is not None:
            footprints[condo["name"]].append(condo["geometry"])
    projects = {
        row.name: row
        for row in dissolve_condo_projects(spark, data_dir, tmp_path).collect()
    }
    layer_rows = (
        spark.read.parquet(f"{tmp_path}/layers/condo_projects")
        .select("name", shape_area("geometry"))
        .collect()
    )
    assert (
        sorted(projects) == sorted(footprints) == sorted(name for name, _ in layer_rows)
    )
    for name, stored_area in layer_rows:
        polygons = [polygon for shape in footprints[name] for polygon in shape]
        area = brute_force.intersection_area(polygons)
        expected = (len(footprints[name]), area / 43560, *brute_force.bounds(polygons))
        assert projects[name][1:] == pytest.approx(expected, rel=1e-9)
        assert stored_area == pytest.approx(area, rel=1e-9)


def test_dense_project_is_dissolved_by_tile_in_multiple_passes(spark):
    rng = random.Random(3)
    corners = [(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(1500)]
    covered_cells = {
        (x + dx, y + dy) for x, y in corners for dx in range(3) for dy in range(2)
    }
    footprints_df = make_shapes_df(
        spark, [[[box(x, y, x + 3, y + 2)]] for x, y in corners]
    )
    projects_df, tiles_df = dissolve(
        footprints_df.selectExpr("'Crowd' AS name", "geometry"), tile_feet=30.5
    )
    assert projects_df.first().acres * 43560 == pytest.approx(
        len(covered_cells), rel=1e-12
    )
    assert collect_project_shapes(tiles_df).select(
        shape_area("geometry")
    ).collect() == [(len(covered_cells),)]


def test_outlier_footprint_affects_only_its_project_and_dense_tiles_are_split(spark):
    lots = [
        [[box(100 * x, 100 * y, 100 * x + 50, 100 * y + 20)]]
        for x in range(30)
        for y in range(30)
    ]
    baseline_df = make_shapes_df(spark, lots).selectExpr("'Estate' AS name", "geometry")
    outlier_df = make_shapes_df(
        spark, [[[box(0, -1000, 10**6, -10)]], *lots]
    ).selectExpr("'Stray' AS name", "geometry")
    _, baseline_tiles_df = dissolve(baseline_df)
    projects_df, combined_tiles_df = dissolve(baseline_df.union(outlier_df))
    tile_dfs = [
        df.filter("name = 'Estate'").selectExpr(*TILE_KEY, "sort_array(ground)")
        for df in (baseline_tiles_df, combined_tiles_df)
    ]
    assert sorted(tile_dfs[0].collect()) == sorted(tile_dfs[1].collect())
    assert combined_tiles_df.selectExpr("max(size(ground))").first()[0] <= 33
    square_feet = dict(projects_df.selectExpr("name", "acres * 43560").collect())
    assert square_feet == pytest.approx(
        {"Estate": 900_000, "Stray": 900_000 + 990 * 10**6}, rel=1e-12
    )
