"""Tests that geometries are shuffled only when necessary."""

from lotline.functions.geometry import SHAPE_TYPE
from lotline.operators.lookup import BROADCAST_LIMIT_CONF, Lookup
from lotline.operators.parcels import group_parcels_by_shape
from lotline.operators.spatial_join import ShapeGrid
from tests.builders import box


def test_grid_join_shuffles_only_shapes_near_query_points(
    spark, configure, monkeypatch
):
    corners = list(
        enumerate((x, y) for x in range(-512, 512, 32) for y in range(-512, 512, 32))
    )
    lots = [(fid, [[box(x, y, x + 32, y + 32)]]) for fid, (x, y) in corners]
    grid = ShapeGrid.build(
        spark.createDataFrame(lots, f"fid int, geometry {SHAPE_TYPE}")
    )
    points = [
        (0.0, 0.0),
        (-512.0, 512.0),
        (512 / 7, -512 / 7),
        (-300.5, -32.0),
        (511.9, 200.0),
    ]
    configure(BROADCAST_LIMIT_CONF, 10_000)
    join_results, original_join = {}, Lookup.join

    def record_join_result(lookup, *args, **kwargs):
        join_results[lookup.keys] = original_join(lookup, *args, **kwargs)
        return join_results[lookup.keys]

    monkeypatch.setattr(Lookup, "join", record_join_result)
    matches_df = grid.hits(spark.createDataFrame(points, "x double, y double"))
    expected = [
        (x, y, fid)
        for x, y in points
        for fid, (x0, y0) in corners
        if x0 <= x <= x0 + 32 and y0 <= y <= y0 + 32
    ]
    assert sorted(matches_df.collect()) == sorted(expected)
    assert join_results["cell",].count() < len(lots) / 4


def test_parcels_with_unique_geometry_bypass_aggregation(spark, capsys):
    shared_shape = [[box(0, 0, 10, 10)]]
    unique_shape = [[box(0, 0, 20, 10)]]
    rows = [
        (3, "A", shared_shape),
        (1, "C", shared_shape),
        (2, None, unique_shape),
        (4, "D", None),
        (5, "E", None),
    ]
    grouped_df = group_parcels_by_shape(
        spark.createDataFrame(
            rows, f"fid bigint, geocode string, geometry {SHAPE_TYPE}"
        )
    )
    assert sorted(grouped_df.drop("geometry").collect()) == [
        (1, 2, "A", 200),
        (2, 1, None, 200),
    ]
    grouped_df.explain()
    assert "LeftAnti, BuildRight" in capsys.readouterr().out
