"""Parcel measurements and spatial joins to address points and other parcels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.geometry import (
    BBOX_COLUMNS,
    shape_area,
    shape_bounding_box,
    edges_by_polygon,
)
from lotline.functions.overlay import intersection_area
from lotline.functions.permits import acres
from lotline.functions.text import keys_match
from lotline.functions.topology import (
    covers_any_point,
    distance_to_edge,
    edges_intersect,
)
from lotline.operators.frames import with_costly_column
from lotline.operators.lookup import Lookup
from lotline.operators.spatial_join import (
    BoxGrid,
    ShapeGrid,
    find_intersecting_boxes,
    filter_valid_points,
    filter_valid_shapes,
)
from lotline.runtime import checkpoint, run_in_parallel

# Distances that differ by no more than this many feet are treated as equal.
_TIE_TOLERANCE_FEET = 1e-6


def group_parcels_by_shape(parcels: DataFrame) -> DataFrame:
    """Deduplicate parcels into stacks: one row per distinct valid geometry, shared by ``n_parcels`` parcels.

    Condominium units are often drawn as identical parcels. They all have the same spatial matches, so joining on
    stacks avoids a many-to-many fan-out with permits. ``stack_id`` is the lowest fid, ``parcel_geocode`` the
    lowest geocode and ``area`` the sum over the duplicates.
    """
    hashed = parcels.withColumn("_shape", F.xxhash64("geometry"))
    duplicate_hashes = Lookup.build(
        hashed.groupBy("_shape").count().filter("count > 1"), "_shape"
    )

    def aggregate_stacks(df: DataFrame) -> DataFrame:
        # The hash is only in the grouping key so that the sort can skip most full geometry comparisons.
        return df.groupBy("_shape", "geometry").agg(
            F.min("fid").alias("stack_id"),
            F.count("*").alias("n_parcels"),
            F.min("geocode").alias("parcel_geocode"),
        )

    if duplicate_hashes.fits_broadcast:
        # A geometry with a unique hash has no duplicates, so it becomes a single-parcel stack without a shuffle.
        singletons = duplicate_hashes.join(hashed, "left_anti").selectExpr(
            "_shape",
            "geometry",
            "fid AS stack_id",
            "1L AS n_parcels",
            "geocode AS parcel_geocode",
        )
        stacks = singletons.unionByName(
            aggregate_stacks(duplicate_hashes.join(hashed, "left_semi"))
        )
    else:
        stacks = aggregate_stacks(hashed)
    return filter_valid_shapes(stacks).selectExpr(
        "stack_id",
        "n_parcels",
        "parcel_geocode",
        "area * n_parcels AS area",
        "geometry",
    )


def measure_parcels(parcels: DataFrame) -> DataFrame:
    """Compute the area and bounding box of each parcel. Both are null for invalid geometries."""
    with_area = with_costly_column(parcels, "area_sqft", shape_area("geometry"))
    bbox = shape_bounding_box("IF(area_sqft IS NULL, NULL, geometry)")
    return with_area.withColumns({"acres": acres("area_sqft"), **bbox}).drop("geometry")


def join_points_to_parcels(addresses: DataFrame, parcels: DataFrame) -> DataFrame:
    """Left join valid address points to the parcels they intersect, and flag whether their parcel ids match."""
    points = filter_valid_points(addresses).selectExpr(
        "fid AS addr_fid", "parcelid AS recorded_id", "x", "y"
    )
    grid = ShapeGrid.build(
        filter_valid_shapes(parcels).selectExpr(
            "fid AS parcel_fid", "parcelid", "geometry"
        )
    )
    pairs = points.join(grid.touching(points, ["addr_fid"]), "addr_fid", "left")
    return pairs.select(
        "addr_fid", "parcel_fid", keys_match("recorded_id", "parcelid").alias("same_id")
    )


def find_nearest_parcels(
    addresses: DataFrame, parcels: DataFrame, radius: float
) -> DataFrame:
    """Find the nearest parcel within ``radius`` feet, if any, for each valid address point that intersects none."""
    stacks = checkpoint(
        group_parcels_by_shape(parcels).selectExpr("stack_id AS parcel_fid", "geometry")
    )
    points = filter_valid_points(addresses).selectExpr("fid AS addr_fid", "x", "y")
    search_bbox = {
        name: bound + (-radius if "min" in name else radius)
        for name, bound in shape_bounding_box("geometry").items()
    }
    search_areas = stacks.withColumns(
        {"edges": F.flatten(edges_by_polygon("geometry")), **search_bbox}
    ).drop("geometry")
    unmatched_points, grid = run_in_parallel(
        addresses.sparkSession,
        lambda: checkpoint(
            points.join(
                ShapeGrid.build(stacks).touching(points, ["addr_fid"]),
                "addr_fid",
                "anti",
            )
        ),
        lambda: BoxGrid.build(search_areas),
    )
    candidates = checkpoint(
        grid.containing(unmatched_points)
        .withColumn("edge", F.explode("edges"))
        .groupBy("addr_fid", "parcel_fid")
        .agg(F.min(distance_to_edge("edge", "x", "y")).alias("distance_ft"))
        .filter(F.col("distance_ft") <= radius)
    )
    nearest = (
        candidates.join(
            candidates.groupBy("addr_fid").agg(F.min("distance_ft").alias("shortest")),
            "addr_fid",
        )
        .filter(F.col("distance_ft") <= F.col("shortest") + _TIE_TOLERANCE_FEET)
        .groupBy("addr_fid")
        .agg(
            F.min("parcel_fid").alias("parcel_fid"),
            F.min_by("distance_ft", "parcel_fid").alias("distance_ft"),
        )
    )
    parcel_ids = parcels.selectExpr("fid AS parcel_fid", "parcelid")
    candidate_ids = parcel_ids.join(
        candidates.select("parcel_fid").distinct(), "parcel_fid", "semi"
    )
    with_ids = Lookup.build(candidate_ids, "parcel_fid").join(nearest)
    return unmatched_points.join(with_ids, "addr_fid", "left").select(
        "addr_fid", "parcel_fid", "parcelid", "distance_ft"
    )


def find_overlapping_pairs(parcels: DataFrame, min_area: float) -> DataFrame:
    """Find pairs of valid parcels that overlap by more than ``min_area`` square feet.

    The intersection area is computed once per pair of distinct geometries, then joined back to their parcels.
    """
    overlaps = checkpoint(
        _find_overlapping_stacks(group_parcels_by_shape(parcels), min_area)
    )
    stacks = (
        overlaps.selectExpr("inline(array(a, b))")
        .select("stack_id", "geometry")
        .dropDuplicates(["stack_id"])
    )
    with_stack = Lookup.build(stacks, "geometry").join(parcels, "inner")
    members = Lookup.build(with_stack.select("stack_id", "fid", "parcelid"), "stack_id")
    left_side = members.join(
        overlaps.selectExpr("a.stack_id", "b.stack_id AS other_stack", "overlap_sqft"),
        "inner",
    )
    # Repartition to avoid skew: the first join leaves all members of a large stack in one partition.
    repartitioned = left_side.selectExpr(
        "struct(stack_id, fid, parcelid) AS first",
        "other_stack AS stack_id",
        "overlap_sqft",
    ).repartition("first")
    pairs = members.join(repartitioned, "inner").filter(
        "first.stack_id != stack_id OR first.fid < fid"
    )
    return pairs.select(
        F.least("first.fid", "fid").alias("fid_a"),
        F.greatest("first.fid", "fid").alias("fid_b"),
        "overlap_sqft",
        keys_match("first.parcelid", "parcelid").alias("same_id"),
    )


def _find_overlapping_stacks(stacks: DataFrame, min_area: float) -> DataFrame:
    """Return stack pairs ``a``, ``b`` with their ``overlap_sqft``. A multi-parcel stack also overlaps itself."""
    with_bbox = checkpoint(
        stacks.select("stack_id", "n_parcels", "geometry").withColumns(
            shape_bounding_box("geometry")
        )
    )
    self_pairs = with_bbox.filter("n_parcels > 1").selectExpr(
        "struct(*) AS a", "struct(*) AS b"
    )
    bbox_intersection = {
        "min_x": F.greatest("a.min_x", "b.min_x"),
        "min_y": F.greatest("a.min_y", "b.min_y"),
        "max_x": F.least("a.max_x", "b.max_x"),
        "max_y": F.least("a.max_y", "b.max_y"),
    }
    candidates = (
        find_intersecting_boxes(with_bbox, "stack_id")
        .unionByName(self_pairs)
        .withColumns(bbox_intersection)
        .filter(F.expr("(max_x - min_x) * (max_y - min_y)") > min_area)
    )
    with_overlap = with_costly_column(
        candidates,
        "overlap_sqft",
        intersection_area("a.geometry", "b.geometry", F.struct(*BBOX_COLUMNS)),
    )
    return with_overlap.filter(F.col("overlap_sqft") > min_area).select(
        "a", "b", "overlap_sqft"
    )


def find_adjacent_stacks(stacks: DataFrame) -> DataFrame:
    """Find stack id pairs ``a``, ``b`` whose geometries touch or overlap. The result may contain duplicates.

    Either two edges intersect, or a ring of one lies inside the other, which is detected from its first vertex.
    """
    shapes = stacks.select("stack_id", "geometry").withColumns(
        {
            "outlines": edges_by_polygon("geometry"),
            "ring_starts": F.expr("transform(flatten(geometry), ring -> ring[0])"),
            **shape_bounding_box("geometry"),
        }
    )

    def has_ring_start_inside(inner: str, outer: str) -> Column:
        vertices_in_bbox = f"""filter({inner}.ring_starts, v ->
            {outer}.min_x < v.x AND v.x < {outer}.max_x AND {outer}.min_y < v.y AND v.y < {outer}.max_y)"""
        return covers_any_point(vertices_in_bbox, f"{outer}.outlines")

    candidates = find_intersecting_boxes(shapes.drop("geometry"), "stack_id")
    return (
        with_costly_column(
            candidates,
            "nested",
            has_ring_start_inside("a", "b") | has_ring_start_inside("b", "a"),
        )
        .selectExpr(
            "a.stack_id AS a", "b", "nested", "explode(flatten(a.outlines)) AS ours"
        )
        .filter("nested OR ours.y1 <= b.max_y AND b.min_y <= ours.y2")
        .selectExpr(
            "a",
            "b.stack_id AS b",
            "nested",
            "ours",
            "explode(flatten(b.outlines)) AS theirs",
        )
        .filter(F.col("nested") | edges_intersect("ours", "theirs"))
        .select("a", "b")
    )
