"""Detect growth hotspots with a heat map and clustering, independent of parcel and region boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.geometry import cell_index_sql
from lotline.operators.city import PERMIT_KEY
from lotline.operators.components import connected_components
from lotline.operators.frames import first_row_struct, union_all
from lotline.operators.lookup import Lookup
from lotline.operators.proximity import (
    DENSE_CELL_THRESHOLD,
    point_block_id,
    weights_within_radius,
)
from lotline.operators.summaries import aggregate_permits
from lotline.runtime import checkpoint


def permit_points(located: DataFrame) -> DataFrame:
    """Return one row per located permit, with the coordinates and dwellings of its first located row by geocode."""
    first_row = F.min(first_row_struct(["geocode"], "dwellings", "x", "y")).alias(
        "lead"
    )
    permits = located.filter("x IS NOT NULL").groupBy(*PERMIT_KEY).agg(first_row)
    return permits.select(*PERMIT_KEY, "lead.dwellings", "lead.x", "lead.y")


def build_heat_map(permits: DataFrame, cell_feet: float) -> DataFrame:
    """Aggregate permits and dwellings per grid cell, along with the total dwellings in its 3x3 neighbourhood."""
    cell_indices = [
        F.expr(cell_index_sql(axis, f"{cell_feet}D")).alias(f"own_{axis}")
        for axis in "xy"
    ]
    offsets = F.explode(F.lit([-1, 0, 1]))
    exploded = (
        aggregate_permits(permits, *cell_indices)
        .withColumn("east", offsets)
        .withColumn("north", offsets)
    )
    return exploded.groupBy(
        F.expr("own_x + east AS cell_x"), F.expr("own_y + north AS cell_y")
    ).agg(
        F.expr("sum(IF(east = 0 AND north = 0, n_permits, 0)) AS n_permits"),
        F.expr("sum(IF(east = 0 AND north = 0, sum_dwellings, 0)) AS dwellings"),
        F.sum("sum_dwellings").alias("nearby_dwellings"),
    )


def assign_density_clusters(
    permits: DataFrame,
    radius: float,
    min_dwellings: int,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Run DBSCAN weighted by dwellings, adding ``nearby_dwellings``, ``cluster_role`` and ``cluster_id``.

    Dwelling counts must be positive. Permits with identical coordinates are merged first. All core points in a block
    are within ``radius`` of each other, so the connectivity graph has one node per block rather than per permit
    (Gunawan, "A faster algorithm for DBSCAN", 2013).
    """
    label = F.min(F.concat_ws("/", *PERMIT_KEY)).alias("label")
    points = checkpoint(
        permits.groupBy("x", "y").agg(F.sum("dwellings").alias("weight"), label)
    )
    nearby_weights = (
        weights_within_radius(points, points, radius, dense_threshold)
        .groupBy("x", "y")
        .agg(F.sum("weight").alias("nearby"))
    )
    flagged_points = checkpoint(
        points.join(nearby_weights, ["x", "y"]).withColumn(
            "is_core", F.col("nearby") >= min_dwellings
        )
    )
    core_points = flagged_points.filter("is_core")

    # A search circle intersects at most 16 blocks, so the collected sets stay small.
    reachable_blocks = checkpoint(
        union_all(
            flagged_points,
            weights_within_radius(points, core_points, radius, dense_threshold),
        )
        .groupBy("x", "y")
        .agg(
            F.collect_set("block").alias("blocks"),
            F.max("nearby").alias("nearby"),
            F.max("is_core").alias("is_core"),
        )
    )
    edges = reachable_blocks.filter("is_core").select(
        point_block_id(radius).alias("a"), F.explode("blocks").alias("b")
    )
    blocks = core_points.groupBy(point_block_id(radius).alias("node")).agg(
        F.min("label").alias("label")
    )
    clusters = Lookup.build(
        _propagate_min_label(blocks, connected_components(edges)).toDF(
            "block", "cluster_id"
        ),
        "block",
    )

    role_sql = "CASE WHEN is_core THEN 'core' WHEN min(cluster_id) IS NULL THEN 'noise' ELSE 'border' END AS cluster_role"
    assignments = (
        clusters.join(reachable_blocks.withColumn("block", F.explode_outer("blocks")))
        .groupBy("x", "y", F.col("nearby").alias("nearby_dwellings"), "is_core")
        .agg(F.expr(role_sql), F.min("cluster_id").alias("cluster_id"))
    )
    clustered = Lookup.build(assignments, "x", "y").join(permits, "inner")
    return clustered.select(
        *permits.columns, "nearby_dwellings", "cluster_role", "cluster_id"
    )


def _propagate_min_label(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum ``label`` in its component."""
    node_components = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    min_labels = Lookup.build(
        node_components.groupBy("component").agg(F.min("label").alias("lowest")),
        "component",
    )
    return min_labels.join(node_components, "inner").select("node", "lowest")
