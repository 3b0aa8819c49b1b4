"""Load incoming map features into the stored layers and validate those layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lotline.functions.geometry import (
    is_valid_point,
    point_invalid_reason,
    shape_area,
    shape_bounding_box,
    shape_invalid_reason,
)
from lotline.functions.projection import GEOGRAPHIC_SRIDS, STATE_PLANE, ConicProjection
from lotline.functions.topology import has_self_intersection
from lotline.operators.frames import with_costly_column

POINT_LAYER = "addrs"
# Stored layers sourced from the ``region_shapes`` input.
REGION_LAYERS = ("nhoods", "ufda_regions")
# Attribute columns of each stored layer. The first is used as the feature label.
BASE_LAYERS = {
    "parcels": ("parcelid", "geocode"),
    "condos": ("name",),
    "annexations": ("name",),
    "nhoods": ("name",),
    "ufda_regions": ("name",),
    POINT_LAYER: ("fulladdress", "parcelid", "addnum", "roadname"),
}


def _point_to_shape(point: str) -> Column:
    return F.expr(f"IF({point} IS NULL, NULL, array(array(array({point}))))")


def reproject(
    records: DataFrame, projection: ConicProjection = STATE_PLANE
) -> DataFrame:
    """Add ``projected``, each record's geometry in the target projection. Address points become single-vertex shapes.

    If a record can't be reprojected, ``projected`` is null and ``problem`` gives the reason.
    """
    is_point = F.col("layer") == POINT_LAYER
    is_valid = F.when(is_point, is_valid_point("position_xy")).otherwise(
        shape_area("geometry").isNotNull()
    )
    is_geographic = F.coalesce(F.col("srid").isin(*GEOGRAPHIC_SRIDS), F.lit(False))
    is_out_of_range = F.expr(
        "exists(flatten(flatten(delivered)), v -> abs(v.x) > 180 OR abs(v.y) >= 90)"
    )
    error_reason = (
        F.when(
            ~is_geographic & ~F.col("srid").eqNullSafe(projection.srid), "unknown_srid"
        )
        .when(~is_valid, "unusable_geometry")
        .when(is_geographic & is_out_of_range, "out_of_range")
    )
    transformed_shape = F.transform(
        "delivered",
        lambda polygon: F.transform(
            polygon, lambda ring: F.transform(ring, projection.project)
        ),
    )
    normalized = records.withColumn(
        "delivered",
        F.when(is_point, _point_to_shape("position_xy")).otherwise(F.col("geometry")),
    )
    projected = F.when(
        F.isnull("problem"),
        F.when(is_geographic, transformed_shape).otherwise(F.col("delivered")),
    )
    return (
        with_costly_column(normalized, "problem", error_reason)
        .withColumn("projected", projected)
        .drop("delivered")
    )


def explode_vertices(features: DataFrame, key: str, shape: str) -> DataFrame:
    """Explode shapes into one row per vertex, numbered from 1 in stored order."""
    return (
        features.selectExpr(key, f"posexplode({shape}) AS (p, polygon)")
        .selectExpr(key, "p", "posexplode(polygon) AS (r, ring)")
        .selectExpr(key, "p", "r", "posexplode(ring) AS (v, vertex)")
        .selectExpr(
            key,
            "p + 1 AS polygon_no",
            "r + 1 AS ring_no",
            "v + 1 AS vertex_no",
            "vertex.x",
            "vertex.y",
        )
    )


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the most recently edited record for each layer and fid, treating a null ``edited_at`` as the earliest."""
    value_columns = [name for name in records.columns if name not in ("layer", "fid")]
    latest = F.max_by(
        F.struct(*value_columns), F.struct("edited_at", "record_id")
    ).alias("latest")
    return (
        records.groupBy("fid", "layer").agg(latest).select("layer", "fid", "latest.*")
    )


def get_current_features(
    records: DataFrame, layers: list[str], projection: ConicProjection = STATE_PLANE
) -> DataFrame:
    """Reproject the latest version of each feature in ``layers``. Older versions are dropped first to save work."""
    return reproject(
        get_latest_versions(records.filter(F.col("layer").isin(layers))), projection
    )


def build_layer_table(features: DataFrame, layer: str) -> DataFrame:
    """Select one layer from the output of ``get_current_features``, with that layer's attributes and geometry type."""
    geometry_sql = "projected[0][0][0]" if layer == POINT_LAYER else "projected"
    layer_features = features.filter(F.col("layer") == layer)
    return layer_features.selectExpr(
        "fid", "record_id", *BASE_LAYERS[layer], f"{geometry_sql} AS geometry"
    )


def build_layer_catalog(table: DataFrame, layer: str) -> DataFrame:
    """Return the label, vertex count and bounding box of each feature in a table from ``build_layer_table``."""
    shapes = (
        table.withColumn("geometry", _point_to_shape("geometry"))
        if layer == POINT_LAYER
        else table
    )
    return shapes.select(
        F.lit(layer).alias("layer"),
        "fid",
        "record_id",
        F.col(BASE_LAYERS[layer][0]).alias("label"),
        F.expr("coalesce(array_size(flatten(flatten(geometry))), 0) AS n_vertices"),
        *(bound.alias(name) for name, bound in shape_bounding_box("geometry").items()),
    )


def upsert_features(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` features with a non-null geometry into ``target`` by fid, recording each ``merge_action``.

    Updated features retain the columns that exist only in the target. Neither side is joined to the other's
    geometries, so a small update doesn't shuffle the target's geometries.
    """
    target_only_columns = [
        name for name in target.columns if name not in source.columns
    ]
    updates = source.filter("geometry IS NOT NULL").select(
        *target.drop(*target_only_columns).columns
    )
    unchanged = target.join(updates.select("fid"), "fid", "left_anti").withColumn(
        "merge_action", F.lit("kept")
    )
    merged = updates.join(
        target.selectExpr("fid", *target_only_columns, "'updated' AS merge_action"),
        "fid",
        "left",
    )
    return unchanged.unionByName(merged.fillna({"merge_action": "inserted"}))


def find_geometry_errors(features: DataFrame) -> DataFrame:
    """Find features with an invalid geometry, reporting the first ``fault`` and whether they are still ``usable``."""
    if isinstance(features.schema["geometry"].dataType, ArrayType):
        error_reason = F.coalesce(
            shape_invalid_reason("geometry"),
            F.when(has_self_intersection("geometry"), "self_crossing"),
        )
    else:
        error_reason = point_invalid_reason("geometry")
    invalid_features = with_costly_column(features, "fault", error_reason).filter(
        "fault IS NOT NULL"
    )
    return invalid_features.selectExpr(
        "fid", "fault", "fault = 'self_crossing' AS usable"
    )
