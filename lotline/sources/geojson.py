"""Newline-delimited GeoJSON (RFC 7946) for web maps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.projection import STATE_PLANE, ConicProjection


def to_features(
    multipoints: DataFrame, projection: ConicProjection = STATE_PLANE
) -> DataFrame:
    """Convert rows with a ``geometry`` of projected points to rows that serialize as GeoJSON Features.

    All other columns become properties. ``year`` is also kept at the top level as a partition column.
    """
    properties = [name for name in multipoints.columns if name != "geometry"]
    coordinates = F.transform("geometry", projection.unproject).alias("coordinates")
    return multipoints.select(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("MultiPoint").alias("type"), coordinates).alias("geometry"),
        F.struct(*properties).alias("properties"),
        "year",
    )


def explode_feature_points(features: DataFrame) -> DataFrame:
    """Explode each Feature into one row per point, with ``point_no``, ``lon``, ``lat`` and the properties."""
    points = features.selectExpr(
        "properties", "posexplode(geometry.coordinates) AS (offset, point)"
    )
    return points.selectExpr(
        "offset + 1 AS point_no", "point[0] AS lon", "point[1] AS lat", "properties.*"
    )
