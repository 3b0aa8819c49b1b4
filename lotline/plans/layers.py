"""Jobs that update the map layers and validate their geometry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.geometry import BBOX_COLUMNS, shape_area
from lotline.operators import layers, parcels
from lotline.operators.frames import union_all
from lotline.operators.locating import get_parcel_points
from lotline.plans.inputs import InputTables
from lotline.runtime import checkpoint, run_in_parallel
from lotline.sources.store import Store

MERGED_LAYERS = "merged_layers"
_TABLES_WITH_GEOMETRY = ("parcels", "addrs", "condos", "annexations", "region_shapes")


def reproject_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the source features to the common projection, in feet, and return one row per vertex."""
    reprojected = layers.reproject(
        InputTables(spark, data_dir).spread("source_features")
    )
    return layers.explode_vertices(reprojected, "record_id", "projected")


def refresh_base_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Build the store of six map layers from the map server's source features, and return its catalogue.

    Skips fully written layers unless ``replace`` is set, so an interrupted job can safely be rerun.
    Features that fail conversion are stored without geometry and listed under ``unconverted``.
    """
    store = Store.open(spark, out_dir).within("layers")
    pending_layers = [
        layer for layer in layers.BASE_LAYERS if replace or not store.is_complete(layer)
    ]
    features = checkpoint(
        layers.get_current_features(
            InputTables(spark, data_dir).table("source_features"), pending_layers
        )
    )

    def refresh_and_catalog_layer(layer: str) -> DataFrame:
        table = layers.build_layer_table(features, layer)
        if layer in pending_layers:
            _write_conversion_failures(store, features, layer)
            store.write(layer, table)
        return layers.build_layer_catalog(store.read(layer, table.schema), layer)

    return union_all(
        *run_in_parallel(
            spark,
            *(
                partial(refresh_and_catalog_layer, layer)
                for layer in layers.BASE_LAYERS
            ),
        )
    )


def merge_parcel_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and redrawn parcels into the stored parcel layer, writing a new version."""
    (merged_parcels,) = _merge_delivery(
        InputTables(spark, data_dir), Store.open(spark, out_dir), ["parcels"]
    )
    return merged_parcels.select(
        "fid",
        "merge_action",
        "parcelid",
        "geocode",
        shape_area("geometry").alias("area_sqft"),
    )


def merge_layer_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert source features into all six stored layers, and count features by layer and merge action."""
    merged_tables = _merge_delivery(
        InputTables(spark, data_dir),
        Store.open(spark, out_dir),
        list(layers.BASE_LAYERS),
    )
    layer_tables = zip(layers.BASE_LAYERS, merged_tables, strict=True)
    actions = union_all(
        *(
            table.select(F.lit(layer).alias("layer"), "merge_action")
            for layer, table in layer_tables
        )
    )
    return actions.groupBy("layer", "merge_action").agg(
        F.count("*").alias("n_features")
    )


def _merge_delivery(
    inputs: InputTables, store: Store, layer_names: list[str]
) -> list[DataFrame]:
    """Upsert source features into a new version of each layer. The first version is based on the input tables."""
    merged_store = store.within(MERGED_LAYERS)
    features = checkpoint(
        layers.get_current_features(inputs.table("source_features"), layer_names)
    )

    def read_latest_version(layer: str) -> DataFrame:
        if path := merged_store.current(layer):
            return inputs.spark.read.parquet(path).drop("merge_action")
        if layer in layers.REGION_LAYERS:
            return (
                inputs.table("region_shapes")
                .filter(F.col("layer") == layer)
                .drop("layer")
            )
        return inputs.spread(layer)

    def upsert_layer(layer: str) -> DataFrame:
        _write_conversion_failures(merged_store, features, layer)
        updates = layers.build_layer_table(features, layer)
        return merged_store.add_version(
            layer, layers.upsert_features(read_latest_version(layer), updates)
        )

    return run_in_parallel(
        inputs.spark, *(partial(upsert_layer, layer) for layer in layer_names)
    )


def _write_conversion_failures(store: Store, features: DataFrame, layer: str) -> None:
    failures = features.filter((F.col("layer") == layer) & F.isnotnull("problem"))
    store.write(
        f"unconverted/{layer}", failures.select("fid", "record_id", "srid", "problem")
    )


def validate_layer_geometry(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """List map features with missing or invalid geometry, which would distort locations and densities."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    return union_all(
        *(
            layers.find_geometry_errors(inputs.spread(name)).select(
                F.lit(name).alias("table_name"), "*"
            )
            for name in _TABLES_WITH_GEOMETRY
        )
    )


def parcel_areas(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """Compute each parcel's bounding box and its area in square feet and acres."""
    parcel_metrics = parcels.measure_parcels(
        InputTables(spark, data_dir, layer_dir=layer_dir).spread("parcels")
    )
    return parcel_metrics.select("fid", "parcelid", "area_sqft", "acres", *BBOX_COLUMNS)


def parcel_interior_points(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """Return a guaranteed interior point for each usable parcel."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    return get_parcel_points(inputs.spread("parcels")).select(
        "fid", "parcelid", "x", "y"
    )


def address_parcel_join(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """Spatially join address points to parcels, and flag mismatches with their recorded parcel id."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    return parcels.join_points_to_parcels(
        inputs.spread("addrs"), inputs.spread("parcels")
    )


def snap_address_points(
    spark: SparkSession,
    data_dir: str,
    reach_feet: float = 100.0,
    layer_dir: str | None = None,
) -> DataFrame:
    """Find the nearest parcel for address points outside all parcels, since permits at those points get no density."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    return parcels.find_nearest_parcels(
        inputs.spread("addrs"), inputs.spread("parcels"), reach_feet
    )


def overlapping_parcels(
    spark: SparkSession,
    data_dir: str,
    min_square_feet: float = 10.0,
    layer_dir: str | None = None,
) -> DataFrame:
    """Find pairs of overlapping parcels, which cause acreage to be double-counted in density calculations."""
    return parcels.find_overlapping_pairs(
        InputTables(spark, data_dir, layer_dir=layer_dir).spread("parcels"),
        min_square_feet,
    )
