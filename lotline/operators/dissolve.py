"""Dissolve each project's footprints so that overlapping areas are counted once.

Projects can be arbitrarily large, so each is partitioned into square tiles, and tiles with too many small footprints
are recursively subdivided. Footprints stacked at the same location are dissolved in stages, in small batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.geometry import shape_area, shape_bounding_box
from lotline.functions.overlay import decompose_into_trapezoids
from lotline.functions.permits import acres
from lotline.operators.frames import collect_distinct, union_all
from lotline.operators.lookup import Lookup
from lotline.operators.spatial_join import filter_valid_shapes
from lotline.runtime import checkpoint, materialize

TILE_FEET = 4096.0
FOOTPRINT_BATCH_SIZE = 32
TILE_KEY = ("name", "side", "tile_x", "tile_y")
# Number of subdivisions per axis when a tile is split.
_SPLIT_FACTOR = 4
# A project starts with larger tiles if any of its footprints would be longer than this many tiles.
_MAX_TILES_ACROSS = 16
_MAX_EXTENT_SQL = "greatest(max_x - min_x, max_y - min_y)"


def get_project_footprints(condos: DataFrame) -> DataFrame:
    """Return the valid footprints that have a project name."""
    return filter_valid_shapes(condos.filter("name IS NOT NULL")).select(
        "name", "geometry"
    )


def dissolve(
    footprints: DataFrame, tile_feet: float = TILE_FEET
) -> tuple[DataFrame, DataFrame]:
    """Return a per-project summary with dissolved area and bounding box, and the non-overlapping ``ground`` shapes."""
    with_bounds = checkpoint(footprints.withColumns(shape_bounding_box("geometry")))
    dissolved = checkpoint(
        _dissolve_tiles(_assign_tiles(with_bounds.distinct(), tile_feet))
    )
    projects = (
        union_all(
            with_bounds.drop("geometry"),
            dissolved.select("name", shape_area("ground").alias("area")),
        )
        .groupBy("name")
        .agg(
            F.count("min_x").alias("n_footprints"),
            acres("coalesce(sum(area), 0D)").alias("acres"),
            *(F.min(name).alias(name) for name in ("min_x", "min_y")),
            *(F.max(name).alias(name) for name in ("max_x", "max_y")),
        )
    )
    return projects, dissolved


def _assign_tiles(footprints: DataFrame, tile_feet: float) -> DataFrame:
    """Return a row per footprint and tile (``TILE_KEY``) its bounding box intersects. A project's tiles don't overlap."""
    coarsening = F.expr(
        f"ceil(log({_SPLIT_FACTOR}, max({_MAX_EXTENT_SQL}) / {tile_feet * _MAX_TILES_ACROSS}D)) AS coarsening"
    )
    oversized = Lookup.build(
        footprints.groupBy("name").agg(coarsening).filter("coarsening > 0"), "name"
    )
    tiled = oversized.join(footprints).withColumn(
        "side", tile_feet * F.pow(_SPLIT_FACTOR, F.coalesce("coarsening", F.lit(0)))
    )
    for axis in "xy":
        first, last = _tile_range_sql(axis)
        tiled = tiled.withColumn(
            f"tile_{axis}", F.expr(f"explode(sequence({first}, {last}))")
        )

    leaf_tiles = []
    while True:
        tiled = materialize(tiled)
        counts = tiled.filter(f"{_MAX_EXTENT_SQL} < side").groupBy(*TILE_KEY).count()
        dense_tiles = Lookup.build(
            counts.filter(F.col("count") > FOOTPRINT_BATCH_SIZE).drop("count"),
            *TILE_KEY,
        )
        if dense_tiles.is_empty:
            return union_all(*leaf_tiles, tiled).select(
                *TILE_KEY, F.col("geometry").alias("ground")
            )
        leaf_tiles.append(dense_tiles.join(tiled, "left_anti"))
        tiled = dense_tiles.join(tiled, "left_semi").withColumn(
            "side", F.col("side") / _SPLIT_FACTOR
        )
        for axis in "xy":
            first, last = _tile_range_sql(axis)
            subtiles = F.expr(
                f"explode(sequence(tile_{axis} * {_SPLIT_FACTOR}, tile_{axis} * {_SPLIT_FACTOR} + {_SPLIT_FACTOR - 1}))"
            )
            tiled = tiled.withColumn(f"tile_{axis}", subtiles).filter(
                f"tile_{axis} BETWEEN {first} AND {last}"
            )


def _tile_range_sql(axis: str) -> tuple[str, str]:
    """Return SQL expressions for the first and last tile index that a bounding box spans along an axis."""
    return f"floor(min_{axis} / side)", f"floor(max_{axis} / side)"


def _dissolve_tiles(shapes: DataFrame) -> DataFrame:
    tile_bounds = F.struct(
        *(
            (F.col(f"tile_{axis}") + offset) * F.col("side")
            for offset in (0, 1)
            for axis in "xy"
        )
    )
    max_shapes_per_tile = (
        shapes.groupBy(*TILE_KEY).count().agg(F.max("count")).first()[0] or 0
    )
    batch_counts = [1]
    while batch_counts[0] * FOOTPRINT_BATCH_SIZE < max_shapes_per_tile:
        batch_counts.insert(0, batch_counts[0] * FOOTPRINT_BATCH_SIZE)
    shapes = shapes.withColumn("batch", F.xxhash64("ground"))
    for n_batches in batch_counts:
        batches = shapes.groupBy(
            *TILE_KEY, F.pmod("batch", F.lit(n_batches)).alias("batch")
        )
        collected = batches.agg(
            F.flatten(F.sort_array(F.collect_list("ground"))).alias("ground")
        )
        shapes = collected.withColumn(
            "ground", decompose_into_trapezoids("ground", tile_bounds)
        )
    return shapes


def collect_project_shapes(dissolved: DataFrame) -> DataFrame:
    """Collect each project's dissolved polygons into one ``geometry``."""
    polygons = dissolved.select("name", F.explode("ground").alias("piece"))
    return collect_distinct(polygons, ["name"], "piece", "geometry")
