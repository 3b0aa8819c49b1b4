"""Jobs that identify spatial growth patterns: development sites, tracts, hot spots and centres."""

from pyspark.sql import DataFrame, SparkSession

from lotline.models.centers import assign_service_centers
from lotline.operators import developments, hotspots
from lotline.operators.city import PERMIT_KEY
from lotline.operators.density import Measurement
from lotline.operators.parcels import group_parcels_by_shape
from lotline.operators.spatial_join import ShapeGrid
from lotline.plans.inputs import InputTables
from lotline.runtime import checkpoint, run_in_parallel

QUARTER_MILE_FEET = 1320.0


def _new_housing_points(inputs: InputTables) -> DataFrame:
    return checkpoint(hotspots.permit_points(inputs.located()).filter("dwellings >= 1"))


def dwelling_grid(
    spark: SparkSession,
    data_dir: str,
    cell_feet: float = QUARTER_MILE_FEET,
    layer_dir: str | None = None,
) -> DataFrame:
    """Build a smoothed heat map of permitted dwellings on a square grid."""
    return hotspots.build_heat_map(
        hotspots.permit_points(
            InputTables(spark, data_dir, layer_dir=layer_dir).located()
        ),
        cell_feet,
    )


def development_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group permits that share parcels into sites, so that a project phased across lots and years is one site."""
    return developments.assign_permit_sites(InputTables(spark, data_dir).city_permits())


def contiguous_developments(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """Merge adjacent developed parcels into tracts and compute density, for townhouse rows outside any project."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)

    def group_and_index_parcels() -> tuple[DataFrame, ShapeGrid]:
        grouped_parcels = checkpoint(group_parcels_by_shape(inputs.spread("parcels")))
        return grouped_parcels, ShapeGrid.build(grouped_parcels)

    located, (parcel_stacks, grid) = run_in_parallel(
        spark, lambda: checkpoint(inputs.located()), group_and_index_parcels
    )
    measurement = Measurement.on_stacks(
        located, checkpoint(grid.touching(located, PERMIT_KEY))
    )
    return developments.find_developed_tracts(
        parcel_stacks, measurement.touched_stacks, measurement.density
    )


def growth_clusters(
    spark: SparkSession,
    data_dir: str,
    radius_feet: float = 150.0,
    core_dwellings: int = 25,
    layer_dir: str | None = None,
) -> DataFrame:
    """Find hot spots by clustering permits that have many new dwellings within a short radius."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    clustered = hotspots.assign_density_clusters(
        _new_housing_points(inputs), radius_feet, core_dwellings
    )
    return clustered.select(
        *PERMIT_KEY, "nearby_dwellings", "cluster_role", "cluster_id"
    )


def growth_centers(
    spark: SparkSession, data_dir: str, n_centers: int = 8, layer_dir: str | None = None
) -> DataFrame:
    """Find cluster centres of new dwellings and assign each permit to one, for siting services."""
    assignments = assign_service_centers(
        _new_housing_points(InputTables(spark, data_dir, layer_dir=layer_dir)),
        n_centers,
    )
    return assignments.select(*PERMIT_KEY, "center_no", "center_x", "center_y")
