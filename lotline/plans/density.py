"""Jobs that compute dwelling units per acre ("duac") for permits, parcels and condominium projects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotline.operators import county, density
from lotline.operators.city import PERMIT_KEY
from lotline.operators.dissolve import (
    dissolve,
    get_project_footprints,
    collect_project_shapes,
)
from lotline.operators.locating import LOCATION_COLUMNS
from lotline.operators.sketches import estimate_density_quantiles
from lotline.operators.spatial_join import ShapeGrid
from lotline.plans.inputs import CORE_COLUMNS, InputTables
from lotline.plans.layers import MERGED_LAYERS, merge_layer_updates
from lotline.plans.publishing import DensityTable, YearlyTables
from lotline.runtime import checkpoint, run_in_parallel
from lotline.sources import geojson
from lotline.sources.store import JSON_LINES, Store


def permit_density(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    layer_dir: str | None = None,
) -> DataFrame:
    """Publish each city permit's dwellings per acre, based on the parcels that its points intersect."""
    table = DensityTable.prepare(
        InputTables(spark, data_dir, years=years, layer_dir=layer_dir).measured()
    )
    table.write(YearlyTables(Store.open(spark, out_dir).within("city"), years))
    return table.measured.density


def county_permit_density(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    layer_dir: str | None = None,
) -> DataFrame:
    """Publish each county permit's dwellings per acre. Permits with no dwelling count get acreage but no density."""
    inputs = InputTables(spark, data_dir, years=years, layer_dir=layer_dir)
    table = DensityTable.prepare(
        inputs.measured(county.filter_identifiable_permits(inputs.county_permits()))
    )
    table.write(YearlyTables(Store.open(spark, out_dir).within("county"), years))
    return table.measured.density


def export_density_geojson(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    layer_dir: str | None = None,
) -> DataFrame:
    """Export the density table as GeoJSON Features partitioned by year, and return the points read from the files."""
    store = Store.open(spark, out_dir).within("city")
    table = DensityTable.prepare(
        InputTables(spark, data_dir, years=years, layer_dir=layer_dir).measured()
    )
    features = geojson.to_features(table.rows)
    store.replace_years("geojson", features, years, JSON_LINES)
    points = geojson.explode_feature_points(
        store.read("geojson", features.schema, JSON_LINES)
    )
    return points.select(
        *PERMIT_KEY,
        "point_no",
        "lon",
        "lat",
        "geocode",
        "address",
        "dwellings",
        "acres",
        "duac"
    )


def approx_density_quantiles(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """Estimate percentiles of density by year and size class, for map legends and zoning comparisons."""
    return estimate_density_quantiles(
        InputTables(spark, data_dir, layer_dir=layer_dir).measured().density,
        (10, 50, 90, 99),
    )


def new_units_per_parcel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layer_dir: str | None = None,
) -> DataFrame:
    """Publish new units aggregated by parcel and year, so that multiple permits on a parcel yield one density."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    units = checkpoint(
        density.aggregate_new_units(inputs.city_permits(), inputs.spread("parcels"))
    )
    Store.open(spark, out_dir).within("city").replace_years("new_units", units)
    return units


def dissolve_condo_projects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layer_dir: str | None = None,
) -> DataFrame:
    """Publish one dissolved feature per condominium project, counting overlapping footprint area only once."""
    projects, project_geometry = dissolve(
        get_project_footprints(
            InputTables(spark, data_dir, layer_dir=layer_dir).table("condos")
        )
    )
    projects, shapes = run_in_parallel(
        spark,
        lambda: checkpoint(projects),
        lambda: collect_project_shapes(project_geometry),
    )
    Store.open(spark, out_dir).write(
        "layers/condo_projects", projects.join(shapes, "name", "left")
    )
    return projects


def _build_footprint_grid(inputs: InputTables) -> ShapeGrid:
    return ShapeGrid.build(get_project_footprints(inputs.table("condos")).distinct())


def tag_condo_projects(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """Tag each city permit with the condominium or townhouse project that contains it."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    located, footprint_grid = run_in_parallel(
        spark,
        lambda: checkpoint(inputs.located()),
        lambda: _build_footprint_grid(inputs),
    )
    return density.tag_projects(
        located.select(*PERMIT_KEY).distinct(),
        footprint_grid.touching(located, PERMIT_KEY),
    )


def _measure_with_projects(
    inputs: InputTables,
) -> tuple[density.Measurement, DataFrame, DataFrame]:
    """Return the city's density measurement, the permit-to-project matches and the dissolved projects."""
    measurement, footprint_grid, (projects, _) = run_in_parallel(
        inputs.spark,
        inputs.measured,
        lambda: _build_footprint_grid(inputs),
        lambda: dissolve(get_project_footprints(inputs.table("condos"))),
    )
    return (
        measurement,
        footprint_grid.touching(measurement.located, PERMIT_KEY),
        projects,
    )


def condo_project_density(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layer_dir: str | None = None,
) -> DataFrame:
    """Publish dwellings, acres and density for each townhouse or condominium project and year."""
    measurement, permit_projects, projects = _measure_with_projects(
        InputTables(spark, data_dir, layer_dir=layer_dir)
    )
    project_density = checkpoint(
        density.compute_project_density(measurement.density, permit_projects, projects)
    )
    Store.open(spark, out_dir).within("city").replace_years("projects", project_density)
    return project_density


def apply_project_density(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layer_dir: str | None = None,
) -> DataFrame:
    """Republish the density table with project densities for townhouses and condominiums, and no zero densities."""
    measurement, project_matches, projects = _measure_with_projects(
        InputTables(spark, data_dir, layer_dir=layer_dir)
    )
    table, permit_projects = run_in_parallel(
        spark,
        lambda: DensityTable.prepare(measurement),
        lambda: checkpoint(project_matches),
    )
    project_density = checkpoint(
        density.compute_project_density(
            table.measured.density, permit_projects, projects
        )
    )
    corrected = checkpoint(
        density.with_project_density(
            table.measured.density, permit_projects, project_density
        )
    )
    writer = YearlyTables(Store.open(spark, out_dir).within("city"), years=None)
    run_in_parallel(
        spark,
        lambda: table.write(writer, corrected),
        lambda: writer.write("projects", project_density),
    )
    return corrected.select(
        *PERMIT_KEY, "dwellings", "condo_project", "parcel_duac", "duac"
    )


def measure_on_layers(
    spark: SparkSession,
    data_dir: str,
    layer_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    cleaned: DataFrame | None = None,
) -> DataFrame:
    """Geocode each city permit against a layer store, compute its density and tag it with the areas that contain it.

    Overwrites the located and density tables. Returns one row per permit, including those that intersect no parcel.
    Pass ``cleaned`` to reuse rows that have already been cleaned for the same years.
    """
    inputs = InputTables(spark, data_dir, years=years, layer_dir=layer_dir)
    writer = YearlyTables(Store.open(spark, out_dir).within("city"), years)
    measurement = inputs.measured(inputs.city_permits() if cleaned is None else cleaned)
    regions = inputs.region_shapes()
    areas = {
        "condo_project": inputs.table("condos"),
        "annexation": inputs.table("annexations"),
        "nhood": regions.filter("layer = 'nhoods'"),
        "ufda_region": regions.filter("layer = 'ufda_regions'"),
    }
    table, area_tags, _ = run_in_parallel(
        spark,
        lambda: DensityTable.prepare(measurement),
        lambda: checkpoint(density.tag_areas(measurement.located, **areas)),
        lambda: writer.write_located(
            measurement.located.drop(*LOCATION_COLUMNS), measurement.located
        ),
    )
    table.write(writer)
    permits = table.measured.permits.select(
        *PERMIT_KEY, "dwellings", "n_parcels", "acres", "duac"
    )
    return permits.join(area_tags, list(PERMIT_KEY), "left")


def remeasure_after_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert source features into all stored layers, then recompute and compare each city permit's density.

    ``old_duac`` is the permit's density computed from the layers in the input tables.
    """
    inputs = InputTables(spark, data_dir)
    store = Store.open(spark, out_dir)

    def clean_and_compute_density() -> tuple[DataFrame, DataFrame]:
        permits = checkpoint(inputs.city_permits())
        measurement = inputs.measured(permits.select(*CORE_COLUMNS))
        return permits, checkpoint(
            measurement.density.selectExpr(*PERMIT_KEY, "duac AS old_duac")
        )

    (cleaned, old_density), _ = run_in_parallel(
        spark,
        clean_and_compute_density,
        lambda: merge_layer_updates(spark, data_dir, store.folder),
    )
    new_density = measure_on_layers(
        spark, data_dir, store.path(MERGED_LAYERS), store.folder, cleaned=cleaned
    )
    columns = new_density.columns
    columns.insert(columns.index("duac") + 1, "old_duac")
    return new_density.join(old_density, list(PERMIT_KEY), "left").select(*columns)
