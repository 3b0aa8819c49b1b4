"""Dwelling units per acre ("duac") for permits, parcels and projects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.permits import acres, replace_zero_density, units_per_acre
from lotline.operators.city import PERMIT_KEY
from lotline.operators.frames import collect_distinct, first_row_struct, union_all
from lotline.operators.lookup import Lookup
from lotline.operators.spatial_join import ShapeGrid, filter_valid_shapes
from lotline.operators.summaries import aggregate_permits

DENSITY_MEASURES = ("geocode", "address", "dwellings", "n_parcels", "acres", "duac")


def compute_permit_density(
    located: DataFrame, matched_stacks: DataFrame, keys: Sequence[str] = PERMIT_KEY
) -> DataFrame:
    """Compute each permit's density over the parcels it intersects; ``acres`` and ``duac`` are null if there are none.

    A permit's dwelling count is repeated on each of its rows, so address and dwellings come from the first row by
    geocode. Corrected rows are ordered by ``old_geocode``, so a correction never changes a count. ``row_sum`` totals
    the dwellings across all rows and ``unlocated_rows`` counts the rows without coordinates.
    Permit rows and parcel stacks are unioned and aggregated together to avoid a join.
    """
    geocode_column = "old_geocode" if "old_geocode" in located.columns else "geocode"
    permit_rows = located.select(
        *keys,
        first_row_struct([geocode_column, "address", "dwellings"]).alias("lead"),
        "dwellings",
        "x"
    )
    permits = (
        union_all(permit_rows, matched_stacks)
        .groupBy(*keys)
        .agg(
            F.min("lead").alias("lead"),
            F.min("parcel_geocode").alias("geocode"),
            F.expr("coalesce(sum(n_parcels), 0) AS n_parcels"),
            acres("sum(area)").alias("acres"),
            F.sum("dwellings").alias("row_sum"),
            F.expr("count(lead) - count(x) AS unlocated_rows"),
        )
        .select(
            "*",
            "lead.address",
            "lead.dwellings",
            units_per_acre("lead.dwellings", "acres").alias("duac"),
        )
    )
    return permits.select(*keys, *DENSITY_MEASURES, "row_sum", "unlocated_rows")


@dataclass(frozen=True)
class Measurement:
    """Located permit rows, the parcel stacks each permit intersects, and the resulting per-permit density metrics."""

    located: DataFrame
    touched_stacks: DataFrame
    permits: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(
        cls, located: DataFrame, stack_grid: ShapeGrid, keys: Sequence[str] = PERMIT_KEY
    ) -> "Measurement":
        return cls.on_stacks(located, stack_grid.touching(located, keys), keys)

    @classmethod
    def on_stacks(
        cls,
        located: DataFrame,
        matched_stacks: DataFrame,
        keys: Sequence[str] = PERMIT_KEY,
    ) -> "Measurement":
        return cls(
            located,
            matched_stacks,
            compute_permit_density(located, matched_stacks, keys),
            keys,
        )

    @property
    def density(self) -> DataFrame:
        """Density metrics for permits that intersect at least one parcel."""
        return self.permits.filter("n_parcels > 0").select(
            *self.keys, *DENSITY_MEASURES
        )


def collect_multipoints(
    located: DataFrame, keys: Sequence[str] = PERMIT_KEY
) -> DataFrame:
    """Collect each permit's distinct points into one ``geometry``, ordered by x, then y."""
    points = located.filter("x IS NOT NULL").withColumn("point", F.struct("x", "y"))
    return collect_distinct(points, keys, "point", "geometry")


def aggregate_new_units(permits: DataFrame, parcels: DataFrame) -> DataFrame:
    """Aggregate new units by year and parcel. A multi-parcel permit is counted once, under its lowest geocode."""
    deduplicated = (
        permits.filter("geocode != ''")
        .groupBy(*PERMIT_KEY)
        .agg(F.expr("min(struct(geocode, dwellings)) AS lead"))
    )
    per_parcel = deduplicated.groupBy("year", "lead.geocode").agg(
        F.count("*").alias("n_permits"), F.sum("lead.dwellings").alias("new_units")
    )
    parcel_areas = (
        filter_valid_shapes(parcels)
        .groupBy(F.col("parcelid").alias("geocode"))
        .agg(
            F.min("fid").alias("parcel_fid"), acres("min_by(area, fid)").alias("acres")
        )
    )
    with_density = per_parcel.join(parcel_areas, "geocode", "left").withColumn(
        "duac", units_per_acre("new_units", "acres")
    )
    return with_density.select(*per_parcel.columns, "parcel_fid", "acres", "duac")


def tag_projects(permits: DataFrame, project_matches: DataFrame) -> DataFrame:
    """Add each permit's project count and its first project by name as ``condo_project``. Expects one row per permit."""
    tags = project_matches.groupBy(*PERMIT_KEY).agg(
        F.min("name").alias("condo_project"), F.count("*").alias("n_projects")
    )
    return permits.join(tags, list(PERMIT_KEY), "left").fillna({"n_projects": 0})


def tag_areas(located: DataFrame, **layers: DataFrame) -> DataFrame:
    """Return permits that intersect a named feature, with a column per layer holding the first match by name."""
    tagged_layers = (
        shapes.select(F.lit(tag).alias("tag"), "name", "geometry")
        for tag, shapes in layers.items()
    )
    features = filter_valid_shapes(
        union_all(*tagged_layers).filter("name IS NOT NULL")
    ).groupBy("tag", "geometry")
    grid = ShapeGrid.build(features.agg(F.min("name").alias("name")), cells_across=2)
    name_aggs = (
        F.min(F.when(F.col("tag") == tag, F.col("name"))).alias(tag) for tag in layers
    )
    return (
        grid.hits(located.select(*PERMIT_KEY, "x", "y"))
        .groupBy(*PERMIT_KEY)
        .agg(*name_aggs)
    )


def compute_project_density(
    density: DataFrame, project_matches: DataFrame, projects: DataFrame
) -> DataFrame:
    """Compute dwellings per acre by project and year. A project's area is counted once, regardless of permit count."""
    dwellings_lookup = Lookup.build(
        density.select(*PERMIT_KEY, "dwellings"), *PERMIT_KEY
    )
    yearly_totals = aggregate_permits(
        dwellings_lookup.join(project_matches, "inner"), "year", "name"
    )
    # Round before flooring so floating-point error in the dissolved area can't lower an integer result by one.
    density_sql = "CAST(floor(round(try_divide(sum_dwellings, acres), 6)) AS double)"
    with_area = yearly_totals.join(projects.select("name", "acres"), "name")
    return with_area.select(
        *yearly_totals.columns,
        "acres",
        replace_zero_density(density_sql).alias("proj_duac")
    )


def with_project_density(
    density: DataFrame, project_matches: DataFrame, project_density: DataFrame
) -> DataFrame:
    """Use the project's density for permits in a project, and replace a density of 0 with 1.

    A unit's own lot excludes the project's common area, so it would overstate the density.
    """
    tagged = tag_projects(density, project_matches).withColumnRenamed(
        "duac", "parcel_duac"
    )
    density_lookup = Lookup.build(
        project_density.selectExpr("year", "name AS condo_project", "proj_duac"),
        "year",
        "condo_project",
    )
    corrected = density_lookup.join(tagged).withColumn(
        "duac", replace_zero_density("coalesce(proj_duac, parcel_duac)")
    )
    return corrected.select(*density.columns, "condo_project", "parcel_duac")
