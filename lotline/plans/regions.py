"""Jobs that aggregate and compare city growth by neighbourhood, planning region, council district and annexation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.functions.geometry import POINT_TYPE
from lotline.operators import city, county, regions
from lotline.operators.annexations import AnnexedAreas
from lotline.operators.density import Measurement
from lotline.operators.intake import ingest_city_reports
from lotline.operators.lookup import Lookup
from lotline.plans.cleaning import quarantine_city_lines
from lotline.plans.inputs import CORE_COLUMNS, InputTables
from lotline.plans.publishing import (
    DENSITY_TABLE,
    DensityTable,
    YearlyTables,
    checkpoint_with_years,
)
from lotline.plans.workbooks import write_rejects, load_sheets
from lotline.rules import DEFAULT_RULES
from lotline.runtime import checkpoint, run_in_parallel
from lotline.sources.store import Store

_STORED_DENSITY_SCHEMA = f"""
    year int, permit_number string, dwellings int, uploaded boolean, overridden boolean, geometry array<{POINT_TYPE}>"""


def region_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    layer: str | None = None,
    name_column: str = "name",
    layer_dir: str | None = None,
) -> DataFrame:
    """Publish single, duplex and multi-dwelling totals per year for the regions of one layer or all layers."""
    region_permits = InputTables(
        spark, data_dir, years=years, layer_dir=layer_dir
    ).region_members(layer, name_column)
    return _publish_size_class_tables(
        Store.open(spark, out_dir).within(f"city/regions/{layer or 'all'}"),
        region_permits,
        years,
    )


def county_region_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    layer: str | None = None,
    name_column: str = "name",
    layer_dir: str | None = None,
) -> DataFrame:
    """Publish county totals by year, region and size class, since planning regions extend beyond the city limits."""
    inputs = InputTables(spark, data_dir, years=years, layer_dir=layer_dir)
    region_permits = inputs.region_members(
        layer, name_column, county.filter_identifiable_permits(inputs.county_permits())
    )
    return _publish_size_class_tables(
        Store.open(spark, out_dir).within(f"county/regions/{layer or 'all'}"),
        region_permits,
        years,
    )


def publish_region_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    workbook_dir: str | None = None,
    correction_dir: str | None = None,
    layer_dir: str | None = None,
) -> DataFrame:
    """Merge the city's report lines, workbooks and corrections into one density table, and aggregate it by region.

    All rows of a permit come from the latest workbook that lists it, falling back to the report lines.
    """
    inputs = InputTables(
        spark, data_dir, DEFAULT_RULES, years, layer_dir, correction_dir, workbook_dir
    )
    store = Store.open(spark, out_dir)

    def ingest_uploaded_permits() -> DataFrame:
        ingest_result = ingest_city_reports(load_sheets(inputs, "city"))
        write_rejects(store.within("city/uploads"), ingest_result)
        received_at_lookup = Lookup.build(
            inputs.workbooks().select("source_file", "received_at"), "source_file"
        )
        return checkpoint(
            received_at_lookup.join(
                city.filter_by_issue_year(ingest_result.permits, years).select(
                    "source_file", *CORE_COLUMNS
                )
            )
        )

    base_permits, uploaded_permits, gazetteer, parcel_grid, _ = run_in_parallel(
        spark,
        lambda: checkpoint(inputs.city_permits().select(*CORE_COLUMNS)),
        ingest_uploaded_permits,
        inputs.gazetteer,
        inputs.parcel_grid,
        lambda: quarantine_city_lines(inputs, store.within("city")),
    )
    located = checkpoint(
        gazetteer.locate(
            inputs.corrected(
                city.upsert_uploaded_permits(base_permits, uploaded_permits)
            )
        )
    )
    measurement = Measurement.of(
        located, parcel_grid, (*city.PERMIT_KEY, "uploaded", "overridden")
    )
    DensityTable.prepare(measurement).write(YearlyTables(store.within("city"), years))
    return total_stored_density(
        spark, data_dir, store.folder, years, layer_dir=layer_dir
    )


def total_stored_density(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    years: Sequence[int] | None = None,
    layer: str | None = None,
    name_column: str = "name",
    jurisdiction: str = "city",
    layer_dir: str | None = None,
) -> DataFrame:
    """Publish region totals from a density table written by an earlier job, without recomputing density.

    ``uploaded_permits`` and ``corrected_permits`` count the permits that came from workbooks or were overridden.
    """
    store = Store.open(spark, store_dir).within(jurisdiction)
    if not store.has(DENSITY_TABLE):
        raise FileNotFoundError(f"{store.folder} has no density table to total.")
    density_df = store.read(DENSITY_TABLE, StructType.fromDDL(_STORED_DENSITY_SCHEMA))
    density_df = (
        density_df if years is None else density_df.filter(F.col("year").isin(*years))
    )
    grid = InputTables(spark, data_dir, layer_dir=layer_dir).region_grid(
        layer, name_column
    )
    region_permits = regions.region_members(
        density_df.drop("geometry"),
        density_df.select(*city.PERMIT_KEY, F.inline("geometry")),
        grid,
    )
    source_counts = {
        "uploaded_permits": F.count_if("uploaded"),
        "corrected_permits": F.count_if("overridden"),
    }
    return _publish_size_class_tables(
        store.within(f"regions/{layer or 'all'}"),
        region_permits,
        years,
        **source_counts,
    )


def _publish_size_class_tables(
    store: Store,
    region_permits: DataFrame,
    years: Sequence[int] | None,
    **extra_aggs: Column,
) -> DataFrame:
    """Write one table per size class, sorted by region name."""
    totals = checkpoint(regions.aggregate_by_size_class(region_permits, **extra_aggs))

    def write_size_class(size_class: str) -> None:
        class_totals = totals.filter(F.col("size_class") == size_class)
        store.replace_years(size_class, class_totals, years, order_by=("name", "layer"))

    run_in_parallel(
        store.spark,
        *(
            partial(write_size_class, size_class)
            for size_class in ("single", "duplex", "multi")
        ),
    )
    return totals


def multi_year_region_totals(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """Sum the yearly totals across all years, by region and size class."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    return regions.aggregate_across_years(
        regions.aggregate_by_size_class(inputs.region_members())
    )


def _multi_dwelling_members(inputs: InputTables, layer: str) -> DataFrame:
    """Compute density and regions only for permits with three or more dwellings on any row, using all their rows."""
    lines = city.filter_residential_lines(inputs.city_lines(), inputs.rules)
    multi_dwelling_keys = Lookup.of_keys(
        lines.filter("dwellings >= 3"), *city.PERMIT_KEY
    )
    permit_rows = inputs.city_permits().select(*CORE_COLUMNS)
    return inputs.region_members(
        layer,
        permits=multi_dwelling_keys.join(permit_rows, "left_semi", key_source=lines),
    )


def multi_year_projects(
    spark: SparkSession,
    data_dir: str,
    layer: str = "council_dists",
    layer_dir: str | None = None,
) -> DataFrame:
    """Aggregate multi-dwelling projects by region across years, with and without deduplicating unchanged repeats."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    return regions.aggregate_projects_across_years(
        _multi_dwelling_members(inputs, layer)
    ).drop("layer")


def region_coverage(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """Count dwellings that match no region or multiple regions of a layer, to reconcile region and city totals."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    measurement, grid = run_in_parallel(spark, inputs.measured, inputs.region_grid)
    permits = checkpoint(measurement.density.select(*measurement.keys, "dwellings"))
    region_permits = regions.region_members(permits, measurement.located, grid)
    return regions.compute_region_coverage(
        permits, region_permits, inputs.region_shapes()
    )


def region_growth_trend(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """Compute new dwellings, year-over-year change, running total and rank for each region and year."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    totals, years = checkpoint_with_years(
        regions.aggregate_by_size_class(inputs.region_members())
    )
    return regions.add_growth_trend(
        regions.build_yearly_series(
            totals, range(years[0], years[-1] + 1) if years else range(0)
        )
    )


def region_density_profile(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """Compute each region's typical permit density and its net density on developed land."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    measurement, grid = run_in_parallel(spark, inputs.measured, inputs.region_grid)
    measurement = Measurement.on_stacks(
        measurement.located, checkpoint(measurement.touched_stacks)
    )
    region_permits = regions.region_members(
        measurement.density, measurement.located, grid
    )
    return regions.compute_density_profile(region_permits, measurement.touched_stacks)


def top_density_permits(
    spark: SparkSession,
    data_dir: str,
    layer: str = "nhoods",
    places: int = 5,
    layer_dir: str | None = None,
) -> DataFrame:
    """Return the highest-density multi-dwelling permits for each region and year."""
    top_permits = regions.get_densest_permits(
        _multi_dwelling_members(
            InputTables(spark, data_dir, layer_dir=layer_dir), layer
        ),
        places,
    )
    return top_permits.select(
        "year",
        "name",
        "place",
        "permit_number",
        "address",
        "dwellings",
        "acres",
        "duac",
    )


def annexation_growth(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """Count the dwellings that the city permitted in each annexed area, before and after its annexation."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    located, annexed_areas = run_in_parallel(
        spark,
        lambda: checkpoint(
            inputs.located(
                inputs.city_permits().select(*CORE_COLUMNS, "permit_issued_date")
            )
        ),
        lambda: AnnexedAreas.build(inputs.table("annexations")),
    )
    return annexed_areas.totals(located)
