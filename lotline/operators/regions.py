"""Totals and trends by reporting region.

Most functions take ``members``: one row per measured permit and containing region (``layer``, ``name``).
A null name is treated as its own region. Window functions run over regional aggregates, never individual permits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.permits import acres, size_class
from lotline.operators.city import PERMIT_KEY
from lotline.operators.frames import union_all
from lotline.operators.lookup import Lookup
from lotline.operators.spatial_join import ShapeGrid, filter_valid_shapes
from lotline.operators.summaries import aggregate_permits

REGION_KEY = ("layer", "name")


def region_grid(shapes: DataFrame, name_col: str = "name") -> ShapeGrid:
    """Build a grid index of region geometries, using large cells because their boundaries are long."""
    name = F.col(name_col).cast("string").alias("name")
    return ShapeGrid.build(
        filter_valid_shapes(shapes).select("layer", name, "geometry"), cells_across=2
    )


def region_members(
    density: DataFrame, located: DataFrame, regions: ShapeGrid
) -> DataFrame:
    """Join each density row to every distinct region that one of its points intersects.

    Each permit's regions are collected into a set, bounded by the number of regions, so deduplication and the
    join share one shuffle.
    """
    region_sets = (
        regions.hits(located)
        .groupBy(*PERMIT_KEY)
        .agg(F.collect_set(F.struct(*REGION_KEY)).alias("regions"))
    )
    return density.join(region_sets, list(PERMIT_KEY)).select(
        *density.columns, F.inline("regions")
    )


def aggregate_by_size_class(members: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Total permits and dwellings by year, region and size class. A permit spanning regions counts fully in each."""
    return aggregate_permits(
        members.filter("dwellings >= 1"),
        "year",
        *REGION_KEY,
        size_class().alias("size_class"),
        **extra_aggs
    )


def aggregate_across_years(yearly: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_size_class`` output across years. ``distinct_dwellings`` sums distinct yearly totals."""
    return yearly.groupBy(*REGION_KEY, "size_class").agg(
        F.count("*").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("sum_dwellings").alias("sum_dwellings"),
        F.sum_distinct("sum_dwellings").alias("distinct_dwellings"),
    )


def aggregate_projects_across_years(members: DataFrame) -> DataFrame:
    """Total multi-dwelling projects (one address in one year) by region, with and without cross-year duplicates."""
    projects = aggregate_permits(
        members.filter("dwellings >= 3"), *REGION_KEY, "address", "year"
    )
    project_counts = projects.groupBy(
        *REGION_KEY, "address", F.col("sum_dwellings").alias("dwellings")
    ).count()
    return project_counts.groupBy(*REGION_KEY).agg(
        F.sum("count").alias("n_projects"),
        F.expr("sum(dwellings * count) AS sum_dwellings"),
        F.count("*").alias("n_distinct_projects"),
        F.sum("dwellings").alias("distinct_dwellings"),
    )


def compute_region_coverage(
    density: DataFrame, members: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Count the permits in 'none', 'one' or 'several' regions, by year and layer of ``shapes``.

    The 'none' count is the yearly total minus the others, which avoids cross joining permits with layers.
    """
    per_permit = members.groupBy(*PERMIT_KEY, "dwellings", "layer").count()
    covered = aggregate_permits(
        per_permit,
        "year",
        "layer",
        F.expr("IF(count = 1, 'one', 'several') AS covered"),
    )
    adjustments = covered.selectExpr(
        "*", "stack(2, covered, 1, 'none', -1) AS (coverage, sign)"
    )
    layers = shapes.agg(F.collect_set("layer")).scalar()
    yearly_totals = aggregate_permits(density, "year").withColumn("layers", layers)
    baseline = yearly_totals.selectExpr(
        "*", "explode(layers) AS layer", "'none' AS coverage", "1 AS sign"
    )
    return (
        union_all(baseline, adjustments)
        .groupBy("year", "layer", "coverage")
        .agg(
            F.expr("sum(sign * n_permits) AS n_permits"),
            F.expr("sum(sign * sum_dwellings) AS sum_dwellings"),
        )
        .filter("n_permits > 0")
    )


def build_yearly_series(yearly: DataFrame, years: range) -> DataFrame:
    """Sum ``aggregate_by_size_class`` output into ``dwellings`` by region and year, zero-filling gaps in ``years``."""
    all_years = F.explode(F.lit(list(years)).cast("array<int>")).alias("year")
    zero_rows = (
        yearly.select(*REGION_KEY)
        .distinct()
        .select(*REGION_KEY, all_years, F.lit(0).alias("sum_dwellings"))
    )
    in_range = yearly.filter(F.col("year").between(years.start, years.stop - 1))
    return (
        union_all(in_range, zero_rows)
        .groupBy(*REGION_KEY, "year")
        .agg(F.sum("sum_dwellings").alias("dwellings"))
    )


def add_growth_trend(series: DataFrame) -> DataFrame:
    """Add the year-over-year change, running total and rank within the layer to ``build_yearly_series`` output."""
    year_window = Window.partitionBy(*REGION_KEY).orderBy("year")
    return series.withColumns(
        {
            "year_change": F.col("dwellings") - F.lag("dwellings").over(year_window),
            "running_dwellings": F.sum("dwellings").over(year_window),
            "layer_rank": F.rank().over(
                Window.partitionBy("layer", "year").orderBy(F.desc("dwellings"))
            ),
        }
    )


def compute_density_profile(members: DataFrame, matched_stacks: DataFrame) -> DataFrame:
    """Compute each region's median and maximum permit density, and its net density over distinct matched parcels.

    Densities are integers, so the exact median can be computed from a small histogram.
    """
    residential = Lookup.build(
        members.filter("dwellings >= 1").select(
            *PERMIT_KEY, *REGION_KEY, "dwellings", "duac"
        ),
        *PERMIT_KEY
    )
    region_window = Window.partitionBy(*REGION_KEY)
    histogram = aggregate_permits(residential.table, *REGION_KEY, "duac").withColumns(
        {
            "up_to": F.sum("n_permits").over(region_window.orderBy("duac")),
            "of": F.sum("n_permits").over(region_window),
        }
    )
    stack_areas = (
        residential.join(matched_stacks, "inner")
        .select(*REGION_KEY, "stack_id", "area")
        .distinct()
    )
    profile = (
        union_all(histogram, stack_areas)
        .groupBy(*REGION_KEY)
        .agg(
            F.sum("n_permits").alias("n_permits"),
            F.sum("sum_dwellings").alias("sum_dwellings"),
            F.expr(
                "(min(IF(2 * up_to >= of, duac, NULL)) + min(IF(2 * up_to > of, duac, NULL))) / 2 AS median_duac"
            ),
            F.max("duac").alias("max_duac"),
            acres("sum(area)").alias("land_acres"),
        )
    )
    return profile.withColumn("net_duac", F.try_divide("sum_dwellings", "land_acres"))


def get_densest_permits(members: DataFrame, top_n: int) -> DataFrame:
    """Return the densest multi-dwelling permits per year and region. Each task applies ``top_n`` before the shuffle."""
    rank_window = Window.partitionBy("year", *REGION_KEY).orderBy(
        F.desc("duac"), F.desc("dwellings"), "permit_number"
    )
    ranked = members.filter("dwellings >= 3").withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("place") <= top_n)
