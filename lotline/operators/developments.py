"""Group permits and parcels into larger developments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.permits import acres
from lotline.operators.city import PERMIT_KEY
from lotline.operators.components import connected_components
from lotline.operators.frames import union_all
from lotline.operators.lookup import Lookup
from lotline.operators.parcels import find_adjacent_stacks
from lotline.runtime import checkpoint, run_in_parallel


def assign_permit_sites(permit_rows: DataFrame) -> DataFrame:
    """Assign each permit number to a site: a set of permits transitively connected by shared geocodes.

    The graph's nodes are geocodes, and a permit adds an edge from each of its geocodes to its lowest one. A geocode
    with a million permits is therefore a single node, and only multi-parcel permits add edges.
    """
    permit_geocodes = checkpoint(
        permit_rows.selectExpr(*PERMIT_KEY, "nullif(geocode, '') AS geocode")
    )
    year_aggs = (F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    permits = Lookup.build(
        permit_geocodes.groupBy("permit_number").agg(
            F.min("geocode").alias("node"), *year_aggs
        ),
        "permit_number",
    )
    components = Lookup.build(
        connected_components(
            permits.join(permit_geocodes).selectExpr("geocode AS a", "node AS b")
        ),
        "node",
    )

    permit_sites = checkpoint(
        components.join(permits.table).withColumn(
            "site", F.coalesce("component", "node")
        )
    )
    site_stats = (
        union_all(
            permit_sites.filter("site IS NOT NULL"),
            components.table.selectExpr("node AS geocode", "component AS site"),
        )
        .groupBy("site")
        .agg(
            F.struct(
                F.min("permit_number").alias("site_id"),
                F.count("permit_number").alias("site_permits"),
                F.greatest(F.count("geocode"), F.lit(1)).alias("site_geocodes"),
                F.min("first_year").alias("first_year"),
                F.max("last_year").alias("last_year"),
            ).alias("facts")
        )
    )
    singleton_site_sql = "struct(permit_number AS site_id, 1L AS site_permits, 0L AS site_geocodes, first_year, last_year)"
    enriched = (
        Lookup.build(site_stats, "site")
        .join(permit_sites)
        .withColumn("facts", F.expr(f"coalesce(facts, {singleton_site_sql})"))
    )
    return enriched.select("permit_number", "facts.*")


def find_developed_tracts(
    stacks: DataFrame, matched_stacks: DataFrame, permits: DataFrame
) -> DataFrame:
    """Group adjacent parcels that have permits into tracts, returning one row per tract with its net density.

    ``matched_stacks`` maps permits to the ``stacks`` they intersect, and ``permits`` provides their dwelling counts.
    """
    developed_stacks = checkpoint(
        stacks.join(matched_stacks.select("stack_id").distinct(), "stack_id", "semi")
    )
    components, dwellings_lookup = run_in_parallel(
        stacks.sparkSession,
        lambda: Lookup.build(
            connected_components(find_adjacent_stacks(developed_stacks)).toDF(
                "stack_id", "component"
            ),
            "stack_id",
        ),
        lambda: Lookup.build(permits.select(*PERMIT_KEY, "dwellings"), *PERMIT_KEY),
    )
    tract_sql = "coalesce(component, stack_id) AS tract"
    tract_stacks = components.join(developed_stacks.drop("geometry")).selectExpr(
        tract_sql, "stack_id", "n_parcels", "area"
    )
    tract_permits = (
        components.join(matched_stacks).selectExpr(tract_sql, *PERMIT_KEY).distinct()
    )
    tracts = (
        union_all(
            tract_stacks,
            dwellings_lookup.join(tract_permits, "inner", key_source=matched_stacks),
        )
        .groupBy("tract")
        .agg(
            F.min("stack_id").alias("tract_id"),
            F.sum("n_parcels").alias("n_parcels"),
            acres("sum(area)").alias("acres"),
            F.count("permit_number").alias("n_permits"),
            F.sum("dwellings").alias("sum_dwellings"),
        )
    )
    return tracts.drop("tract").withColumn(
        "net_duac", F.try_divide("sum_dwellings", "acres")
    )
