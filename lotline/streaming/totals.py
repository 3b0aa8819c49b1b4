"""Streaming jobs that incrementally update totals when a later line can amend an already counted permit.

Spark's state store holds the selected line for each permit or permit row. For each permit updated by a batch, its
previous contribution is retracted from the totals and its new contribution is added.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.operators import city, county
from lotline.operators.frames import first_row_struct, union_all
from lotline.operators.lookup import Lookup
from lotline.operators.spatial_join import ShapeGrid
from lotline.operators.summaries import (
    MEASURES,
    SUMMARY_KEY,
    SUMMARY_SCHEMA,
    register,
    size_class_aggregates,
)
from lotline.plans.inputs import InputTables
from lotline.runtime import checkpoint, run_in_parallel
from lotline.streaming.running import (
    open_stream_store,
    run_available,
    read_table_stream,
)
from lotline.streaming.sinks import KeyedTable

_SPATIAL_MATCH_SCHEMA = """
    year int, permit_number string, geocode string, dwellings int, month_start date, on_parcel boolean,
    regions array<struct<name: string>>"""
_REGION_TOTALS_SCHEMA = (
    "month_start date, name string, n_permits bigint, sum_dwellings bigint"
)


def stream_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return the yearly city and county summary, moving amended permits between size classes."""
    store = open_stream_store(spark, data_dir, out_dir, "summary")
    city_lines, county_lines = run_in_parallel(
        spark,
        lambda: city.filter_residential_lines(
            read_table_stream(store, data_dir, "city_lines")
        ),
        lambda: county.clean_permits(
            read_table_stream(store, data_dir, "county_lines")
        ),
    )
    permit_key = (*SUMMARY_KEY, "permit_number")
    stream = register(city_lines, county_lines).select(*permit_key, "dwellings")
    permits = KeyedTable(store, "permits", permit_key, stream.schema)
    summary = KeyedTable(
        store,
        "summary",
        SUMMARY_KEY,
        StructType.fromDDL(f"{SUMMARY_SCHEMA}, counted_permits bigint"),
    )
    # Each sum is null when its corresponding count column is 0.
    sum_to_count = {
        "tot_dwellings": "counted_permits",
        "sd": "sd",
        "dup_units": "dup_permits",
        "md_units": "md_permits",
    }

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        changed_keys = Lookup.build(
            permits.upsert(batch_df, batch_id).select(*permit_key), *permit_key
        )
        deltas = (
            permits.after_and_before(batch_id, among=changed_keys)
            .groupBy(*SUMMARY_KEY)
            .agg(
                *size_class_aggregates(n_permits="sign"),
                F.expr("sum(IF(dwellings IS NULL, 0, sign)) AS counted_permits"),
            )
        )
        sums = {
            sum_col: F.when(F.col(count_col) > 0, F.col(sum_col))
            for sum_col, count_col in sum_to_count.items()
        }
        summary.upsert(summary.plus(deltas, batch_id).withColumns(sums), batch_id)

    run_available(store, "permits", stream, update_summary)
    return summary.read().select(*SUMMARY_KEY, *MEASURES)


def stream_region_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layer: str = "nhoods",
    layer_dir: str | None = None,
) -> DataFrame:
    """Update and return monthly dwelling totals per region, restating past months as late lines arrive."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    store = open_stream_store(spark, data_dir, out_dir, f"region_totals/{layer}")
    lines, gazetteer, parcels, regions = run_in_parallel(
        spark,
        lambda: read_table_stream(store, data_dir, "city_lines"),
        inputs.gazetteer,
        inputs.parcel_grid,
        lambda: inputs.region_grid(layer),
    )
    spatial_matches = KeyedTable(
        store, "placed", city.PERMIT_ROW_KEY, StructType.fromDDL(_SPATIAL_MATCH_SCHEMA)
    )
    totals = KeyedTable(
        store,
        "totals",
        ("month_start", "name"),
        StructType.fromDDL(_REGION_TOTALS_SCHEMA),
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        located = checkpoint(gazetteer.locate(checkpoint(batch_df)))
        changed_rows = spatial_matches.upsert(
            _match_parcels_and_regions(located, parcels, regions), batch_id
        )
        row_images = spatial_matches.after_and_before(
            batch_id, among=Lookup.of_keys(changed_rows, *city.PERMIT_KEY)
        )
        totals.upsert(
            totals.plus(_compute_region_deltas(row_images), batch_id), batch_id
        )

    run_available(
        store,
        "permits",
        city.merge_lines(city.filter_residential_lines(lines), city.PERMIT_ROW_KEY),
        update_totals,
    )
    return totals.read().filter("n_permits > 0")


def _match_parcels_and_regions(
    located: DataFrame, parcels: ShapeGrid, regions: ShapeGrid
) -> DataFrame:
    """Flag whether each permit row's point is on a parcel and collect the regions that contain it."""
    parcel_matches = parcels.hits(located).selectExpr(
        *city.PERMIT_ROW_KEY, "true AS on_parcel"
    )
    region_matches = regions.hits(located).selectExpr(
        *city.PERMIT_ROW_KEY, "struct(name) AS region"
    )
    return (
        union_all(located, parcel_matches, region_matches)
        .groupBy(*city.PERMIT_ROW_KEY)
        .agg(
            F.max("dwellings").alias("dwellings"),
            F.expr(
                "trunc(CAST(max(permit_issued_date) AS date), 'month') AS month_start"
            ),
            F.expr("count_if(on_parcel) > 0 AS on_parcel"),
            F.collect_set("region").alias("regions"),
        )
    )


def _compute_region_deltas(row_images: DataFrame) -> DataFrame:
    """Convert each permit's pre-image and post-image into signed deltas to the monthly region totals."""
    permits = (
        row_images.withColumn("region", F.explode_outer("regions"))
        .groupBy(*city.PERMIT_KEY, "sign")
        .agg(
            F.min(first_row_struct(["geocode"], "dwellings", "month_start")).alias(
                "lead"
            ),
            F.bool_or("on_parcel").alias("on_parcel"),
            F.collect_set("region").alias("regions"),
        )
    )
    return permits.filter("on_parcel AND lead.dwellings >= 1").selectExpr(
        "lead.month_start",
        "inline(regions)",
        "sign AS n_permits",
        "sign * lead.dwellings AS sum_dwellings",
    )
