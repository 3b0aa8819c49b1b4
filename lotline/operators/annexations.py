"""Dwellings in annexed areas, before and after their annexation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators.city import PERMIT_KEY
from lotline.operators.frames import first_row_struct, union_all
from lotline.operators.lookup import Lookup
from lotline.operators.spatial_join import ShapeGrid, filter_valid_shapes
from lotline.runtime import checkpoint


@dataclass(frozen=True)
class AnnexedAreas:
    """Annexations with the ``area_id`` of their geometry, and a grid index of the distinct valid geometries."""

    annexations: DataFrame
    grid: ShapeGrid

    @classmethod
    def build(cls, annexations: DataFrame) -> "AnnexedAreas":
        distinct_shapes = filter_valid_shapes(
            annexations.groupBy("geometry").agg(F.min("fid").alias("area_id"))
        )
        areas = Lookup.build(distinct_shapes.select("area_id", "geometry"), "geometry")
        with_area = checkpoint(
            areas.join(annexations).select("fid", "annexed_on", "area_id")
        )
        return cls(with_area, ShapeGrid.build(areas.table, cells_across=2))

    def totals(self, located: DataFrame) -> DataFrame:
        """Return each annexation with its permit count and dwelling totals before and since the annexation date.

        Permits are aggregated by area and day, and each annexation looks up the running total for its date. This
        avoids the fan-out of joining permits to annexations when many annexations share a geometry.
        """
        first_row = F.min(
            first_row_struct(
                ["geocode"], "dwellings", "CAST(permit_issued_date AS date) AS day"
            )
        ).alias("lead")
        permits = (
            located.groupBy(*PERMIT_KEY)
            .agg(first_row)
            .select(*PERMIT_KEY, "lead.dwellings", "lead.day")
        )
        matched = Lookup.build(permits, *PERMIT_KEY).join(
            self.grid.touching(located, PERMIT_KEY), "inner", key_source=located
        )
        annexation_dates = self.annexations.withColumn("day", F.col("annexed_on"))
        daily_totals = (
            union_all(matched, annexation_dates)
            .groupBy("area_id", "day")
            .agg(
                F.count("permit_number").alias("permits"),
                F.expr("coalesce(sum(dwellings), 0) AS dwellings"),
            )
        )

        area_window = Window.partitionBy("area_id")
        # A struct join key is null-safe, so rows with an invalid geometry or unknown date still match.
        join_key = F.struct("area_id", "day").alias("area_day")
        running_totals = daily_totals.select(
            join_key,
            F.sum("permits").over(area_window).alias("n_permits"),
            F.sum("dwellings").over(area_window).alias("sum_dwellings"),
            (
                F.sum("dwellings").over(area_window.orderBy("day")) - F.col("dwellings")
            ).alias("earlier"),
        )
        joined = Lookup.build(running_totals, "area_day").join(
            annexation_dates.select("fid", "annexed_on", join_key)
        )
        return joined.selectExpr(
            "fid",
            "annexed_on",
            "n_permits",
            "sum_dwellings",
            "IF(annexed_on IS NULL, NULL, earlier) AS dwellings_before",
            "IF(annexed_on IS NULL, NULL, sum_dwellings - earlier) AS dwellings_after",
        )
