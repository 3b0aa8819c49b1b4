"""Upstream pipeline stages shared by most jobs, built from one directory of input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators import city, county, overrides, regions, summaries
from lotline.operators.density import Measurement
from lotline.operators.frames import union_all
from lotline.operators.layers import BASE_LAYERS, REGION_LAYERS
from lotline.operators.locating import Gazetteer
from lotline.operators.parcels import group_parcels_by_shape
from lotline.operators.spatial_join import ShapeGrid
from lotline.rules import DEFAULT_RULES, Rules
from lotline.runtime import (
    Saver,
    checkpoint,
    checkpoint_observed,
    run_in_parallel,
    tune_session,
)
from lotline.sources.corrections import read_correction_files
from lotline.sources.layer_store import LayerStore
from lotline.sources.tables import read_repartitioned, read_table, table_path
from lotline.sources.workbooks import read_workbook_folder

# The only columns of a cleaned row needed for geocoding, density calculation and aggregation.
CORE_COLUMNS = (*city.PERMIT_ROW_KEY, "address", "dwellings")


@dataclass(frozen=True)
class InputTables:
    """Access to the input tables under one set of rules, optionally filtered by issue year.

    If ``layer_dir`` is set to a directory written by ``refresh_base_layers`` or ``merge_layer_updates``, map layers are
    read from it, and the gazetteer and parcel grid are cached there for later runs. If ``correction_dir`` or
    ``workbook_dir`` is set, corrections or workbooks are read from the files in that directory.
    """

    spark: SparkSession
    data_dir: str
    rules: Rules = DEFAULT_RULES
    years: Sequence[int] | None = None
    layer_dir: str | None = None
    correction_dir: str | None = None
    workbook_dir: str | None = None

    def __post_init__(self) -> None:
        tune_session(self.spark, self.data_dir)

    @property
    def _layers(self) -> LayerStore:
        return LayerStore.open(self.spark, self.layer_dir, self.data_dir)

    def _saver(self, *layers: str) -> Saver:
        return self._layers.saver(*layers) if self.layer_dir else checkpoint_observed

    def path(self, name: str) -> str:
        return (
            self._layers.path(name)
            if self.layer_dir and name in BASE_LAYERS
            else table_path(self.data_dir, name)
        )

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def spread(self, name: str, *partition_columns: str) -> DataFrame:
        return read_repartitioned(self.spark, self.path(name), name, partition_columns)

    def workbooks(self) -> DataFrame:
        return (
            read_workbook_folder(self.spark, self.workbook_dir)
            if self.workbook_dir
            else self.spread("workbooks")
        )

    def override_lines(self) -> DataFrame:
        if self.correction_dir:
            return read_correction_files(self.spark, clerk=self.correction_dir)
        return self.table("override_lines")

    def corrected(self, permits: DataFrame) -> DataFrame:
        """Apply the active overrides to cleaned permit rows."""
        return overrides.correct_permits(
            permits, overrides.active_overrides(self.override_lines())
        )

    def city_lines(self) -> DataFrame:
        return city.filter_by_issue_year(
            self.spread("city_lines", "permit_number", "geocode"), self.years
        )

    def city_permits(self) -> DataFrame:
        return city.clean_permits(self.city_lines(), self.rules)

    def county_permits(self, keep: Sequence[str] = ("line_id",)) -> DataFrame:
        return city.filter_by_issue_year(
            county.clean_permits(self.table("county_lines"), self.rules, keep),
            self.years,
        )

    def register(self) -> DataFrame:
        """Return one row per city or county permit. Omitting ``n_rows`` avoids having to merge city lines first."""
        lines = city.filter_residential_lines(
            city.filter_by_issue_year(self.table("city_lines"), self.years), self.rules
        )
        return summaries.register(lines, self.county_permits()).drop("n_rows")

    def gazetteer(self, street_lookup: bool = True) -> Gazetteer:
        saver = self._saver("parcels", "addrs")
        return Gazetteer.build(
            self.spread("parcels"), self.table("addrs"), street_lookup, saver
        )

    def parcel_grid(self) -> ShapeGrid:
        return ShapeGrid.build(
            group_parcels_by_shape(self.spread("parcels")), save=self._saver("parcels")
        )

    def region_shapes(self, name_column: str = "name") -> DataFrame:
        """Return the regions of all layers. ``name_column`` may be a column outside the declared schema."""
        declared_shapes = self.spread("region_shapes")
        shapes = (
            declared_shapes
            if name_column in declared_shapes.columns
            else self.spark.read.parquet(self.path("region_shapes"))
        )
        stored_layers = [
            layer
            for layer in REGION_LAYERS
            if self.layer_dir and self._layers.has(layer)
        ]
        fallback_shapes = shapes.filter(
            F.isnull("layer") | ~F.col("layer").isin(stored_layers)
        )
        stored_shapes = (
            self.spark.read.parquet(self.path(layer)).withColumn("layer", F.lit(layer))
            for layer in stored_layers
        )
        return union_all(fallback_shapes, *stored_shapes)

    def region_grid(
        self, layer: str | None = None, name_column: str = "name"
    ) -> ShapeGrid:
        """Build a spatial index of the regions in one layer, or in all layers by default."""
        shapes = self.region_shapes(name_column)
        return regions.region_grid(
            shapes if layer is None else shapes.filter(F.col("layer") == layer),
            name_column,
        )

    def located(self, permits: DataFrame | None = None) -> DataFrame:
        """Geocode cleaned permit rows, defaulting to the core columns of the city permits."""
        permit_rows, gazetteer = run_in_parallel(
            self.spark,
            lambda: checkpoint(
                self.city_permits().select(*CORE_COLUMNS)
                if permits is None
                else permits
            ),
            self.gazetteer,
        )
        return gazetteer.locate(permit_rows)

    def measured(self, permits: DataFrame | None = None) -> Measurement:
        """Geocode cleaned permit rows and compute their density, defaulting to the city permits."""
        return Measurement.of(
            *run_in_parallel(
                self.spark, lambda: checkpoint(self.located(permits)), self.parcel_grid
            )
        )

    def region_members(
        self,
        layer: str | None = None,
        name_column: str = "name",
        permits: DataFrame | None = None,
    ) -> DataFrame:
        """Join the density rows of cleaned permits to every region containing them, defaulting to the city permits."""
        measurement, grid = run_in_parallel(
            self.spark,
            lambda: self.measured(permits),
            lambda: self.region_grid(layer, name_column),
        )
        return regions.region_members(measurement.density, measurement.located, grid)
