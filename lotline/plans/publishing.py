"""Writers for the output tables in a jurisdiction's store, each partitioned by year."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.operators.density import Measurement, collect_multipoints
from lotline.operators.locating import get_unlocated_rows
from lotline.operators.lookup import Lookup
from lotline.operators.summaries import (
    JURISDICTIONS,
    MEASURES,
    SUMMARY_KEY,
    SUMMARY_SCHEMA,
    size_class_aggregates,
    build_zero_summary,
)
from lotline.runtime import checkpoint, checkpoint_observed, run_in_parallel
from lotline.sources.store import Store

SUMMARY_TABLE = "summary"
REGISTER_TABLE = "register"
DENSITY_TABLE = "density"


@dataclass(frozen=True)
class YearlyTables:
    """Writer that overwrites only the partitions for ``years``, or all partitions if ``years`` is None."""

    store: Store
    years: Sequence[int] | None

    def write(self, table: str, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        self.store.replace_years(table, df, self.years, order_by=order_by)

    def write_located(self, permits: DataFrame, located: DataFrame) -> None:
        """Write a backup of the permits, the geocoded permits, and the unlocated rows that need review."""
        run_in_parallel(
            self.store.spark,
            lambda: self.write("permits", permits),
            lambda: self.write("located", located),
            lambda: self.write(
                "unlocated", get_unlocated_rows(located).hint("rebalance", "year")
            ),
        )


@dataclass(frozen=True)
class ReportTables(YearlyTables):
    """Writer that replaces only the rows from ``reports`` within ``years``, matched on ``source_file``."""

    years: Sequence[int]
    reports: Lookup

    def write(self, table: str, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        if self.store.has(table):
            existing_df = self.store.read(table, df.schema).filter(
                F.col("year").isin(*self.years)
            )
            df = df.unionByName(checkpoint(self.reports.join(existing_df, "left_anti")))
        super().write(table, df, order_by)


@dataclass(frozen=True)
class DensityTable:
    """A checkpointed measurement, and its density ``rows`` with one multipoint geometry per permit."""

    measured: Measurement
    rows: DataFrame

    @classmethod
    def prepare(cls, measurement: Measurement) -> "DensityTable":
        join_keys = list(measurement.keys)
        # Both sides have just been grouped by permit, so this join needs no additional shuffle.
        joined_df = checkpoint(
            measurement.permits.join(
                collect_multipoints(measurement.located, join_keys).hint("merge"),
                join_keys,
                "left",
            )
        )
        density_df = joined_df.filter("n_parcels > 0 AND geometry IS NOT NULL").select(
            *measurement.density.columns, "geometry"
        )
        return cls(
            replace(
                measurement, permits=joined_df.select(*measurement.permits.columns)
            ),
            density_df,
        )

    def write(self, writer: YearlyTables, corrected: DataFrame | None = None) -> None:
        """Publish the density rows, or a corrected version of them, sorted by address."""
        join_keys = list(self.measured.keys)
        density_df = (
            self.rows
            if corrected is None
            else corrected.join(self.rows.select(*join_keys, "geometry"), join_keys)
        )
        writer.write(
            DENSITY_TABLE,
            density_df,
            order_by=["address", *(key for key in join_keys if key != "year")],
        )


def checkpoint_with_years(df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Checkpoint a DataFrame and return it with a sorted list of its distinct years."""
    checkpointed_df, metrics = checkpoint_observed(df, years=F.collect_set("year"))
    return checkpointed_df, sorted(metrics["years"])


def seed_summary(store: Store, years_df: DataFrame) -> None:
    """Insert zero-filled city and county rows into the summary table for each year, unless they already exist."""
    missing_rows = build_zero_summary(years_df)
    if store.has(SUMMARY_TABLE):
        missing_rows = checkpoint(
            missing_rows.join(
                store.read(SUMMARY_TABLE, missing_rows.schema),
                list(SUMMARY_KEY),
                "anti",
            )
        )
    store.replace_partitions(SUMMARY_TABLE, missing_rows, SUMMARY_KEY)


def update_summary(
    store: Store,
    jurisdiction: str,
    yearly_totals: DataFrame,
    years: Sequence[int] | None = (),
) -> None:
    """Upsert one jurisdiction's summary rows, and delete its other rows in ``years`` (in all years if None).

    Each row is its own partition, so no other row is rewritten.
    """
    store.replace_years(
        SUMMARY_TABLE,
        yearly_totals.select("year", *MEASURES),
        years,
        jurisdiction=jurisdiction.lower(),
    )


def upsert_totals(store: Store, register: DataFrame) -> None:
    """Aggregate a permit register and upsert it into the summary table, with a city and a county row for each year."""
    totals = checkpoint(register.groupBy(*SUMMARY_KEY).agg(*size_class_aggregates()))
    seed_summary(store, totals)
    for jurisdiction in JURISDICTIONS:
        update_summary(
            store, jurisdiction, totals.filter(F.col("jurisdiction") == jurisdiction)
        )


def read_summary(store: Store) -> DataFrame:
    return store.read(SUMMARY_TABLE, StructType.fromDDL(SUMMARY_SCHEMA))
