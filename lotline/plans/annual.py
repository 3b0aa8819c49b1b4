"""Annual pipelines from report lines to summary, and incremental updates of their stored outputs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.operators import city, county
from lotline.operators.density import Measurement
from lotline.operators.quality import warn_if_any
from lotline.operators.summaries import (
    SUMMARY_KEY,
    aggregate_permits,
    size_class_aggregates,
    summarize_run,
)
from lotline.plans.cleaning import quarantine_city_lines, quarantine_county_lines
from lotline.plans.inputs import CORE_COLUMNS, InputTables
from lotline.plans.publishing import (
    DensityTable,
    YearlyTables,
    read_summary,
    update_summary,
    upsert_totals,
)
from lotline.rules import DEFAULT_RULES, Rules
from lotline.runtime import checkpoint, run_in_parallel
from lotline.sources.store import Store, collect_distinct_years

_RUNS_TABLE = "city/runs"
_FINISHED_TABLE = "city/finished_years"


def analyse_permits(
    inputs: InputTables,
    store: Store,
    jurisdiction: str,
    cleaned: DataFrame,
    by_rows: bool = False,
    folder: str = "",
) -> DataFrame:
    """Geocode cleaned permits, compute density and totals, and publish each stage to ``folder``.

    ``folder`` defaults to the jurisdiction name. The summary rows are written last.
    """
    permits, gazetteer, parcels = run_in_parallel(
        inputs.spark,
        lambda: checkpoint(cleaned),
        lambda: inputs.gazetteer(street_lookup=not by_rows),
        inputs.parcel_grid,
    )
    tables = YearlyTables(store.within(folder or jurisdiction), inputs.years)
    located = checkpoint(gazetteer.locate(permits))

    def write_density_and_summarize() -> DataFrame:
        density = DensityTable.prepare(Measurement.of(located, parcels))
        measured = density.measured.permits.withColumn(
            "jurisdiction", F.lit(jurisdiction)
        )
        totals = summarize_run(
            measured, SUMMARY_KEY, classed_by="row_sum" if by_rows else "dwellings"
        )
        tasks = [lambda: checkpoint(totals), lambda: density.write(tables)]
        if "needs_review" in permits.columns:
            review_permits = measured.filter("dwellings IS NULL").select(
                *city.PERMIT_KEY, "address"
            )
            tasks.append(
                lambda: tables.write(
                    "needs_review", review_permits.hint("rebalance", "year")
                )
            )
        return run_in_parallel(inputs.spark, *tasks)[0]

    summary, _ = run_in_parallel(
        inputs.spark,
        write_density_and_summarize,
        lambda: tables.write_located(permits, located),
    )
    update_summary(store, jurisdiction, summary, inputs.years)
    warn_if_any(
        summary.filter("NOT balanced").select("year"),
        f"Years whose {jurisdiction} classes don't add up",
    )
    return summary


def _analyse_city(
    inputs: InputTables,
    out_dir: str | None,
    by_rows: bool = False,
    corrected: bool = False,
) -> DataFrame:
    store, permits = Store.open(inputs.spark, out_dir), inputs.city_permits()
    if corrected:
        permits = inputs.corrected(checkpoint(permits))
    summary, _ = run_in_parallel(
        inputs.spark,
        lambda: analyse_permits(inputs, store, "city", permits, by_rows),
        lambda: quarantine_city_lines(inputs, store.within("city")),
    )
    return summary.drop("review_permits")


def city_annual_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    layer_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full city pipeline: clean, geocode with four lookups, compute density, aggregate and reconcile."""
    return _analyse_city(InputTables(spark, data_dir, rules, years, layer_dir), out_dir)


def city_annual_report_by_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    layer_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the city pipeline with the legacy methodology, for comparison with historical figures.

    Uses three lookups and assigns the single and multi-unit classes by the sum over a permit's rows, so a house on two
    parcels matches no class and a duplex on two parcels matches two.
    """
    return _analyse_city(
        InputTables(spark, data_dir, rules, years, layer_dir), out_dir, by_rows=True
    )


def corrected_annual_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    layer_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    correction_dir: str | None = None,
) -> DataFrame:
    """Run the full city pipeline with manual corrections applied to the permits."""
    return _analyse_city(
        InputTables(spark, data_dir, rules, years, layer_dir, correction_dir),
        out_dir,
        corrected=True,
    )


def county_annual_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    layer_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full county pipeline and list the permits whose dwelling count needs manual review."""
    inputs = InputTables(spark, data_dir, rules, years, layer_dir)
    store = Store.open(spark, out_dir)
    summary, _ = run_in_parallel(
        spark,
        lambda: analyse_permits(
            inputs,
            store,
            "county",
            county.filter_identifiable_permits(inputs.county_permits()),
        ),
        lambda: quarantine_county_lines(inputs, store.within("county")),
    )
    return summary


def upsert_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a city and a county summary row for each year, zero-filled where there are no permits."""
    store = Store.open(spark, out_dir)
    upsert_totals(store, InputTables(spark, data_dir).register())
    return read_summary(store)


def finished_years(store: Store) -> DataFrame:
    """Return the years whose outputs are fully written, with the number of the run that committed each."""
    return store.read(
        _FINISHED_TABLE, StructType.fromDDL("year int, finished_in_run int")
    )


def finish_annual_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    layer_dir: str | None = None,
) -> DataFrame:
    """Publish city density and summary rows for uncommitted years, and return totals for all committed years.

    A year is committed only after its outputs are written, so partial output from an interrupted run is overwritten.
    Lines from committed years are filtered out at the scan.
    """
    inputs = InputTables(spark, data_dir, years=years, layer_dir=layer_dir)
    store = Store.open(spark, out_dir)
    run_number = start_run(store)
    commit_years(
        store,
        publish_density(store, inputs.measured(get_pending_permits(inputs, store))),
        run_number,
    )
    return summarize_published_years(store)


def get_pending_permits(inputs: InputTables, store: Store) -> DataFrame:
    lines = inputs.city_lines().filter(
        ~city.is_issued_in(collect_distinct_years(finished_years(store)))
    )
    return city.clean_permits(lines, inputs.rules).select(*CORE_COLUMNS)


def start_run(store: Store) -> int:
    """Record the start of a run in the store and return its run number."""
    store.add_version(
        _RUNS_TABLE, store.spark.sql("SELECT current_timestamp() AS started_at")
    )
    return len(store.versions(_RUNS_TABLE))


def publish_density(store: Store, measurement: Measurement) -> DataFrame:
    """Overwrite the density partitions for the measured years and return their summary rows, not yet published."""
    density = DensityTable.prepare(measurement)
    totals = density.measured.permits.groupBy("year").agg(*size_class_aggregates())
    tables = YearlyTables(
        store.within("city"), collect_distinct_years(density.measured.permits)
    )
    return run_in_parallel(
        store.spark, lambda: checkpoint(totals), lambda: density.write(tables)
    )[0]


def commit_years(store: Store, summary: DataFrame, run_number: int) -> None:
    """Write the summary rows, and only then mark their years as finished."""
    update_summary(store, "city", summary)
    store.replace_years(
        _FINISHED_TABLE,
        summary.select("year", F.lit(run_number).alias("finished_in_run")),
        years=(),
    )


def summarize_published_years(store: Store) -> DataFrame:
    """Return totals from the density and summary tables for each committed year."""
    density = store.read("city/density", StructType.fromDDL("year int, dwellings int"))
    density_totals = aggregate_permits(density, "year").toDF(
        "year", "density_rows", "density_dwellings"
    )
    summary_totals = (
        read_summary(store)
        .filter("jurisdiction = 'city'")
        .select("year", "tot_permits", "tot_dwellings")
    )
    return (
        finished_years(store)
        .join(density_totals, "year", "left")
        .fillna(0)
        .join(summary_totals, "year")
    )


def republish_late_years(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = datetime(2018, 1, 1),
) -> DataFrame:
    """Reprocess only the years with late-arriving lines, i.e. those received at or after ``since``.

    A missing permits table is first backfilled from the earlier lines. Returns each year's totals before and after.
    """
    store = Store.open(spark, out_dir).within("city")
    inputs = InputTables(spark, data_dir)
    lines = inputs.city_lines()
    is_late = F.col("received_at") >= F.lit(since.isoformat()).cast("timestamp_ntz")

    def read_stored_totals(suffix: str) -> DataFrame:
        stored = store.read("permits", StructType.fromDDL("year int, dwellings int"))
        return aggregate_permits(stored, "year").toDF(
            "year", f"rows_{suffix}", f"dwellings_{suffix}"
        )

    def prepare_baseline_totals() -> DataFrame:
        if not store.has("permits"):
            store.replace_years("permits", city.clean_permits(lines.filter(~is_late)))
        return checkpoint(read_stored_totals("before"))

    late_lines = city.parse_lines(inputs.table("city_lines").filter(is_late)).dropna(
        subset="year"
    )
    baseline, late_years = run_in_parallel(
        spark, prepare_baseline_totals, lambda: collect_distinct_years(late_lines)
    )
    store.replace_years(
        "permits",
        city.clean_permits(city.filter_by_issue_year(lines, late_years)),
        late_years,
    )
    comparison = baseline.join(read_stored_totals("after"), "year", "right").fillna(0)
    return comparison.select(
        "year",
        F.col("year").isin(late_years).alias("republished"),
        *comparison.columns[1:],
    )
